"""Monthly counts of the catalog and the archive, and their reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.windows import months_touched
from granary.operators.catalog import current_versions
from granary.operators.common import with_collection
from granary.sources.tables import Tables

TOTAL = "total"


def catalog_monthly_counts(granules: DataFrame, collections: DataFrame) -> DataFrame:
    """Current granules per month and collection, zero months included, plus
    a 'total' per month; from the first origin month to the month of the
    newest catalog update. A granule spanning two months counts in both."""
    rows = with_collection(granules, collections, how="left")
    cur = current_versions(rows, [F.col("time_start")], ["collection_id", "time_start", "time_end"]).where(
        F.col("collection_id").isNotNull()
    )
    per = (
        cur.select("collection_id", F.explode(months_touched(F.col("time_start"), F.col("time_end"))).alias("m"))
        .groupBy("collection_id", "m")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Two scalars bound the calendar; each collection expands it in place.
    lo = collections.agg(F.min("origin_date").alias("d")).first()["d"]
    hi = granules.agg(F.max("updated").alias("t")).first()["t"]
    months = F.sequence(
        F.trunc(F.lit(lo), "month"), F.trunc(F.to_date(F.lit(hi)), "month"), F.expr("INTERVAL 1 MONTH")
    )
    grid = collections.select("collection_id", F.explode(months).alias("m"))
    counts = grid.join(per, ["collection_id", "m"], "left").select(
        "m", "collection_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
    totals = counts.groupBy("m").agg(F.sum("n").cast("bigint").alias("n")).select(
        "m", F.lit(TOTAL).alias("collection_id"), "n"
    )
    both = counts.unionByName(totals)
    return both.select(F.year("m").alias("year"), F.month("m").alias("month"), "collection_id", "n")


def monthly_counts_pivot(archive_rows: DataFrame, collection_ids: list[str]) -> DataFrame:
    """Archive rows per (year, month): one column per collection plus total."""
    wide = archive_rows.groupBy("year", "month").pivot("collection", collection_ids).count().na.fill(0)
    total = sum((F.col(f"`{c}`") for c in collection_ids), F.lit(0))
    return wide.withColumn(TOTAL, total).orderBy("year", "month")


def archive_monthly_counts(archive_rows: DataFrame) -> DataFrame:
    """Long form of the archive pivot: (year, month, collection_id, n) with a
    'total' per month summing every row of the month."""
    per = archive_rows.groupBy("year", "month", F.col("collection").alias("collection_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = per.groupBy("year", "month").agg(F.sum("n").cast("bigint").alias("n")).select(
        "year", "month", F.lit(TOTAL).alias("collection_id"), "n"
    )
    return per.unionByName(totals)


def reconcile_counts(granules: DataFrame, archive_rows: DataFrame, collections: DataFrame) -> DataFrame:
    """Catalog against archive counts per month and collection.

    The difference is taken only where the month is on both sides and is 0
    otherwise, so a month absent from the archive shows difference 0.
    """
    cat = catalog_monthly_counts(granules, collections).withColumnRenamed("n", "cmr")
    arc = archive_monthly_counts(archive_rows).withColumnRenamed("n", "archive")
    cat_months = cat.select("year", "month").distinct().withColumn("_in_cat", F.lit(True))
    arc_months = archive_rows.select("year", "month").distinct().withColumn("_in_arc", F.lit(True))
    months = cat_months.join(arc_months, ["year", "month"], "full")
    # The collection ids name a handful of columns of the comparison.
    ids = [r["collection_id"] for r in collections.select("collection_id").distinct().collect()] + [TOTAL]
    grid = months.select("*", F.explode(F.array(*[F.lit(i) for i in ids])).alias("collection_id"))
    out = grid.join(cat, ["year", "month", "collection_id"], "left").join(
        arc, ["year", "month", "collection_id"], "left"
    )
    cmr = F.coalesce("cmr", F.lit(0)).cast("bigint")
    archive = F.coalesce("archive", F.lit(0)).cast("bigint")
    both = F.coalesce(F.col("_in_cat"), F.lit(False)) & F.coalesce(F.col("_in_arc"), F.lit(False))
    return out.select(
        "year", "month", "collection_id", cmr.alias("cmr"), archive.alias("archive"),
        F.when(both, cmr - archive).otherwise(F.lit(0)).cast("bigint").alias("difference"),
    )


def reconcile_long(granules: DataFrame, archive_rows: DataFrame, collections: DataFrame) -> DataFrame:
    """Reconciliation in long form for plotting, without the totals."""
    wide = reconcile_counts(granules, archive_rows, collections).where(F.col("collection_id") != TOTAL)
    long = wide.select(
        "year", "month", "collection_id",
        F.explode(F.array(
            F.struct(F.lit("CMR").alias("source"), F.col("cmr").alias("count")),
            F.struct(F.lit("Geoparquet").alias("source"), F.col("archive").alias("count")),
            F.struct(F.lit("difference").alias("source"), F.col("difference").alias("count")),
        )).alias("s"),
    )
    return long.select(
        "year", "month", "collection_id", "s.source", "s.count",
        F.make_date("year", "month", F.lit(1)).alias("date"),
    )


# ------------------------------------------------------------------ jobs over a table folder

def catalog_monthly_counts_job(spark, root):
    t = Tables(spark, root)
    return catalog_monthly_counts(t.granules, t.collections)


def reconcile_counts_job(spark, root):
    t = Tables(spark, root)
    return reconcile_counts(t.granules, t.archive_items, t.collections)


def reconcile_long_job(spark, root):
    t = Tables(spark, root)
    return reconcile_long(t.granules, t.archive_items, t.collections)


def monthly_counts_pivot_job(spark, root):
    t = Tables(spark, root)
    # The collections dimension is a handful of rows; its ids name the columns.
    ids = [r["collection_id"] for r in t.collections.select("collection_id").orderBy("collection_id").collect()]
    return monthly_counts_pivot(t.archive_items, ids)
