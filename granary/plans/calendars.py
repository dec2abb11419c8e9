"""Turn workflow requests into the days and months a run must process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.text import iso_instant
from granary.sources.tables import Tables


def _with_collection(requests: DataFrame, collections: DataFrame) -> DataFrame:
    dim = collections.select(F.col("name").alias("_name"), "collection_id", "origin_date")
    return requests.join(dim, requests["collection"] == dim["_name"], "left").drop("_name")


def day_spine(run_requests: DataFrame, collections: DataFrame) -> DataFrame:
    """Monthly requests expanded to the days to cache.

    The target month is ``yearmonth`` when given, else the month of ``time``
    (``received_at`` when null) for offset 0 and the month before otherwise.
    Days before the origin are dropped; a bad request gives one error row.
    """
    req = _with_collection(run_requests.where(F.col("workflow") == "monthly"), collections)
    ym = iso_instant(F.col("yearmonth"))
    t = F.when(F.col("time").isNull(), F.col("received_at")).otherwise(iso_instant(F.col("time")))
    month_of_t = F.trunc(F.to_date(t), "month")
    from_time = F.when(F.col("month_offset") == 0, month_of_t).otherwise(F.add_months(month_of_t, -1))
    target = F.when(F.col("yearmonth").isNotNull(), F.trunc(F.to_date(ym), "month")).otherwise(from_time)
    error = (
        F.when(F.col("collection_id").isNull(), "collection")
        .when(F.col("yearmonth").isNotNull() & ym.isNull(), "yearmonth")
        .when(F.col("yearmonth").isNull() & t.isNull(), "time")
    )
    staged = req.select("request_id", "collection_id", "origin_date", "skip_existing",
                        error.alias("error"), target.alias("_month"))
    first = F.greatest(F.col("_month"), F.col("origin_date"))
    last = F.last_day("_month")
    days = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    good = staged.where(F.col("error").isNull()).select(
        "request_id", "collection_id", F.explode(days).alias("day"),
        F.coalesce("skip_existing", F.lit(True)).alias("skip_existing"),
        F.lit(None).cast("string").alias("error"),
    )
    bad = staged.where(F.col("error").isNotNull()).select(
        "request_id", "collection_id", F.lit(None).cast("date").alias("day"),
        F.lit(None).cast("boolean").alias("skip_existing"), "error",
    )
    return good.unionByName(bad)


def month_spine(run_requests: DataFrame, collections: DataFrame) -> DataFrame:
    """Backfill requests expanded to first-of-month dates, from the origin
    month to the month before receipt unless the request says otherwise."""
    req = _with_collection(run_requests.where(F.col("workflow") == "backfill"), collections)
    start_t, end_t = iso_instant(F.col("start_date")), iso_instant(F.col("end_date"))
    start = F.trunc(F.coalesce(F.to_date(start_t), F.col("origin_date")), "month")
    end = F.trunc(
        F.coalesce(F.to_date(end_t), F.add_months(F.trunc(F.to_date("received_at"), "month"), -1)), "month"
    )
    error = (
        F.when(F.col("collection_id").isNull(), "collection")
        .when(F.col("start_date").isNotNull() & start_t.isNull(), "start_date")
        .when(F.col("end_date").isNotNull() & end_t.isNull(), "end_date")
        .when(start > end, "order")
    )
    staged = req.select("request_id", "collection_id", error.alias("error"), start.alias("_s"), end.alias("_e"))
    good = staged.where(F.col("error").isNull()).select(
        "request_id", "collection_id",
        F.explode(F.sequence("_s", "_e", F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.lit(None).cast("string").alias("error"),
    )
    bad = staged.where(F.col("error").isNotNull()).select(
        "request_id", "collection_id", F.lit(None).cast("date").alias("month"), "error"
    )
    return good.unionByName(bad)


def day_spine_job(spark, root):
    t = Tables(spark, root)
    return day_spine(t.run_requests, t.collections)


def month_spine_job(spark, root):
    t = Tables(spark, root)
    return month_spine(t.run_requests, t.collections)
