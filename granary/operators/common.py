"""Building blocks shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.settings import shared_dir


def pick_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    keep: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``.

    Runs as a hash aggregate over ``min(struct(order..., keep...))``, so
    partial aggregation collapses repeats before the shuffle and a hot key
    never needs a whole-group sort. ``order`` columns must already encode the
    wanted direction (negate to sort descending); nulls sort first.
    """
    parts = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(c).alias(c) for c in keep]
    best = F.min(F.struct(*parts)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])


def desc_time(ts: Column) -> Column:
    """Sort key that orders timestamps newest first under ascending min()."""
    return -F.unix_micros(ts)


def nulls_last(c: Column) -> Column:
    """Leading sort key that puts nulls after values under ascending min()."""
    return c.isNull()


def with_collection(df: DataFrame, collections: DataFrame, concept_col: str = "collection_concept_id",
                    how: str = "inner") -> DataFrame:
    """Attach ``collection_id`` (and ``origin_date``) by concept id.

    ``collections`` is a dimension of a handful of rows; Spark broadcasts it
    on its measured size and would fall back to a shuffle join beyond the
    broadcast threshold.
    """
    dim = collections.select(
        F.col("concept_id").alias("_concept"), "collection_id", "origin_date"
    )
    return df.join(dim, df[concept_col] == dim["_concept"], how).drop("_concept")


def nearest_rank_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    percentiles: dict[str, float],
) -> DataFrame:
    """Exact nearest-rank percentiles per group without one task per group.

    The value of percentile p is the smallest value whose 1-based ascending
    rank is at least ceil(p * n). Rows are range-partitioned on
    (group, value), so a hot group is spread over many tasks; each task ranks
    its slice, and a small table of slice counts per group supplies the offset
    of each slice. Only the rows holding a wanted rank survive.
    """
    g = list(group)
    ranged = df.select(*g, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    ranged = ranged.repartitionByRange(*g, "_v").withColumn("_slice", F.spark_partition_id())
    # Range bounds come from sampling; pin the slice assignment once so the
    # counts and the ranks below see the same slices.
    shared_dir(ranged.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    sized = ranged.groupBy(*g, "_slice").agg(F.count(F.lit(1)).alias("_m"))
    w_slices = Window.partitionBy(*g).orderBy("_slice")
    offsets = sized.select(
        *g,
        "_slice",
        (F.sum("_m").over(w_slices.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.sum("_m").over(Window.partitionBy(*g)).alias("_n"),
    ).fillna(0, subset=["_before"])
    w_in_slice = Window.partitionBy(*g, "_slice").orderBy("_v")
    ranked = ranged.withColumn("_r", F.row_number().over(w_in_slice)).join(offsets, [*g, "_slice"])
    ranked = ranked.withColumn("_rank", F.col("_r") + F.col("_before"))
    wanted = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.greatest(F.lit(1), F.ceil(F.lit(p) * F.col("_n"))).alias("rank"))
            for name, p in percentiles.items()
        ]
    )
    hits = ranked.select(*g, "_v", "_rank", F.explode(wanted).alias("_w")).where(
        F.col("_rank") == F.col("_w.rank")
    )
    return hits.groupBy(*g).pivot("_w.name", list(percentiles)).agg(F.first("_v"))


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "seq") -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order``, without a
    whole-group sort in one task.

    Rows are range-partitioned on (group, order) so that a hot group spreads
    over several slices; each slice is numbered locally and shifted by the
    sizes of the group's earlier slices, which form a small table.
    """
    g, o = list(group), list(order)
    sliced = df.repartitionByRange(*g, *o).withColumn("_slice", F.spark_partition_id())
    shared_dir(sliced.sparkSession)
    sliced = sliced.checkpoint(eager=True)
    sizes = sliced.groupBy(*g, "_slice").agg(F.count(F.lit(1)).alias("_m"))
    before = sizes.select(
        *g, "_slice",
        F.coalesce(
            F.sum("_m").over(Window.partitionBy(*g).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    local = sliced.withColumn("_r", F.row_number().over(Window.partitionBy(*g, "_slice").orderBy(*o)))
    numbered = local.join(before, [*g, "_slice"])
    return numbered.withColumn(name, (F.col("_r") + F.col("_before")).cast("bigint")).drop(
        "_slice", "_r", "_before"
    )
