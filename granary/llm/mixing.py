"""Training order of a corpus mixed from weighted sources.

Each source has a weight that varies over training time. The integral of its
schedule sets how many words the source gives; the integral up to a time says how
much of that has been asked for by then. Reading this demand backwards gives every
document the time at which its words are due, and sorting by that time gives the
training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: A source gives each of its documents this many times at most.
MAX_REPEATS = 3
#: Slices of a source's documents whose sizes are added up separately, so that a source of any size is spread over many tasks.
SLICES = 4096


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def default_schedules(sources: DataFrame) -> DataFrame:
    """Schedules for sources named in ``source``: by code point, nulls last, their
    mean weights are 5, 2, 1 and so on again. Every first of three fades from 1.5
    to 0.5 times its weight, every third grows likewise, the second is constant.

    Works on one row per source.
    """
    turn = (F.row_number().over(W.orderBy(F.col("source").isNull(), "source")) - 1) % 3
    weight = F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), turn + 1)
    tilt = F.element_at(F.array(F.lit(0.5), F.lit(0.0), F.lit(-0.5)), turn + 1)
    knot = lambda time, sign: F.struct(F.lit(time).alias("time"), (weight * (1 + sign * tilt)).alias("weight"))
    return sources.select("source", F.array(knot(0.0, 1), knot(1.0, -1)).alias("schedule"))


def source_targets(sizes: DataFrame, schedules: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source gives to a mix as large as all sources together.

    ``sizes`` has ``source`` and ``source_size``; ``schedules`` has ``source`` and
    ``schedule``, an array of (time, weight) from time 0 to 1 with straight lines
    between. A source without a schedule weighs nothing. Shares follow the
    integrated weights; a source stops at ``max_repeats`` times its size, and the
    others share the excess by weight. Adds ``target`` and ``demand``: per segment
    of the schedule its bounds, weights and the integral before it.
    """
    pieces = F.transform(
        F.sequence(F.lit(2), F.size("schedule")),
        lambda i: F.struct(
            F.element_at("schedule", i - 1)["time"].alias("from"),
            (F.element_at("schedule", i)["time"] - F.element_at("schedule", i - 1)["time"]).alias("length"),
            F.element_at("schedule", i - 1)["weight"].alias("first"),
            F.element_at("schedule", i)["weight"].alias("last"),
        ),
    )
    area = lambda x: (x["first"] + x["last"]) / 2 * x["length"]
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda sum_, x: sum_ + area(x))
    rows = (
        sizes.join(schedules.withColumnRenamed("source", "scheduled"), F.col("source").eqNullSafe(F.col("scheduled")), "left")
        .drop("scheduled")
        .withColumn("pieces", F.when(F.size("schedule") > 1, pieces))
        .withColumn("weight", F.coalesce(total("pieces"), F.lit(0.0)))
        .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
    )
    # Sources fill up in the order of cap / weight; one is full if its cap is under its share of what those before it leave.
    filling = W.orderBy(F.try_divide("cap", "weight").asc_nulls_last(), "source")
    everything = W.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("cap").over(filling.rowsBetween(W.unboundedPreceding, 0)) - F.col("cap"))
    weights_left = F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    rows = rows.withColumn("full", (F.col("weight") > 0) & (F.col("cap") * weights_left <= F.col("weight") * left))
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = F.when(F.col("weight") > 0, F.least("cap", F.try_divide(F.col("weight") * rest, open_weight))).otherwise(0.0)
    before = F.transform(
        "pieces", lambda x, i: x.withField("before", total(F.slice("pieces", F.lit(1), i)))
    )
    return rows.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(share)).select(
        "source", "source_size", "target", "weight", before.alias("demand")
    )


def _due(asked: Column) -> Column:
    """The time by which the integral of the schedule reaches ``asked``."""
    piece = F.element_at(F.filter("demand", lambda x: (x["before"] <= asked) | (x["before"] == 0)), -1)
    rest = asked - piece["before"]
    slope = (piece["last"] - piece["first"]) / piece["length"]
    root = piece["first"] + F.sqrt(F.greatest(piece["first"] * piece["first"] + 2 * slope * rest, F.lit(0.0)))
    return F.least(piece["from"] + F.coalesce(F.try_divide(2 * rest, root), F.lit(0.0)), F.lit(1.0))


def mix_sources(
    documents: DataFrame,
    schedules: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Plan a training mix: one row per document, in the order in which the
    documents first come up.

    A source passes through its documents in a fixed random order, as often as its
    target asks; the pass that reaches the target ends there, within a document if
    need be. Returns the id, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words that the mix takes, repeats counted) and ``times``
    (training time from 0 to 1 of each repeat; empty if none is taken).

    A null source is a source of its own. Texts without words take no part.
    Repeated rows are documents of their own; ties in the order fall to the id, and
    rows alike in id and size are interchangeable. Reruns give the same result.
    """
    return (
        _planned(documents, schedules, id_column, text_column, source_column, max_repeats)
        .withColumn("first", F.coalesce(F.try_element_at("times", F.lit(1)), F.lit(2.0)))
        .repartitionByRange("first", id_column)
        .sortWithinPartitions("first", id_column)
        .drop("first")
    )


def _planned(
    documents: DataFrame,
    schedules: DataFrame | None,
    id_column: str,
    text_column: str,
    source_column: str,
    max_repeats: int,
    row: Column | None = None,
) -> DataFrame:
    """The plan in no order. ``row``, if given, is carried along as a column; rows alike
    in id and size are then told apart by their text."""
    carried = {} if row is None else {"row": row, "digest": F.xxhash64(text_column)}
    source = documents.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        n_words(F.col(text_column)).alias("size"),
        *(column.alias(name) for name, column in carried.items()),
    ).withColumn("shuffle", F.xxhash64(F.lit("mix"), "id"))
    source = source.withColumn("slice", F.pmod(F.shiftrightunsigned("shuffle", 40), F.lit(SLICES)))
    slices = source.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, schedules or default_schedules(sizes.select("source")), max_repeats)
    starts = slices.withColumn(
        "before", F.sum("slice_size").over(W.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    ).drop("slice_size")
    starts = starts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    starts = starts.toDF(*[f"s_{c}" if c in ("source", "slice") else c for c in starts.columns])
    rows = source.join(starts, F.col("source").eqNullSafe(F.col("s_source")) & (F.col("slice") == F.col("s_slice")))
    within = W.partitionBy("source", "slice").orderBy("shuffle", "id", "size", *[c for c in carried if c == "digest"]).rowsBetween(W.unboundedPreceding, 0)
    rows = rows.withColumn("start", F.col("before") + F.sum("size").over(within) - F.col("size"))
    asked = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(F.try_divide(asked, F.col("source_size")))).otherwise(0)
    last = F.least(F.greatest(asked - passes * F.col("source_size") - F.col("start"), F.lit(0)), F.col("size"))
    rows = rows.withColumn("passes", passes).withColumn("last", last)
    repeats = F.when(F.col("size") > 0, F.col("passes") + (F.col("last") > 0).cast("long")).otherwise(0)
    times = F.transform(
        F.when(repeats > 0, F.sequence(F.lit(0).cast("long"), repeats - 1)).otherwise(F.array().cast("array<bigint>")),
        lambda k: _due(F.try_divide(k * F.col("source_size") + F.col("start"), F.col("target")) * F.col("weight")),
    )
    return rows.select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.col("last")).alias("taken"), times.alias("times"), *carried,
    )


def training_order(documents: DataFrame, schedules: DataFrame | None = None, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: every taken document with all its columns, once per repeat,
    sorted by ``mix_time``. ``mix_words`` says how many of its words the repeat
    takes: all, but for the document at which its source reaches the target.

    Columns of these two names are replaced. Every row is a document of its own, also
    if it has no id or repeats one.
    """
    row = F.struct(*documents.drop("mix_time", "mix_words").columns)
    plan = _planned(documents, schedules, "doc_id", "text", "source", max_repeats, row).where("taken > 0")
    words = F.least("size", F.col("taken") - F.col("repeat") * F.col("size"))
    mixed = plan.select("row", "taken", "size", F.posexplode("times").alias("repeat", "mix_time")).select("row.*", "mix_time", words.alias("mix_words"))
    return mixed.repartitionByRange("mix_time", "doc_id").sortWithinPartitions("mix_time", "doc_id")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixing plan of ``documents`` with the default schedules."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
