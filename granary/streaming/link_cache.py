"""Maintain the daily link cache from catalog records arriving as a stream.

A record is accepted for day d only while the rebuild of d's month can still
pick it up: its ``updated`` must be before the first instant of the second
month after d's month. The newest accepted record of a granule decides whether d
lists it, so a scene that was revised to another day leaves its old one. As acceptance
depends on the month of ``updated`` alone, the state keeps the newest record per granule
and such month, and the result does not depend on arrival order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.links import item_link
from granary.functions.windows import second_month_after, window_days
from granary.operators.linkcache import collection_day_spine
from granary.settings import new_work_dir, prepare
from granary.sources.link_cache import write_day_lists
from granary.sources.tables import read_table
from granary.streaming.state import run_keyed_aggregation, stream_table


def record_versions(granules: DataFrame, collections: DataFrame, protocol: str = "https") -> DataFrame:
    """Records of known collections with their link and the month (``revised``) of their ``updated``."""
    dim = collections.select(F.col("concept_id").alias("_concept"), "collection_id")
    known = granules.join(dim, granules["collection_concept_id"] == dim["_concept"])
    return known.select(
        "granule_id", F.trunc("updated", "month").alias("revised"), "updated",
        item_link(F.col("links"), protocol).alias("link"), "collection_id", "time_start", "time_end",
    )


def cache_from_state(state: DataFrame, collections: DataFrame) -> DataFrame:
    """Daily cache rows (collection_id, day, url, n_links) from the state."""
    following = F.lead("revised").over(Window.partitionBy("granule_id").orderBy("revised"))
    versions = state.select("granule_id", "revised", "best.*").withColumn("following", following)
    extent = versions.where(F.col("following").isNull()).groupBy("collection_id").agg(
        F.last_day(F.to_date(F.max("time_start"))).alias("last_day")
    )
    spine = collection_day_spine(collections, extent)
    cutoff = second_month_after(F.col("day"))
    decisive = (F.col("updated") < cutoff) & (F.col("following").isNull() | (F.col("following") >= cutoff))
    touched = versions.withColumn("day", F.explode(window_days(F.col("time_start"), F.col("time_end"))))
    linked = touched.where(decisive & F.col("link").isNotNull()).join(spine, ["collection_id", "day"], "left_semi")
    counts = linked.groupBy("collection_id", "day").agg(F.count_distinct("granule_id").cast("int").alias("n_links"))
    urls = linked.select("collection_id", "day", F.col("link").alias("url")).distinct().join(counts, ["collection_id", "day"])
    empty = spine.join(counts, ["collection_id", "day"], "left_anti").select(
        "collection_id", "day", F.lit(None).cast("string").alias("url"), F.lit(0).alias("n_links")
    )
    return urls.select("collection_id", "day", "url", "n_links").unionByName(empty)


def stream_link_cache(
    spark: SparkSession, granules_stream: DataFrame, collections: DataFrame, work_dir: str, protocol: str = "https",
    store_root: str | None = None,
) -> DataFrame:
    """Consume the catalog stream and return the daily cache. Each micro-batch
    rewrites the day lists it changed under ``store_root`` (default: the work
    folder) and adds those of days that it is the first to reach."""
    store_root = store_root or work_dir

    def write_days(changed: DataFrame, state: DataFrame) -> None:
        cache = cache_from_state(state, collections)
        lists = cache.groupBy("collection_id", "day").agg(F.array_sort(F.collect_list("url")).alias("urls"))
        # A changed granule may leave any day that one of its records was ever on.
        spans = state.join(changed.select("granule_id"), "granule_id", "left_semi").select(F.explode("spans").alias("s")).select("s.*")
        days = spans.select("collection_id", F.explode(window_days(F.col("time_start"), F.col("time_end"))).alias("day")).distinct()
        for part, keep_old in ((lists.join(days, ["collection_id", "day"], "left_semi"), False),
                               (lists.join(days, ["collection_id", "day"], "left_anti"), True)):
            write_day_lists(part, store_root, skip_existing=keep_old).write.format("noop").mode("overwrite").save()

    # Records equal in (granule_id, updated) are copies, so the newest
    # record per key is well defined.
    best = F.max(F.struct("updated", "link", "collection_id", "time_start", "time_end")).alias("best")
    spans = F.array_sort(F.collect_set(F.struct("collection_id", "time_start", "time_end"))).alias("spans")
    versions = record_versions(granules_stream, collections, protocol)
    state = run_keyed_aggregation(versions, ["granule_id", "revised"], [best, spans], work_dir, "link_cache", write_days)
    return cache_from_state(state, collections)


def stream_link_cache_job(spark, root):
    prepare(spark)
    stream = stream_table(spark, root, "granules")
    return stream_link_cache(spark, stream, read_table(spark, root, "collections"), new_work_dir(spark, "stream"))
