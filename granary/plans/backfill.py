"""Backfill: load a range of months, skipping work that already exists.

Days whose link file exists keep their cached entries; missing days are
cached from the catalog. A month whose data file exists is skipped. Every
other month is built only when its daily files are complete, and written
whole. Each day file and each month folder is replaced atomically, so a run
that stops part-way can simply be run again: it skips what the first run
finished and completes the rest. The collection is published once at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.linkcache import month_completeness
from granary.plans.monthly_write import build_month_rows, write_months
from granary.plans.publish import publish_collection
from granary.plans.refresh import latest_update
from granary.plans.store import store_listing, written_months
from granary.sources.link_cache import day_lists, read_day_files, write_day_lists
from granary.sources.store import data_files, data_path, link_files
from granary.functions.windows import window_days
from granary.operators.common import number_within
from granary.operators.linkcache import current_links

REPORT_COLUMNS = ["collection_id", "year", "month", "action", "n_rows", "n_failed"]


class BackfillRangeError(ValueError):
    """The start month lies after the end month."""


def _collection(collections: DataFrame, name: str):
    row = collections.where(F.col("name") == name).select("collection_id", "origin_date").first()
    if row is None:
        raise ValueError(f"unknown collection {name!r}")
    return row["collection_id"], row["origin_date"]


def backfill_months(spark: SparkSession, start, end) -> DataFrame:
    """First-of-month dates from ``start``'s month to ``end``'s month."""
    frame = spark.range(1).select(
        F.trunc(F.lit(start).cast("date"), "month").alias("_s"), F.trunc(F.lit(end).cast("date"), "month").alias("_e")
    )
    return frame.select(F.explode(F.sequence("_s", "_e", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))


def catalog_entries_for_days(granules, collections, days: DataFrame, protocol: str = "https") -> DataFrame:
    """Cache entries rebuilt from the catalog for (collection_id, day) rows;
    a day without links gets one row with null pos and url."""
    cur = current_links(granules, collections, protocol).where(F.col("link").isNotNull())
    hits = cur.select(
        "collection_id", F.col("link").alias("url"),
        F.explode(window_days(F.col("time_start"), F.col("time_end"))).alias("day"),
    ).join(days, ["collection_id", "day"], "left_semi").distinct()
    numbered = number_within(hits, ["collection_id", "day"], ["url"], "pos").withColumn("pos", F.col("pos") - 1)
    empty = days.join(hits.select("collection_id", "day").distinct(), ["collection_id", "day"], "left_anti")
    return numbered.select("collection_id", "day", "pos", "url").unionByName(
        empty.select("collection_id", "day", F.lit(None).cast("bigint").alias("pos"), F.lit(None).cast("string").alias("url"))
    )


def plan_backfill(
    spark: SparkSession, listing: DataFrame, collections: DataFrame, store_root: str,
    collection_id: str, origin, months: DataFrame,
):
    """What is left to do: months to build and the days they still lack.

    Returns (months_to_build, skipped_months, days_to_cache), where existing
    work is read from the given listing and from what earlier runs wrote
    under ``store_root``.
    """
    own = store_listing(spark, store_root)
    listed_months = months.select(
        F.lit(collection_id).alias("collection_id"),
        F.year("month_start").alias("year"), F.month("month_start").alias("month"),
    )
    with_path = listed_months.withColumn("path", data_path(F.col("collection_id"), F.col("year"), F.col("month")))
    present = with_path.join(listing.select("path"), "path", "left_semi").select("collection_id", "year", "month")
    present = present.unionByName(
        written_months(own).join(listed_months, ["collection_id", "year", "month"], "left_semi")
    ).distinct()
    todo = listed_months.join(present, ["collection_id", "year", "month"], "left_anti")
    days = todo.select(
        "collection_id", "year", "month",
        F.explode(F.sequence(
            F.greatest(F.make_date("year", "month", F.lit(1)), F.lit(origin)),
            F.last_day(F.make_date("year", "month", F.lit(1))),
        )).alias("day"),
    ).where(F.col("day") >= F.lit(origin))
    cached = link_files(listing).select("collection_id", "day").unionByName(
        link_files(own).select("collection_id", "day")
    )
    missing_days = days.select("collection_id", "day").join(cached, ["collection_id", "day"], "left_anti")
    return todo, present, missing_days


def cache_missing_days(granules, collections, missing_days: DataFrame, store_root: str) -> int:
    """Cache the given days from the catalog; returns how many were written."""
    entries = catalog_entries_for_days(granules, collections, missing_days)
    return write_day_lists(day_lists(entries), store_root).where(F.col("written")).count()


def month_entries(spark, link_entries: DataFrame, listing: DataFrame, store_root: str, todo: DataFrame) -> DataFrame:
    """Cached entries of the months to build: listed days from the cache
    table, and days this or an earlier run cached from the root's files."""
    listed = link_entries.join(link_files(listing).select("path"), "path", "left_semi").select(
        "collection_id", "day", "pos", "url"
    )
    own = store_listing(spark, store_root)
    entries = listed
    if link_files(own).limit(1).count():
        mine = read_day_files(spark, store_root).where(F.col("url").isNotNull()).select("collection_id", "day", "pos", "url")
        entries = listed.join(mine.select("collection_id", "day").distinct(), ["collection_id", "day"], "left_anti").unionByName(mine)
    keyed = entries.withColumn("year", F.year("day")).withColumn("month", F.month("day"))
    return keyed.join(todo, ["collection_id", "year", "month"], "left_semi").drop("year", "month")


def backfill_archive(
    spark: SparkSession,
    granules: DataFrame,
    item_docs: DataFrame,
    link_entries: DataFrame,
    listing: DataFrame,
    collections: DataFrame,
    store_root: str,
    collection: str,
    start=None,
    end=None,
) -> DataFrame:
    """Run a backfill for one collection and return one report row per month:
    'skipped', 'incomplete', 'empty' or 'written', with rows written and
    entries failed. Months and days already stored are skipped, so a run continues
    where an interrupted one stopped."""
    collection_id, origin = _collection(collections, collection)
    if start is None:
        start = origin
    if end is None:
        newest = latest_update(granules)
        end = F.add_months(F.trunc(F.to_date(F.lit(newest)), "month"), -1)
        end = spark.range(1).select(end.alias("e")).first()["e"]
    check = spark.range(1).select(
        (F.trunc(F.lit(start).cast("date"), "month") > F.trunc(F.lit(end).cast("date"), "month")).alias("bad")
    ).first()["bad"]
    if check:
        raise BackfillRangeError(f"start {start} is after end {end}")
    months = backfill_months(spark, start, end)
    todo, present, missing_days = plan_backfill(spark, listing, collections, store_root, collection_id, origin, months)
    cache_missing_days(granules, collections, missing_days, store_root)

    own = store_listing(spark, store_root)
    day_files = link_files(listing).unionByName(link_files(own))
    completeness = month_completeness(day_files, collections).select("collection_id", "year", "month", "complete")
    judged = todo.join(completeness, ["collection_id", "year", "month"], "left").withColumn(
        "complete", F.coalesce("complete", F.lit(False))
    )
    complete = judged.where("complete").select("collection_id", "year", "month")
    entries = month_entries(spark, link_entries, listing, store_root, complete)
    rows, outcomes = build_month_rows(entries, item_docs)
    write_months(rows, store_root)

    counted = outcomes.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count_if("ok").alias("_ok"), F.count_if(~F.col("ok")).alias("_failed")
    )
    built = judged.join(counted, ["year", "month"], "left")
    ok = F.coalesce("_ok", F.lit(0)).cast("bigint")
    failed = F.coalesce("_failed", F.lit(0)).cast("bigint")
    report = built.select(
        "collection_id", "year", "month",
        F.when(~F.col("complete"), "incomplete").when(ok == 0, "empty").otherwise("written").alias("action"),
        F.when(F.col("complete"), ok).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(F.col("complete"), failed).otherwise(F.lit(0)).cast("bigint").alias("n_failed"),
    )
    skipped = present.select(
        "collection_id", "year", "month", F.lit("skipped").alias("action"),
        F.lit(0).cast("bigint").alias("n_rows"), F.lit(0).cast("bigint").alias("n_failed"),
    )
    result = report.unionByName(skipped).checkpoint(eager=True)

    if not data_files(store_listing(spark, store_root), collections).where(F.col("collection_id") == collection_id).isEmpty():
        publish_collection(spark, store_root, collections, collection_id)
    return result.select(*REPORT_COLUMNS)
