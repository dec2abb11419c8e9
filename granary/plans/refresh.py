"""Scheduled refresh: rebuild the previous and the current month in full.

Granules can be published well after acquisition, so each run recaches every
day of the month of T and of the month before (never skipping; days after T
get empty lists), rebuilds both months from that fresh cache, replaces only
those months and republishes. Older months are left alone, and a
rerun with the same T produces the same archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.windows import window_days
from granary.operators.common import number_within
from granary.operators.linkcache import current_links
from granary.plans.monthly_write import IncompleteMonthError, build_month_rows, check_complete, write_months
from granary.plans.publish import publish_collection, published_scan, read_pointer
from granary.plans.store import store_listing
from granary.settings import shared_dir
from granary.sources.link_cache import day_lists, write_day_lists
from granary.sources.store import ARCHIVE_VERSION, link_files
from granary.sources.tables import Tables


def latest_update(granules: DataFrame):
    """The newest catalog update: a single value."""
    return granules.agg(F.max("updated").alias("t")).first()["t"]


def target_days(collections: DataFrame, t) -> DataFrame:
    """(collection_id, day) of the month of ``t`` and the month before, on or
    after each origin date."""
    month = F.trunc(F.to_date(F.lit(t)), "month")
    first = F.greatest(F.add_months(month, -1), F.col("origin_date"))
    last = F.last_day(month)
    return collections.where(first <= last).select(
        "collection_id", F.explode(F.sequence(first, last)).alias("day")
    )


def fresh_cache(granules: DataFrame, collections: DataFrame, days: DataFrame, t, protocol: str = "https") -> DataFrame:
    """Cache entries (collection_id, day, pos, url) for ``days`` rebuilt from
    the catalog; a day without links gets one row with null pos and url.
    Days after ``t`` are empty."""
    cur = current_links(granules, collections, protocol).where(F.col("link").isNotNull())
    hits = cur.select(
        "collection_id", F.col("link").alias("url"),
        F.explode(window_days(F.col("time_start"), F.col("time_end"))).alias("day"),
    ).where(F.col("day") <= F.to_date(F.lit(t)))
    linked = hits.join(days, ["collection_id", "day"], "left_semi").distinct()
    numbered = number_within(linked, ["collection_id", "day"], ["url"], "pos").withColumn(
        "pos", F.col("pos") - 1
    )
    empty = days.join(linked.select("collection_id", "day").distinct(), ["collection_id", "day"], "left_anti")
    return numbered.select("collection_id", "day", "pos", "url").unionByName(
        empty.select("collection_id", "day", F.lit(None).cast("bigint").alias("pos"), F.lit(None).cast("string").alias("url"))
    )


def rebuilt_rows(granules, item_docs, collections, t):
    """(entries, rows) of the refresh's target months, nothing written."""
    days = target_days(collections, t)
    entries = fresh_cache(granules, collections, days, t)
    rows, _ = build_month_rows(entries.where(F.col("url").isNotNull()), item_docs)
    return entries, rows


def archive_rows(spark: SparkSession, collections: DataFrame, store_root: str, snapshots: dict | None = None) -> DataFrame:
    """Rows of all published collections as (collection, year, month, id, datetime,
    source_file), as they are now or as ``snapshots`` had them."""
    snapshots = snapshots or current_snapshots(collections, store_root)
    rows = spark.createDataFrame([], "collection string, year int, month int, id string, datetime timestamp, source_file string")
    for cid, snapshot in snapshots.items():
        rows = rows.union(published_scan(spark, store_root, cid, snapshot=snapshot).select(*rows.columns))
    return rows


def current_snapshots(collections: DataFrame, store_root: str) -> dict[str, dict]:
    """The current version of each published collection."""
    found = {r["collection_id"]: read_pointer(store_root, r["collection_id"]) for r in collections.select("collection_id").collect()}
    return {cid: snapshot for cid, snapshot in found.items() if snapshot}


def monthly_refresh(
    spark: SparkSession, granules: DataFrame, item_docs: DataFrame, collections: DataFrame, store_root: str, t=None
) -> None:
    """Refresh the published archive under ``store_root``. A target month with at least one
    fetched entry is replaced; all other files stay as they are, and so do the versions
    published before."""
    t = latest_update(granules) if t is None else t
    days = target_days(collections, t)
    entries = fresh_cache(granules, collections, days, t)
    shared_dir(spark)
    shared_entries = entries.checkpoint(eager=True)
    write_day_lists(day_lists(shared_entries), store_root).write.format("noop").mode("overwrite").save()

    months = days.select("collection_id", F.year("day").alias("year"), F.month("day").alias("month")).distinct()
    report = check_complete(link_files(store_listing(spark, store_root)), collections, months)
    if report.where(~F.col("complete")).limit(1).count():
        raise IncompleteMonthError("recached months are not complete")

    rows, _ = build_month_rows(shared_entries.where(F.col("url").isNotNull()), item_docs)
    written = write_months(rows, store_root)
    published = current_snapshots(collections, store_root)
    for row in collections.select("collection_id").collect():
        cid = row["collection_id"]
        if cid in published or any(p.startswith(f"{ARCHIVE_VERSION}/{cid}/") for p in written):
            publish_collection(spark, store_root, collections, cid, written)


def refresh_changes(
    granules: DataFrame, item_docs: DataFrame, archive_rows: DataFrame, collections: DataFrame, t=None
) -> DataFrame:
    """Preview of a refresh: per rebuilt month and item id, rows before and
    after where they differ ('added', 'removed' or 'count')."""
    t = latest_update(granules) if t is None else t
    _, rows = rebuilt_rows(granules, item_docs, collections, t)
    keys = ["collection", "year", "month"]
    after = rows.groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("n_after"))
    months = after.select(*keys).distinct()
    before = (
        archive_rows.join(months, keys, "left_semi").groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("n_before"))
    )
    both = before.join(after, [*keys, "id"], "full")
    nb = F.coalesce("n_before", F.lit(0)).cast("bigint")
    na = F.coalesce("n_after", F.lit(0)).cast("bigint")
    change = F.when(nb == 0, "added").when(na == 0, "removed").otherwise("count")
    return both.select(*keys, "id", nb.alias("n_before"), na.alias("n_after"), change.alias("change")).where(
        F.col("n_before") != F.col("n_after")
    )


def refresh_changes_job(spark, root):
    t = Tables(spark, root)
    return refresh_changes(t.granules, t.item_docs, t.archive_items, t.collections)
