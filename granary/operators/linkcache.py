"""The daily link cache: reading it, checking it, and rebuilding it.

For each collection and UTC day the cache holds one JSON list of item-document
links. A day whose list is empty still has a file; a day without a file was
never cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.links import item_link
from granary.functions.windows import window_days
from granary.operators.catalog import current_versions, meeting_box
from granary.operators.common import with_collection
from granary.sources.store import data_path, link_files, link_path
from granary.sources.tables import Tables


def read_link_cache(
    link_entries: DataFrame,
    listing: DataFrame,
    collection_id: str | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Every cached link of the listed day files, repeats kept, plus one row
    with null pos and url per listed day file that holds an empty list."""
    files = link_files(listing)
    if collection_id is not None:
        files = files.where(F.col("collection_id") == collection_id)
    if year is not None:
        files = files.where(F.year("day") == year)
    if month is not None:
        files = files.where(F.month("day") == month)
    files = files.select("path", "collection_id", "day")
    entries = link_entries.select("path", "pos", "url")
    cached = files.join(entries, "path", "inner")
    empty = files.join(entries, "path", "left_anti").select(
        "path", "collection_id", "day", F.lit(None).cast("bigint").alias("pos"), F.lit(None).cast("string").alias("url")
    )
    return cached.select("collection_id", "day", "pos", "url").unionByName(
        empty.select("collection_id", "day", "pos", "url")
    )


def collection_day_spine(collections: DataFrame, last_day: DataFrame) -> DataFrame:
    """(collection_id, day) from each origin_date through the ``last_day``
    column of ``last_day`` (a small per-collection table)."""
    bounds = collections.select("collection_id", "origin_date").join(last_day, "collection_id")
    return bounds.where(F.col("origin_date") <= F.col("last_day")).select(
        "collection_id", F.explode(F.sequence("origin_date", "last_day")).alias("day")
    )


def daily_link_counts(link_entries: DataFrame, listing: DataFrame, collections: DataFrame) -> DataFrame:
    """Per collection and day from the origin through the last cached day:
    'cached', 'empty' (a file with an empty list) or 'missing' (no file)."""
    files = link_files(listing).select("path", "collection_id", "day")
    last = files.groupBy("collection_id").agg(F.max("day").alias("last_day"))
    spine = collection_day_spine(collections, last)
    counts = link_entries.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_links"), F.count_distinct("url").alias("n_distinct")
    )
    days = spine.join(files, ["collection_id", "day"], "left").join(counts, "path", "left")
    state = (
        F.when(F.col("path").isNull(), "missing")
        .when(F.col("n_links").isNull(), "empty")
        .otherwise("cached")
    )
    listed = F.col("path").isNotNull()
    return days.select(
        "collection_id",
        "day",
        state.alias("state"),
        F.when(listed, F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"),
        F.when(listed, F.coalesce("n_distinct", F.lit(0))).cast("bigint").alias("n_distinct"),
    )


def month_completeness(listing: DataFrame, collections: DataFrame) -> DataFrame:
    """Per collection month with any day file: the expected days (from the
    origin day in the origin month, every day otherwise) against the present
    ones, with the missing and unexpected days."""
    files = link_files(listing).join(collections.select("collection_id", "origin_date"), "collection_id")
    present = files.groupBy(
        "collection_id", F.year("day").alias("year"), F.month("day").alias("month")
    ).agg(
        F.array_sort(F.collect_set("day")).alias("present"),
        F.first("origin_date").alias("origin_date"),
    )
    first_of_month = F.make_date("year", "month", F.lit(1))
    origin_month = F.trunc("origin_date", "month")
    first_expected = F.when(first_of_month == origin_month, F.col("origin_date")).otherwise(first_of_month)
    expected = F.when(
        first_of_month <= origin_month, F.sequence(first_expected, F.last_day(first_of_month))
    ).otherwise(F.sequence(first_of_month, F.last_day(first_of_month)))
    out = present.withColumn("expected", expected)
    missing = F.array_sort(F.array_except("expected", "present"))
    unexpected = F.array_sort(F.array_except("present", "expected"))
    return out.select(
        "collection_id", "year", "month",
        F.size("expected").alias("n_expected"),
        F.size("present").alias("n_present"),
        missing.alias("missing_days"),
        unexpected.alias("unexpected_days"),
        ((F.size(missing) == 0) & (F.size(unexpected) == 0)).alias("complete"),
    )


def pending_days(listing: DataFrame, collections: DataFrame, first: str, last: str) -> DataFrame:
    """Collection days in [first, last], on or after the origin, whose link
    file is not listed yet."""
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    spine = collections.select(
        "collection_id", F.greatest("origin_date", lo).alias("_lo")
    ).where(F.col("_lo") <= hi).select("collection_id", F.explode(F.sequence("_lo", hi)).alias("day"))
    wanted = spine.withColumn("path", link_path(F.col("collection_id"), F.col("day")))
    return wanted.join(listing.select("path"), "path", "left_anti").select("collection_id", "day", "path")


def month_spine(collections: DataFrame, first_month, last_month) -> DataFrame:
    """(collection_id, month_start) per collection, from the later of
    ``first_month`` and the origin month through ``last_month`` (Columns)."""
    lo = F.greatest(F.trunc("origin_date", "month"), F.trunc(first_month, "month"))
    hi = F.trunc(last_month, "month")
    base = collections.select("collection_id", lo.alias("_lo"), hi.alias("_hi"))
    return base.where(F.col("_lo") <= F.col("_hi")).select(
        "collection_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )


def pending_months(listing: DataFrame, collections: DataFrame, first: str, last: str) -> DataFrame:
    """Collection months in [first, last], from the origin month on, whose
    data file does not exist yet."""
    spine = month_spine(collections, F.lit(first).cast("date"), F.lit(last).cast("date"))
    months = spine.select(
        "collection_id", F.year("month_start").alias("year"), F.month("month_start").alias("month")
    ).withColumn("path", data_path(F.col("collection_id"), F.col("year"), F.col("month")))
    return months.join(listing.select("path"), "path", "left_anti").select("collection_id", "year", "month", "path")


def missing_month_files(listing: DataFrame, collections: DataFrame, granules: DataFrame) -> DataFrame:
    """Months from each origin month through the last complete month (the
    month before that of the newest catalog update) without a data file."""
    newest = granules.agg(F.max("updated").alias("_t")).first()["_t"]
    spine = month_spine(collections, F.col("origin_date"), F.add_months(F.trunc(F.to_date(F.lit(newest)), "month"), -1))
    months = spine.select(
        "collection_id", F.year("month_start").alias("year"), F.month("month_start").alias("month")
    ).withColumn("path", data_path(F.col("collection_id"), F.col("year"), F.col("month")))
    return months.join(listing.select("path"), "path", "left_anti").select("collection_id", "year", "month")


# ------------------------------------------------------------------ rebuilding the cache

def current_links(
    granules: DataFrame, collections: DataFrame, protocol: str = "https", known_first: bool = True, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Current row per granule with its item link and collection.

    With ``known_first`` rows of unknown collections are dropped before the
    newest row is chosen; otherwise the newest row is chosen among all rows
    and dropped when its collection is unknown.
    """
    how = "inner" if known_first else "left"
    rows = with_collection(granules, collections, how=how).withColumn("link", item_link(F.col("links"), protocol))
    cur = current_versions(
        rows, [F.col("link").isNull(), F.col("link")],
        ["collection_id", "origin_date", "time_start", "time_end", "link", *keep],
    )
    return cur if known_first else cur.where(F.col("collection_id").isNotNull())


def cache_daily_links(
    granules: DataFrame, collections: DataFrame, protocol: str = "https", box: tuple[float, float, float, float] | None = None
) -> DataFrame:
    """The daily link cache as rows: one per (collection_id, day, url), and one
    with null url for a day without links; ``n_links`` counts the day's
    distinct granules with a link. Days run from the origin through the end of the month
    of the collection's latest acquisition.

    With a ``box`` (west, south, east, north) only granules whose footprint meets it are
    listed; the days stay the same."""
    cur = current_links(granules, collections, protocol, keep=("polygons",) if box else ())
    last = cur.groupBy("collection_id").agg(F.last_day(F.to_date(F.max("time_start"))).alias("last_day"))
    spine = collection_day_spine(collections, last)
    listed = cur.where(F.col("link").isNotNull())
    days = (meeting_box(listed, box) if box else listed).select(
        "collection_id", "origin_date", "granule_id", F.col("link").alias("url"),
        F.explode(window_days(F.col("time_start"), F.col("time_end"))).alias("day"),
    ).join(last, "collection_id").where((F.col("day") >= F.col("origin_date")) & (F.col("day") <= F.col("last_day")))
    per_day = days.groupBy("collection_id", "day").agg(
        F.count_distinct("granule_id").cast("int").alias("n_links")
    )
    linked = days.select("collection_id", "day", "url").distinct().join(per_day, ["collection_id", "day"])
    empty = spine.join(per_day, ["collection_id", "day"], "left_anti").select(
        "collection_id", "day", F.lit(None).cast("string").alias("url"), F.lit(0).alias("n_links")
    )
    return linked.select("collection_id", "day", "url", "n_links").unionByName(empty)


def cache_drift(
    link_entries: DataFrame, listing: DataFrame, granules: DataFrame, collections: DataFrame
) -> DataFrame:
    """Links only the catalog gives, or only the cache holds, per listed day."""
    files = link_files(listing).select("path", "collection_id", "day")
    catalog = (
        cache_daily_links(granules, collections, "https")
        .where(F.col("url").isNotNull())
        .select("collection_id", "day", "url")
        .join(files.select("collection_id", "day"), ["collection_id", "day"], "left_semi")
        .withColumn("_cat", F.lit(True))
    )
    cached = (
        link_entries.join(files.select("path"), "path", "left_semi")
        .select("collection_id", "day", "url")
        .distinct()
        .withColumn("_cache", F.lit(True))
    )
    both = catalog.join(cached, ["collection_id", "day", "url"], "full")
    side = F.when(F.col("_cache").isNull(), "catalog_only").when(F.col("_cat").isNull(), "cache_only")
    return both.select("collection_id", "day", "url", side.alias("side")).where(F.col("side").isNotNull())


def daily_reconcile(granules: DataFrame, link_entries: DataFrame, collections: DataFrame) -> DataFrame:
    """Per collection and day: catalog granules with an https link against
    distinct cached urls. A granule counts under the collection of its newest
    record."""
    cur = current_links(granules, collections, "https", known_first=False)
    last = cur.groupBy("collection_id").agg(F.last_day(F.to_date(F.max("time_start"))).alias("last_day"))
    spine = collection_day_spine(collections, last)
    catalog = (
        cur.where(F.col("link").isNotNull())
        .select("collection_id", "granule_id", F.explode(window_days(F.col("time_start"), F.col("time_end"))).alias("day"))
        .groupBy("collection_id", "day")
        .agg(F.count_distinct("granule_id").alias("catalog"))
    )
    cached = link_entries.groupBy("collection_id", "day").agg(F.count_distinct("url").alias("cached"))
    out = spine.join(catalog, ["collection_id", "day"], "left").join(cached, ["collection_id", "day"], "left")
    cat = F.coalesce("catalog", F.lit(0)).cast("bigint")
    cch = F.coalesce("cached", F.lit(0)).cast("bigint")
    return out.select("collection_id", "day", cat.alias("catalog"), cch.alias("cached"), (cat - cch).alias("difference"))


# ------------------------------------------------------------------ jobs over a table folder

def read_link_cache_job(spark, root):
    t = Tables(spark, root)
    return read_link_cache(t.link_entries, t.store_files)


def daily_link_counts_job(spark, root):
    t = Tables(spark, root)
    return daily_link_counts(t.link_entries, t.store_files, t.collections)


def month_completeness_job(spark, root):
    t = Tables(spark, root)
    return month_completeness(t.store_files, t.collections)


def pending_days_job(spark, root):
    t = Tables(spark, root)
    return pending_days(t.store_files, t.collections, "2023-09-01", "2024-03-31")


def pending_months_job(spark, root):
    t = Tables(spark, root)
    return pending_months(t.store_files, t.collections, "2023-09-01", "2024-03-01")


def missing_month_files_job(spark, root):
    t = Tables(spark, root)
    return missing_month_files(t.store_files, t.collections, t.granules)


def write_daily_links(
    granules: DataFrame, collections: DataFrame, store_root: str, protocol: str = "https", skip_existing: bool = False,
    box: tuple[float, float, float, float] | None = None,
) -> DataFrame:
    """Build the cache and write one JSON list per collection and day under
    ``store_root`` (an empty list for a day without links), replacing lists
    unless ``skip_existing``. Returns the cache rows."""
    from granary.settings import shared_dir
    from granary.sources.link_cache import write_day_lists

    rows = cache_daily_links(granules, collections, protocol, box)
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    lists = rows.groupBy("collection_id", "day").agg(
        F.array_sort(F.collect_list("url")).alias("urls")
    )
    write_day_lists(lists, store_root, skip_existing).write.format("noop").mode("overwrite").save()
    return rows


def cache_daily_links_job(spark, root):
    from granary.settings import new_work_dir

    t = Tables(spark, root)
    return write_daily_links(t.granules, t.collections, new_work_dir(spark, "cache"), "https")


def cache_drift_job(spark, root):
    t = Tables(spark, root)
    return cache_drift(t.link_entries, t.store_files, t.granules, t.collections)


def daily_reconcile_job(spark, root):
    t = Tables(spark, root)
    return daily_reconcile(t.granules, t.link_entries, t.collections)
