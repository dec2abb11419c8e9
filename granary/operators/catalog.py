"""Catalog records: typing, link extraction, versions, day windows, footprints.

The catalog delivers records more than once and revises them: rows equal in
(granule_id, updated) are copies, and the current version of a granule is its
row with the latest ``updated``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions import geometry as G
from granary.functions.links import item_link
from granary.functions.text import decimal_or_null, is_decimal, strip_space
from granary.functions.tiles import TILE_PATTERN
from granary.functions.windows import window_days
from granary.operators.common import (
    desc_time,
    nearest_rank_percentiles,
    nulls_last,
    pick_one,
    with_collection,
)
from granary.sources.tables import Tables


# ------------------------------------------------------------------ typing

def granule_records(granules: DataFrame, collections: DataFrame) -> DataFrame:
    """Every catalog row typed: collection id, numeric cloud cover, item link."""
    typed = with_collection(granules, collections, how="left")
    return typed.select(
        "granule_id",
        "title",
        "collection_id",
        "time_start",
        "time_end",
        "updated",
        decimal_or_null(F.col("cloud_cover")).alias("cloud_cover"),
        item_link(F.col("links"), "https").alias("link"),
    )


def extract_item_links(granules: DataFrame, protocol: str = "https") -> DataFrame:
    """(granule_id, updated, url) for every row that carries an item link."""
    return (
        granules.select("granule_id", "updated", item_link(F.col("links"), protocol).alias("url"))
        .where(F.col("url").isNotNull())
    )


def current_versions(granules: DataFrame, tie_break: list, keep: list[str]) -> DataFrame:
    """Latest row (by ``updated``) per granule_id, ties broken by ``tie_break``."""
    return pick_one(granules, ["granule_id"], [desc_time(F.col("updated")), *tie_break], keep)


# ------------------------------------------------------------------ versions

def latest_granules(granules: DataFrame) -> DataFrame:
    """One row per granule: its current title, updated and cloud cover text,
    with how many rows and distinct versions the catalog delivered.

    Two aggregation levels, (granule, version) then granule, count versions
    without a distinct aggregate, so repeats collapse before each shuffle.
    """
    best = F.struct(
        nulls_last(F.col("cloud_cover")).alias("k1"),
        F.col("cloud_cover").alias("k2"),
        nulls_last(F.col("links")).alias("k3"),
        F.col("links").alias("k4"),
        F.col("title").alias("title"),
        F.col("cloud_cover").alias("cloud_cover"),
    )
    versions = granules.groupBy("granule_id", "updated").agg(
        F.count(F.lit(1)).alias("_n"), F.min(best).alias("_b")
    )
    cur = versions.groupBy("granule_id").agg(
        F.min(F.struct(desc_time(F.col("updated")).alias("k0"), F.col("updated").alias("updated"),
                       F.col("_b").alias("b"))).alias("v"),
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return cur.select("granule_id", "v.b.title", "v.updated", "v.b.cloud_cover", "n_rows", "n_versions")


def granule_revisions(granules: DataFrame) -> DataFrame:
    """Granules delivered more than once: exact repeats versus revisions.

    Identical rows (nulls equal) are grouped first, so the per-granule step
    sees one row per distinct record with its multiplicity.
    """
    trimmed = strip_space(F.col("cloud_cover"))
    distinct_rows = granules.groupBy(*granules.columns).agg(F.count(F.lit(1)).alias("_n")).select(
        "granule_id", "updated", "_n", trimmed.alias("_cc")
    )
    agg = distinct_rows.groupBy("granule_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min("updated").alias("first_updated"),
        F.max("updated").alias("last_updated"),
        F.coalesce(F.min("_cc") != F.max("_cc"), F.lit(False)).alias("cloud_changed"),
    )
    return agg.where(F.col("n_rows") > 1)


# ------------------------------------------------------------------ quarantine

QUARANTINE_REASONS = ("unknown_collection", "bad_time", "no_link", "bad_tile", "bad_cloud_cover", "no_footprint")


def rejection_reason(granules_with_collection: DataFrame):
    """First failing check of a catalog row (needs ``collection_id``)."""
    c = F.col
    link = item_link(c("links"), "https")
    ring = F.get(F.get(c("polygons"), 0), 0)
    numbers = G.ring_numbers(c("polygons"))
    return (
        F.when(c("collection_id").isNull(), "unknown_collection")
        .when(
            c("time_start").isNull() | c("time_end").isNull() | (c("time_end") < c("time_start")),
            "bad_time",
        )
        .when(link.isNull(), "no_link")
        .when(F.regexp_extract(link, TILE_PATTERN, 1) == "", "bad_tile")
        .when(c("cloud_cover").isNotNull() & ~is_decimal(c("cloud_cover")), "bad_cloud_cover")
        .when(ring.isNull() | numbers.isNull() | (F.size(numbers) < 8), "no_footprint")
    )


def classify_granules(granules: DataFrame, collections: DataFrame) -> DataFrame:
    """All catalog rows, unchanged, plus a ``reason`` column (null = usable)."""
    dim = collections.select(F.col("concept_id").alias("_concept"), F.col("collection_id"))
    joined = granules.join(dim, granules["collection_concept_id"] == dim["_concept"], "left")
    return joined.withColumn("reason", rejection_reason(joined)).drop("_concept", "collection_id")


def split_granules(granules: DataFrame, collections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows unchanged, rejected rows with their reason)."""
    classified = classify_granules(granules, collections)
    usable = classified.where(F.col("reason").isNull()).drop("reason")
    rejected = classified.where(F.col("reason").isNotNull())
    return usable, rejected


def quarantine_granules(granules: DataFrame, collections: DataFrame) -> DataFrame:
    """(granule_id, updated, reason) for every catalog row."""
    return classify_granules(granules, collections).select("granule_id", "updated", "reason")


def write_quarantine(granules: DataFrame, collections: DataFrame, quarantine_path: str) -> DataFrame:
    """Append rejected rows with their reason to a quarantine table and return
    the usable rows for the next step."""
    usable, rejected = split_granules(granules, collections)
    rejected.write.mode("append").parquet(quarantine_path)
    return usable


# ------------------------------------------------------------------ footprints

def granule_bboxes(granules: DataFrame) -> DataFrame:
    """Per row: the box of its first footprint ring (null when unreadable)."""
    box = G.ring_bbox(G.ring_numbers(F.col("polygons")))
    return granules.select(
        "granule_id", "updated",
        box["xmin"].alias("xmin"), box["ymin"].alias("ymin"),
        box["xmax"].alias("xmax"), box["ymax"].alias("ymax"),
    )


def granule_footprints(granules: DataFrame) -> DataFrame:
    """Per readable row: its footprint ring as a WKB polygon, lon-lat order."""
    numbered = granules.select("granule_id", "updated", G.ring_numbers(F.col("polygons")).alias("_ring"))
    readable = numbered.where(F.col("_ring").isNotNull())
    return readable.select("granule_id", "updated", G.wkb_polygon(F.col("_ring")).alias("geometry"))


@F.pandas_udf(T.BooleanType())
def _ring_meets_box(lons, lats, west, south, east, north):
    import numpy as np
    import pandas as pd

    out = []
    for lo, la, w, s, e, n in zip(lons, lats, west, south, east, north):
        ring = np.column_stack((np.asarray(lo, float), np.asarray(la, float)))
        out.append(G.polygon_meets_box([ring], w, s, e, n))
    return pd.Series(out, dtype=bool)


def meeting_box(granules: DataFrame, box: tuple[float, float, float, float]) -> DataFrame:
    """Rows whose footprint (planar polygon in ``polygons``) meets the box, boundary included."""
    west, south, east, north = box
    rings = granules.withColumn("_ring", G.ring_numbers(F.col("polygons"))).where(F.col("_ring").isNotNull())
    bb = G.ring_bbox(F.col("_ring"))
    # The ring's box contains the ring, so a box miss is a certain miss.
    near = rings.where((bb["xmin"] <= east) & (bb["xmax"] >= west) & (bb["ymin"] <= north) & (bb["ymax"] >= south))
    exact = _ring_meets_box(
        G.ring_lons(F.col("_ring")), G.ring_lats(F.col("_ring")),
        F.lit(west), F.lit(south), F.lit(east), F.lit(north),
    )
    return near.where(exact).drop("_ring")


def filter_granules(
    granules: DataFrame,
    collections: DataFrame,
    collection: str,
    box: tuple[float, float, float, float],
    start: str,
    end: str,
) -> DataFrame:
    """Current granules of one collection whose span meets [start, end] and
    whose footprint (planar polygon) meets the box, boundary included."""
    cur = current_versions(
        granules, [F.col("title")],
        ["title", "collection_concept_id", "time_start", "time_end", "polygons"],
    )
    concept = collections.where(F.col("name") == collection).select(F.col("concept_id").alias("_concept"))
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    cand = cur.join(concept, cur["collection_concept_id"] == concept["_concept"], "left_semi").where(
        (F.col("time_start") <= hi) & (F.col("time_end") >= lo)
    )
    return meeting_box(cand, box).select("granule_id", "title", "time_start")


# ------------------------------------------------------------------ day windows

def granule_days(granules: DataFrame, collections: DataFrame) -> DataFrame:
    """(granule_id, day, collection_id) for every day window a current
    granule's span touches."""
    known = with_collection(granules, collections)
    cur = current_versions(known, [F.col("time_start")], ["collection_id", "time_start", "time_end"])
    return cur.select(
        "granule_id",
        F.explode(window_days(F.col("time_start"), F.col("time_end"))).alias("day"),
        "collection_id",
    )


# ------------------------------------------------------------------ latency

def first_publications(granules: DataFrame, collections: DataFrame, tie: str) -> DataFrame:
    """Per known granule: its earliest ``updated`` row (ties by ``tie``)."""
    known = with_collection(granules, collections)
    return pick_one(
        known, ["granule_id"], [F.col("updated"), F.col(tie)],
        ["updated", "collection_id", "time_start", "time_end"],
    )


def late_granules(granules: DataFrame, collections: DataFrame) -> DataFrame:
    """Granules first published after their acquisition month ended.

    'straggler': published during the following month, which the scheduled
    rebuild of the previous month still catches; 'missed': published later.
    """
    first = first_publications(granules, collections, "time_start")
    month = F.trunc(F.to_date("time_start"), "month")
    next_start = F.to_timestamp(F.add_months(month, 1))
    after_next = F.to_timestamp(F.add_months(month, 2))
    cls = F.when(F.col("updated") >= after_next, "missed").when(F.col("updated") >= next_start, "straggler")
    return (
        first.select(
            "granule_id", "collection_id", "time_start",
            F.col("updated").alias("first_updated"), cls.alias("class"),
        ).where(F.col("class").isNotNull())
    )


def catalog_latency(granules: DataFrame, collections: DataFrame) -> DataFrame:
    """Hours from acquisition end to first publication per collection and
    acquisition month: count, exact nearest-rank p50 and p90, maximum."""
    first = first_publications(granules, collections, "time_end")
    lag = (F.unix_micros("updated") - F.unix_micros("time_end")) / F.lit(3_600_000_000.0)
    rows = first.select(
        "collection_id",
        F.year("time_start").alias("year"),
        F.month("time_start").alias("month"),
        lag.alias("lag_hours"),
    )
    keys = ["collection_id", "year", "month"]
    basic = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("lag_hours").alias("max_hours"))
    pct = nearest_rank_percentiles(rows, keys, "lag_hours", {"p50_hours": 0.5, "p90_hours": 0.9})
    return basic.join(pct, keys, "left").select(*keys, "n", "p50_hours", "p90_hours", "max_hours")


# ------------------------------------------------------------------ jobs over a table folder

def granule_records_job(spark, root):
    t = Tables(spark, root)
    return granule_records(t.granules, t.collections)


def extract_item_links_job(spark, root):
    return extract_item_links(Tables(spark, root).granules)


def latest_granules_job(spark, root):
    return latest_granules(Tables(spark, root).granules)


def granule_revisions_job(spark, root):
    return granule_revisions(Tables(spark, root).granules)


def quarantine_granules_job(spark, root):
    from granary.settings import new_work_dir

    t = Tables(spark, root)
    classified = classify_granules(t.granules, t.collections)
    classified.where(F.col("reason").isNotNull()).write.parquet(f"{new_work_dir(spark, 'quarantine')}/rejected")
    return classified.select("granule_id", "updated", "reason")


def granule_bboxes_job(spark, root):
    return granule_bboxes(Tables(spark, root).granules)


def granule_footprints_job(spark, root):
    return granule_footprints(Tables(spark, root).granules)


def filter_granules_job(spark, root):
    t = Tables(spark, root)
    return filter_granules(
        t.granules, t.collections, "LND30", (5.0, 44.0, 12.0, 50.0),
        "2024-01-01 00:00:00", "2024-01-31 23:59:59",
    )


def granule_days_job(spark, root):
    t = Tables(spark, root)
    return granule_days(t.granules, t.collections)


def late_granules_job(spark, root):
    t = Tables(spark, root)
    return late_granules(t.granules, t.collections)


def catalog_latency_job(spark, root):
    t = Tables(spark, root)
    return catalog_latency(t.granules, t.collections)
