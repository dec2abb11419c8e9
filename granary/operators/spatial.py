"""Spatial order of a month: each link's tile and its Hilbert key.

The monthly file stores scenes along the Hilbert curve of their tiles, so
nearby scenes share row groups and a box search can skip the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.tiles import tile_of, with_hilbert_key
from granary.operators.common import number_within
from granary.sources.store import link_files
from granary.sources.tables import Tables


def with_spatial_key(df: DataFrame, text_col: str = "url") -> DataFrame:
    """Add ``tile`` and ``hilbert`` computed from a URL or scene id column."""
    return with_hilbert_key(df.withColumn("tile", tile_of(F.col(text_col))), "tile", "hilbert")


def tile_keys(link_entries: DataFrame) -> DataFrame:
    """Per distinct cached URL: its tile and Hilbert key."""
    urls = link_entries.select("url").distinct()
    return with_spatial_key(urls).select("url", "tile", "hilbert")


def sort_month_links(link_entries: DataFrame, listing: DataFrame) -> DataFrame:
    """Listed cache entries numbered within each collection month along the
    Hilbert curve; ties keep day, then list position, then URL order."""
    files = link_files(listing).select("path")
    entries = link_entries.join(files, "path", "left_semi").select(
        "collection_id", F.year("day").alias("year"), F.month("day").alias("month"), "day", "pos", "url"
    )
    keyed = with_spatial_key(entries).drop("tile")
    numbered = number_within(keyed, ["collection_id", "year", "month"], ["hilbert", "day", "pos", "url"])
    return numbered.select("collection_id", "year", "month", "seq", "day", "pos", "url", "hilbert")


def tile_keys_job(spark, root):
    return tile_keys(Tables(spark, root).link_entries)


def sort_month_links_job(spark, root):
    t = Tables(spark, root)
    return sort_month_links(t.link_entries, t.store_files)
