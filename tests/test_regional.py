"""The archive of a region against the catalog's box filter and the fetch log."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from granary.functions.windows import window_days
from granary.operators.catalog import filter_granules
from granary.operators.fetch import fetch_items
from granary.operators.linkcache import current_links
from granary.plans.refresh import archive_rows
from granary.plans.regional import regional_archive
from granary.sources.link_cache import read_day_files
from granary.sources.tables import Tables

BOX = (5.0, 44.0, 12.0, 50.0)


def test_region_holds_the_fetched_scenes_that_meet_the_box(spark, sf001, work_dir):
    t = Tables(spark, sf001)
    failed = regional_archive(spark, t.granules, t.item_docs, t.collections, work_dir, BOX)
    links = current_links(t.granules, t.collections).select("granule_id", "link", F.explode(window_days(F.col("time_start"), F.col("time_end"))).alias("day"))
    expected, lost, days = Counter(), set(), t.collections.select("collection_id", "name").collect()
    for c in days:
        near = filter_granules(t.granules, t.collections, c["name"], BOX, "2000-01-01", "2100-01-01").join(links, "granule_id").where("link is not null")
        listed = near.select(F.col("link").alias("url"), "day").distinct()
        for r in listed.join(fetch_items(listed, t.item_docs), "url").collect():
            if r["ok"]:
                expected[c["collection_id"], r["day"].year, r["day"].month, r["id"]] += 1
            else:
                lost.add((r["day"], r["url"], r["error"]))
    got = archive_rows(spark, t.collections, work_dir)
    assert Counter((r["collection"], r["year"], r["month"], r["id"]) for r in got.collect()) == expected and len(expected) > 20
    assert {(r["day"], r["url"], r["error"]) for r in failed.collect()} == lost
    stored = read_day_files(spark, work_dir).groupBy("collection_id").agg(F.count_distinct("day").alias("n"), F.min("day").alias("first"))
    assert {r["collection_id"]: r["first"] for r in stored.collect()} == {r["collection_id"]: r["origin_date"] for r in t.collections.collect()}


def test_region_needs_a_valid_box(spark, sf001, work_dir):
    t = Tables(spark, sf001)
    with pytest.raises(ValueError, match="lon_order"):
        regional_archive(spark, t.granules, t.item_docs, t.collections, work_dir, (12.0, 44.0, 5.0, 50.0))
