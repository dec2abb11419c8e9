"""Streaming results equal the batch results, whatever the batching."""

import datetime as dt
import random

from pyspark.sql import functions as F

from granary.operators.fetch import fetch_items
from granary.operators.linkcache import cache_daily_links
from granary.sources.tables import read_table
from granary.streaming.item_ingest import stream_item_ingest
from granary.streaming.link_cache import stream_link_cache
from granary.streaming.month_counts import stream_month_counts
from granary.streaming.state import stream_table


def _shuffled_parts(spark, root, name, folder, parts=5, seed=7):
    """Rewrite a table as several files in random row order."""
    df = read_table(spark, root, name)
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet/part={i}")
    return folder


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_item_ingest_equals_batch_in_any_order(spark, sf001, work_dir):
    links = read_table(spark, sf001, "link_entries")
    batch = fetch_items(links, read_table(spark, sf001, "item_docs")).select("url", "ok", "error", "id")
    folder = _shuffled_parts(spark, sf001, "item_docs", f"{work_dir}/in")
    stream = stream_table(spark, folder, "item_docs", max_files_per_trigger=1)
    out = stream_item_ingest(spark, stream, links, f"{work_dir}/state")
    assert _rows(out, ["url", "ok", "error", "id"]) == _rows(batch, ["url", "ok", "error", "id"])


def test_item_ingest_restarts_from_checkpoint(spark, sf001, work_dir):
    links = read_table(spark, sf001, "link_entries")
    docs = read_table(spark, sf001, "item_docs")
    rows = docs.collect()
    half = len(rows) // 2
    inbox = f"{work_dir}/inbox/item_docs.parquet"
    spark.createDataFrame(rows[:half], docs.schema).write.parquet(f"{inbox}/part=0")
    stream_item_ingest(spark, stream_table(spark, f"{work_dir}/inbox", "item_docs"), links, f"{work_dir}/state")
    # New files arrive; the same query resumes from its checkpoint.
    spark.createDataFrame(rows[half:] + rows[:10], docs.schema).write.parquet(f"{inbox}/part=1")
    out = stream_item_ingest(spark, stream_table(spark, f"{work_dir}/inbox", "item_docs"), links, f"{work_dir}/state")
    batch = fetch_items(links, docs)
    assert _rows(out, ["url", "ok", "error", "id"]) == _rows(batch, ["url", "ok", "error", "id"])


def test_link_cache_stream_is_order_free_and_within_batch_cache(spark, sf001, work_dir):
    granules = read_table(spark, sf001, "granules")
    collections = read_table(spark, sf001, "collections")
    cols = ["collection_id", "day", "url", "n_links"]
    single = stream_link_cache(spark, stream_table(spark, sf001, "granules"), collections, f"{work_dir}/one")
    folder = _shuffled_parts(spark, sf001, "granules", f"{work_dir}/in", parts=4)
    split = stream_link_cache(spark, stream_table(spark, folder, "granules", 1), collections, f"{work_dir}/many")
    assert _rows(single, cols) == _rows(split, cols)
    batch = cache_daily_links(granules, collections)
    streamed = {(r[0], r[1], r[2]) for r in _rows(single, cols) if r[2] is not None}
    cached = {(r[0], r[1], r[2]) for r in _rows(batch, cols) if r[2] is not None}
    # Late records are dropped, so the stream holds a subset of the links.
    assert streamed <= cached and len(streamed) > 0.9 * len(cached)
    assert {(r[0], r[1]) for r in _rows(single, cols)} == {(r[0], r[1]) for r in _rows(batch, cols)}


def test_month_counts_do_not_depend_on_batching(spark, sf001, work_dir):
    collections = read_table(spark, sf001, "collections")
    one = stream_month_counts(spark, stream_table(spark, sf001, "granules"), collections, f"{work_dir}/a")
    folder = _shuffled_parts(spark, sf001, "granules", f"{work_dir}/in", parts=6, seed=3)
    many = stream_month_counts(spark, stream_table(spark, folder, "granules", 1), collections, f"{work_dir}/b")
    cols = ["collection_id", "year", "month", "n_granules", "n_late"]
    assert _rows(one, cols) == _rows(many, cols)
    granules = read_table(spark, sf001, "granules").join(
        collections, F.col("collection_concept_id") == F.col("concept_id"), "left_semi")
    total = sum(r["n_granules"] + r["n_late"] for r in one.collect())
    assert total == granules.select("granule_id").distinct().count()


def test_link_stream_writes_day_lists_as_records_arrive(spark, work_dir):
    from granary.sources.link_cache import read_day_files

    # Made-up catalog records for the test: one scene, then another of the same day.
    collections = spark.createDataFrame([("X_2.0", "C-X", dt.date(2024, 1, 4))], "collection_id string, concept_id string, origin_date date")
    schema = ("granule_id string, collection_concept_id string, updated timestamp, time_start timestamp, time_end timestamp, links string")

    def arrive(name):
        at = dt.datetime(2024, 1, 5, 10)
        links = '[{"href": "https://h/%s_stac.json"}]' % name
        spark.createDataFrame([(name, "C-X", at, at, at, links)], schema).coalesce(1).write.mode("append").parquet(f"{work_dir}/in")
        stream_link_cache(spark, spark.readStream.schema(schema).parquet(f"{work_dir}/in"), collections, f"{work_dir}/run")
        rows = read_day_files(spark, f"{work_dir}/run").where("day = '2024-01-05'").collect()
        return sorted(r["url"] for r in rows)

    assert arrive("a") == ["https://h/a_stac.json"]
    assert arrive("b") == ["https://h/a_stac.json", "https://h/b_stac.json"]


def test_link_stream_moves_a_revised_scene_to_its_new_day(spark, work_dir):
    from granary.sources.link_cache import read_day_files

    # Made-up catalog records for the test: a scene is moved to another day, once in time
    # for the rebuild of its month and once too late for it.
    collections = spark.createDataFrame([("X_2.0", "C-X", dt.date(2024, 1, 4))], "collection_id string, concept_id string, origin_date date")
    schema = "granule_id string, collection_concept_id string, updated timestamp, time_start timestamp, time_end timestamp, links string"
    first, second, third = (dt.datetime(2024, 1, d, 10) for d in (5, 6, 7))
    revisions = [(first, first), (dt.datetime(2024, 1, 9), second), (dt.datetime(2024, 3, 2), third)]
    for order in ([0, 1, 2], [2, 1, 0]):
        run, days = f"{work_dir}/{order[0]}", []
        for i in order:
            updated, at = revisions[i]
            links = '[{"href": "https://h/%d_stac.json"}]' % i
            spark.createDataFrame([("g", "C-X", updated, at, at, links)], schema).coalesce(1).write.mode("append").parquet(f"{run}/in")
            out = stream_link_cache(spark, spark.readStream.schema(schema).parquet(f"{run}/in"), collections, f"{run}/out")
            found = [[(r["day"].day, r["url"]) for r in rows.where("url is not null").collect()] for rows in (out, read_day_files(spark, f"{run}/out"))]
            assert found[0] == found[1]
            days.append(found[0])
        assert days[-1] == [(6, "https://h/1_stac.json")]
        assert days[0] == ([(5, "https://h/0_stac.json")] if order[0] == 0 else [])
