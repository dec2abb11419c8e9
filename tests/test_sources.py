"""Live sources driven by recorded responses (made up for the test)."""

import datetime as dt
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from granary.operators.fetch import document_outcomes
from granary.sources import geoparquet
from granary.sources.catalog import CURSOR_HEADER, CatalogReader, Search, catalog_scan, search_url
from granary.sources.documents import fetch_documents
from granary.sources.http import RecordedTransport, SavedTransport
from granary.sources.tables import Tables

BASE = "https://catalog.invalid"


def _entry(i):
    return {"id": f"G{i}", "title": f"SCN.L30.T15TWN.2025275T17043{i}.v2.0", "collection_concept_id": "C1-X",
            "time_start": "2025-10-02T17:04:39.336Z", "time_end": "2025-10-02T17:05:03.000Z",
            "updated": "2025-10-03T01:00:00.000Z", "cloud_cover": "44",
            "polygons": [["46 -93 46 -92 47 -92 46 -93"]],
            "links": [{"rel": "x", "href": f"https://h/G{i}_stac.json"}]}


def test_catalog_scan_follows_cursor(spark):
    url = search_url(BASE, "C1-X", "2025-10-02T00:00:00Z", "2025-10-02T23:59:59Z")
    pages = {
        (url, None): (200, {CURSOR_HEADER: "c1"}, json.dumps({"feed": {"entry": [_entry(1), _entry(2)]}}).encode()),
        (url, "c1"): (200, {CURSOR_HEADER: "c2"}, json.dumps({"feed": {"entry": []}}).encode()),
        (url, "c2"): (200, {CURSOR_HEADER: "c3"}, json.dumps({"feed": {"entry": [_entry(3)]}}).encode()),
        (url, "c3"): (200, {}, json.dumps({"feed": {"entry": []}}).encode()),
    }
    transport = RecordedTransport(pages, key_header=CURSOR_HEADER)
    req = spark.createDataFrame([("X_2.0", "C1-X", dt.date(2025, 10, 2))], "collection_id string, concept_id string, day date")
    rows = catalog_scan(req, transport, BASE).collect()
    assert sorted(r["granule_id"] for r in rows) == ["G1", "G2", "G3"]
    assert rows[0]["time_start"] == dt.datetime(2025, 10, 2, 17, 4, 39, 336000)
    assert json.loads(rows[0]["links"])[0]["href"].endswith("_stac.json")


def test_pages_are_handed_on_one_by_one():
    asked = []

    def transport(url, headers):
        asked.append(headers.get(CURSOR_HEADER))
        return 200, {CURSOR_HEADER: str(len(asked))}, json.dumps({"feed": {"entry": [_entry(len(asked))]}}).encode()

    pages = CatalogReader([], transport).read(Search("X_2.0", dt.date(2025, 10, 2), "u"))
    assert [next(pages).num_rows for _ in range(3)] == [1, 1, 1] and asked == [None, "1", "2"]


def test_scans_keep_their_own_searches(spark):
    """Each day is a partition, also of a scan that is read after another was made."""
    req = [(("X_2.0", "C1-X", dt.date(2025, 10, d)), json.dumps({"feed": {"entry": [_entry(d)]}}).encode()) for d in (1, 2, 3)]
    pages = {(search_url(BASE, "C1-X", f"{r[2]}T00:00:00Z", f"{r[2]}T23:59:59Z"), None): (200, {}, body) for r, body in req}
    table = spark.createDataFrame([r for r, _ in req], "collection_id string, concept_id string, day date")
    first, rest = (catalog_scan(table.where(f"day {x} '2025-10-01'"), RecordedTransport(pages, CURSOR_HEADER), BASE) for x in ("=", ">"))
    assert [(r["day"], r["granule_id"]) for r in first.collect()] == [(dt.date(2025, 10, 1), "G1")]
    assert rest.rdd.getNumPartitions() == 2 and rest.count() == 2
    assert catalog_scan(table.where("false"), None, BASE).collect() == []


def test_saved_answers_are_found_by_url_and_cursor(tmp_path):
    saved = SavedTransport(str(tmp_path), "next")
    for key, body in ((None, "one"), ("k", "two")):
        with open(saved.path("u", key), "w") as out:
            json.dump({"headers": {"next": "k"}, "body": body}, out)
    assert saved("u") == (200, {"next": "k"}, b"one") and saved("u", {"next": "k"})[2] == b"two" and saved("v")[0] == 404


def test_catalog_scan_aborts_on_http_error(spark):
    transport = RecordedTransport({}, key_header=CURSOR_HEADER)
    req = spark.createDataFrame([("X_2.0", "C1-X", dt.date(2025, 10, 1))], "collection_id string, concept_id string, day date")
    with pytest.raises(Exception, match="catalog answered 404"):
        catalog_scan(req, transport, BASE).collect()


def test_page_size_is_clamped():
    assert "page_size=2000" in search_url(BASE, "C", "a", "b", page_size=5000)
    assert "page_size=1" in search_url(BASE, "C", "a", "b", page_size=0)


def test_fetch_documents_records_every_outcome(spark):
    urls = spark.createDataFrame([("https://h/a",), ("https://h/gone",), ("https://h/boom",)], "url string")
    transport = RecordedTransport({
        "https://h/a": (200, {}, json.dumps({"id": "a"}).encode()),
        "https://h/gone": (404, {}, b"not here"),
        "https://h/boom": OSError("connection reset"),
    })
    log = fetch_documents(urls, transport, max_concurrent=4)
    outcome = {r["url"]: (r["error"], r["id"]) for r in document_outcomes(log).collect()}
    assert outcome == {"https://h/a": (None, "a"), "https://h/gone": ("http_404", None), "https://h/boom": ("http_0", None)}


def test_bodies_are_not_sorted_before_the_shuffle(spark):
    log = spark.range(9).selectExpr("concat('u', id % 3) url", "timestamp_seconds(id) fetched_at", "200 status", """cast('{"id":"' || id || '"}' as binary) body""")
    outcome = document_outcomes(log)
    assert {(r["url"], r["id"], r["attempts"]) for r in outcome.collect()} == {("u0", "6", 3), ("u1", "7", 3), ("u2", "8", 3)}
    plan = outcome._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan


def test_tasks_take_in_few_bodies(spark):
    key = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    log = spark.range(400).selectExpr("concat('u', id) url", "timestamp_seconds(id) fetched_at", "200 status", "cast(randstr(100000, 1) as binary) body")
    spark.conf.set(key, "false")
    try:
        parts = document_outcomes(log).select("error", F.spark_partition_id().alias("part")).groupBy("part").agg(F.count("error").alias("n")).collect()
    finally:
        spark.conf.unset(key)
    assert len(parts) >= 3 and max(p["n"] for p in parts) <= 200  # 40 MB in all


@pytest.fixture()
def small_tasks(spark):
    """Tasks of 100 kB, so that few rows show how many of them share a step."""
    settings = {f"spark.sql.adaptive.{key}": "100k" for key in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _saved_documents(spark, work_dir):
    """Fetched documents, made up for the test, whose bodies don't compress."""
    body = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{k}")), 512) for k in range(16)])
    docs = spark.range(2000).select(
        F.concat(F.lit("u"), "id").alias("url"), F.timestamp_seconds("id").alias("fetched_at"), F.lit(200).alias("status"),
        F.concat(F.lit('{"id": "'), body, F.lit('"}')).cast("binary").alias("body"),
    )
    docs.write.parquet(f"{work_dir}/item_docs.parquet")
    return Tables(spark, work_dir).item_docs


def test_more_tasks_pick_documents_than_the_session_has_shuffle_partitions(spark, small_tasks, work_dir):
    found = document_outcomes(_saved_documents(spark, work_dir), with_doc=True).select("error", F.spark_partition_id().alias("task"), F.to_json("doc")).collect()
    assert len(found) == 2000 and {r["error"] for r in found} == {None}
    assert len({r["task"] for r in found}) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_more_tasks_sort_a_data_file_than_the_session_has_shuffle_partitions(spark, small_tasks, work_dir, monkeypatch):
    tasks = []
    join = geoparquet._join_pieces
    monkeypatch.setattr(geoparquet, "_join_pieces", lambda root: tasks.append(len([p for p in Path(root).rglob(".*") if p.is_file()])) or join(root))
    rows = _saved_documents(spark, work_dir).select(F.lit("v2/a.parquet").alias("path"), "url", "body", F.col("url").alias("key"))
    assert geoparquet.write_data_files(rows, f"{work_dir}/store", ["key"]) == ["v2/a.parquet"]
    stored = pq.read_table(f"{work_dir}/store/v2/a.parquet", columns=["url"]).column("url").to_pylist()
    assert stored == sorted(f"u{i}" for i in range(2000))
    assert tasks[0] > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
