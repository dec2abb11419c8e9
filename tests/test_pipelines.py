"""Link cache files, monthly writes, publishing, refresh and backfill."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from granary.operators.archive import export_items
from granary.operators.fetch import flatten_documents
from granary.operators.spatial import sort_month_links
from granary.plans import backfill, publish
from granary.plans.monthly_write import build_month_rows, write_monthly_archive, write_months
from granary.plans.store import store_listing, written_rows
from granary.sources.link_cache import day_lists, read_day_files, write_day_lists
from granary.sources.tables import Tables, read_table


def test_day_files_round_trip_with_empty_days(spark, work_dir):
    # Made-up cache entries for the test; the second day has an empty list.
    rows = [
        ("X_2.0", dt.date(2024, 2, 28), 1, "https://h/b_stac.json"),
        ("X_2.0", dt.date(2024, 2, 28), 0, "https://h/a_stac.json"),
        ("X_2.0", dt.date(2024, 2, 29), None, None),
    ]
    entries = spark.createDataFrame(rows, "collection_id string, day date, pos long, url string")
    report = write_day_lists(day_lists(entries), work_dir).collect()
    assert sorted(r["n_links"] for r in report) == [0, 2]
    with open(f"{work_dir}/links/X_2.0/2024/02/2024-02-29.json") as f:
        assert json.load(f) == []
    back = sorted((r["day"], r["pos"], r["url"]) for r in read_day_files(spark, work_dir).collect())
    assert back == [(dt.date(2024, 2, 28), 0, "https://h/a_stac.json"), (dt.date(2024, 2, 28), 1, "https://h/b_stac.json"),
                    (dt.date(2024, 2, 29), None, None)]
    again = write_day_lists(day_lists(entries), work_dir, skip_existing=True).collect()
    assert not any(r["written"] for r in again)
    assert not [n for n in os.listdir(f"{work_dir}/links/X_2.0/2024/02") if n.startswith(".")]


def test_monthly_write_keeps_every_entry_and_hilbert_order(spark, sf001, work_dir):
    t = Tables(spark, sf001)
    entries = t.link_entries.where((F.col("collection_id") == "LND30_2.0") & (F.month("day") == 1))
    rows, outcomes = build_month_rows(entries.select("collection_id", "day", "pos", "url"), t.item_docs)
    n_entries = entries.count()
    assert outcomes.count() == n_entries
    assert rows.count() + outcomes.where(~F.col("ok")).count() == n_entries
    write_months(rows, work_dir)
    back = written_rows(spark, work_dir, "LND30_2.0")
    assert back.count() == rows.count()
    sorted_links = sort_month_links(t.link_entries, t.store_files).where(
        (F.col("collection_id") == "LND30_2.0") & (F.col("month") == 1))
    order = [r["url"] for r in sorted_links.orderBy("seq").collect()]
    ok_urls = {r["url"] for r in outcomes.where("ok").collect()}
    file_order = [r["url"] for r in spark.read.parquet(f"{work_dir}/v2/LND30_2.0").select(
        F.col("links")[0]["href"].alias("url")).collect()]
    assert [u for u in order if u in ok_urls] == file_order


def test_backfill_rejects_reversed_range(spark, sf001, work_dir):
    t = Tables(spark, sf001)
    with pytest.raises(backfill.BackfillRangeError):
        backfill.backfill_archive(spark, t.granules, t.item_docs, t.link_entries, t.store_files, t.collections,
                                  work_dir, "SEN30", start="2024-02-01", end="2023-12-01")


def test_backfill_second_run_skips_everything(spark, sf001, work_dir):
    t = Tables(spark, sf001)
    args = (spark, t.granules, t.item_docs, t.link_entries, t.store_files, t.collections, work_dir, "SEN30")
    first = {(r["year"], r["month"]): r["action"] for r in backfill.backfill_archive(*args).collect()}
    second = {(r["year"], r["month"]): r["action"] for r in backfill.backfill_archive(*args).collect()}
    assert "written" in first.values()
    assert set(second.values()) == {"skipped"}


def test_export_then_flatten_round_trips(spark, sf001):
    rows = read_table(spark, sf001, "archive_items")
    docs = export_items(rows).select("collection", "id", F.parse_json("item").alias("doc"))
    flat = flatten_documents(docs.withColumnRenamed("id", "_id")).select(
        "collection", F.col("id"), "datetime", "eo_cloud_cover", "bbox")
    want = sorted(map(tuple, rows.select("collection", "id", "datetime", "eo_cloud_cover", "bbox").collect()), key=repr)
    assert sorted(map(tuple, flat.collect()), key=repr) == want


@pytest.mark.parametrize("name", ["sort_month_links", "catalog_latency", "latest_granules", "cache_daily_links", "search_requests"])
def test_results_do_not_depend_on_partition_count(spark, sf001, name):
    from granary.operators import catalog, linkcache, search

    t = Tables(spark, sf001)
    build = {
        "sort_month_links": lambda: sort_month_links(t.link_entries, t.store_files),
        "catalog_latency": lambda: catalog.catalog_latency(t.granules, t.collections),
        "latest_granules": lambda: catalog.latest_granules(t.granules),
        "cache_daily_links": lambda: linkcache.cache_daily_links(t.granules, t.collections),
        "search_requests": lambda: search.search_requests(t.searches, t.archive_items, cell_degrees=1.0),
    }[name]
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(map(tuple, build().collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_cache_job_writes_day_files(spark, sf001):
    import glob

    from granary.operators.linkcache import write_daily_links

    root = __import__("tempfile").mkdtemp(prefix="run-")
    t = Tables(spark, sf001)
    rows = write_daily_links(t.granules, t.collections, root)
    days = rows.select("collection_id", "day").distinct().count()
    files = glob.glob(f"{root}/links/*/*/*/*.json")
    assert len(files) == days
    back = read_day_files(spark, root)
    want = sorted((r["collection_id"], r["day"], r["url"]) for r in rows.collect())
    got = sorted((r["collection_id"], r["day"], r["url"]) for r in back.collect())
    assert got == want


def test_midnight_repeats_can_be_dropped(spark):
    # Made-up entries for the test: one scene cached on two days.
    rows = [("X_2.0", dt.date(2024, 1, 5), 0, "https://h/a_stac.json"), ("X_2.0", dt.date(2024, 1, 6), 0, "https://h/a_stac.json")]
    entries = spark.createDataFrame(rows, "collection_id string, day date, pos long, url string")
    docs = spark.createDataFrame([("https://h/a_stac.json", dt.datetime(2024, 1, 7), 200, bytearray(b'{"id":"a"}'))],
                                 "url string, fetched_at timestamp, status int, body binary")
    kept, _ = build_month_rows(entries, docs)
    once, _ = build_month_rows(entries, docs, distinct_urls=True)
    assert kept.count() == 2 and once.count() == 1


def test_writing_a_month_leaves_other_months(spark, sf001, work_dir):
    t = Tables(spark, sf001)
    base = t.link_entries.where(F.col("collection_id") == "LND30_2.0").select("collection_id", "day", "pos", "url")
    for month in (1, 2):
        rows, _ = build_month_rows(base.where(F.month("day") == month), t.item_docs)
        write_months(rows, work_dir)
    months = {(r["year"], r["month"]) for r in written_rows(spark, work_dir, "LND30_2.0").select("year", "month").distinct().collect()}
    assert months == {(2024, 1), (2024, 2)}


def test_quarantine_splits_every_row(spark, sf001, work_dir):
    from granary.operators.catalog import quarantine_granules, write_quarantine

    t = Tables(spark, sf001)
    usable = write_quarantine(t.granules, t.collections, f"{work_dir}/quarantine")
    stored = spark.read.parquet(f"{work_dir}/quarantine")
    reasons = quarantine_granules(t.granules, t.collections)
    assert stored.count() == reasons.where("reason is not null").count() > 0
    assert usable.count() == reasons.where("reason is null").count()
    assert usable.columns == t.granules.columns
    assert sorted(map(tuple, usable.select("granule_id", "updated").collect())) == sorted(
        map(tuple, reasons.where("reason is null").select("granule_id", "updated").collect()))


def test_library_recognises_the_months_it_writes(spark, sf001, work_dir):
    from granary.operators.archive import asset_coverage, dedupe_archive
    from granary.operators.fetch import ingest_summary
    from granary.operators.linkcache import missing_month_files, pending_months

    t = Tables(spark, sf001)
    root = f"file://{work_dir}/new"  # does not exist yet
    args = (spark, t.link_entries, t.item_docs, t.store_files.where("path like 'links/%'"), t.collections, root, "LND30_2.0", 2024, 1)
    written = write_monthly_archive(*args)
    n = written.count()
    assert n and write_monthly_archive(*args, skip_existing=True).count() == 0
    listing = store_listing(spark, root).where("path like '%.parquet'")
    assert [r["path"] for r in listing.collect()] == ["v2/LND30_2.0/year=2024/month=1/LND30_2.0-2024-1.parquet"]
    listing = listing.union(t.store_files.where("path like 'links/%'").select(listing.columns))
    month = "collection_id = 'LND30_2.0' and month(month_start) = 1"
    for report in (pending_months(listing, t.collections, "2023-12-01", "2024-02-01"), missing_month_files(listing, t.collections, t.granules)):
        start = report if "month_start" in report.columns else report.withColumn("month_start", F.make_date("year", "month", F.lit(1)))
        assert start.count() and not start.where(month).count()
    summary = ingest_summary(t.link_entries, t.item_docs, listing).where("collection_id = 'LND30_2.0' and year = 2024 and month = 1")
    assert [(r["n_items"], r["skipped"]) for r in summary.collect()] == [(n, True)]
    rows = written_rows(spark, root, "LND30_2.0")
    assert 0 < dedupe_archive(rows).count() <= n
    assert {r["asset"] for r in asset_coverage(rows).collect()} >= {"b01", "fmask"}
    manifest = publish.publish_collection(spark, root, t.collections, "LND30_2.0", year=2024, month=1)
    assert [r["n_rows"] for r in manifest.collect()] == [n]
    assert publish.published_scan(spark, root, "LND30_2.0").count() == n


def test_documents_survive_writing_and_export(spark, work_dir):
    # Made-up documents for the test; the second month brings a property and an asset of its own.
    docs = [
        {"type": "Feature", "stac_version": "1.0.0", "id": "a", "geometry": None, "bbox": [1.0, 2.0, 3.0, 4.0],
         "properties": {"datetime": None, "eo:cloud_cover": 3.5, "description": "first", "view:azimuth": 7.25},
         "assets": {"B01": {"href": "https://h/a.tif", "roles": ["data"], "file:checksum": "12ab", "file:size": 5}}},
        {"type": "Feature", "stac_version": "1.0.0", "id": "b", "geometry": None, "bbox": [1.0, 2.0, 3.0, 4.0],
         "properties": {"datetime": None, "platform": "p", "extra": {"deep": [1, None]}},
         "assets": {"thumbnail": {"href": "https://h/b.jpg"}}},
    ]
    entries = spark.createDataFrame([("X_2.0", dt.date(2024, m, 5), 0, f"https://h/{m}") for m in (1, 2)],
                                    "collection_id string, day date, pos long, url string")
    fetched = spark.createDataFrame([(f"https://h/{m}", dt.datetime(2024, 3, 1), 200, bytearray(json.dumps(d), "utf-8")) for m, d in enumerate(docs, 1)],
                                    "url string, fetched_at timestamp, status int, body binary")
    for month in (1, 2):
        write_months(build_month_rows(entries.where(F.month("day") == month), fetched)[0], work_dir)
    out = [json.loads(r["item"]) for r in export_items(written_rows(spark, work_dir, "X_2.0")).orderBy("id").collect()]
    for doc in docs:
        doc["collection"] = "X_2.0"
        doc["assets"] = {k.lower(): v for k, v in doc["assets"].items()}
    assert out == docs


def test_conflicting_column_types_stop_a_scan(spark, work_dir):
    # Made-up monthly files for the test.
    for m, kind in ((1, "long"), (2, "string")):
        spark.range(1).select(F.lit("7").cast(kind).alias("v")).write.parquet(f"{work_dir}/v2/X_2.0/year=2025/month={m}")
    with pytest.raises(Exception, match="MERGE"):
        written_rows(spark, work_dir, "X_2.0")


@pytest.mark.parametrize("body, error, found", [
    ('{"id":"x"} junk', "bad_json", None), ('{"id":"x","id":"y"}', None, "y"), ('{"id":7}', None, None), ("[1]", "not_object", None),
])
def test_documents_are_read_strictly(spark, body, error, found):
    from granary.operators.fetch import document_outcomes

    # Made-up fetch log for the test: an older failure, then the same body twice.
    log = [("u", dt.datetime(2024, 1, 1), 503, None)] + [("u", dt.datetime(2024, 1, 2), 200, bytearray(body, "utf-8"))] * 2
    row = document_outcomes(spark.createDataFrame(log, "url string, fetched_at timestamp, status int, body binary")).first()
    assert (row["error"], row["id"], row["attempts"]) == (error, found, 3)


def test_clearest_scene_of_a_month(spark):
    from granary.operators.archive import clearest_scenes

    # Made-up archive rows for the test: a tie, a repeated row, a NaN and a name without a tile.
    rows = [("A", "S.T32TNS.1", dt.datetime(2024, 1, 9), 5.0), ("B", "S.T32TNS.2", dt.datetime(2024, 1, 3), 5.0),
            ("B", "S.T32TNS.2", dt.datetime(2024, 1, 3), 5.0), ("A", "S.T32TNS.3", dt.datetime(2024, 1, 1), float("nan")),
            ("A", "none", dt.datetime(2024, 1, 1), 0.0)]
    got = clearest_scenes(spark.createDataFrame(rows, "collection string, id string, datetime timestamp, eo_cloud_cover double"))
    assert list(map(tuple, got.collect())) == [("32TNS", 2024, 1, "B", "S.T32TNS.2", dt.datetime(2024, 1, 3), 5.0, 2)]


def test_download_list_names_every_file_of_the_matches(spark, sf001):
    from granary.operators import search

    t = Tables(spark, sf001)
    # Made-up requests for the test, wide enough to match; the last is invalid.
    span = "2023-09-01T00:00:00Z/2024-02-28T00:00:00Z"
    searches = spark.createDataFrame(
        [(1, "LND30_2.0", 0.0, 40.0, 20.0, 55.0, span), (2, "SEN30_2.0", 5.0, 40.0, 30.0, 55.0, span), (3, "LND30_2.0", 9.0, 1.0, 0.0, 2.0, span)],
        t.searches.schema)
    want = set()
    rows = t.archive_items.select("collection", "id", "datetime", "assets").collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], []).append(r)
    requests = {r["search_id"]: r["collection_id"] for r in searches.collect()}
    for hit in search.search_requests(searches, t.archive_items).collect():
        for r in by_id[hit["id"]]:
            if r["collection"] == requests[hit["search_id"]]:
                for name, a in r["assets"].asDict().items():
                    if a and a["href"] is not None:
                        want.add((hit["search_id"], r["id"], name, a["href"], a["file_size"], a["file_checksum"]))
    got = list(map(tuple, search.download_list(searches, t.archive_items).collect()))
    assert want and len(got) == len(set(got)) and set(got) == want
