"""Filling gaps of the published archive, on rows made up for the tests."""

import datetime as dt
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from granary.plans import publish
from granary.plans.fill_gaps import fill_archive_gaps
from granary.plans.monthly_write import build_month_rows, write_months
from granary.sources import geoparquet

GRANULE = "granule_id string, title string, collection_concept_id string, time_start timestamp, time_end timestamp, updated timestamp, links string"


def title(tile, day):
    return f"SCN.S.T{tile}.2025{day:03d}T000000.v2.0"


def url(name):
    return f"https://h/{name}_stac.json"


def granule(name, day, month=1, links=True):
    time = dt.datetime(2025, month, day, 12)
    link = [{"rel": "http://esipfed.org/ns/fedsearch/1.1/data#", "href": url(name)}] if links else []
    return (f"G-{name}", name, "C-X", time, time, dt.datetime(2025, 6, 1), json.dumps(link))


def document(name, **more):
    doc = {"type": "Feature", "id": name, "properties": {"datetime": "2025-01-02T00:00:00Z"}, **more}
    return url(name), dt.datetime(2025, 6, 2), 200, bytearray(json.dumps(doc), "utf-8")


def test_missing_scenes_join_their_months(spark, work_dir):
    collections = spark.createDataFrame([("X", "X_2.0", "C-X", dt.date(2025, 1, 1), "X")],
                                        "name string, collection_id string, concept_id string, origin_date date, sensor string")
    tiles = ["32TNS", "15TVL", "01CCV", "55HEV", "18SUJ"]
    names = [title(t, d) for d, t in enumerate(tiles, 1)]
    late, lost, swapped, other = title("33UVP", 9), title("10SEG", 9), title("11SKA", 9), title("12SVJ", 40)
    docs = [document(n) for n in names] + [
        document(late, assets={"B99": {"href": "new"}}), document(swapped, id="another"), (url(lost), dt.datetime(2025, 6, 2), None, bytearray(b"{}")), document(other),
    ]
    docs = spark.createDataFrame(docs, "url string, fetched_at timestamp, status int, body binary")
    entries = spark.createDataFrame([("X_2.0", dt.date(2025, m, 1), k, url(n)) for m in (1, 2) for k, n in enumerate(names) if m == 1 or k < 2],
                                    "collection_id string, day date, pos int, url string")
    write_months(build_month_rows(entries, docs)[0], work_dir, file_rows=3)
    publish.publish_collection(spark, work_dir, collections, "X_2.0")
    scan = lambda: {(r["month"], r["id"]): r["source_file"] for r in publish.published_scan(spark, work_dir, "X_2.0").collect()}
    before = scan()

    catalog = [granule(n, d) for d, n in enumerate(names, 1)] + [granule(n, 9) for n in (late, lost, swapped)] + [granule(other, 9, month=3), granule("no link", 9, links=False)]
    catalog = spark.createDataFrame(catalog, GRANULE)
    report = {r["title"]: r["error"] for r in fill_archive_gaps(spark, catalog, docs, collections, work_dir).collect()}
    assert report == {late: None, lost: "http_0", swapped: "other_id"}
    after = scan()
    assert after.keys() == before.keys() | {(1, late)}
    moved = {k for k in before if after[k] != before[k]}
    assert moved == {k for k in before if before[k].rsplit("/", 1)[1] == after[1, late].rsplit("/", 1)[1]}  # one file of January only
    assert {k[0] for k in moved} == {1} and len(moved) < len(names)
    again = fill_archive_gaps(spark, catalog, docs, collections, work_dir)
    assert {r["title"] for r in again.collect()} == {lost, swapped} and scan() == after


def test_merge_keeps_order_over_batches(tmp_path, monkeypatch):
    """Against sorting everything; stored rows come before added ones of the same key."""
    monkeypatch.setattr(geoparquet, "ROWS", 3)
    rng = random.Random(2)
    for n_stored, n_added in ((20, 9), (1, 4), (7, 1), (0, 3)):
        stored = sorted((rng.randrange(10), f"old-{k:02d}") for k in range(n_stored))
        added = [(rng.randrange(-2, 13), f"zew-{k:02d}") for k in range(n_added)]
        pq.write_table(pa.table({"id": pa.array([i for _, i in stored], pa.string())}), tmp_path / "a.parquet")
        rows = pa.table({"source_file": ["a.parquet"] * n_added, "path": [f"f{n_stored}/b.parquet"] * n_added, "key": [k for k, _ in added],
                         "id": [i for _, i in added], "more": [1] * n_added})
        keys = pa.table({"source_file": ["a.parquet"] * n_stored, "row": pa.array(range(n_stored), pa.int64()), "key": pa.array([k for k, _ in stored], pa.int64())})
        written = geoparquet._merge(str(tmp_path), "key")(rows, keys.take(pa.array(rng.sample(range(n_stored), n_stored), pa.int64()))).to_pylist()
        got = pq.ParquetFile(tmp_path / written[0]["temporary"]).read().to_pylist()
        key = dict((i, k) for k, i in stored + added)
        assert [key[r["id"]] for r in got] == sorted(key.values())
        assert sorted((key[r["id"]], r["id"]) for r in got) == sorted((k, i) for i, k in key.items())
        assert [r["id"] for r in got if r["id"][0] == "o"] == [i for _, i in stored]
        assert all((r["more"] == 1) == (r["id"][0] == "z") for r in got)
        ties = [(key[r["id"]], r["id"][0]) for r in got]
        assert ties == sorted(ties)
