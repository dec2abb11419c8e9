"""Searches checked against a brute-force scan in plain Python."""

import datetime as dt
import math

import pandas as pd
import pytest

from granary.functions.geometry import geometry_meets_box
from granary.operators import search

UTC = dt.timezone.utc


def _box_hit(b, w, s, e, n):
    if b is None or any(b[k] is None for k in ("xmin", "ymin", "xmax", "ymax")):
        return False
    if not (b["ymin"] <= n and b["ymax"] >= s):
        return False
    if b["xmin"] > b["xmax"]:
        return (180 >= w and b["xmin"] <= e) or (b["xmax"] >= w and -180 <= e)
    return b["xmin"] <= e and b["xmax"] >= w


def _matches(row, w, s, e, n):
    exact = geometry_meets_box(row["geometry"], w, s, e, n)
    return exact if exact is not None else _box_hit(row["bbox"], w, s, e, n)


def _parse(text):
    try:
        a, b = text.split("/")
        return (pd.Timestamp(a).tz_convert("UTC") if pd.Timestamp(a).tzinfo else pd.Timestamp(a).tz_localize("UTC"),
                pd.Timestamp(b).tz_convert("UTC") if pd.Timestamp(b).tzinfo else pd.Timestamp(b).tz_localize("UTC"))
    except Exception:
        return None


def _valid_box(w, s, e, n):
    vals = [w, s, e, n]
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
        return False
    return -180 <= w <= 180 and -180 <= e <= 180 and -90 <= s <= 90 and -90 <= n <= 90 and w < e and s < n


@pytest.fixture(scope="module")
def archive(spark, data_dir):
    root = str(data_dir / "sf0.1")
    rows = spark.read.parquet(f"{root}/archive_items.parquet").select(
        "id", "collection", "datetime", "geometry", "bbox", "eo_cloud_cover", "year", "month").collect()
    return root, [r.asDict(recursive=True) for r in rows]


def test_search_requests_brute_force(spark, archive):
    root, rows = archive
    searches = spark.read.parquet(f"{root}/searches.parquet").collect()
    expected = {}
    for q in searches:
        rng = _parse(q["datetime"]) if q["datetime"] else None
        if not _valid_box(q["west"], q["south"], q["east"], q["north"]) or rng is None or rng[0] > rng[1]:
            continue
        for r in rows:
            t = r["datetime"]
            if q["collection_id"] is None or r["collection"] != q["collection_id"] or t is None:
                continue
            t = pd.Timestamp(t).tz_localize("UTC") if pd.Timestamp(t).tzinfo is None else pd.Timestamp(t)
            if not (rng[0] <= t <= rng[1]):
                continue
            if _matches(r, q["west"], q["south"], q["east"], q["north"]):
                key = (q["search_id"], r["id"])
                expected[key] = min(expected.get(key, t), t)
    got = {(r["search_id"], r["id"]) for r in search.search_requests_job(spark, root).collect()}
    assert got == set(expected)
    assert len(got) > 0


def test_search_items_brute_force(spark, archive):
    root, rows = archive
    lo, hi = pd.Timestamp("2024-01-10T00:00:00Z"), pd.Timestamp("2024-01-20T23:59:59Z")
    want = sorted(
        r["id"] for r in rows
        if r["collection"] == "LND30_2.0" and r["datetime"] is not None
        and lo <= pd.Timestamp(r["datetime"]).tz_localize("UTC") <= hi and _matches(r, 5, 44, 12, 50)
    )
    got = sorted(r["id"] for r in search.search_items_job(spark, root).collect())
    assert got == want and got


def test_search_counts_cover_every_request(spark, archive):
    root, _ = archive
    out = search.search_counts_job(spark, root).collect()
    assert len(out) == spark.read.parquet(f"{root}/searches.parquet").count()
    assert all((r["error"] is None) == (r["n_items"] is not None) for r in out)


def test_validate_box_cases(spark):
    rows = [(1, -181.0, 0.0, 0.0, 91.0), (2, 170.0, 0.0, -170.0, 1.0), (3, 0.0, 0.0, 0.0, 1.0),
            (4, 0.0, 1.0, 1.0, 1.0), (5, None, 0.0, 1.0, 1.0), (6, float("nan"), 0.0, 1.0, 1.0), (7, 0.0, 0.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "search_id long, west double, south double, east double, north double")
    got = {r["search_id"]: r["error"] for r in search.validate_boxes(df).collect()}
    assert got == {1: "min_lon", 2: "lon_order", 3: "lon_order", 4: "lat_order", 5: "incomplete", 6: "min_lon", 7: None}


def test_join_cell_size_does_not_change_matches(spark, archive):
    root, _ = archive
    t_searches = spark.read.parquet(f"{root}/searches.parquet")
    t_archive = spark.read.parquet(f"{root}/archive_items.parquet")
    results = [
        sorted(map(tuple, search.search_requests(t_searches, t_archive, cell_degrees=c).collect()), key=repr)
        for c in (0.5, 5.0, 45.0)
    ]
    assert results[0] == results[1] == results[2]


def test_search_counts_brute_force(spark, archive):
    root, rows = archive
    searches = spark.read.parquet(f"{root}/searches.parquet").collect()
    got = {r["search_id"]: (r["error"], r["n_items"]) for r in search.search_counts_job(spark, root).collect()}
    for q in searches:
        box = (q["west"], q["south"], q["east"], q["north"])
        if any(v is None for v in box):
            want_error = "incomplete"
        elif not _valid_box(*box):
            want_error = got[q["search_id"]][0]
            assert want_error in {"min_lon", "max_lon", "min_lat", "max_lat", "lon_order", "lat_order"}
        else:
            rng = _parse(q["datetime"]) if q["datetime"] else None
            want_error = "bad_datetime" if rng is None or rng[0] > rng[1] else None
        assert got[q["search_id"]][0] == want_error
        if want_error is not None:
            assert got[q["search_id"]][1] is None
            continue
        ids = set()
        for r in rows:
            t = r["datetime"]
            if q["collection_id"] is None or r["collection"] != q["collection_id"] or t is None:
                continue
            t = pd.Timestamp(t).tz_localize("UTC")
            if rng[0] <= t <= rng[1] and _matches(r, *box):
                ids.add(r["id"])
        assert got[q["search_id"]][1] == len(ids)


def test_download_list_leaves_out_a_copy_elsewhere(spark):
    """A scene stored twice, once with a footprint outside the box; made up for the test."""
    import datetime as dt

    import numpy as np

    from granary.functions.geometry import encode_polygon
    from granary.operators.search import download_list

    square = lambda x: encode_polygon(np.array([x, x + 1, x + 1, x, x]), np.array([1.0, 1, 2, 2, 1]))
    rows = [("X_2.0", "a", dt.datetime(2024, 1, 5), 2024, 1, square(x), (x, 1.0, x + 1, 2.0), ((f"https://h/{x}", 1, "c"),)) for x in (1.0, 50.0)]
    archive = spark.createDataFrame(rows, "collection string, id string, datetime timestamp, year int, month int, geometry binary, "
                                    "bbox struct<xmin:double,ymin:double,xmax:double,ymax:double>, assets struct<b01:struct<href:string,file_size:bigint,file_checksum:string>>")
    searches = spark.createDataFrame([(1, "X_2.0", 0.0, 0.0, 5.0, 5.0, "2024-01-01T00:00:00Z/2024-02-01T00:00:00Z")],
                                     "search_id long, collection_id string, west double, south double, east double, north double, datetime string")
    assert [r["href"] for r in download_list(searches, archive).collect()] == ["https://h/1.0"]


def test_download_list_spreads_files_out_after_the_last_shuffle(spark, sf001):
    from granary.operators.search import download_list_job

    above, files, _ = download_list_job(spark, sf001)._jdf.queryExecution().sparkPlan().toString().partition("Generate explode")
    assert files and "Aggregate" not in above and "Join" not in above
