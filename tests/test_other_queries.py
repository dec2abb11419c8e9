"""Queries without reference SQL, checked against plain-Python versions."""

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from granary.functions.geometry import decode_parts, geometry_meets_box, polygon_meets_box
from granary.functions.tiles import NO_TILE_KEY, corner_in_python
from granary.operators import archive, catalog, search, spatial
from granary.sources.tables import Tables

TILE = re.compile(r"\.T([0-9]{2}[A-Z]{3})\.")


def _ring(polygons):
    if polygons is None or len(polygons) == 0 or polygons[0] is None or len(polygons[0]) == 0 or polygons[0][0] is None:
        return None
    try:
        nums = [float(t) for t in polygons[0][0].split()]
    except ValueError:
        return None
    if not nums or len(nums) % 2:
        return None
    return nums


def test_footprints_encode_the_ring(spark, sf001):
    granules = Tables(spark, sf001).granules
    everything = granules.collect()
    raw = {(r["granule_id"], r["updated"]): _ring(r["polygons"]) for r in everything}
    out = catalog.granule_footprints(granules).collect()
    assert len(out) == sum(1 for r in everything if _ring(r["polygons"]) is not None)
    for r in out:
        nums = raw[(r["granule_id"], r["updated"])]
        pts = decode_parts(r["geometry"])[0][0]
        assert bytes(r["geometry"])[:5] == b"\x01\x03\x00\x00\x00"
        assert np.array_equal(pts[:, 0], nums[1::2]) and np.array_equal(pts[:, 1], nums[0::2])


def test_filter_granules_brute_force(spark, data_dir):
    root = str(data_dir / "sf0.1")
    t = Tables(spark, root)
    concept = t.collections.where("name = 'LND30'").first()["concept_id"]
    rows = sorted(t.granules.collect(), key=lambda r: (r["granule_id"], -r["updated"].timestamp(), r["title"]))
    latest = {}
    for r in rows:
        latest.setdefault(r["granule_id"], r)
    lo, hi = pd.Timestamp("2024-01-01 00:00:00"), pd.Timestamp("2024-01-31 23:59:59")
    want = set()
    for g in latest.values():
        nums = _ring(g["polygons"])
        if g["collection_concept_id"] != concept or nums is None or g["time_end"] is None:
            continue
        if not (pd.Timestamp(g["time_start"]) <= hi and pd.Timestamp(g["time_end"]) >= lo):
            continue
        ring = np.column_stack((nums[1::2], nums[0::2]))
        if polygon_meets_box([ring], 5, 44, 12, 50):
            want.add(g["granule_id"])
    got = {r["granule_id"] for r in catalog.filter_granules_job(spark, root).collect()}
    assert got == want and got


def _python_key(tile):
    corner = corner_in_python(tile) if tile else None
    if corner is None:
        return NO_TILE_KEY
    lat, lon = corner
    x = min(16383, max(0, math.floor((lon + 180) / 360 * 16384)))
    y = min(16383, max(0, math.floor((lat + 90) / 180 * 16384)))
    d, n = 0, 16384
    s = n // 2
    while s > 0:
        rx = 1 if x & s else 0
        ry = 1 if y & s else 0
        d += s * s * ((3 * rx) ^ ry)
        if ry == 0:
            if rx == 1:
                x, y = n - 1 - x, n - 1 - y
            x, y = y, x
        s //= 2
    return d


def test_tile_keys_match_python(spark, sf001):
    out = spatial.tile_keys(Tables(spark, sf001).link_entries).collect()
    for r in out:
        m = TILE.search(r["url"])
        assert r["tile"] == (m.group(1) if m else None)
        assert r["hilbert"] == _python_key(r["tile"])


def test_month_sequence_matches_a_window(spark, sf001):
    t = Tables(spark, sf001)
    got = spatial.sort_month_links(t.link_entries, t.store_files)
    w = Window.partitionBy("collection_id", "year", "month").orderBy("hilbert", "day", "pos", "url")
    want = got.drop("seq").withColumn("seq", F.row_number().over(w))
    cols = ["collection_id", "year", "month", "seq", "day", "pos", "url", "hilbert"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_approximations_within_tolerance(spark, sf001):
    rows = Tables(spark, sf001).archive_items.collect()
    by = {}
    for r in rows:
        by.setdefault((r["collection"], r["year"], r["month"]), []).append(r)
    tiles = {r["collection"] + str(r["year"]) + str(r["month"]): r for r in archive.approx_distinct_tiles_job(spark, sf001).collect()}
    quant = {(r["collection"], r["year"], r["month"]): r for r in archive.approx_cloud_quantiles_job(spark, sf001).collect()}
    for key, group in by.items():
        ts = [m.group(1) for m in (TILE.search(r["id"]) for r in group) if m]
        if ts:
            est = tiles[key[0] + str(key[1]) + str(key[2])]
            assert abs(est["approx_tiles"] - len(set(ts))) <= 0.05 * len(set(ts))
            assert est["n_rows"] == len(ts)
        vals = sorted(r["eo_cloud_cover"] for r in group if r["eo_cloud_cover"] is not None)
        if vals:
            q = quant[key]
            n = len(vals)
            tol = max(1, 0.01 * n)
            for p, got in ((0.5, q["p50"]), (0.9, q["p90"])):
                target = math.ceil(p * n)
                ranks = [i + 1 for i, v in enumerate(vals) if v == got]
                assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_asset_coverage_counts(spark, sf001):
    df = Tables(spark, sf001).archive_items
    keys = [f.name for f in df.schema["assets"].dataType.fields]
    rows = df.select("collection", "assets").collect()
    want = set()
    for c in {r["collection"] for r in rows}:
        mine = [r for r in rows if r["collection"] == c]
        for k in keys:
            want.add((c, k, len(mine), sum(1 for r in mine if r["assets"] is not None and r["assets"][k] is not None)))
    got = {tuple(r) for r in archive.asset_coverage(df).collect()}
    assert got == want


def test_clear_scene_search_brute_force(spark, data_dir):
    root = str(data_dir / "sf0.1")
    rows = Tables(spark, root).archive_items.collect()
    lo, hi = pd.Timestamp("2024-01-10 00:00:00"), pd.Timestamp("2024-01-20 23:59:59")
    best = {}
    for r in rows:
        if r["collection"] != "LND30_2.0" or r["datetime"] is None or r["eo_cloud_cover"] is None:
            continue
        if not (lo <= pd.Timestamp(r["datetime"]) <= hi) or r["eo_cloud_cover"] > 20:
            continue
        hit = geometry_meets_box(r["geometry"], 5, 44, 12, 50)
        if hit is None:
            b = r["bbox"]
            hit = b is not None and b["xmin"] <= 12 and b["xmax"] >= 5 and b["ymin"] <= 50 and b["ymax"] >= 44
        if hit:
            key = (r["collection"], r["id"])
            cand = (r["eo_cloud_cover"], r["datetime"])
            best[key] = min(best.get(key, cand), cand)
    got = {(r["collection"], r["id"]): (r["eo_cloud_cover"], r["datetime"]) for r in search.clear_scene_search_job(spark, root).collect()}
    assert got == best
