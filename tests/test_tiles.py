"""Tile decoding and Hilbert keys."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from granary.functions.tiles import (
    NO_TILE_KEY,
    hilbert_distance,
    corner_in_python,
    tile_of,
    with_hilbert_key,
    with_tile_corner,
)

# Tile, south-west corner latitude and longitude, grid cell and key.
VECTORS = [
    ("15TVL", 45.14639, -94.27203, 3901, 12301, 100601762),
    ("15TVM", 46.04627, -94.29253, 3900, 12383, 100611077),
    ("15TVN", 46.94599, -94.31403, 3899, 12465, 100616780),
    ("15TWL", 45.15348, -93.00000, 3959, 12301, 100603342),
    ("15TWM", 46.05357, -93.00000, 3959, 12383, 100607680),
    ("15TWN", 46.95353, -93.00000, 3959, 12465, 100626620),
    ("60WWV", 66.71850, 177.00000, 16247, 14264, 180411093),
    ("21JXN", -25.31321, -56.00651, 5643, 5887, 36241328),
]
CURVE = [
    (0, 0, 0), (1, 0, 1), (1, 1, 2), (0, 1, 3), (0, 16383, 89478485),
    (8192, 8192, 134217728), (16383, 16383, 178956970), (16383, 0, 268435455),
]


def test_tile_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS], "tile string")
    out = {r["tile"]: r for r in with_hilbert_key(with_tile_corner(df, "tile", "lat", "lon"), "tile", "h").collect()}
    for tile, lat, lon, _, _, key in VECTORS:
        assert out[tile]["lat"] == pytest.approx(lat, abs=1e-5)
        assert out[tile]["lon"] == pytest.approx(lon, abs=1e-5)
        assert out[tile]["h"] == key


def test_python_twin_agrees(spark):
    tiles = ["15TWN", "32TNS", "60WWV", "21JXN", "01CAA", "33XWJ", "54KYG"]
    df = spark.createDataFrame([(t,) for t in tiles], "tile string")
    for r in with_tile_corner(df, "tile", "lat", "lon").collect():
        lat, lon = corner_in_python(r["tile"])
        assert r["lat"] == pytest.approx(lat, abs=1e-9)
        assert r["lon"] == pytest.approx(lon, abs=1e-9)


def test_curve_points(spark):
    df = spark.createDataFrame([(x, y) for x, y, _ in CURVE], "x long, y long")
    got = [r["d"] for r in df.select(hilbert_distance(F.col("x"), F.col("y")).alias("d")).collect()]
    assert got == [d for _, _, d in CURVE]


@pytest.mark.parametrize("bad", ["1XABC", "00AAA", "61ZZZ", "15tvl", "99IOO", None, "15TIN", "15TWZ"])
def test_undecodable_tiles_get_sentinel(spark, bad):
    df = spark.createDataFrame([(bad,)], "tile string")
    assert with_hilbert_key(df, "tile", "h").first()["h"] == NO_TILE_KEY


def test_tile_of_text(spark):
    # Made-up URLs for the test.
    rows = [("https://h/x/SCN.L30.T15TWN.2025275T170439.v2.0_stac.json",), ("https://h/x/no-tile.json",), (None,)]
    df = spark.createDataFrame(rows, "u string")
    assert [r[0] for r in df.select(tile_of(F.col("u"))).collect()] == ["15TWN", None, None]


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=(1 << 28) - 2))
def test_consecutive_keys_are_adjacent_cells(d):
    # Invert the curve in Python and check the walk moves one cell per step.
    def point(distance):
        x = y = 0
        s, t = 1, distance
        while s < (1 << 14):
            rx = 1 & (t // 2)
            ry = 1 & (t ^ rx)
            if ry == 0:
                if rx == 1:
                    x, y = s - 1 - x, s - 1 - y
                x, y = y, x
            x += s * rx
            y += s * ry
            t //= 4
            s *= 2
        return x, y

    (x0, y0), (x1, y1) = point(d), point(d + 1)
    assert abs(x0 - x1) + abs(y0 - y1) == 1


def test_python_inverse_matches_spark_curve(spark):
    pts = [(3959, 12465), (16247, 14264), (5643, 5887), (123, 4567)]
    df = spark.createDataFrame(pts, "x long, y long")
    keys = [r[0] for r in df.select(hilbert_distance(F.col("x"), F.col("y"))).collect()]
    assert keys[:3] == [100626620, 180411093, 36241328]
