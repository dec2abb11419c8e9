"""WKB codec, planar box tests and UTC day windows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from granary.functions import geometry as G
from granary.functions.windows import months_touched, window_days


def test_wkb_round_trip():
    lons, lats = np.array([10.0, 11.5, 11.5, 10.0, 10.0]), np.array([45.0, 45.0, 46.0, 46.0, 45.0])
    blob = G.encode_polygon(lons, lats)
    assert blob[:9] == b"\x01\x03\x00\x00\x00\x01\x00\x00\x00"
    parts = G.decode_parts(blob)
    assert len(parts) == 1 and np.array_equal(parts[0][0], np.column_stack((lons, lats)))
    assert G.decode_parts(blob[:-3]) is None
    assert G.decode_parts(None) is None


def test_geojson_round_trip():
    import json

    multi = {"type": "MultiPolygon", "coordinates": [
        [[[179.0, 1.0], [180.0, 1.0], [180.0, 2.0], [179.0, 1.0]]],
        [[[-180.0, 1.0], [-179.0, 1.0], [-180.0, 2.0], [-180.0, 1.0]]],
    ]}
    blob = G.wkb_of_geojson(json.dumps(multi))
    assert json.loads(G.geojson_of(blob)) == multi
    assert [len(p) for p in G.part_boxes_of(blob)] == [4, 4]
    assert G.wkb_of_geojson('{"type":"Point","coordinates":[1,2]}') is None


def test_polygon_box_cases():
    square = [np.array([[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]], dtype=float)]
    assert G.polygon_meets_box(square, 1, 1, 3, 3)          # overlap
    assert G.polygon_meets_box(square, 2, 2, 3, 3)          # corner contact
    assert G.polygon_meets_box(square, 0.5, 0.5, 1, 1)      # box inside polygon
    assert G.polygon_meets_box(square, -1, -1, 5, 5)        # polygon inside box
    assert not G.polygon_meets_box(square, 2.1, 0, 3, 1)    # apart
    slanted = [np.array([[0, 0], [4, 4], [0, 4], [0, 0]], dtype=float)]
    assert not G.polygon_meets_box(slanted, 3, 0, 4, 2)     # inside the envelope only
    assert G.polygon_meets_box(slanted, 1, 0, 4, 1)         # touches the diagonal at (1, 1)


def test_wrapped_bbox_overlap(spark):
    df = spark.createDataFrame([(170.0, 0.0, -170.0, 1.0)], "x0 double, y0 double, x1 double, y1 double")
    hit = G.box_intersects(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"), F.lit(175.0), F.lit(0.0), F.lit(179.0), F.lit(1.0))
    miss = G.box_intersects(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"), F.lit(0.0), F.lit(0.0), F.lit(10.0), F.lit(1.0))
    assert df.select(hit, miss).first() == (True, False)


def test_day_windows(spark):
    ts = dt.datetime.fromisoformat
    rows = [
        (ts("2024-01-05 10:00:00"), ts("2024-01-05 10:00:30")),
        (ts("2024-01-05 23:59:59.500"), ts("2024-01-05 23:59:59.900")),
        (ts("2024-01-05 23:59:50"), ts("2024-01-06 00:00:10")),
        (ts("2024-01-31 23:59:59.500"), ts("2024-02-01 00:00:05")),
        (ts("2024-01-05 10:00:00"), ts("2024-01-05 09:00:00")),
    ]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp")
    out = df.select(window_days(F.col("s"), F.col("e")).alias("d"), months_touched(F.col("s"), F.col("e")).alias("m")).collect()
    d = dt.date.fromisoformat
    assert out[0]["d"] == [d("2024-01-05")]
    assert out[1]["d"] == []
    assert out[2]["d"] == [d("2024-01-05"), d("2024-01-06")]
    assert out[3]["d"] == [d("2024-02-01")] and out[3]["m"] == [d("2024-02-01")]
    # A reversed span still meets its own day's window under the rule.
    assert out[4]["d"] == [d("2024-01-05")]
