"""Footprints: catalog rings, bounding boxes, WKB and GeoJSON.

Catalog footprints are rings of space-separated ``lat lon`` pairs; the archive
stores geometry as OGC WKB in longitude-latitude order. Ring parsing and box
arithmetic are Spark expressions. Encoding and decoding WKB needs byte-level
access that Spark's built-ins lack, so those steps are Arrow-batched pandas
UDFs backed by numpy; each handles one geometry at a time and never sees more
than its task's batch.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6


# ---------------------------------------------------------------- ring text

def ring_numbers(polygons: Column) -> Column:
    """Numbers of the first ring (first string of the first array), or null
    when the value is missing, a token is not a number, or the count is odd."""
    ring = F.get(F.get(polygons, 0), 0)
    tokens = F.split(F.regexp_replace(ring, r"^\s+|\s+$", ""), r"\s+")
    numbers = F.transform(tokens, lambda t: t.try_cast("double"))
    readable = (
        ring.isNotNull()
        & (F.size(numbers) % 2 == 0)
        & (F.size(numbers) > 0)
        & F.forall(numbers, lambda v: v.isNotNull())
    )
    return F.when(readable, numbers)


def ring_lats(numbers: Column) -> Column:
    return F.filter(numbers, lambda v, i: i % 2 == 0)


def ring_lons(numbers: Column) -> Column:
    return F.filter(numbers, lambda v, i: i % 2 == 1)


def ring_bbox(numbers: Column) -> Column:
    """struct<xmin, ymin, xmax, ymax> of a ring of (lat, lon) numbers.

    A ring that crosses the antimeridian is not split, so its box spans the
    long way round.
    """
    lats, lons = ring_lats(numbers), ring_lons(numbers)
    box = F.struct(
        F.array_min(lons).alias("xmin"),
        F.array_min(lats).alias("ymin"),
        F.array_max(lons).alias("xmax"),
        F.array_max(lats).alias("ymax"),
    )
    return F.when(numbers.isNotNull(), box)


# ---------------------------------------------------------------- boxes

def box_intersects(
    xmin: Column, ymin: Column, xmax: Column, ymax: Column,
    west: Column, south: Column, east: Column, north: Column,
) -> Column:
    """Closed-box overlap; a box with xmin > xmax wraps the antimeridian and
    covers xmin..180 and -180..xmax. The query box must not wrap."""
    lat_ok = (ymin <= north) & (ymax >= south)
    plain = (xmin <= east) & (xmax >= west)
    wrapped = ((F.lit(180.0) >= west) & (xmin <= east)) | ((xmax >= west) & (F.lit(-180.0) <= east))
    return lat_ok & F.when(xmin > xmax, wrapped).otherwise(plain)


# ---------------------------------------------------------------- WKB codec (numpy)

def encode_polygon(lons: np.ndarray, lats: np.ndarray) -> bytes:
    """Little-endian WKB Polygon with one ring, points kept in order."""
    points = np.column_stack((np.asarray(lons, dtype="<f8"), np.asarray(lats, dtype="<f8")))
    return struct.pack("<BIII", 1, WKB_POLYGON, 1, len(points)) + points.astype("<f8").tobytes()


def decode_parts(blob: bytes | None) -> list[list[np.ndarray]] | None:
    """Polygons of a WKB Polygon or MultiPolygon as lists of (n, 2) rings.

    Returns None for null or unreadable bytes.
    """
    if blob is None:
        return None
    try:
        data = memoryview(bytes(blob))
        parts, end = _read_geometry(data, 0)
        if end != len(data):
            return None
        return parts
    except (struct.error, ValueError, IndexError):
        return None


def _read_geometry(data: memoryview, offset: int):
    order = "<" if data[offset] == 1 else ">"
    if data[offset] not in (0, 1):
        raise ValueError("byte order")
    (kind,) = struct.unpack_from(order + "I", data, offset + 1)
    offset += 5
    if kind == WKB_POLYGON:
        rings, offset = _read_polygon(data, offset, order)
        return [rings], offset
    if kind == WKB_MULTIPOLYGON:
        (count,) = struct.unpack_from(order + "I", data, offset)
        offset += 4
        parts = []
        for _ in range(count):
            sub, offset = _read_geometry(data, offset)
            parts.extend(sub)
        return parts, offset
    raise ValueError("geometry type")


def _read_polygon(data: memoryview, offset: int, order: str):
    (n_rings,) = struct.unpack_from(order + "I", data, offset)
    offset += 4
    rings = []
    for _ in range(n_rings):
        (n_points,) = struct.unpack_from(order + "I", data, offset)
        offset += 4
        size = n_points * 16
        if offset + size > len(data):
            raise ValueError("truncated")
        coords = np.frombuffer(data, dtype=order + "f8", count=n_points * 2, offset=offset)
        rings.append(coords.reshape(n_points, 2).astype(float))
        offset += size
    return rings, offset


# ---------------------------------------------------------------- planar tests

def _segments_touch(p1, p2, q1, q2) -> bool:
    def orient(a, b, c):
        v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
        return 0 if v == 0 else (1 if v > 0 else -1)

    def on_segment(a, b, c):
        return min(a[0], b[0]) <= c[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= c[1] <= max(a[1], b[1])

    o1, o2, o3, o4 = orient(p1, p2, q1), orient(p1, p2, q2), orient(q1, q2, p1), orient(q1, q2, p2)
    if o1 != o2 and o3 != o4:
        return True
    return (
        (o1 == 0 and on_segment(p1, p2, q1))
        or (o2 == 0 and on_segment(p1, p2, q2))
        or (o3 == 0 and on_segment(q1, q2, p1))
        or (o4 == 0 and on_segment(q1, q2, p2))
    )


def _point_in_rings(x: float, y: float, rings: list[np.ndarray]) -> bool:
    inside = False
    for ring in rings:
        xs, ys = ring[:, 0], ring[:, 1]
        xj, yj = np.roll(xs, 1), np.roll(ys, 1)
        crosses = ((ys > y) != (yj > y)) & (x < (xj - xs) * (y - ys) / np.where(yj == ys, 1, yj - ys) + xs)
        inside ^= bool(np.count_nonzero(crosses) % 2)
    return inside


def polygon_meets_box(rings: list[np.ndarray], west: float, south: float, east: float, north: float) -> bool:
    """Planar intersection of a polygon (outer ring plus holes) with a closed
    box, boundary contact included."""
    if not rings or len(rings[0]) == 0:
        return False
    for ring in rings:
        inside = (ring[:, 0] >= west) & (ring[:, 0] <= east) & (ring[:, 1] >= south) & (ring[:, 1] <= north)
        if inside.any():
            return True
    corners = [(west, south), (east, south), (east, north), (west, north)]
    if any(_point_in_rings(cx, cy, rings) for cx, cy in corners):
        return True
    box_edges = list(zip(corners, corners[1:] + corners[:1]))
    for ring in rings:
        xmin, ymin = ring.min(axis=0)
        xmax, ymax = ring.max(axis=0)
        if xmax < west or xmin > east or ymax < south or ymin > north:
            continue
        for a, b in zip(ring[:-1], ring[1:]):
            for c, d in box_edges:
                if _segments_touch(tuple(a), tuple(b), c, d):
                    return True
    return False


def geometry_meets_box(blob, west, south, east, north):
    """True/False for readable WKB, None when the geometry is null or unreadable."""
    parts = decode_parts(blob)
    if parts is None:
        return None
    return any(polygon_meets_box(rings, west, south, east, north) for rings in parts)


def geojson_of(blob) -> str | None:
    parts = decode_parts(blob)
    if parts is None:
        return None

    def coords(rings):
        return [[[float(x), float(y)] for x, y in ring] for ring in rings]

    if len(parts) == 1:
        geom = {"type": "Polygon", "coordinates": coords(parts[0])}
    else:
        geom = {"type": "MultiPolygon", "coordinates": [coords(p) for p in parts]}
    return json.dumps(geom, separators=(",", ":"))


def part_boxes_of(blob):
    parts = decode_parts(blob)
    if parts is None:
        return None
    out = []
    for rings in parts:
        if not rings or len(rings[0]) == 0:
            continue
        outer = rings[0]
        out.append(
            {
                "xmin": float(outer[:, 0].min()),
                "ymin": float(outer[:, 1].min()),
                "xmax": float(outer[:, 0].max()),
                "ymax": float(outer[:, 1].max()),
            }
        )
    return out


# ---------------------------------------------------------------- Spark wrappers

BOX_TYPE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")])


@F.pandas_udf(T.BinaryType())
def _wkb_polygon_udf(lons: pd.Series, lats: pd.Series) -> pd.Series:
    return pd.Series(
        [None if lo is None else encode_polygon(lo, la) for lo, la in zip(lons, lats)], dtype=object
    )


def wkb_polygon(numbers: Column) -> Column:
    """WKB Polygon of a ring of (lat, lon) numbers, longitude first; null when
    the ring is null."""
    return F.when(numbers.isNotNull(), _wkb_polygon_udf(ring_lons(numbers), ring_lats(numbers)))


@F.pandas_udf(T.BooleanType())
def _meets_box_udf(blob: pd.Series, west: pd.Series, south: pd.Series, east: pd.Series, north: pd.Series) -> pd.Series:
    out = [
        geometry_meets_box(b, w, s, e, n)
        for b, w, s, e, n in zip(blob, west, south, east, north)
    ]
    return pd.Series(out, dtype=object)


def geometry_meets(blob: Column, west: Column, south: Column, east: Column, north: Column) -> Column:
    """Exact planar test of WKB geometry against a box; null when unreadable."""
    return _meets_box_udf(blob, west, south, east, north)


@F.pandas_udf(T.StringType())
def _geojson_udf(blob: pd.Series) -> pd.Series:
    return pd.Series([geojson_of(b) for b in blob], dtype=object)


def wkb_to_geojson(blob: Column) -> Column:
    return _geojson_udf(blob)


@F.pandas_udf(T.ArrayType(BOX_TYPE))
def _part_boxes_udf(blob: pd.Series) -> pd.Series:
    return pd.Series([part_boxes_of(b) for b in blob], dtype=object)


def wkb_part_boxes(blob: Column) -> Column:
    """Envelope of each polygon of a WKB geometry; null when unreadable."""
    return _part_boxes_udf(blob)


def wkb_of_geojson(text) -> bytes | None:
    """Little-endian WKB of a GeoJSON Polygon or MultiPolygon; None otherwise."""
    if text is None:
        return None
    try:
        geom = json.loads(text)
        kind = geom.get("type")
        if kind == "Polygon":
            polys = [geom["coordinates"]]
        elif kind == "MultiPolygon":
            polys = geom["coordinates"]
        else:
            return None
        chunks = []
        for rings in polys:
            chunks.append(struct.pack("<BII", 1, WKB_POLYGON, len(rings)))
            for ring in rings:
                pts = np.asarray(ring, dtype="<f8").reshape(-1, 2)
                chunks.append(struct.pack("<I", len(pts)) + pts.tobytes())
        if kind == "Polygon":
            return b"".join(chunks)
        return struct.pack("<BII", 1, WKB_MULTIPOLYGON, len(polys)) + b"".join(chunks)
    except (ValueError, TypeError, KeyError, AttributeError):
        return None


@F.pandas_udf(T.BinaryType())
def _geojson_wkb_udf(text: pd.Series) -> pd.Series:
    return pd.Series([wkb_of_geojson(t) for t in text], dtype=object)


def geojson_to_wkb(text: Column) -> Column:
    """WKB of GeoJSON text (Polygon or MultiPolygon); null otherwise."""
    return _geojson_wkb_udf(text)
