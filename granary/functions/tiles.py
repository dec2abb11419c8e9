"""Grid tiles in scene names and their position along a Hilbert curve.

A tile is a five-character MGRS 100 km square such as ``15TWN``: a two-digit
UTM zone, a latitude band letter, a column letter and a row letter. The monthly
archive stores scenes ordered by the Hilbert key of the tile's south-west
corner, so neighbouring tiles land in neighbouring row groups.

Everything here is a built-in Spark expression evaluated per row: no lookup
table is joined or broadcast and no Python runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tile as it appears in a scene name or URL: ".T" + zone digits + three letters + ".".
TILE_PATTERN = r"\.T([0-9]{2}[A-Z]{3})\."

# Order of the Hilbert curve: 2**14 cells per axis.
HILBERT_ORDER = 14
HILBERT_SIDE = 1 << HILBERT_ORDER
# Key given to a missing or undecodable tile; sorts after every real key.
NO_TILE_KEY = 1 << (2 * HILBERT_ORDER)

# MGRS letter sets. Latitude bands, south to north:
BAND_LETTERS = "CDEFGHJKLMNPQRSTUVWX"
# Column letters of a 100 km square; set chosen by (zone - 1) % 3.
COLUMN_SETS = ("ABCDEFGH", "JKLMNPQR", "STUVWXYZ")
# Row letters of a 100 km square, repeating every 2,000 km.
ROW_LETTERS = "ABCDEFGHJKLMNPQRSTUV"
# Per latitude band (same order as BAND_LETTERS): the smallest northing of the
# band in units of 100 km, modulo 2,000 km. The row letter picks the cycle.
BAND_MIN_NORTHING = (11, 20, 28, 37, 46, 55, 64, 73, 82, 91, 0, 8, 17, 26, 35, 44, 53, 62, 70, 79)

# WGS84 ellipsoid and UTM projection constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0


def tile_of(text: Column) -> Column:
    """First tile found in ``text`` (scene id or URL), else null."""
    return F.nullif(F.regexp_extract(text, TILE_PATTERN, 1), F.lit(""))


def _letter_index(letters: str, letter: Column) -> Column:
    """0-based position of ``letter`` in ``letters``; -1 when absent."""
    return F.instr(F.lit(letters), letter) - 1


def _krueger_series():
    """Coefficients of the inverse transverse Mercator series (third order)."""
    n = WGS84_F / (2 - WGS84_F)
    rectifying_radius = WGS84_A / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    beta = (
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96,
        n**2 / 48 + n**3 / 15,
        17 * n**3 / 480,
    )
    delta = (
        2 * n - 2 * n**2 / 3 - 2 * n**3,
        7 * n**2 / 3 - 8 * n**3 / 5,
        56 * n**3 / 15,
    )
    return rectifying_radius, beta, delta


def _stage(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns in one projection. Keeping each step in its own projection
    lets later steps refer to earlier results instead of repeating them."""
    return df.select("*", *[c.alias(n) for n, c in cols.items()])


def with_tile_corner(df: DataFrame, tile_col: str, lat_col: str = "_lat", lon_col: str = "_lon") -> DataFrame:
    """Add the WGS84 latitude and longitude of the tile's south-west corner.

    Both are null when the tile does not decode: zone outside 1..60, or a
    band, column or row letter outside its set. The northing comes from the
    band's smallest northing and the 2,000 km row-letter cycle; the inverse
    transverse Mercator projection uses the third-order Krueger series on the
    WGS84 ellipsoid. Longitude is the zone's central meridian plus an offset,
    added last so that a point on the meridian gets the meridian exactly.
    """
    tile = F.col(tile_col)
    df = _stage(
        df,
        _zone=F.substring(tile, 1, 2).try_cast("int"),
        _band=F.substring(tile, 3, 1),
        _col=F.substring(tile, 4, 1),
        _row=F.substring(tile, 5, 1),
        _len=F.length(tile),
    )
    zone = F.col("_zone")
    set_idx = F.pmod(zone - 1, F.lit(3))
    col_pos = (
        F.when(set_idx == 0, F.instr(F.lit(COLUMN_SETS[0]), F.col("_col")))
        .when(set_idx == 1, F.instr(F.lit(COLUMN_SETS[1]), F.col("_col")))
        .otherwise(F.instr(F.lit(COLUMN_SETS[2]), F.col("_col")))
    )
    df = _stage(
        df,
        _band_idx=_letter_index(BAND_LETTERS, F.col("_band")),
        _col_pos=col_pos,
        _row_idx=_letter_index(ROW_LETTERS, F.col("_row")),
    )
    valid = (
        zone.between(1, 60) & (F.col("_len") == 5) & (F.col("_band_idx") >= 0)
        & (F.col("_col_pos") >= 1) & (F.col("_row_idx") >= 0)
    )
    band_min = F.get(F.array(*[F.lit(v) for v in BAND_MIN_NORTHING]), F.col("_band_idx"))
    df = _stage(df, _valid=valid, _band_min=band_min)
    row_cycle = F.when(zone % 2 == 0, F.col("_row_idx") - 5).otherwise(F.col("_row_idx"))
    northing = (F.col("_band_min") + F.pmod(row_cycle - F.col("_band_min"), F.lit(20))).cast("double") * 100000.0
    northing = F.when(F.col("_band") < F.lit("N"), northing - UTM_FALSE_NORTHING_SOUTH).otherwise(northing)
    radius, beta, delta = _krueger_series()
    df = _stage(
        df,
        _xi=F.when(F.col("_valid"), northing / F.lit(UTM_SCALE * radius)),
        _eta=F.when(
            F.col("_valid"),
            (F.col("_col_pos").cast("double") * 100000.0 - F.lit(UTM_FALSE_EASTING)) / F.lit(UTM_SCALE * radius),
        ),
    )
    xi, eta = F.col("_xi"), F.col("_eta")
    xi_p, eta_p = xi, eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(2 * j) * xi) * F.cosh(F.lit(2 * j) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(2 * j) * xi) * F.sinh(F.lit(2 * j) * eta)
    df = _stage(df, _xi_p=xi_p, _eta_p=eta_p)
    df = _stage(df, _chi=F.asin(F.sin(F.col("_xi_p")) / F.cosh(F.col("_eta_p"))))
    phi = F.col("_chi")
    for j, d in enumerate(delta, start=1):
        phi = phi + F.lit(d) * F.sin(F.lit(2 * j) * F.col("_chi"))
    lon = F.degrees(F.atan2(F.sinh(F.col("_eta_p")), F.cos(F.col("_xi_p")))) + (zone * 6 - 183)
    df = _stage(df, **{lat_col: F.degrees(phi), lon_col: lon})
    temps = ["_zone", "_band", "_col", "_row", "_len", "_band_idx", "_col_pos", "_row_idx",
             "_valid", "_band_min", "_xi", "_eta", "_xi_p", "_eta_p", "_chi"]
    return df.drop(*temps)


def grid_cell(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Integer cell of a point on the 2**14 x 2**14 grid, clamped to the grid."""
    top = HILBERT_SIDE - 1
    # greatest/least skip nulls, so an undecoded point is kept null explicitly.
    x = F.greatest(F.lit(0), F.least(F.lit(top), F.floor((lon + 180.0) / 360.0 * HILBERT_SIDE)))
    y = F.greatest(F.lit(0), F.least(F.lit(top), F.floor((lat + 90.0) / 180.0 * HILBERT_SIDE)))
    known = lat.isNotNull() & lon.isNotNull()
    return F.when(known, x).cast("long"), F.when(known, y).cast("long")


def hilbert_distance(x: Column, y: Column) -> Column:
    """Distance of cell (x, y) along the order-14 Hilbert curve.

    (0,0) is 0, (1,0) 1, (1,1) 2, (0,1) 3 and (2**14-1, 0) the last cell. One
    fold over the bits, most significant first: add the quadrant's offset, then
    rotate the coordinates into that quadrant's frame. ``x`` and ``y`` should
    be plain column references.
    """
    top = HILBERT_SIDE - 1
    start = F.struct(
        F.lit(0).cast("long").alias("d"), x.cast("long").alias("x"), y.cast("long").alias("y")
    )

    def step(acc, s):
        rx = F.when((acc["x"].bitwiseAND(s)) > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
        ry = F.when((acc["y"].bitwiseAND(s)) > 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
        d = acc["d"] + s * s * (F.lit(3).cast("long") * rx).bitwiseXOR(ry)
        flip = (ry == 0) & (rx == 1)
        fx = F.when(flip, F.lit(top) - acc["x"]).otherwise(acc["x"])
        fy = F.when(flip, F.lit(top) - acc["y"]).otherwise(acc["y"])
        nx = F.when(ry == 0, fy).otherwise(fx)
        ny = F.when(ry == 0, fx).otherwise(fy)
        return F.struct(d.alias("d"), nx.alias("x"), ny.alias("y"))

    # One element per bit, most significant first: 2**13, 2**12, ..., 1.
    bits = F.array(*[F.lit(1 << b).cast("long") for b in range(HILBERT_ORDER - 1, -1, -1)])
    folded = F.aggregate(bits, start, step, lambda acc: acc["d"])
    return F.when(x.isNotNull() & y.isNotNull(), folded)


def with_hilbert_key(df: DataFrame, tile_col: str = "tile", out_col: str = "hilbert") -> DataFrame:
    """Add the Hilbert key of each tile's south-west corner; ``NO_TILE_KEY``
    when the tile is null or does not decode."""
    df = with_tile_corner(df, tile_col, "_lat", "_lon")
    x, y = grid_cell(F.col("_lat"), F.col("_lon"))
    df = _stage(df, _x=x, _y=y)
    key = F.coalesce(hilbert_distance(F.col("_x"), F.col("_y")), F.lit(NO_TILE_KEY).cast("long"))
    return _stage(df, **{out_col: key}).drop("_lat", "_lon", "_x", "_y")


def corner_in_python(tile: str) -> tuple[float, float] | None:
    """Plain-Python twin of :func:`tile_corner`, used to test the expression."""
    if len(tile) != 5 or not tile[:2].isdigit():
        return None
    zone = int(tile[:2])
    band, column, row = tile[2], tile[3], tile[4]
    if not 1 <= zone <= 60 or band not in BAND_LETTERS or row not in ROW_LETTERS:
        return None
    cols = COLUMN_SETS[(zone - 1) % 3]
    if column not in cols:
        return None
    band_min = BAND_MIN_NORTHING[BAND_LETTERS.index(band)]
    r = ROW_LETTERS.index(row) - (5 if zone % 2 == 0 else 0)
    northing = (band_min + (r - band_min) % 20) * 100000.0
    if band < "N":
        northing -= UTM_FALSE_NORTHING_SOUTH
    easting = (cols.index(column) + 1) * 100000.0
    radius, beta, delta = _krueger_series()
    xi = northing / (UTM_SCALE * radius)
    eta = (easting - UTM_FALSE_EASTING) / (UTM_SCALE * radius)
    xi_p = xi - sum(b * math.sin(2 * j * xi) * math.cosh(2 * j * eta) for j, b in enumerate(beta, 1))
    eta_p = eta - sum(b * math.cos(2 * j * xi) * math.sinh(2 * j * eta) for j, b in enumerate(beta, 1))
    chi = math.asin(math.sin(xi_p) / math.cosh(eta_p))
    phi = chi + sum(d * math.sin(2 * j * chi) for j, d in enumerate(delta, 1))
    return math.degrees(phi), math.degrees(math.atan2(math.sinh(eta_p), math.cos(xi_p))) + (6 * zone - 183)
