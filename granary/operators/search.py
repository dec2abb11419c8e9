"""Searching the archive by box and time, as users query it.

A match needs the collection, a datetime inside a closed range and a
footprint meeting the box. Footprints are tested exactly (planar polygons,
boundary contact included); a row whose WKB is missing or unreadable falls
back to its bbox, which may wrap the antimeridian.

Many searches at once are joined to the archive on (collection, month of
datetime, coarse grid cell), so each search only meets the items near it in
space and time; the exact test runs on those candidates only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions.geometry import box_intersects, geometry_meets, wkb_part_boxes
from granary.functions.text import iso_instant
from granary.sources.tables import Tables

BOX_COLUMNS = ("west", "south", "east", "north")
# Edge of the grid cells used to pair searches with nearby items, degrees.
JOIN_CELL_DEGREES = 5.0


def box_error(west: Column, south: Column, east: Column, north: Column) -> Column:
    """First failing box rule, else null. NaN fails its range check."""
    def outside(v, lo, hi):
        return ~F.coalesce(v.between(lo, hi) & ~F.isnan(v), F.lit(False))

    return (
        F.when(west.isNull() | south.isNull() | east.isNull() | north.isNull(), "incomplete")
        .when(outside(west, -180, 180), "min_lon")
        .when(outside(east, -180, 180), "max_lon")
        .when(outside(south, -90, 90), "min_lat")
        .when(outside(north, -90, 90), "max_lat")
        .when(west >= east, "lon_order")
        .when(south >= north, "lat_order")
    )


def validate_boxes(searches: DataFrame, strict: bool = False) -> DataFrame:
    """(search_id, error) per search request. With ``strict`` the first bad
    box fails the query instead."""
    error = box_error(*[F.col(c) for c in BOX_COLUMNS])
    if strict:
        error = F.when(error.isNotNull(), F.raise_error(F.concat(F.lit("invalid box: "), error)))
    return searches.select("search_id", error.alias("error"))


def time_range(text: Column) -> tuple[Column, Column]:
    """Start and end of a 'start/end' ISO 8601 range; null when malformed."""
    parts = F.split(text, "/")
    ok = F.size(parts) == 2
    return F.when(ok, iso_instant(F.get(parts, 0))), F.when(ok, iso_instant(F.get(parts, 1)))


def footprint_matches(rows: DataFrame, west, south, east, north) -> Column:
    """Exact footprint test, falling back to the bbox for unreadable WKB."""
    exact = geometry_meets(F.col("geometry"), west, south, east, north)
    b = F.col("bbox")
    by_box = box_intersects(b["xmin"], b["ymin"], b["xmax"], b["ymax"], west, south, east, north)
    return F.coalesce(exact, by_box, F.lit(False))


def search_items(archive_rows: DataFrame, collection: str, box, start: str, end: str) -> DataFrame:
    """Rows of one collection with datetime in [start, end] whose footprint
    meets the box. The collection and time filters reach the Parquet scan."""
    west, south, east, north = [F.lit(float(v)) for v in box]
    lo, hi = iso_instant(F.lit(start)), iso_instant(F.lit(end))
    cand = archive_rows.where((F.col("collection") == collection) & F.col("datetime").between(lo, hi))
    return cand.where(footprint_matches(cand, west, south, east, north)).select(
        "id", "collection", "datetime", "year", "month"
    )


def clear_scene_search(
    archive_rows: DataFrame, collection: str, box, start: str, end: str, max_cloud: float
) -> DataFrame:
    """Distinct scenes matching the search with cloud cover at most the limit;
    per scene the least cloudy, then earliest, matching row."""
    west, south, east, north = [F.lit(float(v)) for v in box]
    lo, hi = iso_instant(F.lit(start)), iso_instant(F.lit(end))
    cand = archive_rows.where(
        (F.col("collection") == collection)
        & F.col("datetime").between(lo, hi)
        & (F.col("eo_cloud_cover") <= max_cloud)
    )
    hits = cand.where(footprint_matches(cand, west, south, east, north))
    best = hits.groupBy("collection", "id").agg(
        F.min(F.struct("eo_cloud_cover", "datetime")).alias("b")
    )
    return best.select("collection", "id", "b.datetime", "b.eo_cloud_cover")


# ------------------------------------------------------------------ many searches

def valid_requests(searches: DataFrame) -> DataFrame:
    """Searches with a valid box and time range, with parsed bounds."""
    start, end = time_range(F.col("datetime"))
    checked = searches.select(
        "search_id", "collection_id", *BOX_COLUMNS,
        box_error(*[F.col(c) for c in BOX_COLUMNS]).alias("_box_error"),
        start.alias("start"), end.alias("end"),
    )
    return checked.where(
        F.col("_box_error").isNull() & F.col("start").isNotNull() & F.col("end").isNotNull()
        & (F.col("start") <= F.col("end"))
    ).drop("_box_error")


def _cell_range(lo: Column, hi: Column, size: float) -> Column:
    a = F.floor(lo / size).cast("int")
    z = F.floor(hi / size).cast("int")
    return F.sequence(a, z)


def _item_cells(archive_rows: DataFrame, size: float) -> DataFrame:
    """Candidate keys of each dated archive row: (collection, month, cell)."""
    rows = archive_rows.where(F.col("datetime").isNotNull() & F.col("collection").isNotNull())
    rows = rows.select("collection", "id", "datetime", "geometry", "bbox", wkb_part_boxes(F.col("geometry")).alias("_parts"))
    b = F.col("bbox")
    wrapped = F.array(
        F.struct(b["xmin"].alias("xmin"), b["ymin"].alias("ymin"), F.lit(180.0).alias("xmax"), b["ymax"].alias("ymax")),
        F.struct(F.lit(-180.0).alias("xmin"), b["ymin"].alias("ymin"), b["xmax"].alias("xmax"), b["ymax"].alias("ymax")),
    )
    from_bbox = F.when(
        b.isNotNull() & b["xmin"].isNotNull() & b["xmax"].isNotNull() & b["ymin"].isNotNull() & b["ymax"].isNotNull(),
        F.when(b["xmin"] > b["xmax"], wrapped).otherwise(
            F.array(F.struct(b["xmin"].alias("xmin"), b["ymin"].alias("ymin"), b["xmax"].alias("xmax"), b["ymax"].alias("ymax")))
        ),
    )
    boxes = rows.select("*", F.explode(F.coalesce(F.col("_parts"), from_bbox)).alias("_b"))
    cells = boxes.select(
        "collection", "id", "datetime", "geometry", "bbox",
        F.explode(_cell_range(F.col("_b.xmin"), F.col("_b.xmax"), size)).alias("_cx"),
        "_b",
    ).select(
        "collection", "id", "datetime", "geometry", "bbox", "_cx",
        F.explode(_cell_range(F.col("_b.ymin"), F.col("_b.ymax"), size)).alias("_cy"),
    )
    return cells.withColumn("_m", F.trunc(F.to_date("datetime"), "month"))


def matching_rows(
    searches: DataFrame, archive_rows: DataFrame, cell_degrees: float = JOIN_CELL_DEGREES, keep: tuple[str | Column, ...] = ()
) -> DataFrame:
    """(search_id, id, datetime) and the ``keep`` columns of every archive row that a
    valid request matches. A row can appear several times for one request."""
    reqs = valid_requests(searches).where(F.col("collection_id").isNotNull())
    months = F.sequence(
        F.trunc(F.to_date("start"), "month"), F.trunc(F.to_date("end"), "month"), F.expr("INTERVAL 1 MONTH")
    )
    req_keys = reqs.select(
        "*",
        F.explode(months).alias("_m"),
    ).select(
        "*", F.explode(_cell_range(F.col("west"), F.col("east"), cell_degrees)).alias("_cx")
    ).select(
        "*", F.explode(_cell_range(F.col("south"), F.col("north"), cell_degrees)).alias("_cy")
    )
    items = _item_cells(archive_rows, cell_degrees)
    pairs = req_keys.join(
        items,
        (req_keys["collection_id"] == items["collection"])
        & (req_keys["_m"] == items["_m"])
        & (req_keys["_cx"] == items["_cx"])
        & (req_keys["_cy"] == items["_cy"]),
    ).where(F.col("datetime").between(F.col("start"), F.col("end")))
    # A pair can meet in a few cells (a handful at most for boxes of a few
    # degrees); the grouping below collapses those repeats, so no shuffle of
    # geometry is needed before the exact test.
    pairs = pairs.select("search_id", "id", "datetime", "geometry", "bbox", *BOX_COLUMNS, *keep)
    hits = pairs.where(footprint_matches(pairs, *[F.col(c) for c in BOX_COLUMNS]))
    return hits.select("search_id", "id", "datetime", *keep)


def search_requests(searches: DataFrame, archive_rows: DataFrame, cell_degrees: float = JOIN_CELL_DEGREES) -> DataFrame:
    """(search_id, id, datetime) per valid request and matching item, with
    the least datetime among the item's matching rows."""
    return matching_rows(searches, archive_rows, cell_degrees).groupBy("search_id", "id").agg(F.min("datetime").alias("datetime"))


def search_counts(searches: DataFrame, archive_rows: DataFrame) -> DataFrame:
    """Per search request: its error, or the number of distinct items matched."""
    start, end = time_range(F.col("datetime"))
    bad_time = start.isNull() | end.isNull() | (start > end)
    errors = searches.select(
        "search_id",
        F.coalesce(
            box_error(*[F.col(c) for c in BOX_COLUMNS]), F.when(bad_time, F.lit("bad_datetime"))
        ).alias("error"),
    )
    counts = search_requests(searches, archive_rows).groupBy("search_id").agg(
        F.count_distinct("id").alias("_n")
    )
    joined = errors.join(counts, "search_id", "left")
    return joined.select(
        "search_id", "error",
        F.when(F.col("error").isNull(), F.coalesce("_n", F.lit(0))).cast("bigint").alias("n_items"),
    )


def count_in_range(archive_rows: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows per collection with datetime in [lo, hi]; 0 when none."""
    inside = F.col("datetime").between(iso_instant(F.lit(lo)), iso_instant(F.lit(hi)))
    return archive_rows.groupBy("collection").agg(F.count_if(inside).alias("n"))


# ------------------------------------------------------------------ jobs over a table folder

DEFAULT_BOX = (5.0, 44.0, 12.0, 50.0)


def search_items_job(spark, root):
    return search_items(
        Tables(spark, root).archive_items, "LND30_2.0", DEFAULT_BOX,
        "2024-01-10T00:00:00Z", "2024-01-20T23:59:59Z",
    )


def clear_scene_search_job(spark, root):
    return clear_scene_search(
        Tables(spark, root).archive_items, "LND30_2.0", DEFAULT_BOX,
        "2024-01-10T00:00:00Z", "2024-01-20T23:59:59Z", 20.0,
    )


def validate_boxes_job(spark, root):
    return validate_boxes(Tables(spark, root).searches)


def search_requests_job(spark, root):
    t = Tables(spark, root)
    return search_requests(t.searches, t.archive_items)


def search_counts_job(spark, root):
    t = Tables(spark, root)
    return search_counts(t.searches, t.archive_items)


def count_in_range_job(spark, root):
    return count_in_range(Tables(spark, root).archive_items, "2024-01-01T00:00:00Z", "2024-01-31T23:59:59Z")


def search_file_pruning(searches: DataFrame, archive_rows: DataFrame) -> DataFrame:
    """Per valid search: the collection's data files, how many of them a scan
    pruned by datetime bounds must open (bounds overlapping the range, or
    unknown), and the rows in those files."""
    files = archive_rows.groupBy(F.col("collection").alias("collection_id"), "source_file").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("datetime").alias("_lo"), F.max("datetime").alias("_hi")
    )
    reqs = valid_requests(searches).select("search_id", "collection_id", "start", "end")
    pairs = reqs.join(files, "collection_id")
    opens = F.col("_lo").isNull() | ((F.col("_hi") >= F.col("start")) & (F.col("_lo") <= F.col("end")))
    agg = pairs.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(opens).alias("n_opened"),
        F.coalesce(F.sum(F.when(opens, F.col("_rows"))), F.lit(0)).cast("bigint").alias("rows_opened"),
    )
    return reqs.select("search_id").join(agg, "search_id", "left").select(
        "search_id",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_opened", F.lit(0)).cast("bigint").alias("n_opened"),
        F.coalesce("rows_opened", F.lit(0)).cast("bigint").alias("rows_opened"),
    )


def search_file_pruning_job(spark, root):
    t = Tables(spark, root)
    return search_file_pruning(t.searches, t.archive_items)


def download_list(searches: DataFrame, archive_rows: DataFrame) -> DataFrame:
    """The files that each valid request needs, with size and checksum: one row per
    asset with an address among the matching archive rows, repeats dropped."""
    assets = F.col("assets")
    files = F.array(*[
        F.struct(F.lit(k).alias("asset"), *[assets[k][c].alias(c) for c in ("href", "file_size", "file_checksum")])
        for k in archive_rows.schema["assets"].dataType.names
    ])
    # The match carries a row's key; its files are joined afterwards, so wide rows are not copied per grid cell.
    # The footprint is part of the key, as a scene may be stored again with another one.
    shape = F.xxhash64("geometry", "bbox").alias("shape")
    key = F.xxhash64("collection", "datetime", "shape").alias("stored")
    hits = matching_rows(searches, archive_rows, keep=("collection", shape)).select("search_id", "id", key)
    hits = hits.repartition("id")  # serves the grouping and the join
    hits = hits.groupBy("search_id", "id").agg(F.collect_set("stored").alias("hit"))
    listed = F.struct(key, F.filter(files, lambda f: f["href"].isNotNull()).alias("files"))
    scenes = archive_rows.withColumn("shape", shape).groupBy("id").agg(F.collect_set(listed).alias("rows"))
    # All stored rows of a scene are together, so repeats are dropped before the list of files is spread out.
    wanted = F.filter("rows", lambda r: F.array_contains("hit", r["stored"]))
    found = hits.join(scenes, "id").select("search_id", "id", F.explode(F.array_distinct(F.flatten(wanted["files"]))).alias("f"))
    return found.select("search_id", "id", "f.asset", "f.href", "f.file_size", "f.file_checksum")


def download_list_job(spark, root):
    t = Tables(spark, root)
    return download_list(t.searches, t.archive_items)
