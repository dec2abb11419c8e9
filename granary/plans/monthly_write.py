"""Build and write a month of the archive from the link cache.

For each cached entry of the month the stored document is resolved; every
entry whose document fetched becomes one archive row (repeats kept), with
``collection`` set to the cache's collection id. A month is a data file, with rows in
Hilbert order of their tiles. It gets its published name last, which marks the month as
complete.
"""

from __future__ import annotations

import uuid

from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.geometry import geojson_to_wkb
from granary.functions.text import iso_instant
from granary.functions.tiles import tile_of, with_hilbert_key
from granary.operators.archive import PROPERTY_COLUMNS
from granary.operators.fetch import document_outcomes, text_field
from granary.operators.linkcache import month_completeness
from granary.settings import shared_dir
from granary.plans.store import store_listing
from granary.sources.geoparquet import merged_schema, read_data_files, read_footers, write_data_files
from granary.sources.store import ARCHIVE_VERSION, data_path, file_system, link_files, month_of

#: Rows of a data file at most, about a gigabyte.
FILE_ROWS = 500_000

ASSET_TYPE = (
    "map<string,struct<href:string,type:string,title:string,roles:array<string>,"
    "`file:checksum`:string,`file:size`:bigint>>"
)


class IncompleteMonthError(RuntimeError):
    """A month's daily link files are not exactly the expected days."""


def document_rows(docs: DataFrame) -> DataFrame:
    """Archive columns of parsed documents (variant column ``doc``).

    Properties without a column of their own are kept in ``other_properties``,
    as pairs of name (``key``) and JSON text (``value``). ``assets`` is a map here; :func:`write_months` turns
    it into a struct.
    """
    d = F.col("doc")

    def prop(key, kind):
        return F.try_variant_get(d, f"$.properties['{key}']", kind)

    bbox = F.try_variant_get(d, "$.bbox", "array<double>")
    assets = F.try_variant_get(d, "$.assets", ASSET_TYPE)
    assets = F.transform_values(
        assets,
        lambda k, v: F.struct(
            v["href"].alias("href"), v["type"].alias("type"), v["title"].alias("title"),
            v["roles"].alias("roles"), v["file:checksum"].alias("file_checksum"),
            v["file:size"].alias("file_size"),
        ),
    )
    software = F.struct(
        prop("processing:software", "map<string,string>")["Atmospheric Correction"].alias("atmospheric_correction"),
        prop("processing:software", "map<string,string>")["Cloud Masking"].alias("cloud_masking"),
    )
    named = [*PROPERTY_COLUMNS.values(), "processing:software"]
    others = F.map_filter(F.try_variant_get(d, "$.properties", "map<string,variant>"), lambda k, v: ~k.isin(named))
    has_software = prop("processing:software", "variant").isNotNull()
    return docs.select(
        "*",
        text_field(d, "id").alias("id"),
        text_field(d, "stac_version").alias("stac_version"),
        F.try_variant_get(d, "$.stac_extensions", "array<string>").alias("stac_extensions"),
        iso_instant(prop("datetime", "string")).alias("datetime"),
        iso_instant(prop("start_datetime", "string")).alias("start_datetime"),
        iso_instant(prop("end_datetime", "string")).alias("end_datetime"),
        iso_instant(prop("created", "string")).alias("created"),
        iso_instant(prop("updated", "string")).alias("updated"),
        prop("platform", "string").alias("platform"),
        prop("instruments", "array<string>").alias("instruments"),
        prop("eo:cloud_cover", "double").alias("eo_cloud_cover"),
        prop("proj:epsg", "bigint").alias("proj_epsg"),
        prop("proj:shape", "array<bigint>").alias("proj_shape"),
        prop("proj:transform", "array<double>").alias("proj_transform"),
        F.when(has_software, software).alias("processing_software"),
        prop("view:sun_elevation", "double").alias("view_sun_elevation"),
        F.map_entries(F.transform_values(others, lambda k, v: F.to_json(v))).alias("other_properties"),
        geojson_to_wkb(F.to_json(F.try_variant_get(d, "$.geometry", "variant"))).alias("geometry"),
        F.when(
            F.size(bbox) == 4,
            F.struct(
                F.get(bbox, 0).alias("xmin"), F.get(bbox, 1).alias("ymin"),
                F.get(bbox, 2).alias("xmax"), F.get(bbox, 3).alias("ymax"),
            ),
        ).alias("bbox"),
        F.try_variant_get(d, "$.links", "array<struct<href:string,rel:string,type:string>>").alias("links"),
        assets.alias("assets"),
    )


ARCHIVE_COLUMNS = [
    "id", "stac_version", "stac_extensions", "collection", "datetime", "start_datetime", "end_datetime",
    "created", "updated", "platform", "instruments", "eo_cloud_cover", "proj_epsg", "proj_shape",
    "proj_transform", "processing_software", "view_sun_elevation", "other_properties", "geometry", "bbox", "links", "assets",
]


def build_month_rows(
    entries: DataFrame, item_docs: DataFrame, distinct_urls: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(rows, outcomes) for cached entries (collection_id, day, pos, url).

    A scene spanning midnight is cached on both days and so becomes two rows;
    ``distinct_urls`` keeps only its first entry per collection month (by day,
    then position).

    ``rows``: one archive row per entry whose document fetched, with year,
    month (of the cached day), day, pos and hilbert for ordering.
    ``outcomes``: every entry with ``ok`` and ``error``.
    """
    if distinct_urls:
        from granary.operators.common import pick_one

        keyed = entries.withColumn("_y", F.year("day")).withColumn("_m", F.month("day"))
        entries = pick_one(keyed, ["collection_id", "_y", "_m", "url"], [F.col("day"), F.col("pos")], ["day", "pos"]).drop("_y", "_m")
    resolved = document_outcomes(item_docs, with_doc=True, urls=entries)
    joined = entries.join(resolved, "url", "left").withColumn(
        "error", F.when(F.col("attempts").isNull(), F.lit("missing")).otherwise(F.col("error"))
    )
    outcomes = joined.select(
        "collection_id", "day", "pos", "url", F.col("error").isNull().alias("ok"), "error"
    )
    good = joined.where(F.col("error").isNull()).select(
        "collection_id", "day", "pos", "url", "doc"
    )
    rows = document_rows(good).withColumn("collection", F.col("collection_id"))
    rows = with_hilbert_key(rows.withColumn("tile", tile_of(F.col("url"))), "tile", "hilbert")
    rows = rows.select(
        *ARCHIVE_COLUMNS,
        F.year("day").alias("year"), F.month("day").alias("month"), "day", "pos", "hilbert",
    )
    return rows, outcomes


def check_complete(link_listing: DataFrame, collections: DataFrame, months: DataFrame) -> DataFrame:
    """Completeness of the given (collection_id, year, month) rows; months with
    no day file at all are incomplete too."""
    report = month_completeness(link_listing, collections)
    return months.join(report, ["collection_id", "year", "month"], "left").select(
        "collection_id", "year", "month", F.coalesce("complete", F.lit(False)).alias("complete")
    )


def with_asset_struct(rows: DataFrame) -> DataFrame:
    """``assets`` as a struct with one field per asset key in lower case. The keys
    are the products' band names, few for any number of rows. Rows without any
    asset at all lose the column."""
    found = rows.select(F.explode(F.map_keys("assets")).alias("key")).distinct().collect()
    spellings: dict[str, list[str]] = {}
    for key in sorted(r["key"] for r in found):
        spellings.setdefault(key.lower(), []).append(key)
    if not spellings:
        return rows.drop("assets")
    fields = [F.coalesce(*[F.try_element_at("assets", F.lit(k)) for k in keys]).alias(name) for name, keys in spellings.items()]
    return rows.withColumn("assets", F.when(F.col("assets").isNotNull(), F.struct(*fields)))


def _month_paths(months: list, store_root: str) -> list[str]:
    """Where the file of each month goes: its published name or, if that is taken, the
    same name in a new version folder, as data files never change."""
    filesystem, base = file_system(store_root)
    named = [f"{m['collection']}/year={m['year']}/month={m['month']}/{m['collection']}-{m['year']}-{m['month']}.parquet" for m in months]
    infos = filesystem.get_file_info([f"{base}/{ARCHIVE_VERSION}/{n}" for n in named]) if named else []
    again = f"versions/{uuid.uuid4().hex}"
    taken = lambda name: f"{ARCHIVE_VERSION}/{name.replace('/', f'/{again}/', 1)}"
    return [taken(n) if i.type != FileType.NotFound else f"{ARCHIVE_VERSION}/{n}" for n, i in zip(named, infos, strict=True)]


def write_months(rows: DataFrame, store_root: str, file_rows: int = FILE_ROWS, asset_columns: bool = True) -> list[str]:
    """Write rows (with ``collection``, ``year``, ``month``) as one data file per
    collection and month, in the order of the curve key ``hilbert``, then ``day`` and
    ``pos``. Returns the files' paths; publishing makes them part of the archive.

    A month of more than ``file_rows`` rows is cut along the curve into several files, each
    written by a task of its own. The month's published name comes last and marks the
    month as complete. ``asset_columns`` turns the map of assets into a column for each."""
    keys = ["collection", "year", "month"]
    shared_dir(rows.sparkSession)
    rows = rows.checkpoint()  # documents are resolved and parsed once, a live fetch too
    months = rows.groupBy(*keys).count().collect()  # a row for each month
    large = [m for m in months if m["count"] > file_rows]
    cuts = {}
    if large:
        shares = [k / 1000 for k in range(1, 1000)]
        of_large = rows.join(F.broadcast(rows.sparkSession.createDataFrame(large).select(*keys)), keys)
        cuts = {tuple(r[k] for k in keys): r["at"] for r in of_large.groupBy(*keys).agg(F.percentile_approx("hilbert", shares).alias("at")).collect()}
    targets = []
    for m, path in zip(months, _month_paths(months, store_root), strict=True):
        n = min(-(-m["count"] // file_rows), 1000)
        targets.append((*(m[k] for k in keys), path, [cuts[tuple(m[k] for k in keys)][1000 * k // n - 1] for k in range(1, n)]))
    schema = "collection string, year int, month int, path string, _cuts array<long>"
    part = F.size(F.filter("_cuts", lambda c: c < F.col("hilbert")))
    name = F.when(part == 0, F.col("path")).otherwise(F.regexp_replace("path", r"\.parquet$", F.concat(F.lit("-part"), part, F.lit(".parquet"))))
    placed = (with_asset_struct(rows) if asset_columns else rows).join(F.broadcast(rows.sparkSession.createDataFrame(targets, schema)), keys)
    return write_data_files(placed.withColumn("path", name).drop("_cuts"), store_root, ["hilbert", "day", "pos"])


def write_monthly_archive(
    spark,
    link_entries: DataFrame,
    item_docs: DataFrame,
    listing: DataFrame,
    collections: DataFrame,
    store_root: str,
    collection_id: str,
    year: int,
    month: int,
    require_complete: bool = False,
    skip_existing: bool = False,
) -> DataFrame:
    """Write one collection month from its cached entries and return the
    rows written (empty when skipped or when no entry fetched).

    ``skip_existing`` skips a month whose data file is listed or lies under the root;
    ``require_complete`` raises :class:`IncompleteMonthError` unless the
    month's day files are exactly the expected days.
    """
    cols = ["collection", "year", "month", "id", "datetime"]
    target = F.col("collection_id") == collection_id
    if skip_existing:
        path = data_path(F.lit(collection_id), F.lit(year), F.lit(month))
        known = listing.select("path").union(store_listing(spark, store_root).select("path"))
        if known.where(F.col("path") == path).limit(1).count():
            return spark.createDataFrame([], "collection string, year int, month int, id string, datetime timestamp")
    files = link_files(listing).where(target & (F.year("day") == year) & (F.month("day") == month))
    if require_complete:
        months = spark.createDataFrame([(collection_id, year, month)], "collection_id string, year int, month int")
        if not check_complete(link_files(listing), collections, months).first()["complete"]:
            raise IncompleteMonthError(f"{collection_id} {year}-{month}: daily link files are incomplete")
    entries = link_entries.join(files.select("path"), "path", "left_semi").select("collection_id", "day", "pos", "url")
    rows, _ = build_month_rows(entries, item_docs)
    paths = write_months(rows, store_root)
    if not paths:
        return spark.createDataFrame([], "collection string, year int, month int, id string, datetime timestamp")
    footers = read_footers(spark.createDataFrame([(p,) for p in paths], "path string"), store_root)
    return read_data_files(spark, store_root, paths, merged_schema(footers)).select(*cols)


def export_geoparquet(archive_rows: DataFrame, store_root: str) -> DataFrame:
    """Write archive rows as GeoParquet, a file for each collection and month in the order
    of the curve key of the tile in their ``id``. Returns what each file's footer declares:
    ``n_rows``, and ``encoding``, ``geometry_types`` and ``bbox`` of its geometries.
    Unreadable geometries become null."""
    spark = archive_rows.sparkSession
    rows = with_hilbert_key(archive_rows.drop("source_file").withColumn("_tile", tile_of(F.col("id"))), "_tile", "_hilbert")
    rows = rows.withColumn("path", data_path(F.col("collection"), F.col("year"), F.col("month")))
    paths = write_data_files(rows, store_root, ["_hilbert", "_tile"])
    footers = read_footers(spark.createDataFrame([(p,) for p in paths], "path string"), store_root)
    collection = F.split_part("path", F.lit("/"), F.lit(2)).alias("collection")
    return footers.select(collection, *month_of(F.col("path")), "n_rows", "encoding", "geometry_types", "bbox")


def geoparquet_export_job(spark, root):
    from granary.settings import new_work_dir
    from granary.sources.tables import Tables

    return export_geoparquet(Tables(spark, root).archive_items, new_work_dir(spark, "geoparquet"))


def write_monthly_archive_job(spark, root, collection_id="LND30_2.0", year=2024, month=1):
    from granary.settings import new_work_dir
    from granary.sources.tables import Tables

    t = Tables(spark, root)
    return write_monthly_archive(
        spark, t.link_entries, t.item_docs, t.store_files, t.collections, new_work_dir(spark, "month"),
        collection_id, year, month, require_complete=True,
    )
