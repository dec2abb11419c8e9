"""Analytics over the archive: its files, its rows, coverage and quality.

Archive rows carry their partition (``year``, ``month`` of the cached day,
which can differ from the month of ``datetime``) and the data file holding
them (``source_file``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.geometry import wkb_to_geojson
from granary.functions.tiles import tile_of
from granary.functions.windows import window_days
from granary.operators.catalog import current_versions
from granary.operators.common import desc_time, nulls_last, pick_one, with_collection
from granary.functions.links import item_link
from granary.sources.store import data_files
from granary.sources.tables import Tables

PARTITION = ["collection", "year", "month"]


def with_tile(df: DataFrame, source: str = "id") -> DataFrame:
    return df.withColumn("tile", tile_of(F.col(source)))


# ------------------------------------------------------------------ files

def archive_file_listing(listing: DataFrame, collections: DataFrame) -> DataFrame:
    """Each collection's data files, ranked by path in code-point order."""
    files = data_files(listing, collections)
    rank = F.row_number().over(Window.partitionBy("collection_id").orderBy("path")).cast("int")
    return files.select("collection_id", "path", rank.alias("rank"), "year", "month", "length")


def file_statistics(archive_rows: DataFrame) -> DataFrame:
    """Row count and datetime bounds per data file (null bounds when the file
    has no datetime)."""
    return archive_rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("datetime").alias("min_datetime"),
        F.max("datetime").alias("max_datetime"),
    )


def stale_months(listing: DataFrame, granules: DataFrame, collections: DataFrame) -> DataFrame:
    """Data files older than the newest catalog change touching their month."""
    files = data_files(listing, collections).select("path", "collection_id", "year", "month", "modified")
    known = with_collection(granules, collections)
    touched = known.select(
        "collection_id", "granule_id", "updated",
        F.explode(F.array_distinct(F.transform(
            window_days(F.col("time_start"), F.col("time_end")), lambda d: F.trunc(d, "month")
        ))).alias("m"),
    ).select("collection_id", "granule_id", "updated", F.year("m").alias("year"), F.month("m").alias("month"))
    newer = files.join(touched, ["collection_id", "year", "month"]).where(F.col("updated") > F.col("modified"))
    return newer.groupBy("path", "collection_id", "year", "month", "modified").agg(
        F.count_distinct("granule_id").alias("n_newer"), F.max("updated").alias("newest")
    )


# ------------------------------------------------------------------ catalog versus archive

def missing_scenes(granules: DataFrame, archive_rows: DataFrame, collections: DataFrame) -> DataFrame:
    """Current catalog scenes absent from archive months that are held, with the ``url``
    of their item document."""
    rows = with_collection(granules, collections, how="left").withColumn("link", item_link(F.col("links"), "https"))
    cur = current_versions(rows, [F.col("title")], ["title", "collection_id", "time_start", "time_end", "link"])
    scenes = cur.where(F.col("link").isNotNull() & F.col("collection_id").isNotNull()).select(
        "collection_id", "granule_id", "title",
        F.explode(F.array_distinct(F.transform(
            window_days(F.col("time_start"), F.col("time_end")), lambda d: F.trunc(d, "month")
        ))).alias("m"),
        F.col("link").alias("url"),
    ).select("collection_id", F.year("m").alias("year"), F.month("m").alias("month"), "granule_id", "title", "url")
    held = archive_rows.select(F.col("collection").alias("collection_id"), "year", "month").distinct()
    present = archive_rows.select(
        F.col("collection").alias("collection_id"), "year", "month", F.col("id").alias("title")
    ).distinct()
    return (
        scenes.join(held, ["collection_id", "year", "month"], "left_semi")
        .join(present, ["collection_id", "year", "month", "title"], "left_anti")
        .select("collection_id", "year", "month", "granule_id", "title", "url")
        .distinct()
    )


def missing_from_archive(granules: DataFrame, archive_rows: DataFrame, collections: DataFrame) -> DataFrame:
    """Current catalog scenes absent from archive months that are held."""
    return missing_scenes(granules, archive_rows, collections).drop("url")


def orphan_items(archive_rows: DataFrame, granules: DataFrame, collections: DataFrame) -> DataFrame:
    """Archive items whose granule the catalog no longer lists."""
    items = archive_rows.select("collection", "id", "year", "month").distinct()
    concept = collections.select(F.col("collection_id").alias("collection"), F.col("concept_id").alias("_concept"))
    titled = items.join(concept, "collection", "left")
    catalog = granules.select(F.col("title").alias("id"), F.col("collection_concept_id").alias("_concept")).distinct()
    return titled.join(catalog, ["id", "_concept"], "left_anti").select("collection", "id", "year", "month")


# ------------------------------------------------------------------ duplicates and partitions

def duplicate_items(archive_rows: DataFrame) -> DataFrame:
    """Items stored in more than one row, and in which months."""
    month = F.make_date("year", "month", F.lit(1))
    agg = archive_rows.where(F.col("id").isNotNull()).groupBy("collection", "id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set(month)).alias("months")
    )
    return agg.where(F.col("n_rows") > 1).withColumn("cross_month", F.size("months") > 1)


def dedupe_archive(archive_rows: DataFrame) -> DataFrame:
    """One row per (collection, year, month, id): the newest ``updated``,
    then the smallest source_file, then the earliest datetime. Rows with a
    null id pass unchanged; all columns are kept."""
    cols = archive_rows.columns
    keyed = archive_rows.where(F.col("id").isNotNull())
    order = [
        nulls_last(F.col("updated")), desc_time(F.col("updated")),
        nulls_last(F.col("source_file")), F.col("source_file"),
        nulls_last(F.col("datetime")), F.col("datetime"),
    ]
    keep = [c for c in cols if c not in ("collection", "year", "month", "id")]
    best = pick_one(keyed, ["collection", "year", "month", "id"], order, keep).select(*cols)
    return best.unionByName(archive_rows.where(F.col("id").isNull()))


def partition_mismatch(archive_rows: DataFrame) -> DataFrame:
    """Rows whose datetime falls outside their month partition."""
    dt_year, dt_month = F.year("datetime"), F.month("datetime")
    return archive_rows.where(
        F.col("datetime").isNotNull() & ((dt_year != F.col("year")) | (dt_month != F.col("month")))
    ).select("collection", "id", "year", "month", "datetime", dt_year.alias("dt_year"), dt_month.alias("dt_month"))


# ------------------------------------------------------------------ shape and versions

def extension_usage(archive_rows: DataFrame) -> DataFrame:
    """Rows declaring each schema extension, per collection month."""
    exts = F.array_distinct(F.filter("stac_extensions", lambda e: e.isNotNull()))
    return (
        archive_rows.select(*PARTITION, F.explode(exts).alias("extension"))
        .groupBy(*PARTITION, "extension")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def software_versions(archive_rows: DataFrame) -> DataFrame:
    """Rows per processing-software version and collection month."""
    return archive_rows.groupBy(
        *PARTITION,
        F.col("processing_software.atmospheric_correction").alias("atmospheric_correction"),
        F.col("processing_software.cloud_masking").alias("cloud_masking"),
    ).agg(F.count(F.lit(1)).alias("n"))


def asset_coverage(archive_rows: DataFrame) -> DataFrame:
    """Per collection and asset key: rows, and rows carrying that asset."""
    assets_type = archive_rows.schema["assets"].dataType
    keys = [f.name for f in assets_type.fields] if isinstance(assets_type, T.StructType) else []
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count(F.col("assets").getField(k)).alias(f"_k{i}") for i, k in enumerate(keys)
    ]
    wide = archive_rows.groupBy("collection").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(k).alias("asset"), F.col(f"_k{i}").alias("n_with")) for i, k in enumerate(keys)])
    return wide.select("collection", "n_rows", F.explode(pairs).alias("p")).select(
        "collection", "p.asset", "n_rows", "p.n_with"
    )


# ------------------------------------------------------------------ coverage

def collection_summary(archive_rows: DataFrame) -> DataFrame:
    """Rows, items, time range, tiles and months per collection."""
    return with_tile(archive_rows).groupBy("collection").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_items"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.count_distinct("tile").alias("n_tiles"),
        F.count_distinct("year", "month").alias("n_months"),
    )


def tile_month_counts(archive_rows: DataFrame) -> DataFrame:
    """Rows and distinct items per tile and collection month."""
    return with_tile(archive_rows).groupBy("collection", "tile", "year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_items")
    )


def cloud_stats(archive_rows: DataFrame) -> DataFrame:
    """Cloud cover over distinct scenes per tile and collection month."""
    scenes = archive_rows.groupBy("collection", "id", "year", "month").agg(
        F.max("eo_cloud_cover").alias("cloud")
    )
    return with_tile(scenes).groupBy("collection", "tile", "year", "month").agg(
        F.count(F.lit(1)).alias("n_scenes"),
        F.count("cloud").alias("n_cloud"),
        F.avg("cloud").alias("mean_cloud"),
        F.min("cloud").alias("min_cloud"),
        F.max("cloud").alias("max_cloud"),
        F.count_if(F.col("cloud") <= 10).alias("n_clear"),
    )


def tile_revisits(archive_rows: DataFrame) -> DataFrame:
    """Acquisition days per tile and collection with the gaps between them.

    Rows collapse to distinct (collection, tile, day) before the window, so
    the window's input per tile is bounded by the calendar, not the data.
    """
    days = (
        with_tile(archive_rows)
        .where(F.col("tile").isNotNull() & F.col("datetime").isNotNull())
        .select("collection", "tile", F.to_date("datetime").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("collection", "tile").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return gaps.groupBy("collection", "tile").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("gap").cast("int").alias("max_gap_days"),
        F.avg("gap").alias("mean_gap_days"),
    )


def approx_distinct_tiles(archive_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct tiles per collection month."""
    tiled = with_tile(archive_rows).where(F.col("tile").isNotNull())
    return tiled.groupBy(*PARTITION).agg(
        F.approx_count_distinct("tile", rsd).cast("double").alias("approx_tiles"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_cloud_quantiles(archive_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based median and 90th percentile of cloud cover per collection
    month; rank error at most n / accuracy."""
    vals = archive_rows.where(F.col("eo_cloud_cover").isNotNull())
    q = F.percentile_approx("eo_cloud_cover", [0.5, 0.9], accuracy)
    return vals.groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *PARTITION, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def coincident_scenes(archive_rows: DataFrame, collections: DataFrame) -> DataFrame:
    """Tile-days seen by both of the first two collections (by id order)."""
    ranked = collections.select(
        "collection_id", F.row_number().over(Window.orderBy("collection_id")).alias("_rank")
    ).where(F.col("_rank") <= 2)
    rows = (
        with_tile(archive_rows)
        .where(F.col("tile").isNotNull() & F.col("datetime").isNotNull())
        .select(F.col("collection").alias("collection_id"), "tile", F.to_date("datetime").alias("day"), "id")
        .join(ranked, "collection_id")
    )
    per_side = rows.groupBy("tile", "day", "_rank").agg(F.count_distinct("id").alias("_n"))
    per = per_side.groupBy("tile", "day").agg(
        F.sum(F.when(F.col("_rank") == 1, F.col("_n")).otherwise(0)).alias("n_a"),
        F.sum(F.when(F.col("_rank") == 2, F.col("_n")).otherwise(0)).alias("n_b"),
    )
    return per.where((F.col("n_a") > 0) & (F.col("n_b") > 0))


def footprint_grid_counts(archive_rows: DataFrame) -> DataFrame:
    """Distinct scenes per one-degree cell and collection, cells touched by
    the interior of any of the scene's boxes (a wrapped box covers both
    sides of the antimeridian)."""
    b = F.col("bbox")
    boxes = archive_rows.where(
        b.isNotNull() & b["xmin"].isNotNull() & b["ymin"].isNotNull() & b["xmax"].isNotNull() & b["ymax"].isNotNull()
    ).select("collection", "id", b["xmin"].alias("x0"), b["ymin"].alias("y0"), b["xmax"].alias("x1"), b["ymax"].alias("y1"))
    spans = F.when(
        F.col("x0") > F.col("x1"),
        F.array(
            F.struct(F.col("x0").alias("lo"), F.lit(180.0).alias("hi")),
            F.struct(F.lit(-180.0).alias("lo"), F.col("x1").alias("hi")),
        ),
    ).otherwise(F.array(F.struct(F.col("x0").alias("lo"), F.col("x1").alias("hi"))))

    def cells(lo, hi, first, last):
        a = F.greatest(F.floor(lo), F.lit(first)).cast("int")
        z = F.least(F.ceil(hi) - 1, F.lit(last)).cast("int")
        return F.when(a <= z, F.sequence(a, z)).otherwise(F.array().cast("array<int>"))

    xs = boxes.select("collection", "id", "y0", "y1", F.explode(spans).alias("s")).select(
        "collection", "id", "y0", "y1", F.explode(cells(F.col("s.lo"), F.col("s.hi"), -180, 179)).alias("cell_lon")
    )
    grid = xs.select(
        "collection", "id", "cell_lon", F.explode(cells(F.col("y0"), F.col("y1"), -90, 89)).alias("cell_lat")
    ).distinct()
    return grid.groupBy("collection", "cell_lon", "cell_lat").agg(F.count(F.lit(1)).alias("n_scenes"))


# ------------------------------------------------------------------ export

PROPERTY_COLUMNS = {
    "datetime": "datetime",
    "start_datetime": "start_datetime",
    "end_datetime": "end_datetime",
    "created": "created",
    "updated": "updated",
    "platform": "platform",
    "instruments": "instruments",
    "eo_cloud_cover": "eo:cloud_cover",
    "proj_epsg": "proj:epsg",
    "proj_shape": "proj:shape",
    "proj_transform": "proj:transform",
    "view_sun_elevation": "view:sun_elevation",
}


def item_json(archive_rows: DataFrame) -> Column:
    """The item document of each archive row as JSON text."""
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
    props = []
    for col, name in PROPERTY_COLUMNS.items():
        if col not in archive_rows.columns:
            continue
        value = F.col(col)
        if isinstance(archive_rows.schema[col].dataType, T.TimestampType):
            value = F.date_format(value, iso)
        props.append(value.alias(name))
    if "processing_software" in archive_rows.columns:
        props.append(
            F.when(
                F.col("processing_software").isNotNull(),
                F.struct(
                    F.col("processing_software.atmospheric_correction").alias("Atmospheric Correction"),
                    F.col("processing_software.cloud_masking").alias("Cloud Masking"),
                ),
            ).alias("processing:software")
        )
    properties = F.from_json(F.to_json(F.struct(*props)), "map<string,variant>")
    if "other_properties" in archive_rows.columns:
        others = F.transform_values(F.map_from_entries("other_properties"), lambda k, v: F.parse_json(v))
        properties = F.coalesce(F.map_concat(properties, others), properties)
    # An item document has a datetime even if it is null.
    undated = F.map_concat(properties, F.create_map(F.lit("datetime"), F.parse_json(F.lit("null"))))
    properties = F.when(F.col("datetime").isNull(), undated).otherwise(properties)
    if "assets" in archive_rows.columns and isinstance(archive_rows.schema["assets"].dataType, T.MapType):
        names = archive_rows.schema["assets"].dataType.valueType.names
        renamed = lambda k, a: F.struct(*[a[c].alias(c.replace("file_", "file:")) for c in names])
        all_assets = F.transform_values("assets", renamed)
    elif "assets" in archive_rows.columns:
        assets = []
        for key in archive_rows.schema["assets"].dataType.names:
            a = F.col("assets").getField(key)
            fields = [a[c].alias(c.replace("file_", "file:")) for c in archive_rows.select(a.alias("a")).schema["a"].dataType.names]
            assets.append(F.when(a.isNotNull(), F.struct(*fields)).alias(key))
        all_assets = F.struct(*assets)
    b = F.col("bbox")
    doc = F.struct(
        F.lit("Feature").alias("type"),
        F.col("stac_version").alias("stac_version"),
        F.col("stac_extensions").alias("stac_extensions"),
        F.col("id").alias("id"),
        F.coalesce(F.try_parse_json(wkb_to_geojson(F.col("geometry"))), F.parse_json(F.lit("null"))).alias("geometry"),
        F.when(b.isNotNull(), F.array(b["xmin"], b["ymin"], b["xmax"], b["ymax"])).alias("bbox"),
        properties.alias("properties"),
        F.col("links").alias("links"),
        *([all_assets.alias("assets")] if "assets" in archive_rows.columns else []),
        F.col("collection").alias("collection"),
    )
    return F.to_json(doc)


def export_items(archive_rows: DataFrame) -> DataFrame:
    """Archive rows as item documents: (collection, id, year, month, item).

    ``item`` is JSON text with properties re-nested under their prefixed
    names, geometry as GeoJSON (null if the scene has none), bbox as a
    four-number array and the collection kept.
    """
    return archive_rows.select("collection", "id", "year", "month", item_json(archive_rows).alias("item"))


# ------------------------------------------------------------------ jobs over a table folder

def archive_file_listing_job(spark, root):
    t = Tables(spark, root)
    return archive_file_listing(t.store_files, t.collections)


def file_statistics_job(spark, root):
    return file_statistics(Tables(spark, root).archive_items)


def stale_months_job(spark, root):
    t = Tables(spark, root)
    return stale_months(t.store_files, t.granules, t.collections)


def missing_from_archive_job(spark, root):
    t = Tables(spark, root)
    return missing_from_archive(t.granules, t.archive_items, t.collections)


def orphan_items_job(spark, root):
    t = Tables(spark, root)
    return orphan_items(t.archive_items, t.granules, t.collections)


def duplicate_items_job(spark, root):
    return duplicate_items(Tables(spark, root).archive_items)


def dedupe_archive_job(spark, root):
    columns = ["collection", "year", "month", "id", "datetime", "updated", "source_file"]
    return dedupe_archive(Tables(spark, root).archive_items.select(*columns))


def partition_mismatch_job(spark, root):
    return partition_mismatch(Tables(spark, root).archive_items)


def extension_usage_job(spark, root):
    return extension_usage(Tables(spark, root).archive_items)


def software_versions_job(spark, root):
    return software_versions(Tables(spark, root).archive_items)


def asset_coverage_job(spark, root):
    return asset_coverage(Tables(spark, root).archive_items)


def collection_summary_job(spark, root):
    return collection_summary(Tables(spark, root).archive_items)


def tile_month_counts_job(spark, root):
    return tile_month_counts(Tables(spark, root).archive_items)


def cloud_stats_job(spark, root):
    return cloud_stats(Tables(spark, root).archive_items)


def tile_revisits_job(spark, root):
    return tile_revisits(Tables(spark, root).archive_items)


def approx_distinct_tiles_job(spark, root):
    return approx_distinct_tiles(Tables(spark, root).archive_items)


def approx_cloud_quantiles_job(spark, root):
    return approx_cloud_quantiles(Tables(spark, root).archive_items)


def coincident_scenes_job(spark, root):
    t = Tables(spark, root)
    return coincident_scenes(t.archive_items, t.collections)


def footprint_grid_counts_job(spark, root):
    return footprint_grid_counts(Tables(spark, root).archive_items)


def export_items_job(spark, root):
    return export_items(Tables(spark, root).archive_items)


def archive_growth(archive_rows: DataFrame) -> DataFrame:
    """Rows per collection month and the running total in month order.

    The window runs over one row per month after aggregation, so its input
    is bounded by the calendar."""
    per = archive_rows.groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("collection").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("total_rows", F.sum("n_rows").over(w))


def archive_growth_job(spark, root):
    return archive_growth(Tables(spark, root).archive_items)


def clearest_scenes(archive_rows: DataFrame) -> DataFrame:
    """Each tile's least cloudy scene per month of acquisition, whichever its
    collection, and how many scenes there were to choose from.

    Ties go to the earliest scene, then the smallest id and collection. Rows
    without a tile, a datetime or a cloud cover do not take part."""
    tile = F.regexp_extract("id", r"\.T([0-9]{2}[A-Z]{3})\.", 1)
    cloud = F.col("eo_cloud_cover")
    usable = archive_rows.where((tile != "") & F.col("datetime").isNotNull() & cloud.isNotNull() & ~F.isnan(cloud))
    keys = [tile.alias("tile"), F.year("datetime").alias("year"), F.month("datetime").alias("month")]
    # One row per scene first, so that a busy tile is counted in parallel.
    best = F.min(F.struct("eo_cloud_cover", "datetime", "id", "collection"))
    scenes = usable.groupBy(*keys, "collection", "id").agg(best.alias("best"))
    months = scenes.groupBy("tile", "year", "month").agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("n_scenes"))
    return months.select("tile", "year", "month", "best.collection", "best.id", "best.datetime", "best.eo_cloud_cover", "n_scenes")


def clearest_scenes_job(spark, root):
    return clearest_scenes(Tables(spark, root).archive_items)
