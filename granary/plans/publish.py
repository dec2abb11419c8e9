"""Publish a collection's archive as versions behind a stable pointer.

A version is a manifest: the data files it consists of, each with its row count and
time bounds, read from the files' footers. Publishing checks that every file exists,
writes the manifest to a fresh folder and moves the pointer there last. Data files never
change. A month that is written again gets a new file, so a reader who has opened a
version can finish with it while newer ones are published. For a time range, readers open
only the files whose bounds overlap it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.operators.archive import file_statistics
from granary.plans.store import store_listing
from granary.settings import shared_dir
from granary.sources.geoparquet import merged_schema, read_data_files, read_footers
from granary.sources.store import ARCHIVE_VERSION, data_files, data_path, file_system, month_of
from granary.sources.tables import Tables

MANIFEST_COLUMNS = ["path", "year", "month", "n_rows", "min_datetime", "max_datetime"]


class PublishError(RuntimeError):
    """Publishing stopped; the previous pointer is left in place."""


def missing_files(footers: DataFrame) -> DataFrame:
    """Paths of listed files that storage does not hold, given their footers."""
    return footers.where("n_rows is null").select("path")


def publish_collection(
    spark: SparkSession,
    store_root: str,
    collections: DataFrame,
    collection_id: str,
    written: list[str] | None = None,
    year: int | None = None,
    month: int | None = None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Publish a new version of a collection and return its manifest.

    It holds the files in ``written``, then those of the current version for other
    months, then those that ``listing`` (by default, of the store root now) names for
    months that neither has. Raises :class:`PublishError` when there is no file at all, when a
    file is missing, or when ``year`` and ``month`` are given and no file of that month's
    name is listed. Columns are the union of all files' columns.
    """
    listed = data_files(store_listing(spark, store_root) if listing is None else listing, collections)
    listed = listed.where(F.col("collection_id") == collection_id).select("path")
    if year is not None:
        requested = data_path(F.lit(collection_id), F.lit(year), F.lit(month))
        if listed.where(F.col("path") == requested).isEmpty():
            raise PublishError(f"data file for {collection_id} {year}-{month} does not exist")
    mine = [(p,) for p in written or () if p.startswith(f"{ARCHIVE_VERSION}/{collection_id}/")]
    files = spark.createDataFrame(mine, "path string").select("path", *month_of(F.col("path")))
    current = read_pointer(store_root, collection_id)
    older = [listed] if current is None else [spark.read.parquet(current["manifest"]).select("path"), listed]
    for paths in older:
        more = paths.select("path", *month_of(F.col("path")))
        files = files.union(more.join(files.select("year", "month"), ["year", "month"], "left_anti").select("path", "year", "month"))

    shared_dir(spark)
    footers = read_footers(files, store_root).checkpoint()
    lost = missing_files(footers).first()
    if lost:
        raise PublishError(f"listed data file {lost['path']} is missing")
    if footers.isEmpty():
        raise PublishError(f"no data files for {collection_id}")
    manifest = footers.select("path", *month_of(F.col("path")), *MANIFEST_COLUMNS[3:])
    return publish(manifest, store_root, collection_id, merged_schema(footers))


def pointer_path(store_root: str, collection_id: str, version: str = ARCHIVE_VERSION) -> str:
    return f"{store_root.rstrip('/')}/{version}/{collection_id}/manifest/latest.json"


def publish(
    manifest: DataFrame,
    store_root: str,
    collection_id: str,
    schema: T.StructType,
    version: str = ARCHIVE_VERSION,
) -> DataFrame:
    """Write the manifest to a new folder, then move the pointer to it.

    If anything fails before the pointer moves, readers keep the previous
    manifest. Republishing unchanged files yields the same rows.
    """
    spark = manifest.sparkSession
    folder = f"{store_root.rstrip('/')}/{version}/{collection_id}/manifest/{uuid.uuid4().hex}"
    manifest.select(*MANIFEST_COLUMNS).coalesce(1).write.parquet(folder)
    body = {
        "collection_id": collection_id,
        "manifest": folder,
        "schema": json.loads(schema.json()),
    }
    filesystem, target = file_system(pointer_path(store_root, collection_id, version))
    parent = target.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    temp = f"{parent}/.latest.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp) as out:
        out.write(json.dumps(body).encode("utf-8"))
    filesystem.move(temp, target)
    return spark.read.parquet(folder)


def read_pointer(store_root: str, collection_id: str, version: str = ARCHIVE_VERSION) -> dict | None:
    """The current version of a collection, to be read now or later; null before the
    first one."""
    filesystem, target = file_system(pointer_path(store_root, collection_id, version))
    try:
        with filesystem.open_input_stream(target) as src:
            return json.loads(src.read().decode("utf-8"))
    except FileNotFoundError:
        return None


def prune_manifest(manifest: DataFrame, lo: str, hi: str) -> DataFrame:
    """Files a query on [lo, hi] must read: bounds overlapping the range, or
    unknown bounds."""
    lo_t, hi_t = F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")
    unknown = F.col("min_datetime").isNull() | F.col("max_datetime").isNull()
    return manifest.where(unknown | ((F.col("max_datetime") >= lo_t) & (F.col("min_datetime") <= hi_t)))


def published_scan(
    spark: SparkSession, store_root: str, collection_id: str, lo: str | None = None, hi: str | None = None, snapshot: dict | None = None
) -> DataFrame:
    """Rows of a published version, by default the current one, with ``source_file``.
    Given [lo, hi], only files that can hold such datetimes are opened. ``snapshot`` is
    what :func:`read_pointer` returned earlier. The driver handles a path for each file."""
    snapshot = snapshot or read_pointer(store_root, collection_id)
    if snapshot is None:
        raise PublishError(f"{collection_id} is not published")
    manifest = spark.read.parquet(snapshot["manifest"])
    if lo is not None and hi is not None:
        manifest = prune_manifest(manifest, lo, hi)
    rows = read_data_files(spark, store_root, [r["path"] for r in manifest.select("path").collect()], T.StructType.fromJson(snapshot["schema"]))
    if lo is not None and hi is not None:
        rows = rows.where(F.col("datetime").between(F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")))
    return rows


def unify_month_schemas(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of all monthly files under one schema: columns combined by name,
    absent columns null, dictionary-encoded strings read as plain strings; a
    column whose types conflict raises."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


# ------------------------------------------------------------------ jobs over a table folder

def prune_manifest_job(spark, root):
    t = Tables(spark, root)
    files = data_files(t.store_files, t.collections).select("path", "collection_id")
    stats = file_statistics(t.archive_items).withColumnRenamed("source_file", "path")
    manifest = files.join(stats, "path", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint"))
    kept = prune_manifest(manifest, "2024-01-10 00:00:00", "2024-01-20 23:59:59")
    return kept.select("path", "collection_id", "n_rows")
