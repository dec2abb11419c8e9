"""Object-store listings: daily link files and monthly data files.

A listing is a DataFrame ``(path, length, modified)`` of object keys relative
to the store root. Link files live at
``links/{collection_id}/{YYYY}/{MM}/{YYYY-MM-DD}.json`` (month and day
zero-padded); data files at
``{version}/{collection_id}/year={year}/month={month}/{collection_id}-{year}-{month}.parquet``
(month not zero-padded).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_VERSION = "v2"
LINK_FILE_PATTERN = r"^links/([^/]+)/([0-9]{4})/([0-9]{2})/([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"


def link_path(collection_id: Column, day: Column) -> Column:
    """Path of a collection's link list for one day."""
    return F.concat(
        F.lit("links/"), collection_id, F.lit("/"),
        F.date_format(day, "yyyy"), F.lit("/"), F.date_format(day, "MM"), F.lit("/"),
        F.date_format(day, "yyyy-MM-dd"), F.lit(".json"),
    )


def data_path(collection_id: Column, year: Column, month: Column, version: str = ARCHIVE_VERSION) -> Column:
    """Path of a collection's data file for one month."""
    y, m = year.cast("string"), month.cast("string")
    return F.concat(
        F.lit(f"{version}/"), collection_id, F.lit("/year="), y, F.lit("/month="), m,
        F.lit("/"), collection_id, F.lit("-"), y, F.lit("-"), m, F.lit(".parquet"),
    )


def file_system(path: str):
    """File system of a path or URI, and the path as that file system names it."""
    from pyarrow import fs

    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.LocalFileSystem(), path


def link_files(listing: DataFrame) -> DataFrame:
    """Listed link files as ``(path, collection_id, day, modified)``.

    Only paths of exactly the link-file shape count: the folder year and
    month must agree with the file's date and the date must exist.
    """
    p = F.col("path")
    parsed = listing.where(p.startswith("links/")).select(
        "path",
        "modified",
        F.regexp_extract(p, LINK_FILE_PATTERN, 1).alias("collection_id"),
        F.regexp_extract(p, LINK_FILE_PATTERN, 4).try_cast("date").alias("day"),
    )
    exact = F.col("day").isNotNull() & (link_path(F.col("collection_id"), F.col("day")) == p)
    return parsed.where(exact)


def month_of(path: Column) -> tuple[Column, Column]:
    """Year and month named by a data file's path; null when not integers."""
    return tuple(F.regexp_extract(path, f"/{part}=([^/]*)/", 1).try_cast("int").alias(part) for part in ("year", "month"))


def data_files(listing: DataFrame, collections: DataFrame, version: str = ARCHIVE_VERSION) -> DataFrame:
    """A collection's data files: paths under ``{version}/{collection_id}/year=``
    ending in ``.parquet`` (case-sensitive), with year and month read from the
    ``year=`` and ``month=`` segments (null when not integers)."""
    ids = collections.select("collection_id")
    p = F.col("path")
    files = listing.where(p.startswith(f"{version}/") & p.endswith(".parquet"))
    # "{version}/{collection_id}/year=..." names its collection in the second
    # segment, so matching is an equi-join on that segment.
    owner = F.regexp_extract(p, f"^{version}/([^/]+)/year=", 1)
    matched = files.withColumn("collection_id", owner).join(ids, "collection_id")
    return matched.select(
        "collection_id", "path", "length", "modified", *month_of(p),
    )


def list_store(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every object under ``root`` with paths relative to it.

    Uses the binary-file source for its metadata only; file contents are
    never read because only path, length and modification time are selected.
    """
    base = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select("path", "length", F.col("modificationTime").alias("modified"))
    )
    # Strip the scheme and the root, whichever form the file system reports.
    rel = F.regexp_replace(F.col("path"), r"^(file:)?(//)?", "")
    root_plain = re.sub(r"^(file:)?(//)?", "", base)
    return files.select(
        F.regexp_replace(rel, "^" + re.escape(root_plain) + "/", "").alias("path"),
        "length",
        "modified",
    )


def archive_scan(spark: SparkSession, store_root: str, collection_id: str, version: str = ARCHIVE_VERSION) -> DataFrame:
    """Rows of a collection's monthly folders with ``year`` and ``month``
    from the path and ``source_file`` relative to the store root. Columns are the
    by-name union of all files, since later documents carry properties that
    earlier ones lack. Globbing the month folders keeps metadata folders beside
    ``year=`` out of the scan, and filters on year and month prune whole folders."""
    base = f"{store_root.rstrip('/')}/{version}/{collection_id}"
    spark.catalog.refreshByPath(base)
    rows = spark.read.option("basePath", base).option("mergeSchema", "true").parquet(f"{base}/year=*/month=*")
    rel = F.regexp_extract(F.col("_metadata.file_path"), f"({version}/{collection_id}/year=.*)$", 1)
    return rows.withColumn("source_file", rel)
