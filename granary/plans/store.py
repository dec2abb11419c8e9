"""The state of a store root that jobs write to: link files, month folders
and the rows already written there."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.sources.store import ARCHIVE_VERSION, archive_scan, list_store

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified", T.TimestampType()),
])


def store_listing(spark: SparkSession, store_root: str) -> DataFrame:
    """Listing of a store root; empty when the root does not exist yet."""
    try:
        return list_store(spark, store_root)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LISTING_SCHEMA)


def written_rows(spark: SparkSession, store_root: str, collection_id: str, version: str = ARCHIVE_VERSION):
    """Archive rows written under the root for one collection, with
    ``source_file`` relative to the root; None when nothing was written."""
    try:
        return archive_scan(spark, store_root, collection_id, version)
    except AnalysisException as err:  # no folder yet, or one without files
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def written_months(listing: DataFrame, version: str = ARCHIVE_VERSION) -> DataFrame:
    """(collection_id, year, month) whose data file lies under the root. It gets
    its name last, so a month that was only partly written does not count."""
    pattern = rf"^{version}/([^/]+)/year=([0-9]+)/month=([0-9]+)/\1-\2-\3\.parquet$"
    p = F.col("path")
    return listing.where(p.rlike(pattern)).select(
        F.regexp_extract(p, pattern, 1).alias("collection_id"),
        F.regexp_extract(p, pattern, 2).cast("int").alias("year"),
        F.regexp_extract(p, pattern, 3).cast("int").alias("month"),
    ).distinct()
