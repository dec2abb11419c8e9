"""Load the named Parquet tables of a metadata folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.settings import prepare

TABLES = (
    "collections",
    "granules",
    "link_entries",
    "item_docs",
    "archive_items",
    "store_files",
    "searches",
    "run_requests",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` under UTC session settings.

    Column pruning and filters applied later reach the Parquet scan.
    """
    prepare(spark, documents=True)
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).granules`` reads that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark, documents=True)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
