"""A separate archive for one region, built from the catalog in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.linkcache import write_daily_links
from granary.operators.search import DEFAULT_BOX, box_error
from granary.plans.monthly_write import build_month_rows, write_months
from granary.plans.publish import publish_collection
from granary.plans.refresh import archive_rows
from granary.settings import new_work_dir
from granary.sources.link_cache import read_day_files
from granary.sources.store import ARCHIVE_VERSION
from granary.sources.tables import Tables


def regional_archive(
    spark: SparkSession, granules: DataFrame, item_docs: DataFrame, collections: DataFrame, store_root: str, box: tuple[float, float, float, float]
) -> DataFrame:
    """Build and publish an archive of the scenes that meet a box (west, south, east,
    north) under ``store_root``: a link list for every collection and day, then the data file
    of each month with a fetched document. Returns the links whose document couldn't be
    fetched (``collection_id``, ``day``, ``url``, ``error``)."""
    problem = spark.range(1).select(box_error(*(F.lit(float(v)) for v in box))).first()[0]
    if problem:
        raise ValueError(f"invalid box {box}: {problem}")
    write_daily_links(granules, collections, store_root, box=box)
    rows, outcomes = build_month_rows(read_day_files(spark, store_root).where("url is not null"), item_docs)
    written = write_months(rows, store_root)
    for cid in sorted({path.removeprefix(f"{ARCHIVE_VERSION}/").split("/")[0] for path in written}):
        publish_collection(spark, store_root, collections, cid, written)
    return outcomes.where("not ok").select("collection_id", "day", "url", "error")


def regional_archive_job(spark, root, box=DEFAULT_BOX):
    t = Tables(spark, root)
    store = new_work_dir(spark, "region")
    failed = regional_archive(spark, t.granules, t.item_docs, t.collections, store, box)
    failed.write.parquet(f"{store}/failed")
    return archive_rows(spark, t.collections, store).drop("source_file")
