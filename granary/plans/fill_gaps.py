"""Complete the published archive in place.

Scenes that the catalog published late, or whose document failed before, are missing
from months that are otherwise done. This fetches just their documents and merges them
into the months' files, instead of building the months again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.tiles import tile_of, with_hilbert_key
from granary.operators.archive import missing_scenes
from granary.operators.fetch import document_outcomes
from granary.plans.monthly_write import build_month_rows, with_asset_struct
from granary.plans.publish import publish_collection, published_scan
from granary.plans.refresh import archive_rows, current_snapshots
from granary.settings import shared_dir
from granary.sources.geoparquet import merge_into_files
from granary.sources.store import ARCHIVE_VERSION


def _stored_keys(spark: SparkSession, store_root: str, snapshots: dict) -> DataFrame:
    """Curve key of every published row and its place in its file, from the ids alone."""
    rows = None
    for cid, snapshot in snapshots.items():
        more = published_scan(spark, store_root, cid, snapshot=snapshot).select(
            F.lit(cid).alias("collection"), "year", "month", "source_file", F.col("_metadata.row_index").alias("row"), tile_of(F.col("id")).alias("tile")
        )
        rows = more if rows is None else rows.union(more)
    return with_hilbert_key(rows).drop("tile")


def fill_archive_gaps(
    spark: SparkSession, granules: DataFrame, item_docs: DataFrame, collections: DataFrame, store_root: str
) -> DataFrame:
    """Add the catalog's scenes that published months lack, and publish the changed
    collections again.

    Returns a row for each missing scene and month (``collection_id``, ``year``, ``month``,
    ``granule_id``, ``title``) with ``error``: null if it was added, otherwise why its
    document couldn't be fetched, or ``other_id`` if the document belongs to another scene.
    Stored rows stay as they are, and so do the files of months that gain nothing. Months
    that the archive doesn't hold are not created. A second run finds only what failed.
    """
    shared_dir(spark)
    snapshots = current_snapshots(collections, store_root)
    missing = missing_scenes(granules, archive_rows(spark, collections, store_root, snapshots), collections)
    outcome = document_outcomes(item_docs, urls=missing).select("url", "error", "id", F.lit(True).alias("known"))
    report = missing.join(outcome, "url", "left").withColumn(
        "error",
        F.when(F.col("known").isNull(), "missing").when(F.col("error").isNotNull(), F.col("error")).when(~F.equal_null("id", "title"), "other_id"),
    ).drop("id", "known").checkpoint()

    found = report.where("error is null")
    if not found.isEmpty():
        entries = found.select("collection_id", F.make_date("year", "month", F.lit(1)).alias("day"), F.lit(0).alias("pos"), "url")
        rows, _ = build_month_rows(entries, item_docs)
        keys = _stored_keys(spark, store_root, snapshots).where("source_file is not null")
        changed = found.select(F.col("collection_id").alias("collection"), "year", "month").distinct()
        keys = keys.join(changed, ["collection", "year", "month"], "left_semi").checkpoint()
        # A month may lie in several files, each a stretch of the curve: a row goes to the last one that starts before it.
        files = keys.groupBy("collection", "year", "month", "source_file").agg(F.min("hilbert").alias("first"))
        files = files.groupBy("collection", "year", "month").agg(F.sort_array(F.collect_list(F.struct("first", "source_file"))).alias("files"))
        before = F.filter("files", lambda f: f["first"] <= F.col("hilbert"))
        file = F.coalesce(F.try_element_at(before, F.lit(-1)), F.get("files", 0))["source_file"]
        folder = f"/versions/{uuid.uuid4().hex}/year="
        added = with_asset_struct(rows.checkpoint()).join(files, ["collection", "year", "month"]).withColumn("source_file", file)
        added = added.withColumn("path", F.regexp_replace("source_file", r"(/versions/[^/]+)?/year=", folder)).drop("files", "day", "pos")
        written = merge_into_files(added, keys.select("source_file", "row", "hilbert"), store_root, "hilbert")
        names = {path.rsplit("/", 1)[1] for path in written}
        kept = [r["source_file"] for r in keys.select("source_file").distinct().collect()]
        written += [path for path in kept if path.rsplit("/", 1)[1] not in names]  # the months' other files
        for row in found.select("collection_id").distinct().collect():
            publish_collection(spark, store_root, collections, row["collection_id"], [p for p in written if p.startswith(f"{ARCHIVE_VERSION}/{row['collection_id']}/")])
    return report.select("collection_id", "year", "month", "granule_id", "title", "error")
