"""Daily link files: one JSON array of item-document URLs per collection and
day, at ``links/{collection_id}/{YYYY}/{MM}/{YYYY-MM-DD}.json`` under a store
root. A day without granules is stored as ``[]``.

Writing happens on the executors through Arrow's file systems: each day is
written to a hidden temporary name and moved into place, so a reader sees
the old list or the new one, never half of one.
"""

from __future__ import annotations

import json
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.sources.store import LINK_FILE_PATTERN, file_system, link_path

WRITE_REPORT = T.StructType([
    T.StructField("collection_id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("path", T.StringType()),
    T.StructField("n_links", T.IntegerType()),
    T.StructField("written", T.BooleanType()),
])


def day_lists(entries: DataFrame) -> DataFrame:
    """Collapse (collection_id, day, pos, url) rows into one ordered list per
    day; rows with a null url mark a day whose list is empty."""
    ordered = F.array_sort(F.collect_list(F.when(F.col("url").isNotNull(), F.struct("pos", "url"))))
    return entries.groupBy("collection_id", "day").agg(ordered.alias("_items")).select(
        "collection_id", "day", F.transform("_items", lambda s: s["url"]).alias("urls")
    )


def write_day_lists(lists: DataFrame, store_root: str, skip_existing: bool = False) -> DataFrame:
    """Write each (collection_id, day, urls) as its day file, replacing an
    existing list unless ``skip_existing``. Returns one report row per day.

    Lists are written by the tasks that hold them; nothing passes through the
    Spark driver.
    """
    framed = lists.select(
        "collection_id", "day", link_path(F.col("collection_id"), F.col("day")).alias("path"), "urls"
    )

    def write(batches):
        filesystem, base = file_system(store_root.rstrip("/"))
        from pyarrow import fs as pafs

        for pdf in batches:
            written, counts = [], []
            for path, urls in zip(pdf["path"], pdf["urls"]):
                urls = [] if urls is None else [str(u) for u in urls]
                target = f"{base}/{path}"
                counts.append(len(urls))
                if skip_existing and filesystem.get_file_info(target).type != pafs.FileType.NotFound:
                    written.append(False)
                    continue
                folder, name = target.rsplit("/", 1)
                filesystem.create_dir(folder, recursive=True)
                temp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(temp) as out:
                    out.write(json.dumps(urls).encode("utf-8"))
                filesystem.move(temp, target)
                written.append(True)
            yield pd.DataFrame({
                "collection_id": pdf["collection_id"],
                "day": pdf["day"],
                "path": pdf["path"],
                "n_links": pd.Series(counts, dtype="int32"),
                "written": pd.Series(written, dtype=bool),
            })

    return framed.mapInPandas(write, WRITE_REPORT)


def read_day_files(spark: SparkSession, store_root: str) -> DataFrame:
    """Every stored day file as rows (path, collection_id, day, pos, url);
    an empty list gives one row with null pos and url. Repeats are kept."""
    base = store_root.rstrip("/")
    raw = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .text(f"{base}/links")
        .select(F.col("value"), F.col("_metadata.file_path").alias("_file"))
    )
    rel = F.regexp_extract("_file", r"(links/[^/]+/[0-9]{4}/[0-9]{2}/[0-9-]+\.json)$", 1)
    parsed = raw.select(
        rel.alias("path"),
        F.from_json("value", "array<string>").alias("_urls"),
    ).where(F.col("path").rlike(LINK_FILE_PATTERN))
    return parsed.select(
        "path",
        F.regexp_extract("path", LINK_FILE_PATTERN, 1).alias("collection_id"),
        F.regexp_extract("path", LINK_FILE_PATTERN, 4).cast("date").alias("day"),
        F.posexplode_outer("_urls").alias("pos", "url"),
    ).withColumn("pos", F.col("pos").cast("bigint"))
