"""Track fetch outcomes per cached link while fetch results stream in.

The newest attempt of a URL decides, exactly as the batch resolution does: a
later success replaces an earlier failure, an attempt arriving late with an
older ``fetched_at`` changes nothing, and repeats change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators.fetch import body_verdict
from granary.settings import new_work_dir, prepare
from granary.sources.tables import read_table
from granary.streaming.state import run_keyed_aggregation, stream_table


def outcome_aggregates():
    newest_first = -F.unix_micros("fetched_at")
    return [
        F.min(F.struct(
            newest_first.alias("k"), F.col("status").alias("status"), F.col("_digest").alias("digest"),
            F.col("_verdict").alias("verdict"), F.col("_id").alias("id"),
        )).alias("lo"),
        F.max(F.struct(
            F.unix_micros("fetched_at").alias("k"), F.col("status").alias("status"), F.col("_digest").alias("digest"),
        )).alias("hi"),
    ]


def decide(state: DataFrame, link_entries: DataFrame) -> DataFrame:
    """(url, ok, error, id) per distinct cached URL from per-URL state."""
    lo, hi = F.col("lo"), F.col("hi")
    conflict = (lo["status"] != hi["status"]) | ~F.equal_null(lo["digest"], hi["digest"])
    error = (
        F.when(conflict, "conflict")
        .when(lo["status"] != 200, F.concat(F.lit("http_"), lo["status"].cast("string")))
        .otherwise(lo["verdict"])
    )
    decided = state.select("url", error.alias("error"), F.when(error.isNull(), lo["id"]).alias("id"))
    urls = link_entries.select("url").distinct()
    joined = urls.join(decided.withColumn("_seen", F.lit(True)), "url", "left")
    err = F.when(F.col("_seen").isNull(), "missing").otherwise(F.col("error"))
    return joined.select("url", err.isNull().alias("ok"), err.alias("error"), "id")


def stream_item_ingest(
    spark: SparkSession, docs_stream: DataFrame, link_entries: DataFrame, work_dir: str
) -> DataFrame:
    """Consume the fetch stream into per-URL state and return the outcome of
    every cached link. Rerunning with the same ``work_dir`` resumes from its
    checkpoint."""
    verdict, found = body_verdict(F.col("body"))
    checked = docs_stream.select(
        "url", "fetched_at", "status", F.sha2("body", 256).alias("_digest"), verdict.alias("_verdict"), found.alias("_id")
    )
    state = run_keyed_aggregation(checked, ["url"], outcome_aggregates(), work_dir, "item_ingest")
    return decide(state, link_entries)


def stream_item_ingest_job(spark, root):
    prepare(spark)
    docs = stream_table(spark, root, "item_docs")
    return stream_item_ingest(spark, docs, read_table(spark, root, "link_entries"), new_work_dir(spark, "stream"))
