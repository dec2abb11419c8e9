"""Streaming count of catalog granules per collection and acquisition month,
with the archive's late-arrival cutoff.

A granule's month is that of its newest record's ``time_start``; it counts
as accepted when any of its records was published before the first instant
of the second month after that month, and as late otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.windows import second_month_after
from granary.settings import new_work_dir, prepare
from granary.sources.tables import read_table
from granary.streaming.state import run_keyed_aggregation, stream_table


def stream_month_counts(
    spark: SparkSession, granules_stream: DataFrame, collections: DataFrame, work_dir: str
) -> DataFrame:
    dim = collections.select(F.col("concept_id").alias("_concept"), "collection_id")
    known = granules_stream.join(dim, granules_stream["collection_concept_id"] == dim["_concept"])
    aggs = [
        F.max(F.struct("updated", "time_start", "collection_id")).alias("latest"),
        F.min("updated").alias("first_updated"),
    ]
    state = run_keyed_aggregation(known, ["granule_id"], aggs, work_dir, "month_counts")
    month = F.trunc(F.to_date("latest.time_start"), "month")
    accepted = F.col("first_updated") < second_month_after(month)
    per = state.select(
        F.col("latest.collection_id").alias("collection_id"),
        F.year(month).alias("year"), F.month(month).alias("month"), accepted.alias("_ok"),
    )
    return per.groupBy("collection_id", "year", "month").agg(
        F.count_if("_ok").alias("n_granules"), F.count_if(~F.col("_ok")).alias("n_late")
    )


def stream_month_counts_job(spark, root):
    prepare(spark)
    stream = stream_table(spark, root, "granules")
    return stream_month_counts(spark, stream, read_table(spark, root, "collections"), new_work_dir(spark, "stream"))
