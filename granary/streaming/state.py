"""Keyed running aggregates over a stream, kept in Spark's state store.

Each query groups by a key and keeps associative, commutative aggregates
(min/max over structs, counts), so the final state does not depend on arrival
order or batch boundaries. Every micro-batch writes the keys it changed to
``{sink}/batch={id}``, replacing that folder, so a batch replayed after a
restart rewrites the same rows instead of adding to them. The current state of
a key is its row from the newest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``: either the
    single file ``{name}.parquet`` or a folder of that name holding parts."""
    import os

    base = folder.rstrip("/")
    single = f"{base}/{name}.parquet"
    schema = spark.read.parquet(single).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in single and os.path.isdir(single):
        return reader.parquet(single)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def run_keyed_aggregation(
    stream: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    work_dir: str,
    query_name: str,
    on_change: Callable[[DataFrame, DataFrame], None] | None = None,
) -> DataFrame:
    """Run the aggregation until the source is drained (or resume it from its
    checkpoint) and return the current state: one row per key.

    ``on_change`` is called after every micro-batch with the rows it changed and
    the state of all keys. A batch replayed after a restart calls it again."""
    sink = f"{work_dir.rstrip('/')}/{query_name}/sink"
    checkpoint = f"{work_dir.rstrip('/')}/{query_name}/checkpoint"
    running = stream.groupBy(*keys).agg(*aggregates)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        if on_change:
            spark = stream.sparkSession
            on_change(spark.read.parquet(f"{sink}/batch={batch_id}"), current_state(spark, sink, keys))

    query = (
        running.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .queryName(query_name)
        .start()
    )
    query.awaitTermination()
    return current_state(stream.sparkSession, sink, keys)


def current_state(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """Newest emitted row per key across all batches written to ``sink``."""
    rows = spark.read.parquet(sink)
    cols = [c for c in rows.columns if c not in (*keys, "batch")]
    best = F.max(F.struct(F.col("batch").alias("_b"), *[F.col(c) for c in cols])).alias("_s")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_s.{c}").alias(c) for c in cols])
