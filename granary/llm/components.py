"""Connected components of a link table, wholly on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.settings import free_finished, shared_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the smallest
    node it can reach: columns ``node`` and ``component``.

    Alternates two star steps: each node hands its larger neighbours to its
    smallest one, then its smaller neighbours. Every group becomes a star around
    its smallest node after a number of steps that grows with the logarithm of
    the group's size. No step gathers the neighbours of a node in one place: the
    minimum is a partial aggregation, and Spark splits large join partitions.
    Each step's links are checkpointed, so a lost executor repeats one step.

    Self links, repeated links and nulls are ignored; no links give no rows.
    """
    shared_dir(links.sparkSession)
    stars = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("low")))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(stars)
    while before[0]:
        both = stars.union(stars.select("low", "node"))
        nearest = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("least"))
        larger = both.join(nearest, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        nearest = larger.groupBy("node").agg(F.min("low").alias("least"))
        smaller = larger.join(nearest, "node").where("low != least").select("low", "least")
        stars = nearest.union(smaller).toDF("node", "low").distinct().checkpoint()
        now = _fingerprint(stars)
        del both, nearest, larger, smaller
        free_finished(links.sparkSession)
        if now == before:
            break
        before = now
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select("node", F.col("low").alias("component")).union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free digest of a link table."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low")), F.sum(F.xxhash64("low", "node").cast("decimal(38,0)"))).first())
