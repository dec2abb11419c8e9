"""Turn a folder of raw documents into a training mix.

Each stage reads what the one before kept and writes its result, so a restart or a
lost executor never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.decontamination import decontaminate
from granary.llm.mixing import training_order
from granary.llm.near_duplicates import near_duplicates
from granary.llm.quality import score_quality
from granary.settings import new_work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text the quality model rejects. Rows without an id stay."""
    verdicts = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(verdicts.where("not accepted").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of every group of near
    duplicates, and one row of those that repeat its id. Rows without an id stay
    unless they repeat each other's text."""
    groups = near_duplicates(docs)
    once = docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")
    mark = f"{max(docs.columns, key=len)}_"  # longer than any column's name
    once = once.withColumn(mark, F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
    return once.dropDuplicates(["doc_id", mark]).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten adjacent words of a benchmark item, or that are a
    shorter item and nothing else."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), short_alone=True)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents that the source weights ask for into training order."""
    return training_order(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_text),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``; each stage's result is a
    Parquet folder in the session's shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}") + "/documents"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
