"""Hard negatives for training an embedding model.

For each anchor and each of its nearest rows of the same label (the positives), the
hardest rows of other labels are those that score almost as high as the positive, but
not so high that they may be mislabelled: their scores lie in a window below it.

Scores come from blocks of anchors against blocks of rows, as matrix products. Each
pair of blocks passes on only what can still win. The survivors' scores are shuffled
by anchor and sorted by (anchor, falling score, id), so that one pass over a partition
opens a window at each positive and fills it with the next rows, holding nothing but
the open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from granary.settings import prepare, shared_dir

#: Anchors or rows in a block at most.
BLOCK_ROWS = 50_000
#: Scores in memory at once.
SCORES = 4 << 20
NEGATIVES = pa.schema({
    "anchor_id": pa.int64(), "positive_id": pa.int64(), "rank": pa.int32(),
    "negative_id": pa.int64(), "positive_score": pa.int64(), "negative_score": pa.int64(),
})
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _block(table: pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """Ids in ascending order, labels, whole-numbered vectors and the sorted table.
    Missing components of shorter vectors are 0."""
    table = table.sort_by("id").combine_chunks()
    vectors = table.column("vector").combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(sizes), max(int(sizes.max(initial=0)), 1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return table.column("id").to_numpy(), table.column("label").to_numpy(), out, table


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; beyond 64 bits, the nearest long."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 1 << 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, _LEAST, _MOST).astype(np.int64)


def _first(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``n`` highest allowed scores of each row, ties by column."""
    scores = np.where(allowed, scores, _LEAST)
    if scores.shape[1] > n:
        allowed = allowed & (scores >= np.partition(scores, -n, axis=1)[:, -n, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, ~scores[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < n
    return row[keep], column[keep]


def _candidates(n: int, scale: float, window: tuple[int, int] | None):
    """What a block of rows adds to a block of anchors: the ``n`` best rows of the
    anchor's label or, given a window, the ``n`` best other rows below each positive."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "score": [], "id": []}
        if len(anchors) and len(rows):
            anchor_ids, anchor_labels, a, anchors = _block(anchors, scale)
            ids, labels, b, _ = _block(rows, scale)
            step = max(SCORES // len(ids), 1)
            for start in range(0, len(anchor_ids), step):
                part = slice(start, start + step)
                scores = inner_products(a[part], b)
                same = anchor_labels[part, None] == labels
                if window is None:
                    picks = [_first(scores, same & (anchor_ids[part, None] != ids), n)]
                else:
                    positives = [[p["score"] for p in x] for x in anchors.column("positives")[part].to_pylist()]
                    picks = []
                    for k in range(max(map(len, positives))):
                        low, high = np.array([(-(-window[0] * x[k] // 100), window[1] * x[k] // 100) if k < len(x) else (1, 0) for x in positives]).T
                        picks.append(_first(scores, ~same & (scores >= low[:, None]) & (scores <= high[:, None]), n))
                row, column = np.unique(np.concatenate(picks, axis=1), axis=1)
                found["anchor_id"].append(anchor_ids[part][row])
                found["score"].append(scores[row, column])
                found["id"].append(ids[column])
        return pa.table({k: np.concatenate([np.zeros(0, np.int64), *v]) for k, v in found.items()})

    return run


def _fill_windows(n: int, window: tuple[int, int]):
    """Reads scores by anchor, highest first, a positive before others of its score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, waiting = None, []  # open windows: positive, its score, how many were found
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "negative", "id")), strict=True):
                if row[0] != anchor:
                    anchor, waiting = row[0], []
                _, score, negative, found = row
                if not negative:
                    waiting.append([found, score, 0])
                    continue
                waiting = [w for w in waiting if w[2] < n and window[0] * w[1] <= 100 * score]
                for w in waiting:
                    if 100 * score <= window[1] * w[1]:
                        w[2] += 1
                        out.append((anchor, w[0], w[2], found, w[1], score))
            columns = list(zip(*out, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NEGATIVES, strict=True)], schema=NEGATIVES)

    return run


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: float = 256.0,
) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``)
    that meet ``is_anchor``, searched among all rows.

    Components are scaled and rounded down to whole numbers, so that scores (inner
    products) are exact and the same on every machine. An anchor's ``positives`` are the
    rows of its label with the highest scores, itself left out; ties go to the smaller
    id. For each, the first ``negatives`` rows of other labels are returned whose score
    is between the two percentages of ``window`` of the positive's score: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``. Anchors and positives without such rows are left out.

    Rows without an id or a label, and those whose vector is null or holds a null or a
    non-finite component, take no part. Of rows that repeat an id, the one with the
    smallest label, then vector, counts. No rows give no result; other columns are not read.
    """
    spark = prepare(vectors.sparkSession)
    shared_dir(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("_anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(F.struct("label", "embedding", "_anchor")).alias("r"))
    rows = rows.select("id", F.col("r.label").cast("long").alias("label"), F.col("r.embedding").alias("vector"), F.col("r._anchor").alias("anchor")).checkpoint()
    size = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    across = -(-size["anchors"] // BLOCK_ROWS) or 1
    down = max(-(-size["rows"] // BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, -(-size["rows"] // 1000)), 1)

    def compare(anchors: DataFrame, n: int, window: tuple[int, int] | None) -> DataFrame:
        """Every block of anchors meets every block of rows in one group."""
        block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")  # as the sequence below
        all_of = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        left = anchors.select("*", block(across).alias("a"), all_of(down).alias("d"))
        right = rows.select("id", "label", "vector", block(down).alias("d"), all_of(across).alias("a"))
        left = left.toDF(*left.columns)  # both sides come from one table; Spark must tell their columns apart
        pairs = left.groupBy("a", "d").cogroup(right.groupBy("a", "d"))
        return pairs.applyInArrow(_candidates(n, scale, window), "anchor_id long, score long, id long")

    anchors = rows.where("anchor").select("id", "label", "vector")
    best = F.sort_array(F.collect_list(F.struct(F.bitwise_not("score").alias("_falling"), "id", "score")))
    near = compare(anchors, positives, None).groupBy("anchor_id").agg(F.slice(best, 1, positives).alias("positives")).checkpoint()
    anchors = anchors.join(near.withColumnRenamed("anchor_id", "id"), "id")
    scores = compare(anchors, negatives, window).select("anchor_id", "score", F.lit(True).alias("negative"), "id")
    scores = scores.union(near.select("anchor_id", F.explode("positives").alias("p")).select("anchor_id", "p.score", F.lit(False), "p.id"))
    ordered = scores.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return ordered.mapInArrow(_fill_windows(negatives, window), from_arrow_schema(NEGATIVES))
