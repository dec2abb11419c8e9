"""Benchmark passages in training documents.

The benchmark's windows of words are hashed into a set that every task holds;
each document is read once, its own windows are looked up, and a hit counts only
when all words of the window agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import text_arrays
from granary.settings import prepare

#: Benchmark text in one broadcast. A larger benchmark is split into parts that are scanned for one after the other.
BROADCAST_BYTES = 32 << 20
_FILTER_BITS = 20


def _rolling(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` adjacent words."""
    out = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C55) + words[k : k + len(out)]
    return text_arrays.mix(out)


class Windows:
    """The windows of a benchmark: ``window`` adjacent words of an item, or all
    words of a shorter one. Items without words have none."""

    def __init__(self, texts: pa.Array, window: int):
        self.window = window
        self.words, offsets = text_arrays.word_hashes(texts, text_arrays.PUNCTUATION)
        lengths = np.diff(offsets)
        self.by_size = {}
        for size in sorted({*np.minimum(lengths, window).tolist()} - {0}):
            items = np.flatnonzero(np.minimum(lengths, window) == size)
            n = lengths[items] - size + 1
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(offsets[items], n)
            hashes = _rolling(self.words, size)[at]
            order = np.argsort(hashes, kind="stable")
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_size[size] = (hashes[order], at[order], np.repeat(items, n)[order], known)

    def find(self, words: np.ndarray, offsets: np.ndarray, short_alone: bool = False) -> tuple[np.ndarray, list[set[int]]]:
        """Which words lie in an occurrence of a window, and per text the items found.
        With ``short_alone``, an item shorter than a window occurs only as a whole text."""
        hit = np.zeros(len(words), bool)
        items: list[set[int]] = [set() for _ in offsets[1:]]
        for size, (hashes, at, item, known) in self.by_size.items():
            own = _rolling(words, size)
            maybe = np.flatnonzero(known[own >> np.uint64(64 - _FILTER_BITS)])
            text = np.searchsorted(offsets, maybe, "right") - 1
            inside = maybe + size <= offsets[text + 1]
            if short_alone and size < self.window:
                inside &= np.diff(offsets)[text] == size
            for start, doc in zip(maybe[inside].tolist(), text[inside].tolist(), strict=True):
                first, last = np.searchsorted(hashes, own[start], "left"), np.searchsorted(hashes, own[start], "right")
                for k in range(first, last):
                    if np.array_equal(words[start : start + size], self.words[at[k] : at[k] + size]):
                        hit[start : start + size] = True
                        items[doc].add(int(item[k]))
        return hit, items


def _parts(benchmark: DataFrame, window: int) -> Iterator[tuple[Windows, pa.Array]]:
    """The benchmark's windows and item ids, in parts of a bounded size."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BROADCAST_BYTES + 1
    for k in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).toArrow().combine_chunks()
        texts = rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string())
        yield Windows(texts.cast(pa.string()), window), rows.column("item").to_pylist()


def _benchmark(benchmark: DataFrame, item_column: str, text_column: str) -> DataFrame:
    return benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text"))


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    window: int = 10,
) -> DataFrame:
    """Find benchmark text in documents.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
    Returns per document: the id, ``n_words``, ``hit_words`` (positions, from 0, of
    the words inside an occurrence of a window) and ``items`` (ids, as text, of the
    items with an occurring window).

    Null and empty texts have no words. A benchmark item without an id marks words
    but is not listed. Every document gives a row of its own, also if it has no id or
    repeats one. Other columns are not read.
    """
    spark = prepare(documents.sparkSession)
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, n_words long, hit_words array<int>, items array<string>"
    parts = [spark.sparkContext.broadcast(part) for part in _parts(_benchmark(benchmark, item_column, "text"), window)]
    for part in parts[:-1]:
        source = source.mapInArrow(_hits(part, keep_text=True), f"{schema}, text string")
    return source.mapInArrow(_hits(parts[-1], keep_text=False), schema).withColumnRenamed("id", id_column)


def _hits(shared, keep_text: bool):
    """Adds the hits of one part of the benchmark to those that the rows bring along."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, ids = shared.value
        for batch in batches:
            for block in text_arrays.blocks(batch, "text"):
                words, offsets = text_arrays.word_hashes(block.column("text"), text_arrays.PUNCTUATION)
                hit, items = windows.find(words, offsets)
                items = [{ids[i] for i in found} - {None} for found in items]
                if "items" in block.schema.names:
                    before = block.column("hit_words")
                    first = np.repeat(offsets[:-1], before.value_lengths().to_numpy(zero_copy_only=False))
                    hit[first + before.flatten().to_numpy(zero_copy_only=False)] = True
                    items = [found.union(known) for found, known in zip(items, block.column("items").to_pylist(), strict=True)]
                at = np.flatnonzero(hit)
                text = np.searchsorted(offsets, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("id"),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(at, offsets).astype(np.int32)), pa.array((at - offsets[text]).astype(np.int32))
                        ),
                        pa.array([sorted(found) for found in items], pa.list_(pa.string())),
                        *[block.column("text")] * keep_text,
                    ],
                    ["id", "n_words", "hit_words", "items", *["text"] * keep_text],
                )

    return run


def _cleaned(shared, text_column: str, whole: bool, short_alone: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, _ = shared.value
        for batch in batches:
            for block in text_arrays.blocks(batch, text_column):
                texts = block.column(text_column)
                words, offsets = text_arrays.word_hashes(texts, text_arrays.PUNCTUATION)
                hit, items = windows.find(words, offsets, short_alone)
                if whole:
                    yield block.filter(pa.array([not found for found in items]))
                    continue
                data, bounds = text_arrays.text_bytes(texts)
                starts, ends = text_arrays.word_bounds(data, bounds, text_arrays.PUNCTUATION)
                new = texts.to_pylist()
                for i in (i for i, found in enumerate(items) if found):
                    kept, at = [], bounds[i]
                    for w in np.flatnonzero(hit[offsets[i] : offsets[i + 1]]) + offsets[i]:
                        follows = w > offsets[i] and hit[w - 1]
                        kept.append(b"" if follows else data[at : starts[w]].tobytes())
                        at = ends[w]
                    new[i] = b"".join([*kept, data[at : bounds[i + 1]].tobytes()]).decode()
                yield block.set_column(block.schema.get_field_index(text_column), text_column, pa.array(new, texts.type))

    return run


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    remove: str = "documents",
    window: int = 10,
    short_alone: bool = False,
) -> DataFrame:
    """``documents``, all columns kept, without benchmark text.

    ``remove`` says what goes: ``documents`` that hold a window of the benchmark, or
    only the ``passages``, from the first to the last word of each run of hit words.
    An item of fewer words than a window counts wherever it stands or, with
    ``short_alone``, only where it is the whole text: an answer such as "Yes" is no
    sign of a leak within other text. Null and empty texts stay as they are.
    """
    if remove not in ("documents", "passages"):
        raise ValueError(f"remove must be 'documents' or 'passages', not {remove!r}")
    spark = prepare(documents.sparkSession)
    for part in _parts(_benchmark(benchmark, "item_id", "text"), window):
        documents = documents.mapInArrow(
            _cleaned(spark.sparkContext.broadcast(part), text_column, remove == "documents", short_alone), documents.schema
        )
    return documents


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark hits of every document, the items found as a digest."""
    hits = benchmark_hits(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
