"""Probability of whole texts under a language model learned from the corpus.

The model (``context_mixing``) is learned from all training texts. It reads each text in
order and judges every word after those before it. The spelling of rarer words is judged
once per word and language, however often it is written: documents are dealt into blocks
of a few megabytes, and a block asks for the spelling scores of its distinct words, so no
word is looked up more than once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import context_mixing, text_arrays
from granary.settings import free_finished, new_work_dir, prepare

BLOCK_BYTES = 16 << 20
#: Bytes of text that are taken apart at once; their arrays take some fifty times that.
STRETCH_BYTES = 4 << 20
#: Distinct words that one task learns from before it hands on its counts.
WORDS_PER_TASK = 1_000_000
#: Bytes of running text that one task learns from before it hands on its counts.
TEXT_PER_TASK = 128 << 20
_PART = 512
_CHUNK = 50_000
_RUN = 1 << 18
_END = np.uint64(1)


def _stretches(docs: pa.Table) -> Iterator[pa.RecordBatch]:
    """The texts of a block, a few megabytes at a time."""
    for batch in docs.combine_chunks().to_batches():
        yield from text_arrays.blocks(batch, "text", STRETCH_BYTES)


def _tokens(docs: pa.RecordBatch):
    """Hash of every token of some texts in reading order (words and, per text, an end), the
    text each is from, and the words' bytes."""
    found, n_texts, n_bytes = [], 0, 0
    for block in text_arrays.blocks(docs, "text"):
        data, offsets = text_arrays.text_bytes(block.column("text"))
        hashes, starts, ends = text_arrays.hashed_words(data, offsets, text_arrays.SPACES)
        text = np.searchsorted(offsets, starts, "right") - 1
        last = np.searchsorted(starts, offsets[1:])  # where each text's end goes
        hashes, text = np.insert(hashes, last, _END), np.insert(text, last, np.arange(block.num_rows))
        starts, ends = np.insert(starts, last, 0), np.insert(ends, last, 0)
        found.append((hashes, text + n_texts, data, starts + n_bytes, ends + n_bytes))
        n_texts, n_bytes = n_texts + block.num_rows, n_bytes + len(data)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _word_keys(hashes: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """One number for each word and the kind of text it is from."""
    return hashes ^ text_arrays.mix(kind.astype(np.uint64))


class _Frequent:
    """The most frequent words, each a symbol of running text; 0 stands for all others."""

    def __init__(self, counts: dict[int, int], n_tokens: int):
        words = np.array(list(counts), np.int64).view(np.uint64)
        self.symbols = np.argsort(words) + 1
        self.words = words[self.symbols - 1]
        used = np.zeros(256)
        used[: len(counts) + 1] = [n_tokens - sum(counts.values()), *counts.values()]
        self.code = context_mixing.Code(used)

    def runs(self, words: np.ndarray, text: np.ndarray, kind: np.ndarray):
        """Symbols and contexts of running text, a stretch at a time."""
        for start in range(0, len(words), _RUN):
            before = min(start, context_mixing.WORDS_BEFORE)
            part = slice(start - before, start + _RUN)
            hashes = context_mixing.word_contexts(words[part], text[part], kind[text[part]])
            own = words[start : start + _RUN]
            symbols = np.zeros(len(own), np.uint8)
            if len(self.words):
                at = np.minimum(np.searchsorted(self.words, own), len(self.words) - 1)
                symbols = np.where(self.words[at] == own, self.symbols[at], 0).astype(np.uint8)
            yield start, symbols, [h[before:] for h in hashes]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each stretch of text and how often training texts hold them."""
    for batch in batches:
        for docs in text_arrays.blocks(batch, "text", STRETCH_BYTES):
            hashes, text, data, starts, ends = _tokens(docs)
            kind, trains = docs.column("kind").to_numpy(), docs.column("trains").to_numpy()
            _, one, which = np.unique(_word_keys(hashes, kind[text]), return_index=True, return_inverse=True)
            raw = text_arrays.LOWER[data].tobytes()
            columns = {
                "word": hashes[one].view(np.int64),
                "kind": kind[text[one]],
                "bytes": pa.array([raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)], pa.binary()),
                "n": np.bincount(which, trains[text], len(one)).astype(np.int64),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _asked(docs: pa.Table) -> pa.Table:
    """The distinct words of a block."""
    keys = np.zeros(0, np.uint64)
    for part in _stretches(docs):
        hashes, text, *_ = _tokens(part)
        keys = np.union1d(keys, _word_keys(hashes, part.column("kind").to_numpy()[text]))
    return pa.table({"block": np.full(len(keys), docs.column("block")[0].as_py()), "key": keys.view(np.int64)})


def _spelt(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Words with their closing marks; the empty word is the end of a text."""
    words = [w + b" " if w else b"\n" for w in batch.column("bytes").to_pylist()]
    return np.frombuffer(b"".join(words), np.uint8), np.concatenate([[0], np.cumsum([len(w) for w in words])])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK):
            yield batch.slice(start, _CHUNK)


def _bytes_used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    used = np.zeros(256)
    for batch in _chunks(batches):
        text, offsets = _spelt(batch)
        used += np.bincount(text, np.repeat(batch.column("n").to_numpy(), np.diff(offsets)), 256)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(used)], ["byte", "n"])


def _count_parts(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts = counts.reshape(-1, _PART * 2)
    for start in range(0, len(parts), 4096):
        some = parts[start : start + 4096]
        used = np.flatnonzero(some.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used + start), pa.array([some[i].tobytes() for i in used], pa.binary())], ["part", "counts"])


def _learn_spelling(code: context_mixing.Code):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(context_mixing.ORDERS), 1 << context_mixing.SLOT_BITS, 2), np.float32)
        for batch in _chunks(batches):
            text, offsets = _spelt(batch)
            hashes = context_mixing.letter_contexts(text, offsets, batch.column("kind").to_numpy())
            context_mixing.learn(counts, text, hashes, np.repeat(batch.column("n").to_numpy(), np.diff(offsets)), code)
        yield from _count_parts(counts)

    return run


def _learn_order(frequent: _Frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((context_mixing.WORDS_BEFORE + 1, 1 << context_mixing.SLOT_BITS, 2), np.float32)
        for batch in batches:
            for block in text_arrays.blocks(batch, "text"):
                words, text, *_ = _tokens(block)
                for _, symbols, hashes in frequent.runs(words, text, block.column("kind").to_numpy()):
                    context_mixing.learn(counts, symbols, hashes, np.ones(len(symbols)), frequent.code)
        yield from _count_parts(counts)

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
            sums[part] = sums.get(part, 0.0) + np.frombuffer(counts.as_buffer(), np.float32).astype(np.float64)
    packed = [context_mixing.packed(x.reshape(-1, 2)).tobytes() for x in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(packed, pa.binary())], ["part", "counts"])


def _table(learned: DataFrame, n_predictors: int) -> np.ndarray:
    """The tasks' counts added up: a row of slots for each predictor."""
    learned = learned.repartition("part").mapInArrow(_add_up, "part long, counts binary").toArrow()
    table = np.zeros(((n_predictors << context_mixing.SLOT_BITS) // _PART, _PART), np.uint32)
    for part, counts in zip(learned.column("part").to_pylist(), learned.column("counts"), strict=True):
        table[part] = np.frombuffer(counts.as_buffer(), np.uint32)
    return table.reshape(n_predictors, -1)


def _judge(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = context_mixing.Mixer(*shared.value)
        for batch in _chunks(batches):
            text, offsets = _spelt(batch)
            hashes = context_mixing.letter_contexts(text, offsets, batch.column("kind").to_numpy())
            bits = mixer.bits(text, hashes, np.repeat(batch.column("n").to_numpy(), np.diff(offsets)))
            sums = np.concatenate([[0.0], np.cumsum(bits)])[offsets]
            keys = _word_keys(batch.column("word").to_numpy().view(np.uint64), batch.column("kind").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column("total"), pa.array(np.diff(sums).astype(np.float32))], ["key", "total", "bits"]
            )

    return run


def _score(n_tokens: int, n_words: int, frequent: _Frequent, shared):
    def run(docs: pa.Table, words: pa.Table) -> pa.Table:
        words = words.select(["key", "total", "bits"]).sort_by("key")
        known = words.column("key").to_numpy()
        mixer = context_mixing.Mixer(shared.value, frequent.code)
        return pa.concat_tables([scored(part, words, known, mixer) for part in _stretches(docs)])

    def scored(docs: pa.RecordBatch, words: pa.Table, known: np.ndarray, mixer: context_mixing.Mixer) -> pa.Table:
        hashes, text, *_ = _tokens(docs)
        kind, trains = docs.column("kind").to_numpy(), docs.column("trains").to_numpy().astype(bool)
        at = np.searchsorted(known, _word_keys(hashes, kind[text]).view(np.int64))
        total, bits = words.column("total").to_numpy()[at], words.column("bits").to_numpy()[at].astype(float)
        for start, symbols, contexts in frequent.runs(hashes, text, kind):
            part = slice(start, start + len(symbols))
            bits[part] = mixer.bits(symbols, contexts, trains[text[part]]) + np.where(symbols == 0, bits[part], 0)
        add = lambda x: np.bincount(text, x, docs.num_rows)
        return pa.table(
            {
                "id": docs.column("id"),
                "held_out": ~trains,
                "n_tokens": add(None).astype(np.int64),
                "n_known": add(total > 0).astype(np.int64),
                "train_tokens": np.full(docs.num_rows, n_tokens),
                "base_score": add(np.log10((total + 0.5) / (n_tokens + 0.5 * (n_words + 1)))),
                "score": -add(bits) * np.log10(2),
                "kind": docs.column("kind"),
            }
        )

    return run


def score_texts(
    documents: DataFrame,
    held_out=None,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Log10 probability of every text, A-Z in lower case, as a series of words and an end,
    each judged after the words before it.

    ``held_out`` is a condition on the id column ``id``: the model learns nothing from
    these documents (default: CRC-32 of the id as text leaves 1 when divided by 5). The
    probability is that of the language, then of the text in it.

    Returns a row per input row: the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    also seen in training), ``train_tokens``, ``base_score`` (the same texts by word
    frequency alone, 0.5 added to each count) and ``score``.

    Null and empty texts are an end alone. A null language is one of its own. Rows
    without an id, and repeated rows, are scored and learned like others. Without any
    training text all scores are those of an untrained model. Other columns are not read.
    """
    spark = prepare(documents.sparkSession)
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 1 if held_out is None else held_out
    docs = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), F.col(language_column).alias("lang"))
    docs = docs.select("id", "text", F.xxhash64("lang").alias("kind"), F.coalesce(~held_out, F.lit(True)).cast("int").alias("trains"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(size // BLOCK_BYTES + 1)))
    vocabulary = (
        docs.select("text", "kind", "trains").mapInArrow(_count_words, "word long, kind long, bytes binary, n long")
        .repartition("word")  # serves both groupings
        .groupBy("word", "kind").agg(F.any_value("bytes").alias("bytes"), F.sum("n").alias("n"))
        .groupBy("word").agg(F.sum("n").alias("total"), F.collect_list(F.struct("kind", "bytes", "n")).alias("in"))
        .select("word", "total", F.inline("in"))
    )
    path = new_work_dir(spark, "vocabulary") + "/words"
    vocabulary.sortWithinPartitions("word", "kind").write.parquet(path)
    vocabulary = spark.read.parquet(path)
    free_finished(spark)  # the shuffled words, before the texts are shuffled
    n_tokens, rows = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = vocabulary.where("total > 0").select("word", "total").distinct()
    n_words = words.count()
    top = {r["word"]: r["total"] for r in words.orderBy(F.desc("total"), "word").limit(255).collect()}
    frequent = _Frequent(top, n_tokens)
    # Frequent words hardly ever need spelling; one reading of each still shows how words are spelt.
    vocabulary = vocabulary.withColumn("n", F.when(F.col("word").isin(*top), F.least("n", F.lit(1))).otherwise(F.col("n")))

    used = np.zeros(256)  # how often each byte was read
    for row in vocabulary.mapInArrow(_bytes_used, "byte long, n double").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        used[row["byte"]] = row["n"]
    code = context_mixing.Code(used)
    learned = vocabulary.where("n > 0").coalesce(rows // WORDS_PER_TASK + 1).mapInArrow(_learn_spelling(code), "part long, counts binary")
    spelling = spark.sparkContext.broadcast((_table(learned, len(context_mixing.ORDERS)), code))
    judged = vocabulary.mapInArrow(_judge(spelling), "key long, total long, bits float")
    learned = docs.where("trains = 1").select("text", "kind").coalesce(size // TEXT_PER_TASK + 1).mapInArrow(_learn_order(frequent), "part long, counts binary")
    order = spark.sparkContext.broadcast(_table(learned, context_mixing.WORDS_BEFORE + 1))

    trained = docs.where("trains = 1").groupBy("kind").count()
    n_docs, n_kinds = trained.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    prior = F.log10((F.coalesce("count", F.lit(0)) + 0.5) / (n_docs + 0.5 * (n_kinds + 1)))
    # Both readers of the texts take them as they are, so that Spark shuffles them once.
    asked = docs.groupBy("block").applyInArrow(_asked, "block long, key long").join(judged, "key")
    schema = (
        f"id {docs.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double, kind long"
    )
    scores = docs.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(_score(n_tokens, n_words, frequent, order), schema)
    scores = scores.join(trained, "kind", "left").withColumn("score", F.col("score") + prior)
    return scores.drop("kind", "count").withColumnRenamed("id", id_column)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all ``documents``."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
