"""Token counts of whole texts under a SentencePiece vocabulary.

No piece of such a vocabulary reaches from a character into the space after it, so
a text can be cut before each run of spaces and the parts counted one by one. Each
task cuts a block of documents into these pre-tokens, counts the pieces of every
distinct one once, joins the counts to the documents' pre-tokens and adds them up.
Token ids are never kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import text_arrays
from granary.settings import prepare

#: More text at once means more repeats of a pre-token that is counted once.
BLOCK_BYTES = 8 << 20
_SPACE = np.arange(256) == 0x20
_MARK = "▁"


def _pre_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pre-tokens start, where their own text starts and where they end. The
    space that starts one isn't part of its text, but for the first of a document, as
    the tokenizer puts a space before whatever it is given."""
    space = _SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)) + 3  # a literal mark counts as a space
    cut[marks[marks < len(data)]] = False
    first = offsets[:-1][np.diff(offsets) > 0]
    cut[first] = False
    starts = np.sort(np.concatenate([np.flatnonzero(cut), first]))
    ends = np.append(starts[1:], len(data))
    return starts, starts + cut[starts], ends


def _counts(model, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            for block in text_arrays.blocks(batch, "text", BLOCK_BYTES):
                data, offsets = text_arrays.text_bytes(block.column("text"))
                n = np.zeros(block.num_rows, np.int64)
                if len(data):
                    cuts, starts, ends = _pre_tokens(data, offsets)
                    _, one, which = np.unique(text_arrays.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                    raw = data.tobytes()
                    texts = [raw[a:b].decode() for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)]
                    pieces = np.fromiter((len(x) or 1 for x in tokenizer.encode(texts, num_threads=1)), np.int64, len(texts))
                    sums = np.concatenate([[0], np.cumsum(pieces[which])])
                    at = np.searchsorted(cuts, offsets)
                    n = sums[at[1:]] - sums[at[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array(np.diff(offsets)), pa.array(n), pa.array(n > limit)],
                    ["id", "n_bytes", "n_tokens", "over_limit"],
                )

    return run


def count_tokens(
    documents: DataFrame,
    model_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = 4096,
) -> DataFrame:
    """Count the tokens of every text as the SentencePiece model at ``model_path``
    (default: ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``) gives them,
    without begin, end or padding. The model must not normalise texts or join
    pieces across spaces; one that does is refused.

    Returns a row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). Null and empty texts have 0 tokens.
    Repeated rows are counted each. Other columns are not read.
    """
    import sentencepiece

    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (tokenizer.id_to_piece(i) for i in range(tokenizer.vocab_size()))
    if any(_MARK in piece.lstrip(_MARK) for piece in pieces) or tokenizer.decode(tokenizer.encode("  ﬁ  x ")) != "  ﬁ  x ":
        raise ValueError("count_tokens needs a vocabulary without text normalisation or pieces across spaces")
    spark = prepare(documents.sparkSession)
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    return source.mapInArrow(_counts(spark.sparkContext.broadcast(model), limit), schema).withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all ``documents``."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
