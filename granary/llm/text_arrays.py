"""Whole Arrow batches of text as numpy arrays of word hashes.

Splitting and hashing run over the UTF-8 bytes of a block of documents at once,
so no Python code runs per word. A block holds half a megabyte of text (or one longer
document), which bounds the memory of a task whatever the batch size: its arrays take
some fifty times that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C55
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes between words. ``SPACES``: white space only; ``PUNCTUATION``: every
#: ASCII byte that is neither a digit nor a letter.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])

_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next block."""
    known = _powers[base]
    while len(known) < n:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = np.concatenate([known, known * step])
    if len(known) <= 4 * BLOCK_BYTES:
        _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose ``column`` holds about ``max_bytes`` of text,
    one row at least."""
    offsets = np.frombuffer(batch.column(column).buffers()[1], np.int32)[batch.column(column).offset :]
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets[: batch.num_rows + 1], offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text starts and ends in them.
    A null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; ``between`` flags the bytes outside words.
    A word never reaches into the next text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~between[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | first[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from each start to its end. Equal bytes hash alike
    on every machine; the hash is polynomial, so it costs one pass over the data."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data) + 1)[starts])


def hashed_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and where they start and end."""
    starts, ends = word_bounds(data, offsets, between)
    return span_hashes(LOWER[data], starts, ends), starts, ends


def word_hashes(texts: pa.Array, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in reading order, and the offsets of each
    text's words in them."""
    data, offsets = text_bytes(texts)
    hashes, starts, _ = hashed_words(data, offsets, between)
    return hashes, np.searchsorted(starts, offsets, "left")


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` adjacent words and the text of each. A text with
    fewer words, but not none, has one shingle of all its words."""
    n_words = np.diff(offsets)
    short = (n_words > 0) & (n_words < size)
    n = np.where(short, 1, np.maximum(n_words - size + 1, 0))
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(offsets[:-1], n)
    length = np.minimum(n_words, size)[text]
    out = length.astype(np.uint64)
    for k in range(size):
        more = k < length
        nxt = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else out
        out = np.where(more, mix(out * np.uint64(_BASE) + nxt), out)
    return out, text


def distinct(values: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and their offsets."""
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(n_texts + 1), "left")
