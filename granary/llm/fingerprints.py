"""Short fingerprints of texts that tell how much two texts have in common.

A prefix array holds the polynomial hash of every beginning of a text, modulo a
fixed number. Two of its entries give the hash of the span between them, so any two spans
can be compared without their text. A fingerprint keeps the array's entries at a few
places that depend only on the characters around them: the windows with the smallest
hashes. Two fingerprints are compared by their common places. From each of them a
binary search finds how far both texts run on alike.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from granary.llm.text_arrays import mix

#: Hashes are kept modulo 2**64, as numpy's unsigned numbers are.
BASE = 0x9E3779B97F4A7C55
INVERSE = pow(BASE, -1, 1 << 64)
#: Characters that decide whether a place is kept.
WINDOW = 6
#: Places kept for each text.
PLACES = 32
#: Characters whose prefix array is in memory at once.
BLOCK = 1 << 20

_PLACE = np.dtype([("at", "<u4"), ("key", "<u4"), ("sum", "<u8")])
_known: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), kept for the next text."""
    known = _known.get(base, np.ones(1, np.uint64))
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _known[base] = known
    return known[:n]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Hashes of all beginnings of a text given as code points, the empty one first."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * _powers(BASE, len(codes)), out=sums[1:])
    return sums


def _smallest(keys: np.ndarray, n: int) -> np.ndarray:
    """Where the ``n`` smallest distinct keys occur first."""
    low = np.arange(len(keys))
    if len(keys) > 16 * n:  # most keys are large, so few need sorting
        few = np.flatnonzero(keys < np.uint64((1 << 64) // len(keys) * 4 * n))
        if len(np.unique(keys[few])) >= n:
            low = few
    low = low[np.argsort(keys[low], kind="stable")]
    first = np.ones(len(low), bool)
    first[1:] = keys[low[1:]] != keys[low[:-1]]
    return low[first][:n]


def fingerprint_of(text: str, places: int = PLACES) -> bytes:
    """The text's length and digest, and its prefix array at the end and at the kept places."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    found = []
    start, before = 0, np.uint64(0)  # where the block starts, and the prefix array there
    while True:
        part = codes[start : start + BLOCK].astype(np.uint64)
        local = prefix_sums(part)
        ends = np.arange(WINDOW if start else 1, len(part) + 1)
        begins = np.maximum(ends - WINDOW, 0)  # the text's beginning cuts the first windows short
        keys = mix((local[ends] - local[begins]) * _powers(INVERSE, len(part) + 1)[begins])
        kept = _smallest(keys, places)
        total = before + local * np.uint64(pow(BASE, start, 1 << 64))
        found.append((keys[kept], ends[kept] + start, total[ends[kept]]))
        if start + BLOCK >= len(codes):
            break
        start, before = start + BLOCK - WINDOW + 1, total[BLOCK - WINDOW + 1]
    keys, at, sums = (np.concatenate(column) for column in zip(*found, strict=True))
    kept = _smallest(keys, places) if start else np.arange(len(keys))
    kept = kept[np.argsort(at[kept])]
    out = np.zeros(len(kept) + 2, _PLACE)
    digest = hashlib.blake2b(text.encode(), digest_size=8).digest()
    out[0] = (len(codes), 0, int.from_bytes(digest, "little"))
    out["at"][1:-1], out["key"][1:-1], out["sum"][1:-1] = at[kept], keys[kept] & np.uint64(0xFFFFFFFF), sums[kept]
    out[-1] = (len(codes), 0, total[-1])
    return out.tobytes()


def _alike(a: list, i: int, j: int, b: list) -> bool:
    """Whether the texts are equal between their common places ``i`` and ``j``, which
    are as far apart in both. Places are pairs of position and hash."""
    move = b[i][0] - a[i][0]  # brings both spans to the same power of the base
    power = pow(BASE if move >= 0 else INVERSE, abs(move), 1 << 64)
    return ((a[j][1] - a[i][1]) * power - b[j][1] + b[i][1]) % (1 << 64) == 0


def likeness_of(one: bytes, two: bytes) -> float:
    """The share of the longer text that lies in stretches which both texts have, as far
    as the fingerprints show."""
    if one == two:
        return 1.0
    x, y = np.frombuffer(one, _PLACE), np.frombuffer(two, _PLACE)
    _, left, right = np.intersect1d(x["key"][1:-1], y["key"][1:-1], return_indices=True)
    order = np.argsort(left)
    common = lambda z, which: [(0, 0), *zip(z["at"][which].tolist(), z["sum"][which].tolist(), strict=True)]
    a, b = common(x, [*(left[order] + 1), -1]), common(y, [*(right[order] + 1), -1])
    moves: dict[int, list[int]] = {}  # places that can lie in one common stretch
    for i in range(len(a)):
        moves.setdefault(b[i][0] - a[i][0], []).append(i)
    shared = reached = 0
    for move in moves.values():
        move.reverse()
    for i in range(len(a) - 1):
        later = moves[b[i][0] - a[i][0]]
        later.pop()  # the place itself
        if a[i][0] >= reached:
            far = bisect_left(later[::-1], True, key=lambda j: not _alike(a, i, j, b))
            if far:
                reached = a[later[-far]][0]
                shared += reached - a[i][0]
    return min(shared / max(a[-1][0], b[-1][0]), 1.0)


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([base64.b64encode(fingerprint_of(t or "")).decode() for t in texts.to_pylist()], pa.string())


@F.arrow_udf(DoubleType())
def _likeness(ones: pa.Array, twos: pa.Array) -> pa.Array:
    pairs = zip(ones.to_pylist(), twos.to_pylist(), strict=True)
    return pa.array([None if a is None or b is None else likeness_of(base64.b64decode(a), base64.b64decode(b)) for a, b in pairs], pa.float64())


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text: 730 characters at most, however long the text. Equal
    texts have equal fingerprints, and different texts different ones but for chance
    matches of 64 bits. Null counts as empty. The session must have been through
    :func:`granary.settings.prepare`."""
    return _fingerprints(text)


def likeness(one: Column, two: Column) -> Column:
    """How much of the longer text two fingerprints show to be common, from 0 to 1 (1
    for equal texts, two empty ones included). Cuts, insertions and replaced parts leave
    the rest recognisable. Null if a fingerprint is null."""
    return _likeness(one, two)
