"""Hard negatives, the conversation trie and text fingerprints against plain Python,
on small rows made up for the tests."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.llm import fingerprints, hard_negatives
from granary.llm.conversation_trie import conversation_trie
from granary.llm.hard_negatives import mine_hard_negatives

NAN, INF = float("nan"), float("inf")


# ------------------------------------------------------------------ hard negatives

def plain_negatives(rows, anchors, positives=5, negatives=3, low=50, high=95):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i in filter(rows.get, anchors):
        score = {j: sum(a * b for a, b in zip(rows[i][1], v, strict=False)) for j, (_, v) in rows.items()}
        order = sorted(rows, key=lambda j: (-score[j], j))
        for p in [j for j in order if rows[j][0] == rows[i][0] and j != i][:positives]:
            fits = [j for j in order if rows[j][0] != rows[i][0] and low * score[p] <= 100 * score[j] <= high * score[p]]
            out += [(i, p, k, j, score[p], score[j]) for k, j in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [50_000, 40])
def test_hard_negatives_match_plain_search(spark, monkeypatch, block):
    """Also when anchors and rows come in several blocks."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rng = random.Random(5)
    base = [rng.gauss(0, 0.3) for _ in range(6)]
    rows = [(i, [b + rng.gauss(0, 0.15) for b in base], i % 3) for i in range(150)]
    rows += [(i, [0.5] * 6, i % 2) for i in range(150, 170)]  # ties
    rows += [(200, None, 1), (201, [0.1, None], 1), (202, [NAN] * 6, 1), (203, [INF] * 6, 2), (204, base, None), (None, base, 1), (205, [], 1), (206, [0.5, 0.5], 0), (207, [0.0] * 6, 1), (208, [-0.5] * 6, 2)]
    given = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string")
    got = mine_hard_negatives(given, F.col("vec_id") % 3 == 0)
    expected = plain_negatives(rows, range(0, 210, 3))
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 300


def test_hard_negatives_of_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(empty, F.lit(True)).collect() == []


def test_inner_products_stay_exact():
    a = np.array([[2.0**40, 3.0], [2.0**62, 0.0]])
    assert hard_negatives.inner_products(a, np.array([[2.0**20, 1.0], [4.0, 0.0]])).tolist() == [[2**60 + 3, 2**42], [2**63 - 1, 2**63 - 1]]


# ------------------------------------------------------------------ conversation trie

def plain_trie(conversations):
    """A row per opening, by listing the members of every one."""
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    leaves, saved, out = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[k] for k in below[path]) or 1
        saved[path] = sum(saved[k] for k in below[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        if path:
            below[path[:-1]].append(path)
        ids = ",".join(map(str, sorted(ends[path])))
        out.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below[path]), leaves[path], saved[path], hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("container", [10_000, 7, 1])
def test_trie_matches_plain_listing(spark, container):
    """Made-up chats: copies, prefixes of others, one long shared opening, none at all."""
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["a", "b", "", "é😀"]))
    chats = {i: [turn() for _ in range(rng.randrange(6))] for i in range(120)}
    shared = [("user", f"t{k}") for k in range(40)]
    chats |= {i: shared[: i % 45] for i in range(200, 260)} | {300_000: shared, -5: shared[:3]}
    rows = [(c, k if k else None, r or None, x or None, 1) for c, turns in chats.items() for k, (r, x) in enumerate(turns)]
    given = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn int, role string, text string, depth int")
    got = conversation_trie(given, spark.createDataFrame([(c,) for c in chats], "conv_id long"), container)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_trie(chats)


def test_trie_of_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


# ------------------------------------------------------------------ fingerprints

WORDS = ["grain", "mill", "river", "stone", "ünder", "sack", "麦", "wheel", "rope", "flour"]


def text(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def test_prefix_sums_are_polynomial_hashes():
    base = fingerprints.BASE
    sums = fingerprints.prefix_sums(np.array([7, 0, 9], np.uint64))
    assert sums.tolist() == [0, 8, (8 + base) % 2**64, (8 + base + 10 * base**2) % 2**64]


def test_fingerprints_of_blocks_equal_those_of_whole_texts(monkeypatch):
    whole = fingerprints.fingerprint_of(text(1, 400))
    monkeypatch.setattr(fingerprints, "BLOCK", 100)
    assert fingerprints.fingerprint_of(text(1, 400)) == whole


@pytest.mark.parametrize(
    ("change", "least", "most"),
    [
        (lambda t: t, 1, 1),
        (lambda t: t[: 2 * len(t) // 3] + text(2, 80)[: len(t) // 3], 0.55, 0.7),
        (lambda t: "new start " + t, 0.85, 0.9999),
        (lambda t: t[: len(t) // 2] + " in the middle " + t[len(t) // 2 :], 0.85, 0.9999),
        (lambda t: text(9, 200), 0, 0.05),
        (lambda t: "", 0, 0),
    ],
)
def test_likeness_follows_the_shared_part(change, least, most):
    one = text(1, 200)
    marks = [fingerprints.fingerprint_of(t) for t in (one, change(one))]
    assert least <= fingerprints.likeness_of(*marks) <= most
    assert math.isclose(fingerprints.likeness_of(*marks), fingerprints.likeness_of(*marks[::-1]), abs_tol=0.05)


def test_short_texts_keep_every_place():
    assert fingerprints.likeness_of(*map(fingerprints.fingerprint_of, ("abcdef", "abcdxy"))) == 4 / 6


def test_fingerprint_columns(spark):
    texts = ["", None, "a", "a", "b", "long " * 50_000, text(4, 100)]
    given = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    marked = given.select("i", fingerprints.fingerprint(F.col("text")).alias("f"))
    marks = {r["i"]: r["f"] for r in marked.collect()}
    assert marks[0] == marks[1] and marks[2] == marks[3] and len(set(marks.values())) == 5
    assert max(map(len, marks.values())) <= 728
    near = marked.select(fingerprints.likeness(F.col("f"), F.col("f")).alias("n"), fingerprints.likeness(F.col("f"), F.lit(None).cast("string")).alias("null"))
    assert {tuple(r) for r in near.collect()} == {(1.0, None)}
