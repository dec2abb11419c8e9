"""Document operators against plain Python on small rows made up for the tests."""

import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from granary.llm import decontamination, licences, mixing, near_duplicates, text_arrays, text_scores, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, size int, label string"
WORDS = [f"w{i}" for i in range(400)]


def documents(spark, texts):
    """Odd columns included: their names clash with those that operators use inside."""
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 1, "x") for i, t in enumerate(texts)], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def odd(spark):
    long = " ".join(WORDS * 50)
    base = WORDS[:60]
    return documents(spark, [None, "", " \n", "one", "one", "ONE", " ".join(base), " ".join(base[:58]), " ".join(base[::-1]), long, long, "a▁ b  é "])


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates_match_all_pairs(odd, k):
    texts = {r.doc_id: shingles(r.text, k) for r in odd.collect()}
    group = {i: i for i in texts}
    for _ in texts:
        for a, x in texts.items():
            for b, y in texts.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = rows(near_duplicates.near_duplicates(odd, shingle_words=k))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(texts[i]), g, i == g) for i, g in group.items()}


def test_near_duplicates_in_a_crowded_bucket(spark, monkeypatch):
    """Pages of one template, made up for the test: nearly all pairs lie just under the limit, twelve lie above."""
    monkeypatch.setattr(near_duplicates, "CHUNK", 100)
    page = lambda i: WORDS[:260] + [f"p{i}x{k}" for k in range(40)]
    texts = [" ".join(page(i)) for i in range(800)]
    texts += [" ".join(page(i)[:-20] + [f"new{i}x{k}" for k in range(20)]) for i in range(12)]
    found = rows(near_duplicates.near_duplicates(documents(spark, texts), shingle_words=1, percent=80))
    assert {i: r.component_id for i, r in found.items() if i != r.component_id} == {800 + i: i for i in range(12)}


def test_near_duplicates_that_share_only_crowded_buckets(spark):
    """Pages of one template, made up for the test: only the two with fewer words of their own are similar enough."""
    texts = [" ".join(WORDS[:260] + [f"p{i}x{k}" for k in range(28 if i in (300, 500) else 40)]) for i in range(800)]
    found = near_duplicates.near_duplicates(documents(spark, texts), shingle_words=1).where("not kept").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(500, 300)]


def test_benchmark_text_is_found_and_removed(spark, odd):
    items = spark.createDataFrame([(1, " ".join(WORDS[5:20])), (2, "One!"), (3, None), (4, ""), (None, "é")], "item_id long, text string")
    found = rows(decontamination.benchmark_hits(odd, items))
    assert found[6].hit_words == list(range(5, 20)) and found[6]["items"] == ["1"]
    assert found[3]["items"] == found[5]["items"] == ["2"]
    assert found[11].hit_words == [2] and found[11]["items"] == []
    assert found[8].hit_words == found[0].hit_words == []
    assert {r.doc_id for r in decontamination.decontaminate(odd, items).collect()} == {0, 1, 2, 8}
    cut = decontamination.decontaminate(odd, items, remove="passages")
    assert cut.columns == odd.columns and rows(cut)[6].text.split() == WORDS[:5] + WORDS[20:60]


def test_parts_of_a_benchmark_keep_rows_apart(spark, monkeypatch):
    texts = ["alpha beta", "gamma", "alpha gamma", None]
    docs = spark.createDataFrame([(None, t) for t in texts] + [(7, t) for t in texts], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha"), (2, "beta"), (3, "gamma")], "item_id long, text string")
    hits = lambda: sorted(map(repr, decontamination.benchmark_hits(docs, items).collect()))
    whole = hits()
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 3)
    assert len(whole) == 8 and hits() == whole


def test_short_benchmark_items_drop_only_their_own_text(spark, work_dir):
    ten = " ".join(WORDS[:10])
    spark.createDataFrame([(1, "Paris"), (2, ten)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    docs = documents(spark, ["We flew to Paris.", "paris!", f"so {ten} it goes", " ".join(WORDS[:9]), None])
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_text(spark, docs, work_dir).collect()} == {0, 3, 4}


def test_mix_meets_its_targets(odd):
    plan = mixing.mix_sources(odd).collect()
    sizes = {r.source: r.source_size for r in plan}
    assert len(plan) == 12 and sum({r.source: r.target for r in plan}.values()) == pytest.approx(sum(sizes.values()))
    for source in sizes:
        own = [r for r in plan if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
        assert all(r.taken <= 3 * r.size and len(r.times) == math.ceil(r.taken / max(r.size, 1)) for r in own)
    order = mixing.training_order(odd)
    assert order.columns == [*odd.columns, "mix_time", "mix_words"]
    assert order.agg(F.sum("mix_words")).first()[0] == sum(r.taken for r in plan)


def test_mix_keeps_rows_without_an_id_or_with_a_repeated_one(spark):
    docs = spark.createDataFrame([(i if i > 5 else None if i else 6, f"t{i} b c", "s") for i in range(12)], "doc_id long, text string, source string")
    order = mixing.training_order(docs).collect()
    assert sorted(r.text for r in order) == sorted(f"t{i} b c" for i in range(12)) and sum(r.mix_words for r in order) == 36


def test_rising_weights_come_late(spark):
    docs = documents(spark, ["a b c d"] * 300)
    late = spark.createDataFrame([("s1", [(0.0, 0.0), (1.0, 2.0)]), ("s2", [(0.0, 2.0), (1.0, 0.0)])], "source string, schedule array<struct<time double, weight double>>")
    means = rows(mixing.mix_sources(docs, late).select("source", F.explode("times").alias("t")).groupBy("source").agg(F.avg("t").alias("t")), "source")
    assert means["s1"].t == pytest.approx(2 / 3, abs=0.01) and means["s2"].t == pytest.approx(1 / 3, abs=0.01)


def test_tokens_equal_the_library(odd):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = rows(token_counts.count_tokens(odd))
    for r in odd.collect():
        assert (found[r.doc_id].n_bytes, found[r.doc_id].n_tokens) == (len((r.text or "").encode()), len(model.encode(r.text or "")))


def test_scores_beat_word_frequency_on_held_out_texts(spark, data_dir, odd):
    scores = text_scores.document_scores(spark, str(data_dir / "sf0.01"))
    model, base = scores.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert base < model < 0
    found = rows(text_scores.score_texts(odd, held_out=F.col("id") == 6))
    learned = Counter(w for r in odd.collect() if r.doc_id != 6 for w in [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()), None])
    total = sum(learned.values())
    assert found[6].held_out and found[6].n_known == found[6].n_tokens == 61 and found[6].train_tokens == total
    assert found[0].base_score == pytest.approx(math.log10((learned[None] + 0.5) / (total + 0.5 * (len(learned) + 1))))


def test_scores_depend_on_the_order_of_words(spark):
    """Texts made up for the test: every one counts upwards, but one of the held-out ones doesn't."""
    names = "one two three four five six seven eight nine ten".split()
    texts = [" ".join((names * 3)[i % 10 : i % 10 + 15]) for i in range(200)]
    shuffled = " ".join(sorted(texts[0].split()))
    docs = spark.createDataFrame([*enumerate(texts), (1000, texts[0]), (1001, shuffled)], "doc_id long, text string").withColumn("lang", F.lit("en"))
    found = rows(text_scores.score_texts(docs, held_out=F.col("id") >= 1000))
    assert found[1000].base_score == pytest.approx(found[1001].base_score)
    assert found[1000].score > found[1001].score + 10
    assert found[1000].score == pytest.approx(found[0].score, abs=0.5)  # a text is as likely whether it was learned from or not


def test_candidate_pairs_meet_their_hub_in_one_join(spark):
    texts = documents(spark, [" ".join([*WORDS[:60], f"x{i}"]) for i in range(20)]).select(F.col("doc_id").alias("id"), "text", F.lit(b"a").alias("outline"))
    pairs = texts.where("id > 0").select(F.lit(0).cast("long").alias("hub"), F.col("id").alias("member"))
    linked = near_duplicates._confirmed(pairs, texts, 2, 80)
    assert {(r.hub, r.member) for r in linked.collect()} == {(0, i) for i in range(1, 20)}
    assert linked._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1  # with the texts


def test_long_batches_are_read_in_small_blocks():
    batch = pa.record_batch({"text": ["a b " * 25_000] * 20})
    assert max(block.nbytes for block in text_arrays.blocks(batch, "text")) < 600_000


def test_licence_lines(spark):
    found = rows(licences.scan_licences(documents(spark, ["Text.\nreleased under the MIT licence", "Some text\nReleased under the MIT License.\nmore", None, ""])))
    assert found[1].licence == "MIT" and found[1].likeness == 1.0
    assert found[0].licence is found[2].licence is found[3].licence is None


def test_words_of_a_block_are_found_in_little_memory():
    rng = np.random.default_rng(5)
    words = np.char.mod("%x", rng.integers(0, 1 << 24, 2_000_000)).reshape(1000, -1)  # made-up words, hardly any twice
    docs = pa.table({"block": np.zeros(1000, np.int64), "text": [" ".join(w) for w in words.tolist()], "kind": np.arange(1000) % 2, "trains": np.ones(1000, np.int32)})
    size = docs.column("text").nbytes
    tracemalloc.start()
    keys = text_scores._asked(docs).column("key")
    _, one_block = tracemalloc.get_traced_memory()
    tracemalloc.reset_peak()
    counted = sum(sum(b.column("n").to_pylist()) for b in text_scores._count_words(docs.to_batches()))
    _, all_words = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(keys) == len({(w, i % 2) for i, text in enumerate(words.tolist()) for w in text}) + 2
    assert counted == 2_001_000
    assert max(one_block, all_words) < 15 * size
