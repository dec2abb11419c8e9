"""Near-duplicate documents: SuperMinHash signatures, banding, verification on
whole shingle sets and grouping.

Method
------
1. Each document becomes its set of word shingles. Documents with equal sets form
   one class at once, so thousands of exact copies cost one row from here on.
2. A SuperMinHash signature gives every shingle a random permutation of the slots
   and lets it bid in that order; bids of later steps are larger, so a document
   stops as soon as every slot holds a bid of an earlier step. The slots of one
   signature are correlated, which makes the estimate less noisy than independent
   minima.
3. Classes that agree on a whole band of slots share a bucket. A bucket never
   expands into all its pairs. Instead, it elects a hub, and every member is
   compared with the hub on the full sets. The first hub is the member met most
   often in all buckets, which is the original in a family of edited copies.
4. Buckets that still hold several groups elect new hubs at random among their
   smallest groups, first within pairs of adjacent buckets, where only very similar
   members meet, then within whole ones. This links most of what is left cheaply.
5. In buckets that are still divided, every member meets all members of other groups.
   A crowded bucket is cut into chunks, and each pair of chunks is compared in one
   task: by signature first, then the likely pairs on their full sets. So no similar
   pair that shares a bucket stays apart, and pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm import text_arrays
from granary.llm.components import connected_components
from granary.settings import free_finished, prepare, shared_dir

#: Pairs at similarity 0.8 share no bucket with probability (1 - 0.8**5)**30, under 1 in 100,000.
BANDS, ROWS = 30, 5
#: Members of a hub that one task group compares; more are split over groups.
GROUP_MEMBERS = 500
#: Weight of a bucket's members that are compared with each other at once, and of the
#: rows that a task takes in at once. A member weighs 1, or its shingles in thousands.
CHUNK, GROUP_WEIGHT = 1000, 5000


def superminhash(values: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures of many sets: ``values`` holds distinct 64-bit
    hashes, set i those from offsets[i] to offsets[i + 1]. Returns one row of
    ``slots`` values per set; an empty set keeps the largest value everywhere.

    A value is the step of the winning bid in its top byte and a random number
    below, so comparing values compares steps first.
    """
    n_sets = len(offsets) - 1
    out = np.full(n_sets * slots, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n_sets), np.diff(offsets))
    order = None
    for step in range(slots):
        if not len(values):
            break
        draw = text_arrays.mix(values + np.uint64((step + 1) * 0xD1342543DE82EF95 & (1 << 64) - 1))
        pick = step + (draw % np.uint64(slots - step)).astype(np.int64)
        if step == 0:
            slot = pick
        else:
            if order is None:  # the first swap of each permutation, replayed
                order = np.tile(np.arange(slots, dtype=np.uint8), (len(values), 1))
                rows = np.arange(len(values))
                order[rows, first] = 0
                order[:, 0] = first
            rows = np.arange(len(values))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
            order[:, step] = slot
        bids = text_arrays.mix(draw) >> np.uint64(8) | np.uint64(step << 56)
        np.minimum.at(out, owner * slots + slot, bids)
        sets = np.unique(owner)
        open_sets = np.zeros(n_sets, bool)
        open_sets[sets] = out.reshape(n_sets, slots)[sets].max(axis=1) >= np.uint64((step + 1) << 56) if step < 255 else False
        go_on = open_sets[owner]
        if not go_on.all():
            values, owner = values[go_on], owner[go_on]
            order = None if order is None else order[go_on]
            pick = pick[go_on]
        if step == 0:
            first = pick.astype(np.uint8)
    return out.reshape(n_sets, slots)


def _sketches(shingle_words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch, "text"):
                n = block.num_rows
                words, offsets = text_arrays.word_hashes(block.column("text"))
                values, offsets = text_arrays.distinct(*text_arrays.shingles(words, offsets, shingle_words), n)
                keys = text_arrays.mix(superminhash(values, offsets, bands * rows)).reshape(n, bands, rows)
                outline = keys.astype(np.uint8).reshape(n, -1)
                band = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (n, 1))
                for k in range(rows):
                    band = text_arrays.mix(band * np.uint64(0x9E3779B97F4A7C55) + keys[:, :, k])
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(text_arrays.mix(values ^ np.uint64(salt)))]) for salt in (1, 2)]
                flat = pa.array(band.reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("id"),
                        pa.array(np.diff(offsets)),
                        *(pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums),
                        pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), flat),
                        pa.array([x.tobytes() for x in outline], pa.binary()),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "bands", "outline"],
                )

    return run


def _compare(shingle_words: int, percent: int):
    """Rows come sorted by hub and group, the hub's own text first; only the
    hub's set is held, so a group of any size passes through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = np.zeros(0, np.uint64)
        for batch in batches:
            for block in text_arrays.blocks(batch, "text"):
                words, offsets = text_arrays.word_hashes(block.column("text"))
                values, offsets = text_arrays.distinct(*text_arrays.shingles(words, offsets, shingle_words), block.num_rows)
                linked = np.zeros(block.num_rows, bool)
                for i, is_member in enumerate(block.column("is_member").to_numpy(zero_copy_only=False)):
                    own = values[offsets[i] : offsets[i + 1]]
                    if not is_member:
                        hub = own
                    elif len(hub) and len(own):
                        at = np.minimum(np.searchsorted(hub, own), len(hub) - 1)
                        both = int(np.count_nonzero(hub[at] == own))
                        linked[i] = 100 * both >= percent * (len(hub) + len(own) - both)
                yield block.select(["hub", "member"]).filter(pa.array(linked))

    return run


def _likely(percent: int):
    """Leaves out pairs whose signatures agree in so few slots that the similarity lies
    more than six standard deviations below ``percent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (_outlines(batch.column(c)) for c in ("hub_outline", "outline"))
                enough = (a == b).mean(axis=1) >= _least_agreement(percent, a.shape[1])
                yield batch.select(["hub", "part", "member"]).filter(pa.array(enough))

    return run


def _outlines(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _least_agreement(percent: int, slots: int) -> float:
    share = percent / 100
    return share - 6 * (share * (1 - share) / slots) ** 0.5


def _meet(shingle_words: int, percent: int, bands: int, exact: bool):
    """Compares the members of each bucket, or of two of its chunks, that belong to
    different groups. A pair that shares several buckets meets in the first only.
    Without ``exact``, returns the rows of members with a likely partner. With it,
    compares full sets and returns links that join what is similar."""

    def run(group: pa.Table) -> pa.Table:
        keys = ["bucket", "low", "high"]
        group = group.sort_by([(k, "ascending") for k in [*keys, "part"]]).combine_chunks()
        band, part, bucket, low, high = (group.column(c).to_numpy() for c in ("band", "part", *keys))
        outlines = _outlines(group.column("outline"))
        least = _least_agreement(percent, outlines.shape[1])
        label = group.column("component").combine_chunks().dictionary_encode().indices.to_numpy().copy()
        sets = []
        for block in (b for batch in group.to_batches() for b in text_arrays.blocks(batch, "text")) if exact else ():
            words, offsets = text_arrays.word_hashes(block.column("text"))
            values, offsets = text_arrays.distinct(*text_arrays.shingles(words, offsets, shingle_words), block.num_rows)
            sets += np.split(values, offsets[1:-1])
        likely, links = np.zeros(len(band), bool), []
        change = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        for start, stop in zip([0, *change.tolist()], [*change.tolist(), len(band)], strict=True):
            one_chunk = low[start] == high[start]
            middle = stop if one_chunk else start + int(np.searchsorted(part[start:stop], high[start]))
            for x in range(start, middle):
                others = np.arange(x + 1 if one_chunk else middle, stop)
                others = others[label[others] != label[x]]
                same = outlines[others] == outlines[x]
                enough = same.mean(axis=1) >= least if len(others) else np.zeros(0, bool)
                if not enough.any():
                    continue
                first = same[enough].reshape(-1, bands, same.shape[1] // bands).all(axis=2).argmax(axis=1)
                others = others[enough][first == band[x]]
                if not exact:
                    likely[others] = True
                    likely[x] |= len(others) > 0
                    continue
                for y in others.tolist():
                    a, b = sets[x], sets[y]
                    if label[x] != label[y] and len(a) and len(b):
                        both = int(np.count_nonzero(a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b))
                        if 100 * both >= percent * (len(a) + len(b) - both):
                            links.append((x, y))
                            label[label == label[y]] = label[x]
        if not exact:
            return group.drop_columns(["outline"]).filter(pa.array(likely))
        member = group.column("member")
        hubs, members = (member.take(pa.array([link[k] for link in links], pa.int64())) for k in (0, 1))
        return pa.table({"hub": hubs, "member": members})

    return run


def _remaining(entries: DataFrame, components: DataFrame, texts: DataFrame, shingle_words: int, percent: int, bands: int) -> DataFrame:
    """Links (hub, member) between groups that still share a bucket. Members of a
    bucket's largest group need no comparison among themselves, so only the others'
    chunks meet every chunk."""
    labelled = entries.where("member is not null").join(components.toDF("member", "component"), "member", "left")
    labelled = labelled.select("member", "weight", "band", "bucket", F.coalesce("component", "member").alias("component"))
    shares = labelled.groupBy("bucket", "component").agg(F.sum("weight").alias("share"))
    divided = shares.groupBy("bucket").agg(F.max(F.struct("share", "component")).alias("top"), F.sum("share").alias("total"), F.count("*").alias("groups")).where("groups > 1")
    whole, in_top = F.col("total") <= CHUNK, F.col("component") == F.col("top.component")
    few = F.floor((F.col("total") - F.col("top.share")) / CHUNK).cast("int") + 1
    many = F.floor(F.col("top.share") / CHUNK).cast("int") + 1
    deal = F.xxhash64("member")
    part = F.when(whole, 0).when(in_top, few + F.pmod(deal, many)).otherwise(F.pmod(deal, few)).cast("int")
    last = F.when(whole, 0).when(in_top, few - 1).otherwise(few + many - 1)
    rows = labelled.join(divided, "bucket").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    rows = rows.select("member", "weight", "band", "bucket", "component", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).checkpoint()
    for exact in (False, True):
        groups = int((rows.agg(F.sum("weight")).first()[0] or 0) // GROUP_WEIGHT) + 1
        schema = rows.select(F.col("member").alias("hub"), "member").schema if exact else rows.schema
        met = rows.join(texts.select(F.col("id").alias("member"), "outline", *["text"] * exact), "member")
        met = met.groupBy(F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(groups)))
        rows = met.applyInArrow(_meet(shingle_words, percent, bands, exact), schema).checkpoint()
    return rows


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (hub, member) whose full shingle sets are similar enough."""
    outlines = texts.select(F.col("id").alias("member"), "outline")
    groups = pairs.groupBy("hub").agg((F.floor(F.count("*") / GROUP_MEMBERS) + 1).alias("groups"))
    hubs = groups.join(outlines.toDF("hub", "hub_outline"), "hub")
    pairs = pairs.join(outlines, "member").join(hubs, "hub").withColumn("part", F.pmod(F.xxhash64("member"), "groups"))
    pairs = pairs.mapInArrow(_likely(percent), pairs.select("hub", "part", "member").schema).checkpoint()
    members = pairs.select("hub", "part", F.lit(True).alias("is_member"), "member")
    hubs = pairs.select("hub", "part").distinct().select("hub", "part", F.lit(False).alias("is_member"), F.col("hub").alias("member"))
    rows = members.union(hubs).join(texts.select(F.col("id").alias("member"), "text"), "member")
    return (
        rows.repartition("hub", "part")
        .sortWithinPartitions("hub", "part", "is_member")
        .mapInArrow(_compare(shingle_words, percent), rows.select("hub", "member").schema)
    )


def _with_hubs(entries: DataFrame, bucket: str) -> DataFrame:
    """Every member of a bucket beside the bucket's hub, the member of highest
    rank; the hub itself is left out."""
    hubs = entries.groupBy(bucket).agg(F.max(F.struct("rank", "member", *[c for c in entries.columns if c == "component"])).alias("hub_row"))
    return entries.join(hubs, bucket).withColumn("hub", F.col("hub_row.member")).where("hub != member")


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group documents whose sets of ``shingle_words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more, directly or through others.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. Returns one row per input row: the id, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id of the group) and ``kept`` (the id is that one).

    A document with fewer words than a shingle has one shingle of all of them. A
    null or empty text has none and forms its own group. Rows that repeat an id
    are one document with several texts. A row without an id joins the group of
    equal texts, if any, and is never kept. Other columns are not read.
    """
    if bands < 2 or bands * rows > 256:
        raise ValueError("near_duplicates takes 2 bands or more and 256 signature slots at most")
    shared_dir(prepare(documents.sparkSession))
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    sketches = source.mapInArrow(
        _sketches(shingle_words, bands, rows), f"id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>, outline binary"
    ).checkpoint()
    free_finished(documents.sparkSession)
    with_text = sketches.where("n_shingles > 0")
    classes = with_text.groupBy("n_shingles", "set_a", "set_b").agg(F.min("id").alias("member"), F.any_value("bands").alias("bands"), F.any_value("outline").alias("outline"))
    weight = F.greatest(F.lit(1.0), F.col("n_shingles") / 1000).alias("weight")
    neighbour = F.concat(F.slice("bands", 2, bands - 1), F.slice("bands", 1, 1))
    entries = classes.select("member", weight, F.posexplode(F.arrays_zip(F.col("bands").alias("bucket"), neighbour.alias("next"))).alias("band", "x")).select("member", "weight", "band", "x.*")
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    entries = entries.join(sizes, "bucket").withColumn("next", F.xxhash64("bucket", "next")).checkpoint()
    # Dealt by id once, so that later rounds move only the texts they compare.
    candidates = classes.select(F.col("member").alias("id"), "outline").join(entries.select(F.col("member").alias("id")).distinct(), "id", "left_semi")
    texts = source.join(candidates, "id").repartition("id").persist(StorageLevel.DISK_ONLY)

    met = entries.groupBy("member").agg(F.sum("size").alias("rank"))
    hubs = _with_hubs(entries.join(met, "member"), "bucket")
    components = _confirmed(hubs.select("hub", "member").distinct(), texts, shingle_words, percent)
    components = connected_components(components, "hub", "member").checkpoint()
    for turn, key in enumerate(("next", "bucket")):
        labelled = entries.select("member", F.col(key).alias("bucket")).join(components.toDF("member", "component"), "member", "left")
        labelled = labelled.join(components.groupBy("component").count(), "component", "left").select(
            "member",
            "bucket",
            F.coalesce("component", "member").alias("component"),
            F.struct(-F.coalesce("count", F.lit(1)), F.xxhash64("bucket", "member", F.lit(turn))).alias("rank"),
        )
        several = labelled.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b").select("bucket")
        hubs = _with_hubs(labelled.join(several, "bucket"), "bucket").where("hub_row.component != component")
        found = _confirmed(hubs.select("hub", "member").distinct(), texts, shingle_words, percent)
        components = connected_components(components.toDF("hub", "member").union(found), "hub", "member").checkpoint()
        del labelled, several, hubs, found
        free_finished(documents.sparkSession)
    found = _remaining(entries, components, texts, shingle_words, percent, bands)
    components = connected_components(components.toDF("hub", "member").union(found), "hub", "member").checkpoint()
    texts.unpersist()

    groups = classes.select("n_shingles", "set_a", "set_b", F.col("member").alias("node")).join(components, "node", "left")
    groups = groups.select("n_shingles", "set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    return sketches.join(groups, ["n_shingles", "set_a", "set_b"], "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"),
    )


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=2)
