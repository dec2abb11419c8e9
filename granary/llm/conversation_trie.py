"""The trie of conversations that open with the same turns.

Conversations that share their first turns can share the work on them, such as a
model's cached state. Each distinct opening is a node of the trie.

The trie is built as a burst trie. Openings of more conversations than a container may
hold become trie heads, and their containers burst by the id of the next turn. What
lies below the heads are containers of suffixes. They are spread over tasks, sorted, and
swept once: neighbours in sort order share their path, so the sweep holds the open
path only and closes a node when the order leaves it. The few heads are added up last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from granary.settings import prepare, shared_dir

#: Conversations in a container at most.
CONTAINER = 10_000
#: Trie heads at most for each turn of depth and in all; containers of a larger corpus hold more.
HEADS = 100_000
#: Bytes of a turn's id.
ID_BYTES = 16
#: Ids of conversations that are joined into one text before they are digested.
ID_SPAN = 100_000
ROWS = 10_000

NODES = pa.schema({
    "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
    "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "head": pa.binary(),
})
_NOTHING = hashlib.sha256().hexdigest()


def _openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the id of every opening: that of the opening before, hashed with the turn."""
    for batch in batches:
        out = []
        for turns in batch.column("turns").to_pylist():
            path = [b""]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn, digest_size=ID_BYTES).digest())
            out.append(path)
        yield batch.append_column("path", pa.array(out, pa.list_(pa.binary())))


def _to_containers(heads):
    """Cuts each conversation below its last head. ``head`` is that head, ``container``
    the opening after it, and ``suffix`` what follows in the container."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = heads.value
        for batch in batches:
            out = []
            for conv_id, turns, lengths, path in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                depth = next((d for d, opening in enumerate(path) if opening not in first), 0)
                if depth:
                    head = path[depth - 1]
                    out.append((path[depth], head, first[head], depth, b"".join(turns[depth:]), conv_id, lengths[depth - 1 :]))
            columns = list(zip(*out, strict=True)) or [()] * len(CONTAINERS)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CONTAINERS, strict=True)], schema=CONTAINERS)

    return run


CONTAINERS = pa.schema({
    "container": pa.binary(), "head": pa.binary(), "head_conv_id": pa.int64(), "depth": pa.int64(),
    "suffix": pa.binary(), "conv_id": pa.int64(), "lengths": pa.list_(pa.int64()),
})


class _Node:
    """A node that is open in a sweep, or a head that is being added up."""

    def __init__(self, depth: int, length: int):
        self.depth, self.length = depth, length
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.conv_id, self.ends, self.children = None, None, []

    def end(self, conv_id: int) -> None:
        """A conversation that has no more turns. They come by ascending id."""
        if self.ends is None:
            self.ends = hashlib.sha256(str(conv_id).encode())
        else:
            self.ends.update(f",{conv_id}".encode())
        self._count(1, conv_id)

    def _count(self, n: int, conv_id: int) -> None:
        self.n_convs += n
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)

    def adopt(self, child: _Node) -> None:
        self._count(child.n_convs, child.conv_id)
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved += child.saved

    def close(self) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.length

    def row(self, parent: int | None, head: bytes | None = None) -> tuple:
        ends = self.ends.hexdigest() if self.ends else _NOTHING
        return self.conv_id, self.depth, parent, self.n_convs, self.n_children, self.n_leaves, self.saved, ends, head


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose conversations come sorted by container, suffix and id."""
    stack: list[_Node] = []
    container = head = head_conv_id = None
    before, out = b"", []

    def close(depth: int) -> None:
        """Close all open nodes but the first ``depth``. A node's smallest conversation
        is known only now, so its children's rows have waited for it."""
        while len(stack) > depth:
            node = stack.pop()
            node.close()
            out.extend(child.row(node.conv_id) for child in node.children)
            node.children = []
            if stack:
                stack[-1].adopt(node)
                stack[-1].children.append(node)
            else:
                out.append(node.row(head_conv_id, head))

    def batch_of_rows() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [()] * len(NODES)
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODES, strict=True)], schema=NODES)

    for batch in batches:
        for opening, top, top_conv_id, depth, suffix, conv_id, lengths in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if opening != container:
                close(0)
                container, head, head_conv_id, before = opening, top, top_conv_id, b""
                stack.append(_Node(depth, lengths[0]))
            shared = 0
            while shared < min(len(before), len(suffix)) and before[shared : shared + ID_BYTES] == suffix[shared : shared + ID_BYTES]:
                shared += ID_BYTES
            shared //= ID_BYTES
            close(shared + 1)
            for k in range(shared + 1, len(lengths)):
                stack.append(_Node(depth + k, lengths[k]))
            stack[-1].end(conv_id)
            before = suffix
            if len(out) >= ROWS:
                yield batch_of_rows()
    close(0)
    yield batch_of_rows()


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per head over texts of ids that come in order."""
    head = digest = None
    for batch in batches:
        done = []
        for opening, ids in zip(batch.column("opening").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if opening == head:
                digest.update(b",")
            else:
                if digest:
                    done.append((head, digest.hexdigest()))
                head, digest = opening, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pydict({"opening": pa.array([d[0] for d in done], pa.binary()), "ends": pa.array([d[1] for d in done], pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"opening": pa.array([head], pa.binary()), "ends": [digest.hexdigest()]})


def _add_up_heads(heads: pd.DataFrame) -> pd.DataFrame:
    """Carries what lies below each head to the heads above it, deepest first."""
    heads = heads.sort_values("depth", ascending=False)
    below = {key: [0, 0, 0] for key in heads["opening"]}
    first = dict(zip(heads["opening"], heads["conv_id"], strict=True))
    out = []
    for h in heads.itertuples():
        children, leaves, saved = (int(own) + more for own, more in zip((h.n_children, h.n_leaves, h.saved_tokens), below[h.opening], strict=True))
        leaves, saved = leaves or 1, saved + (h.n_convs - 1) * h.length
        if h.depth:
            below[h.parent] = [below[h.parent][0] + 1, below[h.parent][1] + leaves, below[h.parent][2] + saved]
        out.append((h.conv_id, h.depth, first[h.parent] if h.depth else None, h.n_convs, children, leaves, saved, h.ends or _NOTHING, None))
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), NODES, strict=True)], schema=NODES).to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype()}.get
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """A row for each distinct opening of the conversations in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``), from the empty one (depth 0) to whole conversations:

    - ``conv_id``: the smallest conversation that opens like this; ``depth``: its turns
    - ``parent_conv_id``: that of the opening without the last turn (null for the root)
    - ``n_convs``: conversations; ``n_children``: different next turns
    - ``n_leaves``: openings at or below this one that nothing follows
    - ``saved_tokens``: characters that needn't be processed again at or below this
      opening, as all its conversations but one repeat its last text
    - ``ends_sha256``: digest of the ids of conversations that end here, ascending,
      separated by commas

    ``conversations`` (``conv_id``) may add conversations without turns. Turns are sorted
    by ``turn``, nulls first; ties in a fixed order of their own. Null roles and texts are
    empty; repeated rows are turns of their own; rows without a ``conv_id`` are left out.
    No conversations give no rows. Other columns are not read. Texts are compared by
    128-bit digests, and only these are shuffled; a task holds one conversation's.
    """
    spark = prepare(turns.sparkSession)
    shared_dir(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.left(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(2 * ID_BYTES)))
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("id"), F.char_length(text).cast("long").alias("length")).alias("t"))
    if conversations is not None:
        turns = turns.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    whole = whole.select("conv_id", F.col("t.id").alias("turns"), F.col("t.length").alias("lengths"))
    paths = whole.mapInArrow(_openings, "conv_id long, turns array<binary>, lengths array<long>, path array<binary>").checkpoint()

    size = paths.agg(F.sum(F.size("path")).alias("openings")).first()["openings"] or 0
    container = max(container, -(-size // HEADS))  # bounds the number of heads
    each = paths.select("conv_id", "path", "lengths", F.posexplode("path").alias("depth", "opening"))
    each = each.select(
        "conv_id", "opening", "depth", F.get("path", F.col("depth") - 1).alias("parent"),
        F.coalesce(F.get("lengths", F.col("depth") - 1), F.lit(0)).alias("length"),
    )
    sizes = each.groupBy("opening", "depth", "parent", "length").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    heads = sizes.where((F.col("n_convs") > container) | (F.col("depth") == 0)).checkpoint()

    known = spark.sparkContext.broadcast({bytes(h["opening"]): h["conv_id"] for h in heads.select("opening", "conv_id").collect()})
    contained = paths.mapInArrow(_to_containers(known), from_arrow_schema(CONTAINERS))
    contained = contained.repartition("container").sortWithinPartitions("container", "suffix", "conv_id")
    nodes = contained.mapInArrow(_sweep, from_arrow_schema(NODES)).checkpoint()

    below = nodes.where("head is not null").groupBy(F.col("head").alias("opening")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    ended = paths.select("conv_id", F.element_at("path", -1).alias("opening")).join(heads.select("opening"), "opening")
    ended = ended.groupBy("opening", F.floor(F.col("conv_id") / ID_SPAN).alias("span")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    ends = ended.repartition("opening").sortWithinPartitions("opening", "span").mapInArrow(_digest_ends, "opening binary, ends string")
    totals = heads.join(below, "opening", "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"]).join(ends, "opening", "left")
    tops = totals.groupBy().applyInPandas(_add_up_heads, nodes.schema)
    return nodes.union(tops).drop("head")
