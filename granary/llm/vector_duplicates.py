"""Near-duplicate vectors by lattice hashing.

Random projections take each vector to several points in eight dimensions. The
nearest point of the E8 lattice names the cell a projection falls into, and each
vector also visits the neighbouring cell it lies closest to. Vectors that meet in a
cell are compared by cosine in double precision.

A crowded cell is cut into chunks, and each pair of chunks is compared in one task as
a matrix product, so neither pairs of vectors nor whole cells are ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.components import connected_components
from granary.llm.text_arrays import mix
from granary.settings import prepare, shared_dir

TABLES = 12
#: Length of a unit vector's projection, in lattice units. The larger, the smaller the cells.
SCALE = 2.2
#: Vectors of a cell that are compared with each other at once.
CHUNK = 1000
#: Rows that a task takes in at once.
GROUP_ROWS = 20_000


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and a neighbouring E8 lattice point of each row, doubled so that
    all coordinates are whole. E8 joins D8 (whole coordinates of even sum) and D8
    moved by one half; the nearest point of each is found by rounding."""
    found = []
    for shift in (0.0, 0.5):
        whole = np.rint(x - shift)
        off = x - shift - whole
        worst = np.abs(off).argmax(axis=1)
        rows = np.arange(len(x))
        odd = whole.sum(axis=1) % 2 != 0
        whole[rows, worst] += np.where(odd, np.where(off[rows, worst] >= 0, 1, -1), 0)
        found.append(whole + shift)
    a, b = found
    first = ((x - a) ** 2).sum(axis=1) <= ((x - b) ** 2).sum(axis=1)
    pick = lambda one, two: (2 * np.where(first[:, None], one, two)).astype(np.int64)
    return pick(a, b), pick(b, a)


def _projections(size: int, tables: int) -> np.ndarray:
    """Random orthonormal directions, eight for each table."""
    rng = np.random.default_rng([size, tables])
    parts = [np.linalg.qr(rng.standard_normal((max(size, 8), 8)))[0][:size] for _ in range(tables)]
    return np.stack(parts) * np.sqrt(max(size, 8) / 8)


def _cells(tables: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            labels = batch.column("label").to_numpy().view(np.uint64)
            cells = np.zeros((2, len(vectors), tables), np.uint64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = _matrix(vectors.take(pa.array(rows)), int(size))
                for table, directions in enumerate(_projections(int(size), tables)):
                    for kind, points in enumerate(nearest_e8(x @ directions * scale)):
                        key = mix(labels[rows] + np.uint64(table + tables * int(size)))
                        for k in range(8):
                            key = mix(key * np.uint64(0x9E3779B97F4A7C55) + points[:, k].astype(np.uint64))
                        cells[kind, rows, table] = key
            ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * tables)
            home, visit = (pa.ListArray.from_arrays(ends, pa.array(c.reshape(-1).view(np.int64))) for c in cells)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copies"), vectors, home, visit], ["id", "copies", "vector", "home", "visit"])

    return run


def _matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Unit vectors in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _compare(cosine: float):
    """Compares the vectors of each cell, or of two of its chunks. A pair may meet in
    several cells but counts only in the first table, and there in one cell."""

    def run(group: pa.Table) -> pa.Table:
        keys = ["cell", "low", "high"]
        group = group.sort_by([(k, "ascending") for k in keys]).combine_chunks()
        ids, copies, table, chunk, cell, low, high = (group.column(c).to_numpy() for c in ("id", "copies", "place", "chunk", *keys))
        home, visit = (group.column(c).combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for c in ("home", "visit"))
        vectors = group.column("vector").combine_chunks()
        change = np.flatnonzero((np.diff(cell) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        n_links, root = np.zeros(len(ids), np.int64), ids.copy()
        for start, stop in zip([0, *change.tolist()], [*change.tolist(), len(ids)], strict=True):
            if stop - start < 2:
                continue
            x = _matrix(vectors[start:stop], len(vectors[start]))
            near = np.triu(x @ x.T >= cosine, 1)
            if low[start] != high[start]:
                near &= chunk[start:stop, None] != chunk[None, start:stop]
            i, j = np.nonzero(near)
            i, j = i + start, j + start
            while len(i):  # the smallest id of each linked group
                least = np.minimum(root[i], root[j])
                if (least == root[i]).all() and (least == root[j]).all():
                    break
                np.minimum.at(root, i, least)
                np.minimum.at(root, j, least)
            for part in range(0, len(i), 100_000):
                a, b = i[part : part + 100_000], j[part : part + 100_000]
                there, here = home[a] == visit[b], home[b] == visit[a]
                met = (home[a] == home[b]) | there | here
                at = np.where(there & here, np.minimum(home[a], home[b]), np.where(here, home[b], home[a]))[:, table[start]]
                counts = (met.argmax(axis=1) == table[start]) & met[:, table[start]] & (at == cell[start])
                np.add.at(n_links, a[counts], copies[b[counts]])
                np.add.at(n_links, b[counts], copies[a[counts]])
        return pa.table({"id": ids, "n_links": n_links, "root": root})

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cosine: float = 0.98,
    tables: int = TABLES,
    scale: float = SCALE,
) -> DataFrame:
    """Link vectors of equal label and length whose cosine is ``cosine`` or more.

    Returns one row per input row: the id (a whole number), ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (the id is that one). No pair below the cosine is linked; a pair above it is
    missed if it shares no cell in any table, which is rare at the default settings.

    A vector that is null, zero, or holds a null or non-finite value, and one without
    a label, links with nothing. Equal vectors are compared once, whatever their
    number. Other columns are not read.
    """
    spark = prepare(vectors.sparkSession)
    shared_dir(spark)
    source = vectors.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column).alias("label"), F.col(vector_column).alias("vector"), F.col(label_column).isNotNull().alias("labelled"))
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(F.col("labelled") & ~bad & F.exists("vector", lambda v: v != 0), F.lit(False))
    source = source.withColumn("vector", F.when(usable, F.col("vector"))).drop("labelled")
    classes = source.where("vector is not null and id is not null").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    schema = f"id long, copies long, vector {source.schema['vector'].dataType.simpleString()}, home array<long>, visit array<long>"
    cells = classes.select("id", "label", "copies", "vector").mapInArrow(_cells(tables, scale), schema).checkpoint()
    entries = cells.select("id", F.posexplode("home").alias("place", "cell")).union(cells.select("id", F.posexplode("visit").alias("place", "cell")))
    sizes = entries.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    chunks = F.floor((F.col("size") - 1) / CHUNK).cast("int") + 1
    entries = entries.join(sizes, "cell").withColumn("chunk", F.pmod(F.xxhash64("id"), chunks).cast("int"))
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
    entries = entries.select("id", "place", "cell", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")).checkpoint()
    groups = entries.count() // GROUP_ROWS + 1
    compared = (
        entries.join(cells, "id")
        .groupBy(F.pmod(F.xxhash64("cell", "low", "high"), F.lit(groups)))
        .applyInArrow(_compare(cosine), "id long, n_links long, root long")
    )
    compared = compared.where("n_links > 0 or root != id").groupBy("id", "root").agg(F.sum("n_links").alias("n_links")).checkpoint()
    components = connected_components(compared, "id", "root").withColumnRenamed("node", "id")
    found = classes.join(compared.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left").join(components, "id", "left")
    found = found.select("label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return source.join(found, ["label", "vector"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
