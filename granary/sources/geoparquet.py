"""Data files of the archive, as GeoParquet.

The executors write the files and put the ``geo`` entry into their footers, so that map
tools can open them. Row counts, time bounds and column types are read back from the
footers alone, which takes the same time for a file of any size.

A file gets its name when it is complete, and is never changed afterwards.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from granary.functions.geometry import decode_parts
from granary.sources.store import file_system

GEOMETRY_NAMES = {3: "Polygon", 6: "MultiPolygon"}
#: Rows that a merge holds at once.
ROWS = 10_000
WRITTEN = "path string, temporary string"
PIECES = f"{WRITTEN}, part int"
FOOTER = (
    "path string, n_rows long, min_datetime timestamp, max_datetime timestamp, "
    "columns string, encoding string, geometry_types array<string>, bbox array<double>"
)


class SchemaConflictError(ValueError):
    """Two data files hold a column of the same name with different types."""


class _File:
    """A data file that is being written under a temporary name."""

    def __init__(self, root: str, path: str, schema: pa.Schema):
        self.path, self.types, self.low, self.high = path, set(), None, None
        folder, _, name = path.rpartition("/")
        self.temporary = f"{folder}/.{name}.{uuid.uuid4().hex}"
        filesystem, base = file_system(root)
        filesystem.create_dir(f"{base}/{folder}", recursive=True)
        self.out = filesystem.open_output_stream(f"{base}/{self.temporary}")
        self.writer = pq.ParquetWriter(self.out, schema)

    def add(self, rows: pa.Table) -> None:
        if "geometry" in rows.column_names:
            at = rows.column_names.index("geometry")
            rows = rows.set_column(at, "geometry", pa.array([self._seen(g) for g in rows.column("geometry").to_pylist()], pa.binary()))
        self.writer.write_table(rows)

    def append(self, piece: pq.ParquetFile) -> None:
        """All rows of another data file, a batch in memory at a time."""
        geo = json.loads((piece.metadata.metadata or {}).get(b"geo", b"{}"))
        if geo:
            column = geo["columns"]["geometry"]
            self.types.update(column["geometry_types"])
            if "bbox" in column:
                self._reach(np.array(column["bbox"][:2]), np.array(column["bbox"][2:]))
        for batch in piece.iter_batches(batch_size=ROWS):
            self.writer.write_batch(batch)

    def _seen(self, geometry: bytes | None) -> bytes | None:
        """The geometry, or null if it can't be read."""
        parts = decode_parts(geometry)
        if parts is None:
            return None
        self.types.add(GEOMETRY_NAMES[int.from_bytes(geometry[1:5], "little" if geometry[0] else "big")])
        points = [ring for rings in parts for ring in rings if len(ring)]
        if points:
            self._reach(np.min([p.min(axis=0) for p in points], axis=0), np.max([p.max(axis=0) for p in points], axis=0))
        return geometry

    def _reach(self, low: np.ndarray, high: np.ndarray) -> None:
        self.low = low if self.low is None else np.minimum(self.low, low)
        self.high = high if self.high is None else np.maximum(self.high, high)

    def close(self) -> tuple[str, str]:
        if "geometry" in self.writer.schema.names:
            column = {"encoding": "WKB", "geometry_types": sorted(self.types)}
            if self.low is not None:
                column["bbox"] = [*self.low.tolist(), *self.high.tolist()]
            geo = {"version": "1.1.0", "primary_column": "geometry", "columns": {"geometry": column}}
            self.writer.add_key_value_metadata({"geo": json.dumps(geo)})
        self.writer.close()
        self.out.close()
        return self.path, self.temporary


def _writer(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, done = None, []
        for batch in batches:
            paths = batch.column("path")
            ends = np.flatnonzero(np.append(np.asarray(pc.not_equal(paths[1:], paths[:-1])), True)) + 1 if len(paths) else []
            rows, start = pa.Table.from_batches([batch]).drop_columns("path"), 0
            for end in ends:
                if file is None or file.path != paths[start].as_py():
                    done += [file.close()] if file else []
                    file = _File(root, paths[start].as_py(), rows.schema)
                file.add(rows.slice(start, end - start))
                start = end
        done += [file.close()] if file else []
        part = pa.array([TaskContext.get().partitionId()] * len(done), pa.int32())
        yield pa.RecordBatch.from_pydict({"path": pa.array([d[0] for d in done], pa.string()), "temporary": pa.array([d[1] for d in done], pa.string()), "part": part})

    return run


def _join_pieces(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = file_system(root)
        for batch in batches:
            for row in batch.to_pylist():
                out = None
                for piece in row["pieces"]:
                    with filesystem.open_input_file(f"{base}/{piece}") as opened:
                        file = pq.ParquetFile(opened)
                        out = out or _File(root, row["path"], file.schema_arrow.remove_metadata())
                        out.append(file)
                path, temporary = out.close()
                yield pa.RecordBatch.from_pydict({"path": [path], "temporary": [temporary]})

    return run


def _name_files(store_root: str, written: list) -> list[str]:
    """Give complete files their names, longer names first."""
    filesystem, base = file_system(store_root)
    for file in sorted(written, key=lambda f: (-len(f["path"]), f["path"])):
        filesystem.move(f"{base}/{file['temporary']}", f"{base}/{file['path']}")
    return [file["path"] for file in written]


def write_data_files(rows: DataFrame, store_root: str, order: list[str]) -> list[str]:
    """Write each row to the file that its column ``path`` names, relative to the store
    root, sorted by ``order``, whose columns are not stored. Returns the paths.

    Tasks sort a stretch of the rows each, so a file of any size takes no more memory than
    others. A file whose rows several tasks have sorted is put together from their pieces, a
    batch in memory at a time. Files are written under temporary names and get their own
    once all are complete, longer names first. Geometries that can't be read become null. A
    failed or repeated task leaves no named file.
    """
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c not in order]
    sorted_rows = rows.repartitionByRange("path", *order).sortWithinPartitions("path", *order).select(columns)
    pieces: dict[str, list] = {}
    for piece in sorted(sorted_rows.mapInArrow(_writer(store_root), PIECES).collect(), key=lambda p: p["part"]):  # one for each file and task at most
        pieces.setdefault(piece["path"], []).append(piece)
    written = [found[0] for found in pieces.values() if len(found) == 1]
    shared = [(path, [p["temporary"] for p in found]) for path, found in pieces.items() if len(found) > 1]
    if shared:
        files = spark.createDataFrame(shared, "path string, pieces array<string>").repartition(len(shared))
        written += files.mapInArrow(_join_pieces(store_root), WRITTEN).collect()
        filesystem, base = file_system(store_root)
        for _, parts in shared:
            for part in parts:
                filesystem.delete_file(f"{base}/{part}")
    return _name_files(store_root, written)


def _merge(root: str, key: str):
    def run(added: pa.Table, keys: pa.Table) -> pa.Table:
        if not len(added):
            return pa.table({"path": pa.array([], pa.string()), "temporary": pa.array([], pa.string())})
        source, target = added.column("source_file")[0].as_py(), added.column("path")[0].as_py()
        added = added.sort_by(key)
        # A running maximum gives each new row a place even if a file is out of order.
        stored = np.maximum.accumulate(keys.sort_by("row").column(key).to_numpy()) if len(keys) else np.zeros(0, np.int64)
        places = np.searchsorted(stored, added.column(key).to_numpy(), "right")
        added = added.drop_columns(["source_file", "path", key])
        filesystem, base = file_system(root)
        with filesystem.open_input_file(f"{base}/{source}") as opened:
            file = pq.ParquetFile(opened)
            schema = pa.unify_schemas([file.schema_arrow.remove_metadata(), added.schema.remove_metadata()], promote_options="permissive")
            out, at, done = _File(root, target, schema), 0, 0
            fit = lambda rows: pa.concat_tables([schema.empty_table(), rows], promote_options="permissive").select(schema.names).cast(schema)
            for batch in file.iter_batches(batch_size=ROWS):
                pieces, start = [], 0
                for place in np.unique(places[done:][places[done:] < at + len(batch)]):
                    upto = int(np.searchsorted(places, place, "right"))
                    pieces += [fit(pa.Table.from_batches([batch.slice(start, place - at - start)])), fit(added.slice(done, upto - done))]
                    start, done = place - at, upto
                pieces.append(fit(pa.Table.from_batches([batch.slice(start)])))
                out.add(pa.concat_tables(pieces))
                at += len(batch)
            if done < len(added):
                out.add(fit(added.slice(done)))
        path, temporary = out.close()
        return pa.table({"path": [path], "temporary": [temporary]})

    return run


def merge_into_files(added: DataFrame, keys: DataFrame, store_root: str, key: str) -> list[str]:
    """Write new versions of data files with rows added in their place.

    Each row of ``added`` names the file that it goes into (``source_file``) and that
    file's new version (``path``). ``keys`` gives the order of the stored rows:
    ``source_file``, ``row`` (from 0) and ``key``. A stored file is copied in one pass, a
    batch in memory at a time; its rows are neither shuffled nor sorted. Only the added rows
    and the keys of a file must fit into memory."""
    groups = added.groupBy("source_file").cogroup(keys.groupBy("source_file"))
    return _name_files(store_root, groups.applyInArrow(_merge(store_root, key), WRITTEN).collect())


def _footer(filesystem, base: str, path: str) -> dict:
    from pyarrow.fs import FileType

    out = {"path": path}
    if filesystem.get_file_info(f"{base}/{path}").type == FileType.NotFound:
        return out
    with filesystem.open_input_file(f"{base}/{path}") as source:
        footer = pq.ParquetFile(source)
        meta, schema = footer.metadata, footer.schema_arrow
    plain = lambda t: t.value_type if pa.types.is_dictionary(t) else t
    schema = pa.schema([pa.field(f.name, plain(f.type)) for f in schema])
    out |= {"n_rows": meta.num_rows, "columns": from_arrow_schema(schema).json()}
    leaves = [meta.schema.column(i).path for i in range(meta.num_columns)]
    if "datetime" in leaves:
        groups = [meta.row_group(g).column(leaves.index("datetime")).statistics for g in range(meta.num_row_groups)]
        groups = [s for s in groups if s is not None and s.has_min_max]
        if groups:
            out |= {"min_datetime": min(s.min for s in groups), "max_datetime": max(s.max for s in groups)}
    geo = json.loads((meta.metadata or {}).get(b"geo", b"{}"))
    if geo:
        column = geo["columns"][geo["primary_column"]]
        out |= {"encoding": column["encoding"], "geometry_types": column["geometry_types"], "bbox": column.get("bbox")}
    return out


def read_footers(files: DataFrame, store_root: str) -> DataFrame:
    """What the footers of data files (column ``path``, relative to the root) tell:
    ``n_rows``, ``min_datetime`` and ``max_datetime`` (null if there are none),
    ``columns`` (their types as JSON), and ``encoding``, ``geometry_types`` and ``bbox``
    of the geometry. A file that doesn't exist has null in all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = file_system(store_root)
        types = pa.schema({
            "path": pa.string(), "n_rows": pa.int64(), "min_datetime": pa.timestamp("us", "UTC"), "max_datetime": pa.timestamp("us", "UTC"),
            "columns": pa.string(), "encoding": pa.string(), "geometry_types": pa.list_(pa.string()), "bbox": pa.list_(pa.float64()),
        })
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_footer(filesystem, base, p) for p in batch.column("path").to_pylist()], types)

    return files.select("path").mapInArrow(run, FOOTER)


def _merged(a: T.DataType, b: T.DataType, name: str, path: str) -> T.DataType:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        other = {f.name: f.dataType for f in b}
        both = [T.StructField(f.name, _merged(f.dataType, other.pop(f.name, f.dataType), f"{name}.{f.name}".lstrip("."), path)) for f in a]
        return T.StructType(both + [T.StructField(n, t) for n, t in other.items()])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(_merged(a.elementType, b.elementType, name, path))
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        return T.MapType(_merged(a.keyType, b.keyType, name, path), _merged(a.valueType, b.valueType, name, path))
    if a != b:
        raise SchemaConflictError(f"column {name} is {a.simpleString()} in some files but {b.simpleString()} in {path}")
    return a


def merged_schema(footers: DataFrame) -> T.StructType:
    """The union of the files' columns by name, at every depth. Files of equal columns
    are merged where they are read; what reaches this loop are the few different forms
    that documents have had. Raises :class:`SchemaConflictError` with column and file."""
    forms = footers.where("columns is not null").groupBy("columns").agg(F.min("path").alias("path")).orderBy("path").collect()
    merged = T.StructType([])
    for form in forms:
        merged = _merged(merged, T.StructType.fromJson(json.loads(form["columns"])), "", form["path"])
    return merged


def read_data_files(spark: SparkSession, store_root: str, paths: list[str], schema: T.StructType) -> DataFrame:
    """Rows of exactly these files, with ``source_file``. Nothing is listed, and folder
    names don't count: year and month are stored columns."""
    base = store_root.rstrip("/")
    if not paths:
        return spark.createDataFrame([], schema).withColumn("source_file", F.lit(None).cast("string"))
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*[f"{base}/{p}" for p in paths])
    # The root ends before the archive's version folder, however the file system spells it.
    return rows.withColumn("source_file", F.regexp_extract("_metadata.file_path", f"({paths[0].split('/')[0]}/[^/]+/(?:year=|versions/).*)$", 1))
