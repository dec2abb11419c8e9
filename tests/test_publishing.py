"""Data files and published versions of the archive, on rows made up for the tests."""

import datetime as dt
import glob
import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from granary.functions.geometry import encode_polygon
from granary.plans import publish
from granary.plans.monthly_write import export_geoparquet, write_months
from granary.sources.geoparquet import SchemaConflictError, merged_schema, read_footers, write_data_files
from granary.sources.store import data_path

NAME = "v2/X_2.0/year=2025/month={}/X_2.0-2025-{}.parquet"


@pytest.fixture()
def collections(spark):
    return spark.createDataFrame([("X", "X_2.0", "C-X", dt.date(2025, 1, 1), "X")],
                                 "name string, collection_id string, concept_id string, origin_date date, sensor string")


def month_rows(spark, ids, month):
    """Rows as the monthly build makes them; the later an id, the earlier its curve key."""
    rows = [("X_2.0", 2025, month, i, dt.datetime(2025, month, 1 + k), 100 - k, dt.date(2025, month, 1), k) for k, i in enumerate(ids)]
    return spark.createDataFrame(rows, "collection string, year int, month int, id string, datetime timestamp, hilbert long, day date, pos int").withColumn(
        "assets", F.create_map(F.lit("B01"), F.struct(F.lit("h").alias("href"))))


def digests(root):
    return {f: hashlib.sha256(open(f, "rb").read()).hexdigest() for f in glob.glob(f"{root}/v2/**/*.parquet", recursive=True) if "manifest" not in f}


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_a_reader_keeps_its_version_while_months_are_replaced(spark, work_dir, collections):
    for month, found in ((1, ["a", "b"]), (2, ["c"])):
        write_months(month_rows(spark, found, month), work_dir)
    publish.publish_collection(spark, work_dir, collections, "X_2.0")
    before, files = publish.read_pointer(work_dir, "X_2.0"), digests(work_dir)

    written = write_months(month_rows(spark, ["b", "d"], 1), work_dir)
    assert ids(publish.published_scan(spark, work_dir, "X_2.0")) == ["a", "b", "c"]  # not published yet
    manifest = publish.publish_collection(spark, work_dir, collections, "X_2.0", written)
    assert {r["path"]: r["n_rows"] for r in manifest.collect()} == {written[0]: 2, NAME.format(2, 2): 1}
    assert ids(publish.published_scan(spark, work_dir, "X_2.0")) == ["b", "c", "d"]
    assert ids(publish.published_scan(spark, work_dir, "X_2.0", snapshot=before)) == ["a", "b", "c"]
    assert files.items() <= digests(work_dir).items()
    # Publishing again without new files changes nothing.
    again = publish.publish_collection(spark, work_dir, collections, "X_2.0")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, manifest.collect()))


def test_a_failed_publish_keeps_the_pointer(spark, work_dir, collections):
    with pytest.raises(publish.PublishError, match="no data files"):
        publish.publish_collection(spark, work_dir, collections, "X_2.0")
    with pytest.raises(publish.PublishError, match="not published"):
        publish.published_scan(spark, work_dir, "X_2.0")
    write_months(month_rows(spark, ["a"], 1), work_dir)
    publish.publish_collection(spark, work_dir, collections, "X_2.0", year=2025, month=1)
    pointer = publish.read_pointer(work_dir, "X_2.0")
    with pytest.raises(publish.PublishError, match="2025-2 does not exist"):
        publish.publish_collection(spark, work_dir, collections, "X_2.0", year=2025, month=2)
    listing = spark.createDataFrame([(NAME.format(3, 3), 1, None)], "path string, length long, modified timestamp")
    with pytest.raises(publish.PublishError, match="2025-3.parquet is missing"):
        publish.publish_collection(spark, work_dir, collections, "X_2.0", listing=listing)
    assert publish.read_pointer(work_dir, "X_2.0") == pointer


def test_a_time_range_opens_only_files_that_overlap(spark, work_dir, collections):
    for month in (1, 2):
        write_months(month_rows(spark, [f"id-{month}"], month), work_dir)
    publish.publish_collection(spark, work_dir, collections, "X_2.0")
    january = publish.published_scan(spark, work_dir, "X_2.0", "2025-01-01 00:00:00", "2025-01-31 23:59:59")
    assert ids(january) == ["id-1"] and len(january.inputFiles()) == 1


def test_a_large_month_is_cut_along_the_curve(spark, work_dir, collections):
    names = [f"id-{k:02d}" for k in range(28)]
    paths = write_months(month_rows(spark, names, 1), work_dir, file_rows=10)
    assert len(paths) == 3 and NAME.format(1, 1) in paths
    in_order = [pq.ParquetFile(f"{work_dir}/{p}").read(["id"])["id"].to_pylist() for p in sorted(paths, key=lambda p: (len(p), p))]
    assert sum(in_order, []) == names[::-1] and max(map(len, in_order)) <= 11
    publish.publish_collection(spark, work_dir, collections, "X_2.0")
    assert ids(publish.published_scan(spark, work_dir, "X_2.0")) == names


def test_footers_tell_what_a_scan_would(spark, sf001, work_dir):
    rows = spark.read.parquet(f"{sf001}/archive_items.parquet")
    paths = write_data_files(rows.withColumnRenamed("source_file", "path"), work_dir, [])
    footers = read_footers(spark.createDataFrame([(p,) for p in paths], "path string"), work_dir)
    scan = rows.groupBy("source_file").agg(F.count("*"), F.min("datetime"), F.max("datetime"))
    assert sorted(map(tuple, footers.select("path", "n_rows", "min_datetime", "max_datetime").collect())) == sorted(map(tuple, scan.collect()))


def test_exported_files_declare_their_geometries(spark, work_dir):
    square = lambda x: encode_polygon(np.array([x, x + 1, x + 1, x]), np.array([0.0, 0, 2, 0]))
    pair = b"\x01\x06\0\0\0\x02\0\0\0" + square(179.0) + square(-180.0)
    shapes = [("SCN.S.T32TNS.2025001T000000.v2.0", square(5.0)), ("SCN.S.T01ABC.x", pair), ("no tile", b"junk"), ("null", None)]
    rows = [("X_2.0", 2025, 1, *s) for s in shapes] + [("X_2.0", 2025, 2, "none", None), ("X_2.0", 2025, 2, "none", None)]
    got = export_geoparquet(spark.createDataFrame(rows, "collection string, year int, month int, id string, geometry binary"), work_dir)
    assert sorted(map(tuple, got.collect())) == [
        ("X_2.0", 2025, 1, 4, "WKB", ["MultiPolygon", "Polygon"], [-180.0, 0.0, 180.0, 2.0]),
        ("X_2.0", 2025, 2, 2, "WKB", [], None),
    ]
    file = pq.ParquetFile(f"{work_dir}/{NAME.format(1, 1)}")
    geo = json.loads(file.metadata.metadata[b"geo"])
    assert geo["version"] == "1.1.0" and geo["primary_column"] == "geometry"
    stored = dict(zip(*(c.to_pylist() for c in file.read(["id", "geometry"]).columns), strict=True))
    assert stored == dict(shapes) | {"no tile": None}


def test_columns_are_united_by_name_at_every_depth(spark, work_dir):
    path = data_path(F.lit("X_2.0"), F.lit(2025), F.col("m"))
    forms = ["1 as m, 'x' as a, named_struct('p', 1) as s, array(named_struct('k', 1)) as l", "2 as m, named_struct('q', 'y') as s, array(named_struct('z', true)) as l"]
    paths = [p for form in forms for p in write_data_files(spark.sql(f"select {form}").withColumn("path", path), work_dir, [])]
    footers = lambda paths: read_footers(spark.createDataFrame([(p,) for p in paths], "path string"), work_dir)
    assert merged_schema(footers(paths)).simpleString() == "struct<m:int,a:string,s:struct<p:int,q:string>,l:array<struct<k:int,z:boolean>>>"
    paths += write_data_files(spark.sql("select 3 as m, named_struct('p', 'text') as s").withColumn("path", path), work_dir, [])
    with pytest.raises(SchemaConflictError, match=r"s\.p is int .* string in .*2025-3"):
        merged_schema(footers(paths))


def test_a_large_file_is_sorted_by_several_tasks(spark, work_dir, monkeypatch):
    from pyspark.accumulators import AccumulatorParam

    from granary.sources import geoparquet

    class Largest(AccumulatorParam):
        def zero(self, value):
            return value

        def addInPlace(self, a, b):
            return max(a, b)

    most, write = spark.sparkContext.accumulator(0, Largest()), geoparquet._writer

    def counted(root):
        def run(batches):
            batches = list(batches)
            most.add(sum(b.num_rows for b in batches))
            yield from write(root)(iter(batches))

        return run

    monkeypatch.setattr(geoparquet, "_writer", counted)
    square = lambda x: encode_polygon(np.array([x, x + 1, x + 1, x]), np.array([0.0, 0, 2, 0]))
    shapes = spark.createDataFrame([(k, square(float(k))) for k in range(8)], "k long, geometry binary")
    rows = spark.range(8000).select("id", F.col("id").alias("key"), (F.col("id") % 8).alias("k")).join(shapes, "k").drop("k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        paths = write_data_files(rows.withColumn("path", data_path(F.lit("X_2.0"), F.lit(2025), F.lit(1))), work_dir, ["key"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert paths == [NAME.format(1, 1)] and most.value < 4000
    file = pq.ParquetFile(f"{work_dir}/{paths[0]}")
    assert file.read(["id"])["id"].to_pylist() == list(range(8000))
    assert json.loads(file.metadata.metadata[b"geo"])["columns"]["geometry"] == {"encoding": "WKB", "geometry_types": ["Polygon"], "bbox": [0.0, 0.0, 8.0, 2.0]}
    assert [p.name for p in (Path(work_dir) / paths[0]).parent.iterdir()] == [Path(paths[0]).name]
