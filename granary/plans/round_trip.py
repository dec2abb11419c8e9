"""Archive files that give whole item documents back.

The archive's columns hold the fields that searches need, in types of their own. What a
document has beyond them, at any depth, is stored beside them as ``corrections``: the places
at which the document made from the columns differs from the original, with the right
values. For documents of the usual form that is next to nothing.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.tiles import tile_of, with_hilbert_key
from granary.operators.archive import item_json
from granary.operators.document_fields import fetched_documents
from granary.plans.monthly_write import ARCHIVE_COLUMNS, document_rows, write_months
from granary.settings import new_work_dir
from granary.sources.geoparquet import merged_schema, read_data_files, read_footers
from granary.sources.tables import Tables

#: Properties stored as timestamps, which keep the instant but not how it was written.
TIMES = {("properties", name) for name in ("datetime", "start_datetime", "end_datetime", "created", "updated")}
WHOLE_INSTANT = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)", re.ASCII)


def _same(stored, wanted, path: tuple) -> bool:
    if path in TIMES and isinstance(stored, str) and isinstance(wanted, str) and WHOLE_INSTANT.fullmatch(wanted):
        return datetime.fromisoformat(stored) == datetime.fromisoformat(wanted)
    return isinstance(stored, bool) == isinstance(wanted, bool) and stored == wanted


def differences(stored, wanted, path: tuple = ()) -> list[list]:
    """What turns one JSON value into another: ``[path, value]`` for each value to set and
    ``[path]`` for each key to remove. Arrays of different lengths are replaced whole."""
    if isinstance(stored, dict) and isinstance(wanted, dict):
        out = [[[*path, key]] for key in stored if key not in wanted]
        for key, value in wanted.items():
            out += differences(stored[key], value, (*path, key)) if key in stored else [[[*path, key], value]]
        return out
    if isinstance(stored, list) and isinstance(wanted, list) and len(stored) == len(wanted):
        return [d for i, pair in enumerate(zip(stored, wanted, strict=True)) for d in differences(*pair, (*path, i))]
    return [] if _same(stored, wanted, path) else [[list(path), wanted]]


def corrected(document: dict, changes: list[list]) -> dict:
    """The document with all :func:`differences` applied, in place."""
    for path, *value in changes:
        holder = document
        for key in path[:-1]:
            holder = holder[key]
        if value:
            holder[path[-1]] = value[0]
        else:
            del holder[path[-1]]
    return document


def count_values(document) -> int:
    """Strings, numbers and booleans at any depth, keys not counted."""
    n, todo = 0, [document]
    while todo:
        value = todo.pop()
        if isinstance(value, dict | list):
            todo += value.values() if isinstance(value, dict) else value
        else:
            n += value is not None
    return n


@F.pandas_udf(T.StringType())
def _corrections(stored: pd.Series, original: pd.Series, collection: pd.Series) -> pd.Series:
    found = []
    for made, text, name in zip(stored, original, collection, strict=True):
        changes = differences(json.loads(made), json.loads(text) | {"collection": name})
        found.append(json.dumps(changes) if changes else None)
    return pd.Series(found, dtype=object)


@F.pandas_udf(T.StructType().add("document", "string").add("n_values", "long"))
def _restored(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for stored, corrections in batches:
        restored = []  # texts only: parsed, a batch of documents takes many times the memory
        for text, changes in zip(stored, corrections, strict=True):
            document = corrected(json.loads(text), json.loads(changes) if changes else [])
            restored.append((json.dumps(document, ensure_ascii=False), count_values(document)))
        yield pd.DataFrame(restored, columns=["document", "n_values"])


def store_documents(link_entries: DataFrame, item_docs: DataFrame, store_root: str) -> list[str]:
    """Write a row for each distinct collection and url whose document fetched, in the
    month of its first day, and return the files' paths. ``assets`` is a map here, as keys
    that differ only in case can't be two columns."""
    rows = document_rows(fetched_documents(link_entries, item_docs)).withColumn("collection", F.col("collection_id"))
    rows = rows.withColumn("corrections", _corrections(item_json(rows), F.to_json("doc"), "collection_id"))
    rows = with_hilbert_key(rows.withColumn("tile", tile_of(F.col("url"))), "tile", "hilbert")
    month = [F.year("day").alias("year"), F.month("day").alias("month")]
    return write_months(rows.select("url", *ARCHIVE_COLUMNS, "corrections", *month, "day", "pos", "hilbert"), store_root, asset_columns=False)


def restore_documents(archive_rows: DataFrame) -> DataFrame:
    """The documents of rows that :func:`store_documents` wrote: ``url``, ``collection``,
    ``id``, ``document`` (JSON text equal to the original, but for its collection) and
    ``n_values``, the strings, numbers and booleans in it."""
    restored = archive_rows.withColumn("_r", _restored(item_json(archive_rows), "corrections"))
    return restored.select("url", "collection", "id", "_r.document", "_r.n_values")


def archive_round_trip(link_entries: DataFrame, item_docs: DataFrame, store_root: str) -> DataFrame:
    """Store all fetched documents, then rebuild them from the files alone."""
    spark = link_entries.sparkSession
    paths = store_documents(link_entries, item_docs, store_root)
    if not paths:
        return spark.createDataFrame([], "url string, collection string, id string, document string, n_values long")
    footers = read_footers(spark.createDataFrame([(p,) for p in paths], "path string"), store_root)
    return restore_documents(read_data_files(spark, store_root, paths, merged_schema(footers)))


def archive_round_trip_job(spark, root):
    t = Tables(spark, root)
    return archive_round_trip(t.link_entries, t.item_docs, new_work_dir(spark, "documents"))
