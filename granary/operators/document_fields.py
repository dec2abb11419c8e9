"""Which fields item documents have, with which types and since when."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.operators.fetch import document_outcomes
from granary.sources.tables import Tables

TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
FIELDS = "collection_id string, path string, type string, n_docs long, first_day date, last_day date"


def fetched_documents(link_entries: DataFrame, item_docs: DataFrame) -> DataFrame:
    """Each distinct (``collection_id``, ``url``) whose document fetched: the parsed
    document (``doc``), its first list entry (``day``, ``pos``) and its ``last_day``."""
    links = link_entries.groupBy("collection_id", "url").agg(F.min(F.struct("day", "pos")).alias("first"), F.max("day").alias("last_day"))
    parsed = document_outcomes(item_docs, with_doc=True, urls=link_entries).where(F.col("error").isNull()).select("url", "doc")
    return links.join(parsed, "url").select("collection_id", "url", "first.*", "last_day", "doc")


def fields_of(document) -> set[tuple[str, str]]:
    """Path and type of every value below the top of a document. A path is the keys that
    lead to the value, joined by ``/``, with ``*`` for any place in an array."""
    found, todo = set(), [("", document)]
    while todo:
        path, value = todo.pop()
        inner = value.items() if isinstance(value, dict) else (("*", v) for v in value) if isinstance(value, list) else ()
        for key, below in inner:
            found.add((path + key, TYPES[type(below)]))
            todo.append((f"{path}{key}/", below))
    return found


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts for each batch, so that what is shuffled depends on the fields and not on
    the number of documents."""
    for batch in batches:
        counts: dict[tuple, list] = {}
        for row in batch.to_pylist():
            for field in fields_of(json.loads(row["document"])):
                seen = counts.setdefault((row["collection_id"], *field), [0, row["day"], row["last_day"]])
                seen[:] = seen[0] + 1, min(seen[1], row["day"]), max(seen[2], row["last_day"])
        columns = list(zip(*[(*key, *seen) for key, seen in counts.items()], strict=True)) or [()] * 6
        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.date32(), pa.date32()]
        names = ["collection_id", "path", "type", "n_docs", "first_day", "last_day"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def document_fields(link_entries: DataFrame, item_docs: DataFrame) -> DataFrame:
    """Profile of the fetched documents: for each collection, field path and type, the
    documents that have such a value, and the first and last day that lists one of them.

    A field with two types has two rows, which shows changed documents before their months
    are merged. A document listed or fetched repeatedly counts once. An absent field is not
    a null. No fetched documents give no rows."""
    docs = fetched_documents(link_entries, item_docs).select("collection_id", "day", "last_day", F.to_json("doc").alias("document"))
    return docs.mapInArrow(_count_fields, FIELDS).groupBy("collection_id", "path", "type").agg(
        F.sum("n_docs").alias("n_docs"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )


def document_fields_job(spark, root):
    t = Tables(spark, root)
    return document_fields(t.link_entries, t.item_docs)
