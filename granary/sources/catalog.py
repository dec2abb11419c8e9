"""Live catalog search as a Spark data source.

Each collection and day is a search over the day's window (00:00:00 to 23:59:59 UTC) and
an optional box, and a partition of its own, so searches run in parallel and a lost one
is repeated alone. Its pages are fetched in sequence, following the ``cmr-search-after``
cursor until a response carries none, and handed on one by one: a task holds a page at
most. An answer that can't be read fails the job.
"""

from __future__ import annotations

import json
import urllib.parse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from granary.functions.text import iso_instant
from granary.settings import prepare

MAX_PAGE_SIZE = 2000
CURSOR_HEADER = "cmr-search-after"
STRING_FIELDS = (
    "granule_id", "title", "producer_granule_id", "collection_concept_id", "time_start", "time_end",
    "updated", "cloud_cover", "dataset_id", "data_center", "coordinate_system", "day_night_flag",
    "original_format", "links",
)
RAW_SCHEMA = T.StructType(
    [T.StructField("collection_id", T.StringType()), T.StructField("day", T.DateType())]
    + [T.StructField(n, T.StringType()) for n in STRING_FIELDS]
    + [
        T.StructField("polygons", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("browse_flag", T.BooleanType()),
        T.StructField("online_access_flag", T.BooleanType()),
    ]
)


class CatalogError(RuntimeError):
    """The catalog answered a search with an HTTP error."""


def search_url(base: str, concept_id: str, start: str, end: str, bbox=None, page_size: int = MAX_PAGE_SIZE) -> str:
    page_size = min(max(1, int(page_size)), MAX_PAGE_SIZE)
    params = [("collection_concept_id", concept_id), ("temporal[]", f"{start},{end}"), ("page_size", str(page_size))]
    if bbox is not None:
        params.append(("bounding_box", ",".join(str(v) for v in bbox)))
    return f"{base.rstrip('/')}/search/granules.json?{urllib.parse.urlencode(params)}"


def _entry_row(entry: dict) -> dict:
    row = {
        "granule_id": entry.get("id"),
        "title": entry.get("title"),
        "producer_granule_id": entry.get("producer_granule_id"),
        "collection_concept_id": entry.get("collection_concept_id"),
        "time_start": entry.get("time_start"),
        "time_end": entry.get("time_end"),
        "updated": entry.get("updated"),
        "cloud_cover": None if entry.get("cloud_cover") is None else str(entry.get("cloud_cover")),
        "links": None if "links" not in entry else json.dumps(entry["links"]),
        "polygons": entry.get("polygons"),
        "browse_flag": entry.get("browse_flag"),
        "online_access_flag": entry.get("online_access_flag"),
    }
    for key in ("dataset_id", "data_center", "coordinate_system", "day_night_flag", "original_format"):
        row[key] = entry.get(key)
    return row


def search_pages(transport, url: str):
    """Yield the list of granule entries on each page of a search."""
    headers: dict = {}
    while True:
        status, response_headers, body = transport(url, headers)
        if status >= 400:
            raise CatalogError(f"catalog answered {status} for {url}")
        yield json.loads(body)["feed"]["entry"]
        cursor = {k.lower(): v for k, v in response_headers.items()}.get(CURSOR_HEADER)
        if not cursor:
            return
        headers = {**headers, CURSOR_HEADER: cursor}


class Search(InputPartition):
    def __init__(self, collection_id, day, url: str):
        self.collection_id, self.day, self.url = collection_id, day, url


class CatalogReader(DataSourceReader):
    def __init__(self, searches: list[Search], transport):
        self.searches, self.transport = searches, transport

    def partitions(self) -> list[Search]:
        return self.searches

    def read(self, search: Search):
        schema, of = to_arrow_schema(RAW_SCHEMA), {"collection_id": search.collection_id, "day": search.day}
        for entries in search_pages(self.transport, search.url):
            yield pa.RecordBatch.from_pylist([of | _entry_row(entry) for entry in entries], schema)


def catalog_scan(searches: DataFrame, transport, base_url: str, bbox=None, page_size: int = MAX_PAGE_SIZE) -> DataFrame:
    """Every record that the searches (``collection_id``, ``concept_id``, ``day``) return, as
    often as it is returned, with the search's collection and day and the columns of the
    saved ``granules`` table. The driver lists the searches, a row for each day."""
    days = searches.select("collection_id", "concept_id", "day").collect()
    urls = [search_url(base_url, s["concept_id"], f"{s['day']}T00:00:00Z", f"{s['day']}T23:59:59Z", bbox, page_size) for s in days]
    reader = CatalogReader([Search(s["collection_id"], s["day"], url) for s, url in zip(days, urls, strict=True)], transport)

    class GranuleCatalog(DataSource):
        """Carries the searches and the transport, which options, being texts, can't."""

        @classmethod
        def name(cls) -> str:
            return "granule_catalog"

        def schema(self) -> T.StructType:
            return RAW_SCHEMA

        def reader(self, schema: T.StructType) -> DataSourceReader:
            return reader

    spark = prepare(searches.sparkSession)
    if not days:
        raw = spark.createDataFrame([], RAW_SCHEMA)
    else:
        spark.dataSource.register(GranuleCatalog)
        raw = spark.read.format("granule_catalog").load()
    typed = [iso_instant(F.col(c)).alias(c) if c in ("time_start", "time_end", "updated") else F.col(c)
             for c in raw.columns]
    return raw.select(*typed)
