"""Resolving cached links to stored item documents, and flattening them.

The document store is a fetch log: one row per attempt at a URL, with the HTTP
status and the raw bytes. For each URL the latest attempt decides. Only the
bodies of latest attempts are parsed. An attempt without a status counts as status 0,
as a failed connection does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.text import iso_instant, strict_json
from granary.sources.store import data_path, link_files
from granary.sources.tables import Tables

NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def text_field(doc: Column, name: str) -> Column:
    """A top-level field of a variant, null unless it is a string."""
    value = F.try_variant_get(doc, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(doc, f"$.{name}", "string"))


def _verdict(utf8: Column, doc: Column) -> Column:
    return (
        F.when(~F.coalesce(utf8, F.lit(False)), "not_utf8")
        .when(doc.isNull(), "bad_json")
        .when(~F.schema_of_variant(doc).startswith("OBJECT"), "not_object")
    )


def body_verdict(body: Column) -> tuple[Column, Column]:
    """Why a response body is not an item document (null if it is one), and the
    document's id."""
    text = body.cast("string")
    doc = F.when(F.is_valid_utf8(text), strict_json(text))
    return _verdict(F.is_valid_utf8(text), doc), text_field(doc, "id")


def document_outcomes(item_docs: DataFrame, with_doc: bool = False, urls: DataFrame | None = None) -> DataFrame:
    """Per fetched URL: error (null on success), id, attempts[, doc].

    ``doc`` is the parsed document as a variant; each body is parsed once.
    ``urls`` (a ``url`` column) limits the work to the documents a job needs,
    before any body is read.
    """
    if urls is not None:
        item_docs = item_docs.join(urls.select("url").distinct(), "url", "left_semi")
    # One pass, as the input may be a live fetch. Equally new attempts conflict unless status
    # and body are the same. Windows sort bodies only after the shuffle, in partitions of
    # limited size; an aggregation would sort all those of a scanned file stretch before it.
    time = F.unix_micros("fetched_at")
    same_url = Window.partitionBy("url")
    attempts = item_docs.select("url", "body", time.alias("time"), F.struct("status", F.sha2("body", 256).alias("digest")).alias("of"))
    latest = (
        attempts.withColumn("place", F.row_number().over(same_url.orderBy(-F.col("time"), "of")))
        .withColumn("hi", F.max(F.struct("time", "of")).over(same_url))  # after the ordered window, whose sort serves both
        .withColumn("attempts", F.count(F.lit(1)).over(same_url))
        .where("place = 1")
    )
    text = F.col("body").cast("string")
    parsed = latest.select(
        "url", "attempts", F.col("of.status").alias("status"), F.equal_null("of", "hi.of").alias("agree"), F.is_valid_utf8(text).alias("utf8"),
        F.when((F.col("of.status") == 200) & F.is_valid_utf8(text), strict_json(text)).alias("doc"),
    )
    error = (
        F.when(~F.col("agree"), "conflict")
        .when(~F.equal_null("status", F.lit(200)), F.concat(F.lit("http_"), F.coalesce("status", F.lit(0)).cast("string")))
        .otherwise(_verdict(F.col("utf8"), F.col("doc")))
    )
    judged = parsed.select("url", error.alias("error"), "attempts", "doc")
    good = F.when(F.col("error").isNull(), F.col("doc"))
    return judged.select("url", "error", text_field(good, "id").alias("id"), "attempts", *([good.alias("doc")] if with_doc else []))


def fetch_items(link_entries: DataFrame, item_docs: DataFrame) -> DataFrame:
    """Per distinct cached URL: ok, error, id and number of fetch attempts.

    A URL with no fetch row is 'missing'; failures never stop the run.
    """
    urls = link_entries.select("url").distinct()
    outcome = document_outcomes(item_docs, urls=urls)
    joined = urls.join(outcome, "url", "left")
    error = F.when(F.col("attempts").isNull(), "missing").otherwise(F.col("error"))
    return joined.select(
        "url",
        error.isNull().alias("ok"),
        error.alias("error"),
        "id",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
    )


def fetch_failures(link_entries: DataFrame, item_docs: DataFrame) -> DataFrame:
    """Every cached link entry (repeats kept) whose document failed, with why."""
    outcome = fetch_items(link_entries, item_docs).where(~F.col("ok")).select("url", "error")
    return link_entries.join(outcome, "url").select("collection_id", "day", "pos", "url", "error")


def latest_fetch_status(item_docs: DataFrame) -> DataFrame:
    """Fetch log summary per URL: attempts, distinct attempts, first and last
    fetch, final status (null when the latest attempts disagree) and whether
    a retry succeeded after an earlier non-200 attempt."""
    digest = F.sha2(F.col("body"), 256)
    per_url = item_docs.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct(F.struct(F.col("fetched_at"), F.col("status"), digest)).alias("distinct_attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min(F.struct(-F.unix_micros("fetched_at"), F.col("status").alias("s"))).alias("lo"),
        F.max(F.struct(F.unix_micros("fetched_at"), F.col("status").alias("s"))).alias("hi"),
        F.min(F.when(F.col("status").isNull() | (F.col("status") != 200), F.col("fetched_at"))).alias("_bad"),
    )
    final = F.when(F.equal_null(F.col("lo.s"), F.col("hi.s")), F.col("hi.s"))
    retried = F.coalesce((final == 200) & (F.col("_bad") < F.col("last_fetched_at")), F.lit(False))
    return per_url.select(
        "url", "attempts", "distinct_attempts", "first_fetched_at", "last_fetched_at",
        final.alias("final_status"), retried.alias("retried_ok"),
    )


# ------------------------------------------------------------------ flattening

def _prop(doc: Column, key: str, kind: str) -> Column:
    return F.try_variant_get(doc, f"$.properties['{key}']", kind)


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Typed columns of parsed item documents (``doc`` variant column kept)."""
    doc = F.col("doc")
    bbox = F.try_variant_get(doc, "$.bbox", "array<variant>")
    bbox_ok = (F.size(bbox) == 4) & F.forall(bbox, lambda e: F.schema_of_variant(e).rlike(NUMERIC_VARIANT))
    nums = F.try_variant_get(doc, "$.bbox", "array<double>")
    box = F.when(
        bbox_ok,
        F.struct(
            F.get(nums, 0).alias("xmin"), F.get(nums, 1).alias("ymin"),
            F.get(nums, 2).alias("xmax"), F.get(nums, 3).alias("ymax"),
        ),
    )
    assets = F.try_variant_get(doc, "$.assets", "map<string,variant>")
    return docs.select(
        "*",
        text_field(doc, "id").alias("id"),
        text_field(doc, "stac_version").alias("stac_version"),
        iso_instant(_prop(doc, "datetime", "string")).alias("datetime"),
        iso_instant(_prop(doc, "start_datetime", "string")).alias("start_datetime"),
        iso_instant(_prop(doc, "end_datetime", "string")).alias("end_datetime"),
        iso_instant(_prop(doc, "updated", "string")).alias("updated"),
        _prop(doc, "eo:cloud_cover", "double").alias("eo_cloud_cover"),
        _prop(doc, "platform", "string").alias("platform"),
        box.alias("bbox"),
        F.coalesce(F.size(F.map_keys(assets)), F.lit(0)).cast("int").alias("n_assets"),
        F.try_variant_get(doc, "$.properties['processing:software']['Atmospheric Correction']", "string").alias(
            "software"
        ),
    )


def fetched_entries(link_entries: DataFrame, item_docs: DataFrame) -> DataFrame:
    """Cached entries whose document was fetched successfully, with the
    parsed document as a variant column ``doc``."""
    parsed = document_outcomes(item_docs, with_doc=True, urls=link_entries).where(F.col("error").isNull()).select("url", "doc")
    return link_entries.join(parsed, "url")


def flatten_items(link_entries: DataFrame, item_docs: DataFrame) -> DataFrame:
    """One typed row per distinct (url, collection_id) that fetched, with
    ``collection`` overwritten by the cache's collection id."""
    pairs = link_entries.select("url", "collection_id").distinct()
    parsed = document_outcomes(item_docs, with_doc=True, urls=pairs).where(F.col("error").isNull()).select("url", "doc")
    flat = flatten_documents(pairs.join(parsed, "url"))
    return flat.select(
        "url", F.col("collection_id").alias("collection"), "id", "stac_version", "datetime",
        "start_datetime", "end_datetime", "updated", "eo_cloud_cover", "platform", "bbox",
        "n_assets", "software",
    )


def ingest_summary(link_entries: DataFrame, item_docs: DataFrame, listing: DataFrame) -> DataFrame:
    """Per collection month of listed day files: links found, items written,
    links failed, and whether a skipping run would skip the month."""
    files = link_files(listing).select("path")
    entries = link_entries.join(files, "path", "left_semi")
    verdict = fetch_items(entries, item_docs).select("url", "ok")
    rows = entries.join(verdict, "url").select(
        "collection_id", F.year("day").alias("year"), F.month("day").alias("month"), "ok"
    )
    agg = rows.groupBy("collection_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count_if("ok").alias("n_items"),
        F.count_if(~F.col("ok")).alias("n_failed"),
    )
    with_path = agg.withColumn("_path", data_path(F.col("collection_id"), F.col("year"), F.col("month")))
    present = listing.select(F.col("path").alias("_path"), F.lit(True).alias("_present"))
    return with_path.join(present, "_path", "left").select(
        "collection_id", "year", "month", "n_links", "n_items", "n_failed",
        F.coalesce("_present", F.lit(False)).alias("skipped"),
    )


# ------------------------------------------------------------------ jobs over a table folder

def fetch_items_job(spark, root):
    t = Tables(spark, root)
    return fetch_items(t.link_entries, t.item_docs)


def fetch_failures_job(spark, root):
    t = Tables(spark, root)
    return fetch_failures(t.link_entries, t.item_docs)


def latest_fetch_status_job(spark, root):
    return latest_fetch_status(Tables(spark, root).item_docs)


def flatten_items_job(spark, root):
    t = Tables(spark, root)
    return flatten_items(t.link_entries, t.item_docs)


def ingest_summary_job(spark, root):
    t = Tables(spark, root)
    return ingest_summary(t.link_entries, t.item_docs, t.store_files)
