"""Fetch item documents behind links, recording every attempt.

The result has the fetch-log columns ``(url, fetched_at, status, body)``, so
live fetches and a stored log go through the same resolution. Each task
fetches its URLs with a bounded pool of threads; a transport failure is
recorded as status 0 and the run continues. Fetching has side effects, so
callers should materialise the log once (``checkpoint``) before reusing it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

FETCH_LOG = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
])
TRANSPORT_FAILED = 0


def fetch_documents(urls: DataFrame, transport, max_concurrent: int = 50, materialize: bool = False) -> DataFrame:
    """One fetch-log row per URL of ``urls`` (column ``url``).

    With ``materialize`` the log is checkpointed to the session's checkpoint
    folder right away, so later steps (and retried tasks) read the recorded
    responses instead of fetching again.
    """

    def fetch_one(url):
        now = dt.datetime.now(dt.timezone.utc)
        try:
            status, _, body = transport(url, {})
            return url, now, int(status), bytes(body) if body is not None else None
        except Exception:  # any transport failure is recorded, not raised
            return url, now, TRANSPORT_FAILED, None

    def run(batches):
        with ThreadPoolExecutor(max_workers=max_concurrent) as pool:
            for pdf in batches:
                results = list(pool.map(fetch_one, pdf["url"].tolist()))
                yield pd.DataFrame(results, columns=["url", "fetched_at", "status", "body"]).astype({"status": "int32"})

    log = urls.select("url").mapInPandas(run, FETCH_LOG)
    if materialize:
        from granary.settings import shared_dir

        shared_dir(log.sparkSession)
        log = log.checkpoint(eager=True)
    return log
