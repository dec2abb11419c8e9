"""Which catalog record counts: newest overall, or newest among known rows."""

import datetime as dt
import json

import pytest

from granary.operators.catalog import granule_days
from granary.operators.reconcile import catalog_monthly_counts

GRANULE_SCHEMA = (
    "granule_id string, title string, producer_granule_id string, collection_concept_id string, "
    "time_start timestamp, time_end timestamp, updated timestamp, cloud_cover string, "
    "polygons array<array<string>>, links string"
)


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up records: G1's newest record moved to an unknown collection.
    link = json.dumps([{"href": "https://h/SCN.L30.T15TWN.2024005T100000.v2.0_stac.json"}])
    t0 = dt.datetime(2024, 1, 5, 10, 0, 0)
    rows = [
        ("G1", "SCN.L30.T15TWN.2024005T100000.v2.0", "p", "C-KNOWN", t0, t0, dt.datetime(2024, 1, 6), "1", None, link),
        ("G1", "SCN.L30.T15TWN.2024005T100000.v2.0", "p", "C-OTHER", t0, t0, dt.datetime(2024, 1, 7), "1", None, link),
        ("G2", "SCN.L30.T15TWM.2024005T100000.v2.0", "p", "C-KNOWN", t0, t0, dt.datetime(2024, 1, 6), "1", None, link),
    ]
    granules = spark.createDataFrame(rows, GRANULE_SCHEMA)
    collections = spark.createDataFrame(
        [("LND30", "LND30_2.0", "C-KNOWN", dt.date(2024, 1, 1), "L30")],
        "name string, collection_id string, concept_id string, origin_date date, sensor string",
    )
    return granules, collections


def test_day_assignment_ignores_unknown_rows_first(tables):
    granules, collections = tables
    got = sorted((r["granule_id"], r["day"]) for r in granule_days(granules, collections).collect())
    assert got == [("G1", dt.date(2024, 1, 5)), ("G2", dt.date(2024, 1, 5))]


def test_monthly_counts_use_the_newest_record(tables):
    granules, collections = tables
    counts = {(r["year"], r["month"], r["collection_id"]): r["n"] for r in catalog_monthly_counts(granules, collections).collect()}
    assert counts[(2024, 1, "LND30_2.0")] == 1
