"""Run requests turned into days and months (made-up requests)."""

import datetime as dt

import pytest

from granary.plans.calendars import day_spine, month_spine

SCHEMA = ("request_id long, received_at timestamp, workflow string, collection string, yearmonth string, "
          "time string, month_offset int, skip_existing boolean, start_date string, end_date string")
NOW = dt.datetime(2024, 3, 15, 12, 0)


@pytest.fixture(scope="module")
def collections(spark):
    return spark.createDataFrame(
        [("LND30", "LND30_2.0", "C1-X", dt.date(2013, 4, 11), "L30"), ("SEN30", "SEN30_2.0", "C2-X", dt.date(2015, 11, 28), "S30")],
        "name string, collection_id string, concept_id string, origin_date date, sensor string",
    )


def test_day_spine_cases(spark, collections):
    rows = [
        (1, NOW, "monthly", "LND30", "2013-04-01", None, None, None, None, None),
        (2, NOW, "monthly", "SEN30", "2015-11-01T00:00:00Z", None, None, False, None, None),
        (3, NOW, "monthly", "LND30", None, "2024-03-06T00:00:00Z", -1, None, None, None),
        (4, NOW, "monthly", "LND30", None, "2025-01-01T00:00:00Z", None, None, None, None),
        (5, NOW, "monthly", "LND30", "2024-02", None, None, None, None, None),
        (6, NOW, "monthly", "lnd30", None, None, None, None, None, None),
        (7, NOW, "monthly", "LND30", None, "yesterday", 0, None, None, None),
        (8, NOW, "monthly", "LND30", "2013-03-01", None, None, None, None, None),
        (9, NOW, "monthly", "LND30", None, None, 0, None, None, None),
    ]
    out = day_spine(spark.createDataFrame(rows, SCHEMA), collections).collect()
    by = {}
    for r in out:
        by.setdefault(r["request_id"], []).append(r)
    assert len(by[1]) == 20 and min(r["day"] for r in by[1]) == dt.date(2013, 4, 11)
    assert len(by[2]) == 3 and all(r["skip_existing"] is False for r in by[2])
    assert len(by[3]) == 29 and all(r["day"].month == 2 for r in by[3]) and by[3][0]["skip_existing"] is True
    assert len(by[4]) == 31 and all(r["day"].year == 2024 and r["day"].month == 12 for r in by[4])
    assert [r["error"] for r in by[5]] == ["yearmonth"]
    assert [r["error"] for r in by[6]] == ["collection"]
    assert [r["error"] for r in by[7]] == ["time"]
    assert 8 not in by
    assert len(by[9]) == 31 and all(r["day"].month == 3 for r in by[9])


def test_month_spine_cases(spark, collections):
    rows = [
        (1, NOW, "backfill", "LND30", None, None, None, None, "2020-01-15", "2024-12-01"),
        (2, NOW, "backfill", "LND30", None, None, None, None, "2024-05-01", "2024-01-01"),
        (3, NOW, "backfill", "SEN30", None, None, None, None, None, None),
        (4, NOW, "backfill", "SEN30", None, None, None, None, "soon", None),
        (5, NOW, "backfill", None, None, None, None, None, None, None),
    ]
    out = month_spine(spark.createDataFrame(rows, SCHEMA), collections).collect()
    by = {}
    for r in out:
        by.setdefault(r["request_id"], []).append(r)
    assert len(by[1]) == 60
    assert [r["error"] for r in by[2]] == ["order"]
    months = sorted(r["month"] for r in by[3])
    assert months[0] == dt.date(2015, 11, 1) and months[-1] == dt.date(2024, 2, 1)
    assert [r["error"] for r in by[4]] == ["start_date"]
    assert [r["error"] for r in by[5]] == ["collection"]
