"""Property tests: expressions against brute-force Python definitions."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from granary.functions.links import item_link
from granary.functions.windows import window_days

BASE = dt.datetime(2024, 2, 27)
instants = st.integers(min_value=0, max_value=4 * 86400 * 1000).map(lambda ms: BASE + dt.timedelta(milliseconds=ms))


def _days_by_rule(start, end):
    out = []
    d = (min(start, end) - dt.timedelta(days=1)).date()
    while d <= max(start, end).date() + dt.timedelta(days=1):
        lo = dt.datetime.combine(d, dt.time())
        if start <= lo + dt.timedelta(seconds=86399) and end >= lo:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(instants, instants), min_size=1, max_size=40))
def test_window_days_follow_the_rule(spark, spans):
    df = spark.createDataFrame(spans, "s timestamp, e timestamp")
    got = [r["d"] for r in df.select(window_days(F.col("s"), F.col("e")).alias("d")).collect()]
    assert got == [_days_by_rule(s, e) for s, e in spans]


hrefs = st.sampled_from([
    "https://h/a_stac.json", "https://h/b_stac.json", "s3://b/a_stac.json", "https://h/a_STAC.JSON", "https://h/a.json",
])
elements = st.one_of(
    st.builds(lambda h: {"href": h}, hrefs),
    st.builds(lambda h: {"rel": "x", "href": h}, hrefs),
    st.just({"rel": "nohref"}), st.just({"href": 7}), st.just("text"), st.just(3), st.none(),
)


def _link_by_rule(arr):
    for e in arr:
        if isinstance(e, dict) and isinstance(e.get("href"), str):
            h = e["href"]
            if h.startswith("https") and h.endswith("stac.json"):
                return h
    return None


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(elements, max_size=6), min_size=1, max_size=30))
def test_item_link_follows_the_rule(spark, arrays):
    df = spark.createDataFrame([(json.dumps(a),) for a in arrays], "links string")
    got = [r[0] for r in df.select(item_link(F.col("links"))).collect()]
    assert got == [_link_by_rule(a) for a in arrays]
