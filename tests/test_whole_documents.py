"""Whole documents through the archive's files, and the profile of their fields."""

import datetime as dt
import json

from hypothesis import given
from hypothesis import strategies as st

from granary.operators.document_fields import document_fields
from granary.plans.round_trip import archive_round_trip, corrected, differences

# Made-up documents for the test, with fields that the archive has no columns for.
USUAL = {
    "type": "Feature", "stac_version": "1.0.0", "id": "SCN.L30.T32TNS.2024005T100000.v2.0", "collection": "own",
    "geometry": {"type": "Polygon", "coordinates": [[[1, 2], [3.5, 2], [3, 4], [1, 2]]]}, "bbox": [1, 2, 3.5, 4],
    "properties": {"datetime": "2024-01-05T10:00:00Z", "eo:cloud_cover": 5, "platform": "P"},
    "links": [{"href": "h", "rel": "self"}],
    "assets": {"B01": {"href": "a", "file:size": 7}, "b01": {"href": "b", "roles": ["data", "x"]}},
}
ODD = {
    "id": "odd \u00e9 ", "extra": {"deep": [1, {"x": None}, [True, "1"]]}, "type": "Other", "bbox": [1, 2, 0, 3, 4, 9],
    "geometry": None, "stac_version": 1,
    "properties": {
        "datetime": None, "created": "2024-01-05T10:00:00.123456789Z", "updated": "2024-01-05", "eo:cloud_cover": True,
        "Platform": "upper", "platform": ["list"], "proj:epsg": 2**60, "processing:software": {"Other": "1"},
    },
    "links": [{"href": "h", "title": "T"}, "text"], "assets": {"B1": {"href": 5, "bands": [{"name": "B1"}]}, "none": None},
}
BARE = {}


def _tables(spark, documents):
    at = dt.datetime(2024, 2, 1)
    bodies = [(f"u{i}", at, 200, json.dumps(d).encode()) for i, d in enumerate(documents)]
    bodies += [("twice", at, 200, b'{"a": 1, "a": "2"}'), ("bad", at, 200, b"{"), ("gone", at, 404, b"{}")]
    links = [("X_2.0", dt.date(2024, 1, 5 + k), i, b[0]) for i, b in enumerate(bodies) for k in (0, 1)] + [("Y_2.0", dt.date(2024, 2, 1), 0, "u0")]
    return (
        spark.createDataFrame(links, "collection_id string, day date, pos long, url string"),
        spark.createDataFrame(bodies + bodies[:1], "url string, fetched_at timestamp, status int, body binary"),
    )


def _values(value):
    if isinstance(value, dict | list):
        return sum(map(_values, value.values() if isinstance(value, dict) else value))
    return int(value is not None)


def test_documents_come_back_whole(spark, work_dir):
    found = archive_round_trip(*_tables(spark, [USUAL, ODD, BARE]), work_dir).collect()
    back = {(r["url"], r["collection"]): json.loads(r["document"]) for r in found}
    wanted = {(f"u{i}", "X_2.0"): d | {"collection": "X_2.0"} for i, d in enumerate([USUAL, ODD, BARE])}
    wanted |= {("u0", "Y_2.0"): USUAL | {"collection": "Y_2.0"}, ("twice", "X_2.0"): {"a": "2", "collection": "X_2.0"}}
    for document in (back["u0", "X_2.0"], back["u0", "Y_2.0"]):
        assert document["properties"].pop("datetime") == "2024-01-05T10:00:00.000000Z"
        document["properties"]["datetime"] = "2024-01-05T10:00:00Z"
    assert len(found) == 5 and back == wanted
    assert back["u1", "X_2.0"]["properties"]["eo:cloud_cover"] is True
    assert all(r["n_values"] == _values(json.loads(r["document"])) for r in found)


def test_no_documents_give_no_rows(spark, work_dir):
    links, docs = _tables(spark, [])
    assert archive_round_trip(links.limit(0), docs, work_dir).count() == 0
    assert document_fields(links.limit(0), docs).count() == 0


def test_fields_are_counted_once_per_document(spark):
    links, docs = _tables(spark, [{"a": [1, "x", 2.5], "b": {"A/c": None}}, {"a": [], "b": {"a": [[True]]}}])
    found = {tuple(r)[:4] for r in document_fields(links, docs).where("collection_id = 'X_2.0'").collect()}
    wanted = {
        ("a", "array", 2), ("a", "number", 0), ("a", "string", 1), ("a/*", "number", 1), ("a/*", "string", 1), ("b", "object", 2),
        ("b/A/c", "null", 1), ("b/a", "array", 1), ("b/a/*", "array", 1), ("b/a/*/*", "boolean", 1),
    }
    assert found == {("X_2.0", *w) for w in wanted if w[2]}
    days = {(r["collection_id"], r["first_day"], r["last_day"]) for r in document_fields(links, docs).where("path = 'b'").collect()}
    assert days == {("X_2.0", dt.date(2024, 1, 5), dt.date(2024, 1, 6)), ("Y_2.0", dt.date(2024, 2, 1), dt.date(2024, 2, 1))}


JSON = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=3),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=2), inner, max_size=3),
)


@given(st.dictionaries(st.text(max_size=2), JSON), st.dictionaries(st.text(max_size=2), JSON))
def test_differences_turn_one_document_into_the_other(stored, wanted):
    changes = json.loads(json.dumps(differences(stored, wanted)))
    assert json.dumps(corrected(stored, changes), sort_keys=True) == json.dumps(wanted, sort_keys=True)


def test_restoring_holds_one_parsed_document_at_a_time():
    """Documents made up for the test, each of far more values than text."""
    import tracemalloc

    import pandas as pd

    from granary.plans.round_trip import _restored

    texts = pd.Series([json.dumps({"a": [{"k": [i, k]} for k in range(200)]}) for i in range(500)])
    tracemalloc.start()
    found = next(iter(_restored.func(iter([(texts, pd.Series([None] * len(texts), dtype=object))]))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["document"].tolist() == texts.tolist() and set(found["n_values"]) == {400}
    assert peak < 3 * texts.str.len().sum()
