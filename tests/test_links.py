"""Item-link extraction from catalog link arrays."""

import json

from pyspark.sql import functions as F

from granary.functions.links import item_link

# Made-up link arrays for the test.
STAC = "https://host/a/SCN.L30.T15TWN.2025275T170439.v2.0_stac.json"
CASES = [
    (None, None),
    ("not json", None),
    (json.dumps({"href": STAC}), None),
    (json.dumps([]), None),
    (json.dumps(["text", 5, None, {"rel": "x"}, {"href": 7}, {"href": STAC}]), STAC),
    (json.dumps([{"href": "s3://bucket/a_stac.json"}]), None),
    (json.dumps([{"href": "https://host/a_STAC.JSON"}]), None),
    (json.dumps([{"href": "https://mirror/b_stac.json"}, {"href": STAC}]), "https://mirror/b_stac.json"),
    (json.dumps([{"href": "s3://x_stac.json"}, {"href": STAC}]), STAC),
]


def test_item_link_cases(spark):
    df = spark.createDataFrame([(text,) for text, _ in CASES], "links string")
    got = [r[0] for r in df.select(item_link(F.col("links"))).collect()]
    assert got == [want for _, want in CASES]


def test_protocol_parameter(spark):
    df = spark.createDataFrame([(json.dumps([{"href": STAC}, {"href": "s3://b/x_stac.json"}]),)], "links string")
    assert df.select(item_link(F.col("links"), "s3")).first()[0] == "s3://b/x_stac.json"


def test_text_after_a_json_value_is_refused(spark):
    from granary.functions.text import decimal_or_null, strict_json

    texts = ['{"a":1} junk', "[1] [2]", "1,2", '{"a":1', None, ' {"a":1} ', '{"a":1,"a":2}']
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(strict_json(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in got] == [False, False, False, False, False, True, True]
    numbers = spark.createDataFrame([("1e999",), ("-1e999",), (" 12",)], "t string").select(decimal_or_null(F.col("t"))).collect()
    assert [r[0] for r in numbers] == [None, None, 12.0]
