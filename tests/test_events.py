"""Typed rows of JSON properties, on invented texts, some of them deliberately malformed."""

from __future__ import annotations

from tablekit.plans.events import events_property_rows
from tests.helpers import assert_same_rows, canon

GOOD = [
    (1, ' {"k": 1, "a/b": {"~": [true, null, {"id": "x"}]}, "k": 2e0}\n'),
    (1, '{"k":2}'),
    (2, '{"": "\\u00e9\\n", "none": {}, "list": [], "half": "\\ud800"}'),
    (3, '{}'), (4, None), (5, '{"big": ' + "9" * 5000 + ', "small": -0.5}'),
]
BAD = [(6, ""), (6, " "), (7, "[1]"), (8, '{"k": NaN}'), (9, '{"k": 1} x'), (10, "{'k': 1}"), (11, '{"k": 01}'),
       (12, '{"k": "a\nb"}'), (13, '{"k":' * 200_000), (14, "7")]


def test_properties_become_typed_rows_and_malformed_ones_are_set_aside(spark, scratch):
    spark.createDataFrame(GOOD + BAD, "event_id bigint, props string").write.parquet(f"{scratch}/events.parquet")
    got = events_property_rows(spark, scratch, f"{scratch}/aside").collect()
    assert_same_rows(got, [
        (1, "/k", "number", None, 2.0, None), (1, "/a~1b/~0/0", "boolean", None, None, True),
        (1, "/a~1b/~0/1", "null", None, None, None), (1, "/a~1b/~0/2/id", "string", "x", None, None),
        (2, "/", "string", "é\n", None, None), (2, "/half", "string", "�", None, None),
        (5, "/big", "number", None, float("inf"), None), (5, "/small", "number", None, -0.5, None)])
    assert canon(spark.read.parquet(f"{scratch}/aside").collect()) == canon(BAD)


def test_every_event_of_the_table_has_its_property(spark, data_root):
    for folder in ("sf0.01", "odd"):
        events = spark.read.parquet(f"{data_root}/{folder}/events.parquet")
        want = events.selectExpr("event_id", "cast(get_json_object(props, '$.k') as double) as k").dropna().distinct()
        got = events_property_rows(spark, f"{data_root}/{folder}").select("event_id", "number_value")
        assert_same_rows(got.collect(), want.collect())
