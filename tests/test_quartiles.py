"""Exact quartiles of large columns, found by ranking only the values near the approximate ones."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tablekit.operators.positions import narrowed, ranked_value_counts, spans_missing_ranks


def test_few_values_are_left_to_rank(spark):
    df = spark.range(10_000).select(F.col("id").cast("double").alias("v"))
    table, _, counts = ranked_value_counts(df, ["v"], {"v": [2490.0, 2510.0, 7000.0, 7000.0]})
    assert counts == {"v": 10_000} and table.count() == 25
    got = df.select(narrowed(F.col("v"), [3.0, 5.0, 8.0, 9.0])).limit(12).collect()
    below, between, above = math.nextafter(3, 0), math.nextafter(5, 9), math.nextafter(9, 10)
    assert [r[0] for r in got] == [below] * 3 + [3, 4, 5] + [between] * 2 + [8, 9] + [above] * 2


def test_spans_that_miss_a_quantile_are_noticed(spark):
    df = spark.range(1001).select(F.col("id").cast("double").alias("v"), F.col("id").cast("double").alias("w"))
    edges = {"v": [240.0, 260.0, 500.0, 501.0], "w": [240.0, 260.0, 501.0, 600.0]}
    table, _, counts = ranked_value_counts(df, ["v", "w"], edges)
    assert spans_missing_ranks(table, counts, edges, [0.25, 0.5]) == {"w"}
