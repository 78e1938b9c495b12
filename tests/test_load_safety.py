"""Loads that stop half-way, odd delivered text, and written CSV, with expected values written by hand."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from tablekit.operators.filters import filter_isin


def test_long_lists_match_like_short_ones(spark):
    table = spark.range(5).select(F.col("id").cast("double").alias("x"))
    assert filter_isin(table, "x", [2, 3]).count() == filter_isin(table, "x", [2, 3, *range(100, 11_000)]).count() == 2
