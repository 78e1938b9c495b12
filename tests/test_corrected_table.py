"""The ledger under streamed fixes: every batch shows at once, in any order, with and without folding."""

from __future__ import annotations

import datetime as dt

import pytest

from tablekit.streaming.corrected_table import CorrectedTable
from tests.helpers import assert_same_rows

SALES = [(1, "a", 10), (1, "a", 10), (2, "b", 20), (3, None, None)]


def fixes(spark, *rows):
    return spark.createDataFrame([(k, dt.datetime(2024, 1, day), i, units) for k, day, i, units in rows],
                                 "sale_id bigint, submitted_at timestamp_ntz, fix_id bigint, units bigint")


@pytest.mark.parametrize("fold_share", [0.0, 0.5, 100.0])
def test_each_batch_shows_and_late_or_repeated_ones_change_nothing(spark, scratch, fold_share):
    sales = spark.createDataFrame(SALES, "sale_id bigint, kind string, units bigint")

    def opened():
        return CorrectedTable(sales, f"{scratch}/ledger", "sale_id", ["units"], ["submitted_at", "fix_id"], fold_share)

    assert_same_rows(opened().current().collect(), SALES)
    first = fixes(spark, (1, 5, 1, 11), (9, 5, 2, 90), (None, 5, 3, 1))
    opened().add(first, 0)
    after_first = [(1, "a", 11), (1, "a", 11), (2, "b", 20), (3, None, None), (9, None, 90)]
    assert_same_rows(opened().current().collect(), after_first)
    # Label 1 gets an older fix, which loses; label 2 a tie, which the larger id wins with a missing value.
    opened().add(fixes(spark, (1, 4, 9, 12), (2, 6, 5, 21), (2, 6, 6, None)), 1)
    after_second = [(1, "a", 11), (1, "a", 11), (2, "b", None), (3, None, None), (9, None, 90)]
    assert_same_rows(opened().current().collect(), after_second)
    opened().add(first, 0)
    opened().add(fixes(spark), 2)
    assert_same_rows(opened().current().collect(), after_second)
    opened().add(fixes(spark, (9, 7, 7, 91)), 3)
    assert_same_rows(opened().current().collect(), [*after_second[:4], (9, None, 91)])
