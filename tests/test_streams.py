"""Streaming jobs: final results equal the batch jobs, restarts add nothing."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablekit.plans import ledger
from tests.helpers import assert_same_rows


@pytest.fixture()
def arriving(tmp_path, sf0001):
    """A folder where a table's rows land as several files, in shuffled order."""
    def make(name: str, parts: int = 3):
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        folder = tmp_path / "landing"
        folder.mkdir(exist_ok=True)
        idx = list(range(table.num_rows))[::-1]
        for p in range(parts):
            chunk = table.take(idx[p::parts])
            sub = folder / f"{name}.parquet"
            sub.mkdir(exist_ok=True)
            pq.write_table(chunk, str(sub / f"part-{p}.parquet"))
        return str(folder)
    return make


def test_fixes_applied_twice_change_nothing(spark, sf0001):
    sales = ledger.ledger(spark, sf0001)
    fixes = spark.read.parquet(f"{sf0001}/coffee_fixes.parquet")
    once = ledger.corrected_ledger(sales, ledger.winning_fixes(fixes))
    twice = ledger.corrected_ledger(once, ledger.winning_fixes(fixes))
    assert_same_rows(once.collect(), twice.collect())
    absent = (ledger.winning_fixes(fixes).join(sales, "sale_id", "left_anti").count())
    assert once.count() == sales.count() + absent
    assert once.where(F.col("shop_id").isNull()).count() == absent


def test_corrections_without_broadcast_give_the_same_ledger(spark, sf0001):
    from tablekit.operators.rows import apply_corrections

    sales = ledger.ledger(spark, sf0001)
    winners = ledger.winning_fixes(spark.read.parquet(f"{sf0001}/coffee_fixes.parquet"))
    small = apply_corrections(sales, winners, "sale_id", ["units_sold"], broadcast_rows=1)
    large = apply_corrections(sales, winners, "sale_id", ["units_sold"], broadcast_rows=None)
    assert_same_rows(small.collect(), large.collect())
