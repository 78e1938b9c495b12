"""User functions agree with the built-in rules; plans keep pushdown and stay JVM-side."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablekit.operators.apply import map_column, map_rows
from tablekit.operators.positions import with_row_index
from tablekit.plans import athletes, ledger


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_value_and_row_functions_agree_with_rules(spark, sf001):
    bios = athletes.bios(spark, sf001)
    by_udf = map_column(bios, "band", "height_cm", athletes.height_band_of)
    by_udf = map_rows(by_udf, "cls", ["height_cm", "weight_kg"], athletes.body_class_of)
    both = by_udf.select("band", "cls", athletes.height_category(bios).alias("band_rule"),
                         athletes.body_class(bios).alias("cls_rule"))
    assert both.where((F.col("band") != F.col("band_rule")) | (F.col("cls") != F.col("cls_rule"))
                      ).count() == 0


def test_vectorized_value_function(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "x double")
    out = map_column(df, "y", "x", lambda s: s.fillna(0) * 2, "double", vectorized=True)
    assert [r["y"] for r in out.collect()] == [2.0, 0.0, 6.0]


def test_filters_reach_the_parquet_scan(spark, sf001):
    plan = _plan(athletes.bios_taller_220(spark, sf001))
    assert "PushedFilters: [IsNotNull(height_cm), GreaterThan(height_cm,220.0)]" in plan
    assert "ReadSchema: struct<athlete_id:bigint,name:string,height_cm:double,weight_kg:double>" in plan
    plan = _plan(athletes.bios_name_mohammad_jesus(spark, sf001))
    assert "StringContains(name,Mohammad)" in plan
    plan = _plan(athletes.bios_query_tur_tall_heavy(spark, sf001))
    assert "EqualTo(born_country,TUR)" in plan


PYTHON_JOBS = {"bios_apply_value_function", "bios_apply_row_function"}


def test_batch_jobs_run_without_python(spark, sf001):
    """Only caller functions (and file decoders, not listed here) run in Python."""
    from tablekit.plans import results

    jobs = [getattr(m, n) for m in (athletes, ledger, results) for n in dir(m)
            if n.startswith(("bios_", "coffee_", "results_")) and callable(getattr(m, n))]
    checked = 0
    for job in jobs:
        if job.__name__ in PYTHON_JOBS or job.__name__ == "bios_birth_datetime_strict":
            continue
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
        checked += 1
    assert checked >= 45


def test_top_revenue_is_a_top_k(spark, sf001):
    plan = _plan(ledger.coffee_top_revenue(spark, sf001))
    assert "TakeOrderedAndProject" in plan


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=20), min_size=0, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_row_index_is_a_permutation_under_any_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long").repartition(parts)
    rows = with_row_index(df, ["k"], "pos", num_partitions=parts).collect()
    assert sorted(r["pos"] for r in rows) == list(range(len(keys)))
    ordered = sorted(rows, key=lambda r: r["pos"])
    assert [r["k"] for r in ordered] == sorted(keys)


def test_row_index_has_no_single_partition_step(spark, sf001):
    df = ledger.coffee_row_index(spark, sf001)
    plan = _plan(df)
    assert "SinglePartition" not in plan and "Window" not in plan


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.floats(100, 240)),
                          st.one_of(st.none(), st.floats(30, 160), st.just(float("nan")))),
                min_size=1, max_size=30))
def test_rules_agree_with_user_functions(spark, rows):
    df = spark.createDataFrame(rows, "height_cm double, weight_kg double")
    out = map_rows(map_column(df, "band", "height_cm", athletes.height_band_of), "cls",
                   ["height_cm", "weight_kg"], athletes.body_class_of)
    out = out.select("band", "cls", athletes.height_category(df).alias("b2"),
                     athletes.body_class(df).alias("c2")).collect()
    assert all(r["band"] == r["b2"] and r["cls"] == r["c2"] for r in out)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 50), min_size=0, max_size=40), st.integers(1, 15),
       st.integers(1, 5))
def test_sample_exact_size_no_repeats_any_partitioning(spark, keys, n, parts):
    from tablekit.operators.ordering import sample_n

    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long")
    a = sample_n(df, n, seed=7).collect()
    b = sample_n(df.repartition(parts), n, seed=7).collect()
    assert len(a) == min(n, len(keys)) and len({r["i"] for r in a}) == len(a)
    assert sorted(r["i"] for r in a) == sorted(r["i"] for r in b)


def test_catalogue_lists_every_job_and_runs_one(spark, sf0001, capsys, tmp_path):
    from tablekit.jobs import catalogue, main

    names = catalogue()
    assert len(names) == 77 and "coffee_top_revenue" in names and "bios" not in names
    assert main(["list"]) == 0
    assert "coffee_top_revenue" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert main(["run", "coffee_top_revenue", sf0001, "--show", "0", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 20


def test_hot_key_is_spread_over_range_partitions(spark):
    from pyspark.sql import functions as F

    from tablekit.operators.positions import range_sorted

    # A third of the rows share key 7.
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"), "id")
    ranged = range_sorted(df.repartition(6), ["k"], num_partitions=8)
    sizes = [r[1] for r in ranged.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 6_000
    rows = with_row_index(df, ["k"], "pos", num_partitions=8).collect()
    assert sorted(r["pos"] for r in rows) == list(range(30_000))
