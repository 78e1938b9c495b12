"""Edge cases on small invented tables: NaN, NULL, boundaries, case and spaces."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from tablekit.operators.classify import bucketize, classify
from tablekit.operators.columns import (drop_columns, extract_year, parse_datetime, rename_columns,
                                        select_positions, split_token, with_conditional,
                                        with_constant, with_product)
from tablekit.operators.filters import (compare, filter_all, filter_compare, filter_contains,
                                        filter_excluding_chars, filter_expr, filter_isin)
from tablekit.operators.ordering import sample_n, sort_rows
from tablekit.operators.rows import rows_by_label, rows_by_position, rows_by_range, set_value
from tablekit.plans.athletes import body_class, height_category
from tablekit.sources.tables import inline_table

NAN = float("nan")
# Invented athletes; the last four values are the expected first name, birth
# year, height band and body class.
ATHLETES = [
    (0, "Ahmet Kaya", 180.0, 90.0, "TUR", "1975-03-02", "Ahmet", 1975, "Tall", "HeavyWeight"),
    (1, "Ahmet", 179.9, 74.9, "TUR", "1886-12-12", "Ahmet", 1886, "Average", "Middleweight"),
    (2, "Ahmetcan Er", 185.0, None, "TUR", None, "Ahmetcan", None, "Tall", "HeavyWeight"),
    (3, "Jesus Ruiz", 164.9, 64.9, "ESP", "2000-02-29", "Jesus", 2000, "Short", "LightWeight"),
    (4, "Mohammad Reza Zand", 165.0, 64.0, "IRI", "1990-12-31", "Mohammad", 1990, "Average",
     "Middleweight"),
    (5, "jesus b", 160.0, 65.0, None, "1990-01-01", "jesus", 1990, "Short", "Middleweight"),
    (6, "Lynn Byrd", 220.0, 131.0, "USA", "1960-06-15", "Lynn", 1960, "Tall", "HeavyWeight"),
    (7, "Ng", 221.0, 130.0, "SGP", "1981-07-07", "Ng", 1981, "Tall", "HeavyWeight"),
    (8, "Çöl", None, 50.0, "TUR", "1999-09-09", "Çöl", 1999, "Tall", "HeavyWeight"),
    (9, None, 150.0, 75.0, "USA", "1970-01-01", None, 1970, "Short", "HeavyWeight"),
    (10, " Ann Lee", NAN, 60.0, "USA", "1969-12-31", "", 1969, "Tall", "HeavyWeight"),
]
SCHEMA = ("id long, name string, height_cm double, weight_kg double, born_country string, "
          "born_date string, want_first string, want_year long, want_band string, "
          "want_class string")


@pytest.fixture(scope="module")
def athletes(spark):
    return spark.createDataFrame(ATHLETES, SCHEMA)


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_comparison_with_nan_is_false(athletes):
    assert ids(filter_compare(athletes, "height_cm", ">", 220)) == [7]


def test_conjunction(athletes):
    df = filter_all(athletes, compare(athletes, "height_cm", ">", 215),
                    compare(athletes, "weight_kg", ">", 130))
    assert ids(df) == [6]


def test_pattern_and_literal_search(athletes):
    assert ids(filter_contains(athletes, "name", "Mohammad|Jesus")) == [3, 4]
    assert ids(filter_contains(athletes, "name", "Ahmet", regex=False)) == [0, 1, 2]


def test_excluded_characters(athletes):
    assert ids(filter_excluding_chars(athletes, "name", "AEIOUaeiou")) == [6, 7, 8]
    assert ids(filter_excluding_chars(athletes, "name", "AEKSUIYOaeksuiyo")) == [7, 8]


def test_membership_contains_and_height(athletes):
    df = filter_isin(athletes, "born_country", ["TUR", "TUR"])
    df = filter_all(df, F.col("name").contains("Ahmet"), compare(df, "height_cm", ">=", 180))
    assert ids(df) == [0, 2]


def test_membership_long_list_and_dataframe(spark, athletes):
    codes = [f"C{i:05d}" for i in range(20_000)] + ["TUR", "SGP"]
    assert ids(filter_isin(athletes, "born_country", codes)) == [0, 1, 2, 7, 8]
    table = spark.createDataFrame([("TUR",), ("TUR",), (None,), ("SGP",)], "code string")
    assert ids(filter_isin(athletes, "born_country", table)) == [0, 1, 2, 7, 8]


def test_text_condition_sees_nan_as_missing(athletes):
    cond = 'born_country == "TUR" and height_cm >= 180 and weight_kg >= 90'
    assert ids(filter_expr(athletes, cond)) == [0]
    assert ids(filter_expr(athletes, "height_cm > 200 or weight_kg < 55")) == [6, 7, 8]
    kept = filter_expr(athletes, "weight_kg = 60").collect()
    assert len(kept) == 1 and math.isnan(kept[0]["height_cm"])


def test_text_condition_with_null_aware_function(athletes):
    assert ids(filter_expr(athletes, "coalesce(height_cm, 0) > 200")) == [6, 7]


def test_first_name_year_band_and_class(athletes):
    df = split_token(athletes, "first", "name")
    df = extract_year(parse_datetime(df, "ts", "born_date", errors="coerce"), "year", "ts")
    df = df.withColumn("band", height_category(df)).withColumn("cls", body_class(df))
    for r in df.collect():
        assert r["first"] == r["want_first"], r
        assert r["year"] == r["want_year"], r
        assert r["band"] == r["want_band"], r
        assert r["cls"] == r["want_class"], r


def test_token_out_of_range_is_null(athletes):
    df = split_token(athletes, "third", "name", index=2)
    got = {r["id"]: r["third"] for r in df.collect()}
    assert got[4] == "Zand" and got[0] is None and got[9] is None


def test_bucketize_and_classify_operators(athletes):
    df = bucketize(athletes, "band", "height_cm", [165, 180], ["Short", "Average", "Tall"])
    assert {r["id"]: r["band"] for r in df.collect()} == {a[0]: a[8] for a in ATHLETES}
    nulls = bucketize(athletes, "band", "height_cm", [165, 180], ["S", "A", "T"], missing="null")
    assert {r["id"] for r in nulls.collect() if r["band"] is None} == {8, 10}
    rules = [(compare(athletes, "height_cm", "<", 165) & compare(athletes, "weight_kg", "<", 65),
              "LightWeight")]
    got = classify(athletes, "c", rules, "Other").where(F.col("c") == "LightWeight")
    assert ids(got) == [3]


DATES = [
    ("1975-03-02", "1975-03-02T00:00"), ("1886", "1886-01-01T00:00"), ("1901-07", "1901-07-01T00:00"),
    (" 1981-07-07 ", "1981-07-07T00:00"), ("\t2000-02-29\n", "2000-02-29T00:00"),
    ("1975-02-30", None), ("1969-13-01", None), ("1900-02-29", None), ("31/12/1960", None),
    ("unknown", None), ("c. 1890", None), ("", None), ("   ", None), (None, None),
    ("1975-3-2", None), ("19750302", None),
]


# An invented sales ledger with spaced column names, as a hand-kept sheet has.
SALES = [
    ("Monday", "Espresso", 5, 0), ("Monday", "Latte", 5, 1), ("Tuesday", None, 3, 2),
    ("Tuesday", "espresso", None, 3), ("Friday", " Espresso", 9, 4), ("Friday", "Espresso", 9, 5),
    ("Sunday", "Mocha", 1, 6), ("Sunday", "Espresso", 0, 7), ("Monday", "ESPRESSO", 12, 8),
    ("Monday", "Latte", 12, 9), ("Saturday", "Latte", 2, 10), ("Saturday", "Mocha", 2, 11),
    ("Wednesday", "Café Latte", 4, 12), ("Thursday", "Espresso Doppio", 4, 13),
]
SALES_SCHEMA = "Day string, `Coffee Type` string, `Units Sold` long, row_id long"


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(SALES, SALES_SCHEMA)


def test_sort_puts_missing_last_in_both_directions(sales):
    asc = sort_rows(sales, "Units Sold", True, [("row_id", True)], "pos").orderBy("pos").collect()
    desc = sort_rows(sales, "Units Sold", False, [("row_id", True)], "pos").orderBy("pos").collect()
    assert asc[-1]["row_id"] == 3 and desc[-1]["row_id"] == 3
    assert [r["row_id"] for r in desc[:4]] == [8, 9, 4, 5]
    two = sort_rows(sales, ["Units Sold", "Coffee Type"], [0, 1], [("row_id", True)], "pos")
    assert [r["row_id"] for r in two.orderBy("pos").collect()[:4]] == [8, 9, 4, 5]
    assert [r["pos"] for r in two.orderBy("pos").collect()] == list(range(14))


def test_price_missing_type_gets_other_price(sales):
    df = with_conditional(sales, "new_price", F.col("Coffee Type") == "Espresso", 3.5, 4.89)
    df = with_product(df, "revenue", "Units Sold", "new_price")
    got = {r["row_id"]: (r["new_price"], r["revenue"]) for r in df.collect()}
    assert got[0] == (3.5, 17.5) and got[2] == (4.89, pytest.approx(14.67))
    assert got[3] == (4.89, None) and got[4][0] == 4.89 and got[8][0] == 4.89


def test_set_value_updates_every_copy_and_appends_absent(sales):
    upd = set_value(sales, "Day", "Monday", "Units Sold", 7).collect()
    assert [r["Units Sold"] for r in upd if r["Day"] == "Monday"] == [7, 7, 7, 7]
    assert len(upd) == 14
    app = set_value(sales, "Day", "Holiday", "Units Sold", 7).collect()
    assert len(app) == 15
    new = [r for r in app if r["Day"] == "Holiday"][0]
    assert new["Units Sold"] == 7 and new["Coffee Type"] is None and new["row_id"] is None


def test_label_lookup_in_request_order_and_strict(sales):
    got = rows_by_label(sales, "row_id", [4, 0, 4]).orderBy("request_pos").collect()
    assert [(r["request_pos"], r["row_id"]) for r in got] == [(0, 4), (1, 0), (2, 4)]
    with pytest.raises(KeyError):
        rows_by_label(sales, "row_id", [0, 99])


def test_label_range_includes_both_ends(sales):
    assert sorted(r["row_id"] for r in rows_by_range(sales, "row_id", 5, 12).collect()) == \
        list(range(5, 13))
    assert len(rows_by_range(sales, "row_id", start=5, columns=["Coffee Type"]).columns) == 1


def test_position_range_excludes_end(sales, monkeypatch):
    got = rows_by_position(sales, ["row_id"], 5, 12).collect()
    assert [r["row_pos"] for r in got] == list(range(5, 12))
    assert [r["row_id"] for r in got] == list(range(5, 12))
    import tablekit.operators.rows as rows

    monkeypatch.setattr(rows, "TOP_K_LIMIT", 0)
    deep = rows_by_position(sales, ["row_id"], 5, 12).collect()
    assert sorted(r["row_id"] for r in deep) == list(range(5, 12))


def test_column_edits(sales):
    with pytest.raises(KeyError):
        drop_columns(sales, ["price"])
    with pytest.raises(ValueError):
        with_constant(sales, "day", 1.0)
    df = drop_columns(with_constant(sales, "price", 4.99), ["price"])
    assert df.columns == sales.columns
    renamed = rename_columns(sales, {"Day": "weekday", "absent": "x"})
    assert renamed.columns[0] == "weekday"
    assert select_positions(sales, [0, 2]).columns == ["Day", "Units Sold"]
    with pytest.raises(IndexError):
        select_positions(sales, [7])


def test_sample_is_exact_and_repeatable(sales):
    a = sample_n(sales, 10, seed=1).collect()
    b = sample_n(sales.repartition(5), 10, seed=1).collect()
    assert len(a) == 10 and len({r["row_id"] for r in a}) == 10
    assert sorted(r["row_id"] for r in a) == sorted(r["row_id"] for r in b)
    assert len(sample_n(sales, 100, seed=1).collect()) == 14


def test_inline_table_with_labels(spark):
    df = inline_table(spark, [[1, 2, 3], [4, 5, 6], [7, 8, 9]], ["A", "B", "C"], labels=["x", "y", "z"])
    assert df.columns == ["row_key", "A", "B", "C"]
    assert [tuple(r) for r in df.collect()] == [("x", 1, 2, 3), ("y", 4, 5, 6), ("z", 7, 8, 9)]


def test_text_condition_with_null_skipping_function(athletes):
    # greatest() skips a missing height, so both the NULL and the NaN height pass.
    assert ids(filter_expr(athletes, "greatest(height_cm, 0) < 50")) == [8, 10]


def test_parse_datetime_formats_and_errors(spark):
    import datetime as dt

    df = spark.createDataFrame([("31/12/1960",), (" ",), (None,)], "d string")
    got = parse_datetime(df, "t", "d", fmt="dd/MM/yyyy").collect()
    assert [r["t"] for r in got] == [dt.datetime(1960, 12, 31), None, None]
    bad = spark.createDataFrame([("1975-02-30",)], "d string")
    with pytest.raises(Exception, match="1975-02-30"):
        parse_datetime(bad, "t", "d").collect()
    assert parse_datetime(bad, "t", "d", errors="coerce").collect()[0]["t"] is None


def test_declared_load_checks_names_and_types(spark, tmp_path):
    from tablekit.plans.results import RESULTS_SCHEMA
    from tablekit.sources.tables import load_declared

    good = spark.createDataFrame([(2000, "Summer", "Rowing", "Pairs, Men", 1, "TUR", None, 3, False,
                                   None, "extra")],
                                 RESULTS_SCHEMA.simpleString()[7:-1] + ", note string")
    good.write.parquet(str(tmp_path / "good"))
    out = load_declared(spark, str(tmp_path / "good"), RESULTS_SCHEMA)
    assert out.columns == [f.name for f in RESULTS_SCHEMA.fields] and out.count() == 1
    good.drop("medal").write.parquet(str(tmp_path / "missing"))
    with pytest.raises(ValueError, match="missing column medal"):
        load_declared(spark, str(tmp_path / "missing"), RESULTS_SCHEMA)
    good.withColumn("place", F.col("place").cast("double")).write.parquet(str(tmp_path / "typed"))
    with pytest.raises(ValueError, match="place is double"):
        load_declared(spark, str(tmp_path / "typed"), RESULTS_SCHEMA)


def test_broadcast_size_check(spark):
    from tablekit.operators.sizing import can_broadcast

    schema = spark.createDataFrame([(1, 2)], "k long, v long").schema
    assert can_broadcast(1_000_000, schema)
    assert not can_broadcast(10_000_000, schema)
    assert not can_broadcast(None, schema)
