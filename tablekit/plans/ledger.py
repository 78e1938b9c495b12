"""Jobs over the coffee sales ledger: pricing, addressing, sorting and profiling.

The ledger's row label is ``sale_id``; rows sharing a label are exact
copies, so ordering by ``sale_id`` is a total order up to identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.columns import (drop_columns, rename_columns, select_columns, select_positions,
                                        with_conditional, with_constant, with_product)
from tablekit.operators.ordering import head, sample_n, sort_rows
from tablekit.operators.positions import with_row_index
from tablekit.operators.profile import approx_quartiles, describe, profile_columns, shape
from tablekit.operators.rows import (apply_corrections, latest_per_key, row_keys, rows_by_label,
                                     rows_by_position, rows_by_range, set_key, set_value)
from tablekit.plans.sql_text import describe_sql, profile_sql
from tablekit.session import ensure_checkpoint_dir, source_tag, work_dir
from tablekit.sources.tables import read_table

LEDGER_COLUMNS = ["sale_id", "shop_id", "sale_date", "weekday", "coffee_type", "units_sold",
                  "recorded_at"]
# Product prices: the espresso price and the price of every other product.
ESPRESSO = "Espresso"
ESPRESSO_PRICE = 3.5
OTHER_PRICE = 4.89
TRIAL_PRICE = 4.99
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales ledger table of a data folder."""
    return read_table(spark, data_dir, "coffee_sales")


def with_price(df: DataFrame, name: str = "price") -> DataFrame:
    """Price by exact product text: 3.5 for 'Espresso', 4.89 otherwise (NULL included)."""
    return with_conditional(df, name, F.col("coffee_type") == F.lit(ESPRESSO),
                            ESPRESSO_PRICE, OTHER_PRICE)


def with_revenue(df: DataFrame, price: str = "price", name: str = "revenue") -> DataFrame:
    """Revenue = units sold times price; NULL units give NULL revenue."""
    return with_product(df, name, "units_sold", price)


def priced_ledger(df: DataFrame) -> DataFrame:
    """The pricing flow: a flat trial price is set and dropped, then the
    per-product price and the revenue are added to every line."""
    trial = drop_columns(with_constant(df, "price", TRIAL_PRICE), ["price"])
    return with_revenue(with_price(trial))


def coffee_top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty lines with the highest revenue (a top-k, no full sort)."""
    priced = priced_ledger(ledger(spark, data_dir))
    top = head(priced, 20, [("revenue", False), ("sale_id", True)])
    return select_columns(top, ["sale_id", "shop_id", "coffee_type", "units_sold", "price",
                                "revenue"])


def coffee_pricing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger line with its product price and revenue, other columns as loaded."""
    return priced_ledger(ledger(spark, data_dir))


def coffee_espresso_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger line with new_price: 3.5 for 'Espresso', 4.89 otherwise."""
    return with_price(ledger(spark, data_dir), "new_price")


def coffee_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger line with new_price and revenue = units_sold * new_price."""
    return with_revenue(with_price(ledger(spark, data_dir), "new_price"), "new_price")


def coffee_constant_price_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A flat price column added and dropped again: the ledger unchanged."""
    return drop_columns(with_constant(ledger(spark, data_dir), "price", TRIAL_PRICE), ["price"])


def coffee_rename_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product price added as new_price, then renamed to price."""
    priced = with_price(ledger(spark, data_dir), "new_price")
    return rename_columns(priced, {"new_price": "price", "old_price": "legacy_price"})


def coffee_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger relabelled by its weekday text (labels may repeat)."""
    return set_key(ledger(spark, data_dir), "weekday", "row_key")


def coffee_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label of every ledger row, repeats included."""
    return row_keys(ledger(spark, data_dir), "sale_id")


def coffee_rows_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows for labels 0, 3 and 4, with each label's request position."""
    return rows_by_label(ledger(spark, data_dir), "sale_id", [0, 3, 4])


def coffee_label_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows labelled 5 to 12, both ends included."""
    return rows_by_range(ledger(spark, data_dir), "sale_id", 5, 12)


def coffee_type_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and product of every ledger row from label 5 onward."""
    return rows_by_range(ledger(spark, data_dir), "sale_id", start=5,
                         columns=["sale_id", "coffee_type"])


def coffee_rows_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions 5 to 11 by label order, with the columns at ordinals 0 and 2."""
    df = ledger(spark, data_dir)
    return rows_by_position(df, ["sale_id"], 5, 12, columns=select_positions(df, [0, 2]).columns)


def coffee_set_units_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold of label 1 set to 7, the label appended if absent."""
    return set_value(ledger(spark, data_dir), "sale_id", 1, "units_sold", 7)


def coffee_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five ledger rows by label."""
    return head(ledger(spark, data_dir), 5, ["sale_id"])


def coffee_sort_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with its place by units sold ascending, missing last."""
    return sort_rows(ledger(spark, data_dir), "units_sold", True, [("sale_id", True)], "sort_pos")


def coffee_sort_units_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with its place by units sold descending, missing last."""
    return sort_rows(ledger(spark, data_dir), "units_sold", False, [("sale_id", True)], "sort_pos")


def coffee_sort_units_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with its place by units descending, then product ascending."""
    return sort_rows(ledger(spark, data_dir), ["units_sold", "coffee_type"], [0, 1],
                     [("sale_id", True)], "sort_pos")


def coffee_sample_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of ten whole ledger rows (seed 1)."""
    return sample_n(ledger(spark, data_dir), 10, seed=1)


def coffee_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with its zero-based position by label."""
    return with_row_index(ledger(spark, data_dir), ["sale_id"], "row_pos")


def coffee_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact quartiles of the numeric ledger columns."""
    return describe(ledger(spark, data_dir))


def coffee_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-missing count of every ledger column."""
    return profile_columns(ledger(spark, data_dir))


def coffee_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the ledger."""
    return shape(ledger(spark, data_dir))


def coffee_units_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, approximate quartiles and max of units sold."""
    return approx_quartiles(ledger(spark, data_dir), "units_sold")


def winning_fixes(fixes: DataFrame) -> DataFrame:
    """Per sale_id, the units of the latest fix (ties to the largest fix_id)."""
    return latest_per_key(fixes, "sale_id", ["units_sold"], ["submitted_at", "fix_id"])


def corrected_ledger(sales: DataFrame, winners: DataFrame) -> DataFrame:
    """The ledger with winning fixes applied and absent labels appended.

    The winners are checkpointed and counted first; that proves their size
    before they are broadcast, so the ledger itself is never shuffled when
    they are small.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    winners = winners.checkpoint(eager=True)
    return apply_corrections(sales, winners, "sale_id", ["units_sold"],
                             broadcast_rows=winners.count())


def coffee_fixes_apply(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Apply all submitted corrections and write the result as a new table version.

    ``target`` is the new version's folder (it must not exist yet); by
    default a fresh folder under the shared folder.
    """
    sales = ledger(spark, data_dir)
    fixes = read_table(spark, data_dir, "coffee_fixes")
    out = corrected_ledger(sales, winning_fixes(fixes))
    target = target or work_dir(spark, "coffee_fixes_apply", source_tag(data_dir), fresh=True)
    out.write.parquet(target)
    return spark.read.parquet(target).select(*LEDGER_COLUMNS)


# Expected results as SQL (DuckDB dialect) over the tables registered as views.
PRICE_CASE_SQL = "CASE WHEN coffee_type = 'Espresso' THEN 3.5::DOUBLE ELSE 4.89::DOUBLE END"

TOP_REVENUE_SQL = f"""
SELECT sale_id, shop_id, coffee_type, units_sold, price, units_sold * price AS revenue
FROM (SELECT *, {PRICE_CASE_SQL} AS price FROM coffee_sales)
ORDER BY revenue DESC NULLS LAST, sale_id LIMIT 20"""

PRICED_LEDGER_SQL = f"""
SELECT *, units_sold * price AS revenue
FROM (SELECT *, {PRICE_CASE_SQL} AS price FROM coffee_sales)"""

ESPRESSO_PRICE_SQL = f"SELECT *, {PRICE_CASE_SQL} AS new_price FROM coffee_sales"

REVENUE_SQL = f"""
SELECT *, units_sold * new_price AS revenue
FROM (SELECT *, {PRICE_CASE_SQL} AS new_price FROM coffee_sales)"""

LEDGER_SQL = "SELECT * FROM coffee_sales"

RENAMED_PRICE_SQL = f"SELECT *, {PRICE_CASE_SQL} AS price FROM coffee_sales"

DAY_KEY_SQL = "SELECT *, weekday AS row_key FROM coffee_sales"

ROW_KEYS_SQL = "SELECT sale_id FROM coffee_sales"

ROWS_BY_LABEL_SQL = """
SELECT r.request_pos::BIGINT AS request_pos, s.*
FROM coffee_sales s JOIN (VALUES (0, 0), (1, 3), (2, 4)) r(request_pos, label)
  ON s.sale_id = r.label"""

LABEL_RANGE_SQL = "SELECT * FROM coffee_sales WHERE sale_id BETWEEN 5 AND 12"

TYPE_FROM_LABEL_SQL = "SELECT sale_id, coffee_type FROM coffee_sales WHERE sale_id >= 5"

ROWS_BY_POSITION_SQL = """
SELECT row_pos, sale_id, sale_date FROM (
  SELECT (row_number() OVER (ORDER BY sale_id) - 1)::BIGINT AS row_pos, sale_id, sale_date
  FROM coffee_sales) WHERE row_pos >= 5 AND row_pos < 12"""

SET_UNITS_CELL_SQL = """
SELECT sale_id, shop_id, sale_date, weekday, coffee_type,
       CASE WHEN sale_id = 1 THEN 7 ELSE units_sold END AS units_sold, recorded_at
FROM coffee_sales
UNION ALL
SELECT 1, NULL, NULL, NULL, NULL, 7, NULL
WHERE NOT EXISTS (SELECT 1 FROM coffee_sales WHERE sale_id = 1)"""

HEAD_SQL = "SELECT * FROM coffee_sales ORDER BY sale_id LIMIT 5"

SORT_UNITS_SQL = """
SELECT *, (row_number() OVER (ORDER BY units_sold ASC NULLS LAST, sale_id) - 1)::BIGINT AS sort_pos
FROM coffee_sales"""

SORT_UNITS_DESC_SQL = """
SELECT *, (row_number() OVER (ORDER BY units_sold DESC NULLS LAST, sale_id) - 1)::BIGINT AS sort_pos
FROM coffee_sales"""

SORT_UNITS_TYPE_SQL = """
SELECT *, (row_number() OVER (ORDER BY units_sold DESC NULLS LAST,
                                       coffee_type ASC NULLS LAST,
                                       sale_id) - 1)::BIGINT AS sort_pos
FROM coffee_sales"""

ROW_INDEX_SQL = """
SELECT *, (row_number() OVER (ORDER BY sale_id) - 1)::BIGINT AS row_pos FROM coffee_sales"""

SHAPE_SQL = "SELECT count(*)::BIGINT AS rows, 7::BIGINT AS columns FROM coffee_sales"


def sales_totals() -> list:
    """Sales, units and revenue of a group of priced sales; missing units add nothing."""
    return [F.count("*").alias("sales"), F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units_sold"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")]


def coffee_shop_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and revenue per shop and month after corrections, beside the previous month's revenue.

    Repeated ledger rows are one sale. A correction replaces a sale's units even if it
    clears them. The previous revenue is missing if the shop sold nothing in that month.
    """
    sales = ledger(spark, data_dir).dropDuplicates(["sale_id"])
    fixes = winning_fixes(read_table(spark, data_dir, "coffee_fixes")).select(
        "sale_id", F.col("units_sold").alias("fixed"), F.lit(True).alias("is_fixed"))
    units = F.when(F.col("is_fixed"), F.col("fixed")).otherwise(F.col("units_sold"))
    months = (with_revenue(with_price(sales.join(fixes, "sale_id", "left").withColumn("units_sold", units)))
              .groupBy("shop_id", F.trunc("sale_date", "month").alias("month")).agg(*sales_totals()))
    before = Window.partitionBy("shop_id").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return months.withColumn("previous_revenue", F.when(follows, F.lag("revenue").over(before)))


def coffee_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale labels held by several rows of the ledger and its resends, and the columns in which they disagree.

    Values are compared as stored, and two missing values are equal. Exact repeats are
    merged before rows meet by label.
    """
    rows = ledger(spark, data_dir).select(*LEDGER_COLUMNS).unionByName(
        read_table(spark, data_dir, "coffee_resends").select(*LEDGER_COLUMNS))
    versions = rows.groupBy(*LEDGER_COLUMNS).agg(F.count("*").alias("n"))
    others = [c for c in LEDGER_COLUMNS if c != "sale_id"]
    differs = lambda c: (F.min(c) != F.max(c)) | F.count(c).between(1, F.count("*") - 1)
    differing = F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in others)))
    labels = versions.groupBy("sale_id").agg(F.sum("n").alias("copies"), F.count("*").alias("versions"),
                                             differing.alias("differing"))
    return labels.where("copies > 1").select(
        "sale_id", "copies", "versions", (F.col("copies") - F.col("versions")).alias("repeats"),
        (F.col("versions") > 1).alias("disagree"), "differing")


def coffee_units_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per weekday as typed at the till or from paper slips, and how often it fits the date.

    Full names and their first three letters count, in any case and with outer white
    space. All other text is gathered in one row without a weekday.
    """
    columns = ["weekday", "sale_date", "units_sold"]
    rows = ledger(spark, data_dir).select(*columns).unionByName(
        read_table(spark, data_dir, "coffee_slips").select(*columns))
    typed = F.lower(F.regexp_replace("weekday", r"^\s+|\s+\z", ""))
    named = F.coalesce(*(F.when(typed.isin(day.lower(), day[:3].lower()), F.lit(day)) for day in WEEKDAYS))
    agrees = F.col("weekday") == F.date_format("sale_date", "EEEE")
    return (rows.withColumn("weekday", named).groupBy("weekday")
            .agg(F.count("*").alias("sales"), F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units_sold"),
                 F.count_if(agrees).alias("agreeing"))
            .withColumn("agreement", F.when(F.col("weekday").isNotNull(), F.col("agreeing") / F.col("sales"))))


_TOTALS_SQL = f"""count(*) AS sales, coalesce(sum(units_sold), 0) AS units_sold,
       coalesce(sum(units_sold::DOUBLE * CASE WHEN coffee_type = '{ESPRESSO}' THEN {ESPRESSO_PRICE} ELSE {OTHER_PRICE} END), 0) AS revenue"""
SHOP_DAYS_SQL = f"""
SELECT shop_id, sale_date, {_TOTALS_SQL}
FROM (SELECT DISTINCT * FROM coffee_sales) GROUP BY shop_id, sale_date"""
SHOP_MONTHS_SQL = f"""
WITH w AS (SELECT sale_id, units_sold AS fixed FROM coffee_fixes
           QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY submitted_at DESC, fix_id DESC) = 1),
s AS (SELECT shop_id, date_trunc('month', sale_date)::DATE AS month, coffee_type,
             CASE WHEN w.sale_id IS NOT NULL THEN fixed ELSE units_sold END AS units_sold
      FROM (SELECT DISTINCT * FROM coffee_sales) c LEFT JOIN w ON c.sale_id = w.sale_id),
m AS (SELECT shop_id, month, {_TOTALS_SQL} FROM s GROUP BY shop_id, month)
SELECT m.*, p.revenue FROM m LEFT JOIN m p ON p.shop_id = m.shop_id AND p.month + INTERVAL 1 MONTH = m.month"""
_OTHERS = [c for c in LEDGER_COLUMNS if c != "sale_id"]
DUPLICATES_SQL = f"""
WITH a AS (SELECT {', '.join(LEDGER_COLUMNS)} FROM coffee_sales
           UNION ALL SELECT {', '.join(LEDGER_COLUMNS)} FROM coffee_resends),
g AS (SELECT sale_id, count(*) AS copies, count(DISTINCT a) AS versions,
             list_filter([{', '.join(f"CASE WHEN count(DISTINCT coalesce({c}::VARCHAR, 'none')) > 1 THEN '{c}' END" for c in _OTHERS)}],
                         lambda x: x IS NOT NULL) AS differing
      FROM a GROUP BY sale_id HAVING count(*) > 1)
SELECT sale_id, copies, versions, copies - versions, versions > 1, differing FROM g"""
WEEKDAY_UNITS_SQL = f"""
WITH a AS (SELECT weekday, sale_date, units_sold FROM coffee_sales
           UNION ALL SELECT weekday, sale_date, units_sold FROM coffee_slips),
t AS (SELECT lower(regexp_replace(weekday, '^\\s+|\\s+$', '', 'g')) AS typed, sale_date, units_sold FROM a),
d AS (SELECT unnest({list(WEEKDAYS)}) AS weekday),
j AS (SELECT d.weekday, units_sold, coalesce(dayname(sale_date) = d.weekday, false) AS agrees
      FROM t LEFT JOIN d ON typed = lower(d.weekday) OR typed = lower(d.weekday[1:3]))
SELECT weekday, count(*), coalesce(sum(units_sold), 0), count(*) FILTER (agrees),
       CASE WHEN weekday IS NOT NULL THEN avg(agrees::INT) END
FROM j GROUP BY weekday"""
FIXES_APPLIED_SQL = """
WITH ranked AS (
  SELECT sale_id, units_sold,
         row_number() OVER (PARTITION BY sale_id ORDER BY submitted_at DESC, fix_id DESC) AS rn
  FROM coffee_fixes),
w AS (SELECT sale_id, units_sold FROM ranked WHERE rn = 1)
SELECT s.sale_id, s.shop_id, s.sale_date, s.weekday, s.coffee_type,
       CASE WHEN w.sale_id IS NOT NULL THEN w.units_sold ELSE s.units_sold END AS units_sold,
       s.recorded_at
FROM coffee_sales s LEFT JOIN w ON s.sale_id = w.sale_id
UNION ALL
SELECT w.sale_id, NULL, NULL, NULL, NULL, w.units_sold, NULL
FROM w WHERE w.sale_id NOT IN (SELECT sale_id FROM coffee_sales)"""


LEDGER_TYPES = [("sale_id", "bigint"), ("shop_id", "bigint"), ("sale_date", "date"),
                ("weekday", "string"), ("coffee_type", "string"), ("units_sold", "bigint"),
                ("recorded_at", "timestamp_ntz")]
DESCRIBE_LEDGER_SQL = describe_sql("coffee_sales", ["sale_id", "shop_id", "units_sold"])
PROFILE_LEDGER_SQL = profile_sql("coffee_sales", LEDGER_TYPES)
