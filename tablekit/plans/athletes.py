"""Jobs over the athlete biographies: filters, derived columns, classes, export."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.dates import date_text_blank, parse_date_text
from tablekit.functions.text import contains_any, first_token, has_none_of
from tablekit.operators.apply import map_column, map_rows
from tablekit.operators.classify import band, rule_label
from tablekit.operators.columns import extract_year, parse_datetime, split_token, with_column
from tablekit.operators.filters import compare, filter_all, filter_contains, filter_expr, filter_isin
from tablekit.operators.profile import count_non_null, describe, profile_columns, shape
from tablekit.plans.sql_text import describe_sql, profile_sql
from tablekit.session import source_tag, work_dir
from tablekit.sources.csv import read_csv, write_csv
from tablekit.sources.tables import read_table, schema_of

BIOS_COLUMNS = ["athlete_id", "name", "born_date", "born_city", "born_region", "born_country",
                "noc", "height_cm", "weight_kg", "died_date"]
BIOS_DDL = ("athlete_id bigint, name string, born_date string, born_city string, "
            "born_region string, born_country string, noc string, height_cm double, "
            "weight_kg double, died_date string")

# Height bands: below 165 cm Short, below 180 cm Average, otherwise Tall.
HEIGHT_BOUNDS = (165.0, 180.0)
HEIGHT_LABELS = ("Short", "Average", "Tall")
# Body classes, first matching rule wins (labels keep this capitalisation).
LIGHT = ("LightWeight", 165.0, 65.0)
MIDDLE = ("Middleweight", 180.0, 75.0)
HEAVY = "HeavyWeight"
# Characters the two name filters exclude.
VOWELS = "AEIOUaeiou"
AEKSUIYO = "AaEeKkSsUuIiYyOo"


def bios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The biography table of a data folder."""
    return read_table(spark, data_dir, "bios")


def height_category(df: DataFrame) -> Column:
    """Short / Average / Tall; NULL or NaN height fails both tests and is Tall."""
    return band(F.col("height_cm"), HEIGHT_BOUNDS, HEIGHT_LABELS)


def body_class(df: DataFrame) -> Column:
    """LightWeight / Middleweight / HeavyWeight by the ordered height-weight rules."""
    rules = [(compare(df, "height_cm", "<", h) & compare(df, "weight_kg", "<", w), label)
             for label, h, w in (LIGHT, MIDDLE)]
    return rule_label(rules, HEAVY)


def born_year(col: Column) -> Column:
    """Calendar year of date text, NULL where it is not a date."""
    return F.year(parse_date_text(col)).cast("bigint")


def bios_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every athlete's first name: the name text before its first space."""
    return split_token(bios(spark, data_dir), "first_name", "name").select("athlete_id", "name", "first_name")


def bios_common_first_names(spark: SparkSession, data_dir: str, names: int = 10) -> DataFrame:
    """The most common first names of every birth country, with their share of its athletes.

    Athletes are counted before names are ranked, and each task ranks its own counts
    first, so a large country doesn't gather in one task.
    """
    people = (split_token(bios(spark, data_dir), "first_name", "name").where("first_name <> ''")
              .select("athlete_id", "born_country", "first_name").distinct())
    counts = people.groupBy("born_country", "first_name").agg(F.count("*").alias("athletes"))
    order = Window.partitionBy("born_country").orderBy(F.desc("athletes"), "first_name")
    top = counts.withColumn("place", F.row_number().over(order).cast("bigint")).where(F.col("place") <= names)
    totals = people.groupBy(F.col("born_country").alias("country")).agg(F.count("*").alias("counted"))
    return top.join(totals, F.col("born_country").eqNullSafe(F.col("country"))).select(
        "born_country", "place", "first_name", "athletes", (F.col("athletes") / F.col("counted")).alias("share"))


def _birth_datetime(df: DataFrame) -> DataFrame:
    return with_column(df, "birt_datetime", parse_date_text(F.col("born_date")))


def unparsable_dates(df: DataFrame) -> DataFrame:
    """athlete_id and born_date of non-blank date text that does not parse."""
    bad = ~date_text_blank(F.col("born_date")) & parse_date_text(F.col("born_date")).isNull()
    return df.filter(bad).select("athlete_id", "born_date")


def write_quarantine(df: DataFrame, job: str, data_dir: str, target: str | None = None) -> str:
    """Write rejected rows to a quarantine table and return its folder."""
    spark = df.sparkSession
    target = target or work_dir(spark, job, source_tag(data_dir), "quarantine", fresh=True)
    df.write.parquet(target)
    return target


def bios_birth_datetime(spark: SparkSession, data_dir: str,
                        quarantine: str | None = None) -> DataFrame:
    """Parse birth dates; unparsable non-blank text is written to a quarantine table
    (``quarantine``, by default a fresh folder under the shared folder)."""
    df = bios(spark, data_dir)
    write_quarantine(unparsable_dates(df), "bios_birth_datetime", data_dir, quarantine)
    return _birth_datetime(df).select("athlete_id", "born_date", "birt_datetime")


def bios_birth_datetime_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse birth dates; the job fails, quoting the text, on the first value that
    is neither blank nor a date. The check runs inside the same scan."""
    df = parse_datetime(bios(spark, data_dir), "birt_datetime", "born_date", errors="raise")
    return df.select("athlete_id", "born_date", "birt_datetime")


def bios_born_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every athlete's birth year from the birth-date text."""
    return extract_year(_birth_datetime(bios(spark, data_dir)), "born_year", "birt_datetime").select(
        "athlete_id", "name", "born_year")


def bios_height_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every athlete's height band: Short, Average or Tall."""
    df = bios(spark, data_dir)
    return df.select("athlete_id", "name", height_category(df).alias("height_category"))


def bios_weight_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every athlete's body class: LightWeight, Middleweight or HeavyWeight."""
    df = bios(spark, data_dir)
    return df.select("athlete_id", "name", body_class(df).alias("Category"))


def classified(df: DataFrame) -> DataFrame:
    """athlete_id, name, height, weight, birth year, height band and body class."""
    return df.select("athlete_id", "name", "height_cm", "weight_kg",
                     born_year(F.col("born_date")).alias("born_year"),
                     height_category(df).alias("height_category"),
                     body_class(df).alias("Category"))


def bios_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height band, body class and birth year of every athlete."""
    return classified(bios(spark, data_dir))


def height_band_of(x: float) -> str:
    """The height bands as a plain Python function of one value (NaN fails every test)."""
    for bound, label in zip(HEIGHT_BOUNDS, HEIGHT_LABELS):
        if x < bound:
            return label
    return HEIGHT_LABELS[-1]


def body_class_of(row) -> str:
    """The body classes as a plain Python function of one row (NaN fails every test)."""
    for label, max_height, max_weight in (LIGHT, MIDDLE):
        if row["height_cm"] < max_height and row["weight_kg"] < max_weight:
            return label
    return HEAVY


def bios_apply_value_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller-supplied function of one value (here the height-band rule)."""
    df = bios(spark, data_dir).select("athlete_id", "name", "height_cm")
    return map_column(df, "height_category", "height_cm", height_band_of, "string")


def bios_apply_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller-supplied function of a whole row (here the body-class rule)."""
    df = bios(spark, data_dir).select("athlete_id", "name", "height_cm", "weight_kg")
    return map_rows(df, "Category", ["height_cm", "weight_kg"], body_class_of, "string")


def bios_taller_220(spark: SparkSession, data_dir: str) -> DataFrame:
    """athlete_id, name and weight of athletes taller than 220 cm."""
    df = bios(spark, data_dir)
    return df.filter(compare(df, "height_cm", ">", 220)).select("athlete_id", "name", "weight_kg")


def bios_tall_heavy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes taller than 215 cm and heavier than 130 kg."""
    df = bios(spark, data_dir)
    return filter_all(df, compare(df, "height_cm", ">", 215), compare(df, "weight_kg", ">", 130))


def bios_name_mohammad_jesus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes whose name contains 'Mohammad' or 'Jesus'."""
    return filter_contains(bios(spark, data_dir), "name", "Mohammad|Jesus")


def bios_names_no_vowels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes whose name holds none of the vowels AEIOU in either case."""
    df = bios(spark, data_dir)
    return df.filter(has_none_of(F.col("name"), VOWELS))


def bios_names_no_aeksuiyo_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing counts per column among names without A, E, K, S, U, I, Y, O."""
    df = bios(spark, data_dir)
    return count_non_null(df.filter(has_none_of(F.col("name"), AEKSUIYO)), with_position=True)


def bios_tur_ahmet_tall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes born in TUR with 'Ahmet' in their name, at least 180 cm tall."""
    df = bios(spark, data_dir)
    in_tur = filter_isin(df, "born_country", ["TUR"])
    return filter_all(in_tur, contains_any(F.col("name"), ["Ahmet"]),
                      compare(df, "height_cm", ">=", 180))


TUR_TALL_HEAVY_CONDITION = 'born_country == "TUR" and height_cm >= 180 and weight_kg >= 90'


def bios_query_tur_tall_heavy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes selected by a text condition on country, height and weight."""
    return filter_expr(bios(spark, data_dir), TUR_TALL_HEAVY_CONDITION)


def bios_first_name_ahmet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes whose first name is exactly 'Ahmet', with the first name."""
    df = bios(spark, data_dir)
    first = first_token(F.col("name"))
    # startswith reaches the Parquet reader; the exact token test follows.
    return (df.filter(F.col("name").startswith("Ahmet"))
            .withColumn("first_name", first).filter(F.col("first_name") == "Ahmet"))


def country_codes_a_to_m(results: DataFrame) -> DataFrame:
    """Team codes of the results table whose text starts with a letter A to M."""
    return results.select(F.col("noc").alias("code")).where(F.col("code").rlike("^[A-M]"))


def bios_country_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes born in any listed country; the list here is derived from the
    results table, so it grows with the data and stays on the executors."""
    codes = country_codes_a_to_m(read_table(spark, data_dir, "results"))
    return filter_isin(bios(spark, data_dir), "born_country", codes)


def enriched(df: DataFrame) -> DataFrame:
    """The biography columns plus first name and parsed birth timestamp."""
    return df.select(*BIOS_COLUMNS, first_token(F.col("name")).alias("first_name"),
                     parse_date_text(F.col("born_date")).alias("birt_datetime"))


def bios_enrich_export(spark: SparkSession, data_dir: str, target: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Add first name and birth timestamp, export as a CSV folder, quarantine bad dates.

    An existing ``target`` folder is kept: the job then fails instead of writing.
    """
    df = bios(spark, data_dir)
    out = enriched(df)
    target = target or work_dir(spark, "bios_enrich_export", source_tag(data_dir), fresh=True)
    write_csv(out, target)
    write_quarantine(unparsable_dates(df), "bios_enrich_export", data_dir, quarantine)
    return out


def bios_export_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the biographies as a CSV folder and read them back with their types.

    An existing ``target`` folder is kept: the job then fails instead of writing.
    """
    target = target or work_dir(spark, "bios_export_csv", source_tag(data_dir), fresh=True)
    write_csv(bios(spark, data_dir), target)
    return read_csv(spark, target, schema=schema_of(BIOS_DDL))


# Predicates counted by bios_filter_counts, by name.
def filter_predicates(df: DataFrame) -> dict[str, Column]:
    """The seven counted filters as NaN-aware conditions, by name."""
    name = F.col("name")
    return {
        "tall_220": compare(df, "height_cm", ">", 220),
        "tall_heavy": compare(df, "height_cm", ">", 215) & compare(df, "weight_kg", ">", 130),
        "mohammad_jesus": contains_any(name, ["Mohammad", "Jesus"]),
        "no_vowels": has_none_of(name, VOWELS),
        "no_aeksuiyo": has_none_of(name, AEKSUIYO),
        "tur_ahmet_180": (F.col("born_country") == "TUR") & contains_any(name, ["Ahmet"])
        & compare(df, "height_cm", ">=", 180),
        "tur_180_90": (F.col("born_country") == "TUR") & compare(df, "height_cm", ">=", 180)
        & compare(df, "weight_kg", ">=", 90),
    }


def bios_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of all seven filters in one scan (one partial aggregate per task)."""
    df = bios(spark, data_dir)
    preds = filter_predicates(df)
    wide = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(k) for k, p in preds.items()])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("predicate"), F.col(k).cast("bigint").alias("matches"))
        for k in preds])).alias("r")).select("r.*")


def bios_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-missing count of every biography column."""
    return profile_columns(bios(spark, data_dir))


def bios_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact quartiles of athlete_id, height and weight."""
    return describe(bios(spark, data_dir), ["athlete_id", "height_cm", "weight_kg"])


def bios_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles of athlete_id, height and weight."""
    return describe(bios(spark, data_dir), ["athlete_id", "height_cm", "weight_kg"], exact=False)


def bios_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the biographies."""
    return shape(bios(spark, data_dir))


def bios_count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing values in every biography column."""
    return count_non_null(bios(spark, data_dir))


# Expected results as SQL (DuckDB dialect). A double is missing when NULL or NaN.
def _ok(c: str) -> str:
    return f"NOT isnan({c})"


_TRIMMED_SQL = r"regexp_replace(born_date, '^\s+|\s+$', '', 'g')"
DATE_SQL = (f"CASE WHEN regexp_matches({_TRIMMED_SQL}, '^[0-9]{{4}}(-[0-9]{{2}}(-[0-9]{{2}})?)?$') "
            f"THEN try_strptime(CASE length({_TRIMMED_SQL}) WHEN 4 THEN {_TRIMMED_SQL} || '-01-01' "
            f"WHEN 7 THEN {_TRIMMED_SQL} || '-01' ELSE {_TRIMMED_SQL} END, '%Y-%m-%d') END")

FIRST_NAME_SQL = "SELECT athlete_id, name, split_part(name, ' ', 1) AS first_name FROM bios"
COMMON_FIRST_NAMES_SQL = """
WITH people AS (
    SELECT DISTINCT athlete_id, born_country, split_part(name, ' ', 1) AS first_name FROM bios
    WHERE split_part(name, ' ', 1) <> ''),
counts AS (SELECT born_country, first_name, count(*) AS athletes FROM people GROUP BY ALL)
SELECT born_country, row_number() OVER (PARTITION BY born_country ORDER BY athletes DESC, first_name) AS place,
       first_name, athletes, athletes / sum(athletes) OVER (PARTITION BY born_country) AS share
FROM counts QUALIFY place <= 10
"""
TALLER_220_SQL = f"SELECT athlete_id, name, weight_kg FROM bios WHERE height_cm > 220 AND {_ok('height_cm')}"
TALL_HEAVY_SQL = (f"SELECT * FROM bios WHERE height_cm > 215 AND {_ok('height_cm')} "
                  f"AND weight_kg > 130 AND {_ok('weight_kg')}")
MOHAMMAD_JESUS_SQL = "SELECT * FROM bios WHERE contains(name, 'Mohammad') OR contains(name, 'Jesus')"
NO_VOWELS_SQL = "SELECT * FROM bios WHERE name IS NOT NULL AND NOT regexp_matches(name, '[AEIOUaeiou]')"
TUR_AHMET_TALL_SQL = (f"SELECT * FROM bios WHERE born_country IN ('TUR') AND contains(name, 'Ahmet') "
                      f"AND height_cm >= 180 AND {_ok('height_cm')}")
TUR_TALL_HEAVY_SQL = (f"SELECT * FROM bios WHERE born_country = 'TUR' AND height_cm >= 180 AND "
                      f"{_ok('height_cm')} AND weight_kg >= 90 AND {_ok('weight_kg')}")
FIRST_NAME_AHMET_SQL = ("SELECT *, split_part(name, ' ', 1) AS first_name FROM bios "
                        "WHERE split_part(name, ' ', 1) = 'Ahmet'")
COUNTRY_IN_LIST_SQL = ("SELECT * FROM bios WHERE born_country IN "
                       "(SELECT noc FROM results WHERE regexp_matches(noc, '^[A-M]'))")
HEIGHT_CATEGORY_CASE = ("CASE WHEN height_cm < 165 AND NOT isnan(height_cm) THEN 'Short' "
                        "WHEN height_cm < 180 AND NOT isnan(height_cm) THEN 'Average' ELSE 'Tall' END")
BODY_CLASS_CASE = (f"CASE WHEN height_cm < 165 AND {_ok('height_cm')} AND weight_kg < 65 AND "
                   f"{_ok('weight_kg')} THEN 'LightWeight' "
                   f"WHEN height_cm < 180 AND {_ok('height_cm')} AND weight_kg < 75 AND "
                   f"{_ok('weight_kg')} THEN 'Middleweight' ELSE 'HeavyWeight' END")
HEIGHT_CATEGORY_SQL = f"SELECT athlete_id, name, {HEIGHT_CATEGORY_CASE} AS height_category FROM bios"
WEIGHT_CLASS_SQL = f"SELECT athlete_id, name, {BODY_CLASS_CASE} AS Category FROM bios"
BIRTH_DATETIME_SQL = f"SELECT athlete_id, born_date, ({DATE_SQL}) AS birt_datetime FROM bios"
BORN_YEAR_SQL = f"SELECT athlete_id, name, year({DATE_SQL})::BIGINT AS born_year FROM bios"
CLASSIFY_SQL = (f"SELECT athlete_id, name, height_cm, weight_kg, year({DATE_SQL})::BIGINT AS born_year, "
                f"{HEIGHT_CATEGORY_CASE} AS height_category, {BODY_CLASS_CASE} AS Category FROM bios")
ENRICHED_SQL = (f"SELECT *, split_part(name, ' ', 1) AS first_name, ({DATE_SQL}) AS birt_datetime "
                "FROM bios")
EXPORTED_SQL = ("SELECT athlete_id, name, born_date, born_city, born_region, born_country, noc, "
                "CASE WHEN isnan(height_cm) THEN NULL ELSE height_cm END AS height_cm, "
                "CASE WHEN isnan(weight_kg) THEN NULL ELSE weight_kg END AS weight_kg, died_date "
                "FROM bios")
SHAPE_SQL = "SELECT count(*)::BIGINT AS rows, 10::BIGINT AS columns FROM bios"

BIOS_TYPES = [("athlete_id", "bigint"), ("name", "string"), ("born_date", "string"),
              ("born_city", "string"), ("born_region", "string"), ("born_country", "string"),
              ("noc", "string"), ("height_cm", "double"), ("weight_kg", "double"),
              ("died_date", "string")]


def _non_null_sql(where: str = "", with_position: bool = False) -> str:
    parts = []
    for i, (c, t) in enumerate(BIOS_TYPES):
        nn = f"count(CASE WHEN NOT isnan({c}) THEN 1 END)" if t == "double" else f"count({c})"
        pos = f"{i}::INTEGER AS position, " if with_position else ""
        parts.append(f"SELECT {pos}'{c}' AS column_name, {nn}::BIGINT AS non_null FROM bios {where}")
    return "\nUNION ALL\n".join(parts)


COUNT_NON_NULL_SQL = _non_null_sql()
NO_AEKSUIYO_COUNT_SQL = _non_null_sql(
    "WHERE name IS NOT NULL AND NOT regexp_matches(name, '[AaEeKkSsUuIiYyOo]')", True)

FILTER_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS predicate, count(*)::BIGINT AS matches FROM bios WHERE {cond}"
    for k, cond in [
        ("tall_220", f"height_cm > 220 AND {_ok('height_cm')}"),
        ("tall_heavy", f"height_cm > 215 AND {_ok('height_cm')} AND weight_kg > 130 AND {_ok('weight_kg')}"),
        ("mohammad_jesus", "contains(name, 'Mohammad') OR contains(name, 'Jesus')"),
        ("no_vowels", "name IS NOT NULL AND NOT regexp_matches(name, '[AEIOUaeiou]')"),
        ("no_aeksuiyo", "name IS NOT NULL AND NOT regexp_matches(name, '[AaEeKkSsUuIiYyOo]')"),
        ("tur_ahmet_180", f"born_country = 'TUR' AND contains(name, 'Ahmet') AND height_cm >= 180 AND {_ok('height_cm')}"),
        ("tur_180_90", f"born_country = 'TUR' AND height_cm >= 180 AND {_ok('height_cm')} AND weight_kg >= 90 AND {_ok('weight_kg')}"),
    ])


DESCRIBE_BIOS_SQL = describe_sql("bios", ["athlete_id", "height_cm", "weight_kg"])
PROFILE_BIOS_SQL = profile_sql("bios", BIOS_TYPES)

