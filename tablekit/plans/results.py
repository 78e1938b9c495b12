"""Jobs over the results table: load, profile, summaries, medals, careers and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.dates import parse_date_text
from tablekit.operators.profile import describe, profile_columns
from tablekit.plans.athletes import DATE_SQL
from tablekit.plans.ingest import workbook_results_ingest
from tablekit.plans.sql_text import describe_sql, profile_sql
from tablekit.sources.tables import load_declared, read_table, schema_of, table_path

RESULTS_DDL = ("year bigint, season string, discipline string, event string, athlete_id bigint, "
               "noc string, team string, place bigint, tied boolean, medal string")
RESULTS_SCHEMA: T.StructType = schema_of(RESULTS_DDL)
NUMERIC = ["year", "athlete_id", "place"]
MEDALS = ("Gold", "Silver", "Bronze")
# The columns that name one medal, and those that the results table and the workbooks share.
MEDAL_KEY = ["year", "season", "discipline", "event", "noc", "place", "medal"]
ENTRY = ["year", "season", "discipline", "event", "athlete_id", "noc", "place", "tied", "medal"]


def results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row as stored, after checking the declared columns and types."""
    return load_declared(spark, table_path(data_dir, "results"), RESULTS_SCHEMA)


def results_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-missing count of every results column."""
    return profile_columns(read_table(spark, data_dir, "results"))


def results_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact quartiles of year, athlete_id and place."""
    return describe(read_table(spark, data_dir, "results"), NUMERIC)


def results_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles of year, athlete_id and place."""
    return describe(read_table(spark, data_dir, "results"), NUMERIC, exact=False)



def results_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold, silver and bronze medals of every team per season.

    The members of a team and tied athletes of one team share one medal, so medals
    are told apart by event, team and place rather than by athlete.
    """
    won = read_table(spark, data_dir, "results").where(F.col("medal").isin(*MEDALS)).select(*MEDAL_KEY).distinct()
    return won.groupBy("noc", "season").agg(
        *(F.count_if(F.col("medal") == m).alias(m.lower()) for m in MEDALS), F.count("*").alias("total"))


def results_athlete_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years, Games, entries, medals, best place and age at the first Games of every athlete with results.

    Repeated result rows count once. Athletes without a biography have no name and age.
    """
    careers = (read_table(spark, data_dir, "results").distinct().groupBy("athlete_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.size(F.collect_set(F.struct("year", "season"))).cast("bigint").alias("games"),
        F.count("*").alias("entries"), F.count_if(F.col("medal").isin(*MEDALS)).alias("medals"),
        F.min("place").alias("best_place")))
    people = (read_table(spark, data_dir, "bios").groupBy("athlete_id")
              .agg(F.min("name").alias("name"), F.min("born_date").alias("born_date")))
    age = F.col("first_year") - F.year(parse_date_text(F.col("born_date")))
    return careers.join(people, "athlete_id", "left").select(
        "athlete_id", "name", "first_year", "last_year", "games", "entries", "medals", "best_place",
        age.alias("first_age"))


def bios_results_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows per birth country, and the share of all result rows whose athlete has a biography.

    Results are counted per athlete before the join, so neither skewed countries nor
    repeated biographies multiply rows.
    """
    counts = read_table(spark, data_dir, "results").groupBy("athlete_id").agg(F.count("*").alias("n"))
    people = (read_table(spark, data_dir, "bios").groupBy("athlete_id")
              .agg(F.min("born_country").alias("born_country"), F.lit(True).alias("found")))
    spread = (counts.join(people, "athlete_id", "left")
              .groupBy(F.coalesce("found", F.lit(False)).alias("has_biography"), "born_country")
              .agg(F.sum("n").alias("results")))
    # One row per country is left, so a window over all of them is small.
    every = Window.partitionBy(F.lit(0))
    covered = F.sum(F.when(F.col("has_biography"), F.col("results")).otherwise(0)).over(every)
    return spread.withColumn("covered_share", covered / F.sum("results").over(every))


def results_reconcile_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries that only the results table or only the delivered workbooks contain.

    Both sources are grouped together once; grouping treats two missing values as equal.
    """
    tagged = lambda df, source: df.select(*ENTRY, F.lit(source).alias("source"))
    both = tagged(read_table(spark, data_dir, "results"), "results").unionByName(
        tagged(workbook_results_ingest(spark, data_dir), "workbooks"))
    return (both.groupBy(*ENTRY).agg(F.min("source").alias("found_in"), F.max("source").alias("last"))
            .where("found_in = last").drop("last"))


MEDAL_TABLE_SQL = f"""
SELECT noc, season, count(*) FILTER (medal = 'Gold') AS gold, count(*) FILTER (medal = 'Silver') AS silver,
       count(*) FILTER (medal = 'Bronze') AS bronze, count(*) AS total
FROM (SELECT DISTINCT {', '.join(MEDAL_KEY)} FROM results WHERE medal IN {MEDALS})
GROUP BY noc, season"""
CAREERS_SQL = f"""
WITH b AS (SELECT DISTINCT athlete_id, name, year({DATE_SQL}) AS born FROM bios)
SELECT r.athlete_id, any_value(name), min(year), max(year), count(DISTINCT (year, season)), count(*),
       count(*) FILTER (medal IN {MEDALS}), min(place), min(year) - any_value(born)
FROM (SELECT DISTINCT * FROM results) r LEFT JOIN b ON r.athlete_id = b.athlete_id
GROUP BY r.athlete_id"""
COVERAGE_SQL = """
WITH b AS (SELECT DISTINCT athlete_id, born_country FROM bios),
j AS (SELECT b.athlete_id IS NOT NULL AS has_biography, born_country
      FROM results r LEFT JOIN b ON r.athlete_id = b.athlete_id)
SELECT has_biography, born_country, count(*), (SELECT avg(has_biography::INT) FROM j)
FROM j GROUP BY has_biography, born_country"""
RESULTS_TYPES = [(f.name, f.dataType.simpleString()) for f in RESULTS_SCHEMA.fields]
RESULTS_SQL = ("SELECT year, season, discipline, event, athlete_id, noc, team, place, tied, medal "
               "FROM results")
DESCRIBE_RESULTS_SQL = describe_sql("results", NUMERIC)
PROFILE_RESULTS_SQL = profile_sql("results", RESULTS_TYPES)
