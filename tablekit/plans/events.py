"""Jobs over the events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.json_rows import explode_json
from tablekit.plans.athletes import write_quarantine
from tablekit.session import source_tag, work_dir
from tablekit.sources.tables import read_table


def events_property_rows(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every value in the JSON properties of events as a typed row; malformed properties are set aside.

    The texts are parsed once, into a table in the shared folder. Those that are no
    JSON object go to ``quarantine`` with their event (by default a fresh folder there).
    """
    parsed = work_dir(spark, "events_property_rows", source_tag(data_dir), fresh=True)
    explode_json(read_table(spark, data_dir, "events"), "event_id", "props").write.parquet(parsed)
    rows = spark.read.parquet(parsed)
    bad = rows.where(F.col("malformed").isNotNull()).select("event_id", F.col("malformed").alias("props"))
    write_quarantine(bad, "events_property_rows", data_dir, quarantine)
    return rows.where(F.col("malformed").isNull()).drop("malformed").distinct()
