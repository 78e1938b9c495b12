"""Intermediate tables in the shared folder, and column names that clash with nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablekit.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    The plan is computed once, later steps start from the files, and the loss
    of an executor costs no more than the tasks it was running.
    """
    path = work_dir(df.sparkSession, "llm", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
