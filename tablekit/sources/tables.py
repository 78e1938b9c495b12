"""Parquet tables, literal tables and schema-checked loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_parquet(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """All rows of a Parquet file or folder; ``columns`` prunes the scan."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def table_path(data_dir: str, name: str) -> str:
    """Location of the table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def inline_table(spark: SparkSession, rows: Sequence[Sequence], columns: Sequence[str],
                 labels: Sequence | None = None, label_name: str = "row_key",
                 schema: str | None = None) -> DataFrame:
    """A table from literal rows; ``labels`` become an ordinary first column."""
    if labels is not None:
        if len(labels) != len(rows):
            raise ValueError("one label per row")
        rows = [(lab, *r) for lab, r in zip(labels, rows)]
        columns = [label_name, *columns]
    if schema:
        return spark.createDataFrame([tuple(r) for r in rows], schema)
    return spark.createDataFrame([tuple(r) for r in rows], list(columns))


def check_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """The declared columns, in declared order, after checking name and type.

    A missing column or one of another type raises ``ValueError`` before
    any data is read; extra columns are not returned.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"column {f.name} is {actual[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise ValueError("schema check failed: " + "; ".join(problems))
    return df.select(*[F.col(f"`{f.name}`") for f in declared.fields])


def load_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet and return it only if it carries the declared columns and types."""
    return check_schema(spark.read.parquet(path), declared)


# Spark SQL names of the simple types used in declared schemas.
SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}


def type_of(name: str) -> T.DataType:
    """The Spark type of a simple type name such as 'bigint'."""
    return SIMPLE_TYPES[name.strip().lower()]


def schema_of(ddl: str) -> T.StructType:
    """A StructType from ``"name type, name type, ..."`` (simple types only)."""
    fields = []
    for part in ddl.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, type_of(dtype)))
    return T.StructType(fields)
