"""The missing-value rule: NULL, and NaN in float columns, are missing.

Spark orders NaN above every number, so ``NaN > 220`` is true. The helpers
here make a comparison with NaN false, as it is for NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_float_type(dtype: T.DataType) -> bool:
    """Whether values of this type can be NaN."""
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def column_type(df: DataFrame, name: str) -> T.DataType:
    """The Spark type of a column."""
    return df.schema[name].dataType


def present(df: DataFrame, name: str) -> Column:
    """True where the column holds a value that is not NULL or NaN."""
    col = F.col(f"`{name}`")
    if is_float_type(column_type(df, name)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def value_or_null(df: DataFrame, name: str) -> Column:
    """The column with NaN replaced by NULL (other types unchanged)."""
    col = F.col(f"`{name}`")
    if is_float_type(column_type(df, name)):
        return F.nanvl(col, F.lit(None).cast(column_type(df, name)))
    return col


def non_missing(df: DataFrame, name: str) -> Column:
    """Count of rows where the column is present (an aggregate)."""
    col = F.col(f"`{name}`")
    if is_float_type(column_type(df, name)):
        return F.count(F.when(~F.isnan(col), col))
    return F.count(col)
