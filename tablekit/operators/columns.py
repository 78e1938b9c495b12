"""Projections and column edits: select, add, drop, rename, derive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.dates import parse_date_text, parse_with_format, strict
from tablekit.functions.text import first_token, token_at


def q(name: str) -> Column:
    """A column by its exact name; names may hold spaces or dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def _check_new_name(df: DataFrame, name: str) -> None:
    clash = [c for c in df.columns if c.lower() == name.lower() and c != name]
    if clash:
        raise ValueError(f"column {name!r} differs from existing {clash[0]!r} only by case")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Columns by name, in the order given."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    return df.select(*[q(n) for n in names])


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Columns by zero-based ordinal."""
    cols = df.columns
    for p in positions:
        if not -len(cols) <= p < len(cols):
            raise IndexError(f"column position {p} out of range for {len(cols)} columns")
    return df.select(*[q(cols[p]) for p in positions])


def with_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace a column, refusing names that clash only by case."""
    _check_new_name(df, name)
    return df.withColumn(name, value)


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add or overwrite a column holding one constant (floats stay DOUBLE)."""
    return with_column(df, name, F.lit(value))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns; naming a column the table lacks is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"cannot drop unknown columns: {missing}")
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; entries naming absent columns are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    for new in present.values():
        _check_new_name(df.drop(*present.keys()), new)
    return df.withColumnsRenamed(present)


def with_conditional(df: DataFrame, name: str, condition: Column, if_true, if_false) -> DataFrame:
    """``if_true`` where the condition holds, else ``if_false`` (NULL condition is false)."""
    t = if_true if isinstance(if_true, Column) else F.lit(if_true)
    f = if_false if isinstance(if_false, Column) else F.lit(if_false)
    return with_column(df, name, F.when(condition, t).otherwise(f))


def with_product(df: DataFrame, name: str, left: str, right: str) -> DataFrame:
    """``left * right`` as a double; a missing factor gives NULL."""
    return with_column(df, name, (q(left) * q(right)).cast("double"))


def split_token(df: DataFrame, name: str, col: str, sep: str = " ", index: int = 0) -> DataFrame:
    """A token of the text split on a literal separator; NULL when out of range."""
    value = first_token(q(col), sep) if index == 0 else token_at(q(col), index, sep)
    return with_column(df, name, value)


def parse_datetime(df: DataFrame, name: str, col: str, fmt: str | None = None,
                   errors: str = "raise") -> DataFrame:
    """Date text to a timestamp_ntz column.

    Without ``fmt`` the text, trimmed, must be ``YYYY``, ``YYYY-MM`` or
    ``YYYY-MM-DD`` naming a real date; with ``fmt`` it must match that Spark
    datetime pattern. Blank text gives NULL. Other text fails the job
    (``errors="raise"``, checked inside the scan) or gives NULL
    (``errors="coerce"``).
    """
    if errors not in ("raise", "coerce"):
        raise ValueError("errors must be 'raise' or 'coerce'")
    parsed = parse_date_text(q(col)) if fmt is None else parse_with_format(q(col), fmt)
    value = strict(parsed, q(col), col) if errors == "raise" else parsed
    return with_column(df, name, value)


def extract_year(df: DataFrame, name: str, col: str) -> DataFrame:
    """Calendar year of a date or timestamp column, as bigint."""
    return with_column(df, name, F.year(q(col)).cast("bigint"))
