"""Row filters: comparisons, conjunctions, membership, patterns and text conditions.

A comparison with a missing value (NULL, or NaN in a float column) is false.
Comparisons keep their Parquet pushdown: the NaN test is added beside the
plain comparison rather than rewriting the column.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.missing import is_float_type
from tablekit.functions.text import contains_any, has_none_of
from tablekit.operators.columns import q
from tablekit.operators.sizing import can_broadcast

_OPS = {
    ">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le,
    "==": operator.eq, "=": operator.eq, "!=": operator.ne,
}

# A list longer than this becomes a broadcast semi join instead of an IN list.
ISIN_LITERAL_LIMIT = 10_000


def compare(df: DataFrame, col: str, op: str, value) -> Column:
    """``col <op> value`` where a missing value never satisfies the test."""
    fn = _OPS[op]
    c = q(col)
    cond = fn(c, F.lit(value))
    if is_float_type(df.schema[col].dataType):
        cond = cond & ~F.isnan(c)
    return cond


def filter_compare(df: DataFrame, col: str, op: str, value,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``col <op> value``, optionally projected to ``columns``."""
    out = df.filter(compare(df, col, op, value))
    return out.select(*[q(c) for c in columns]) if columns else out


def filter_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows where every predicate is true (NULL counts as false)."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.filter(cond)


def filter_isin(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose ``col`` equals a member of ``values`` exactly; NULL never matches.

    ``values`` may be a Python sequence or a one-column DataFrame. Each input
    row appears once however often its value is listed: short lists become an
    IN filter that reaches the Parquet reader; long lists and DataFrames
    become a left semi join, broadcast when the list's estimated size is
    within the broadcast limit, otherwise left to adaptive execution.
    """
    if isinstance(values, DataFrame):
        keys = values.select(values.columns[0]).where(F.col(values.columns[0]).isNotNull())
        keys = keys.distinct().withColumnRenamed(keys.columns[0], "__tk_key")
        return df.join(keys, q(col) == F.col("__tk_key"), "left_semi")
    members = [v for v in dict.fromkeys(values) if v is not None]
    if len(members) <= ISIN_LITERAL_LIMIT:
        return df.filter(q(col).isin(members))
    # The list keeps its own type and is compared with the column as an IN filter would compare it.
    keys = df.sparkSession.createDataFrame(pa.table({"__tk_key": pa.array(members)}))
    if can_broadcast(len(members), keys.schema):
        keys = F.broadcast(keys)
    return df.join(keys, q(col) == F.col("__tk_key"), "left_semi")


def filter_contains(df: DataFrame, col: str, pattern: str, regex: bool = True) -> DataFrame:
    """Rows whose text matches ``pattern`` anywhere (Java regex) or holds it literally.

    Plain alternatives such as ``Anna|Maria`` are tested as texts, which Parquet
    readers can check themselves.
    """
    c = q(col)
    if not regex or re.fullmatch(r"[\w ]+(\|[\w ]+)*", pattern):
        return df.filter(contains_any(c, pattern.split("|") if regex else [pattern]))
    return df.filter(c.isNotNull() & c.rlike(pattern))


def filter_excluding_chars(df: DataFrame, col: str, chars: str) -> DataFrame:
    """Rows whose text is not NULL and holds none of ``chars``."""
    return df.filter(has_none_of(q(col), chars))


# Functions and forms whose result can be true for a NULL input; a text
# condition using any of them is not pre-filtered on the raw columns.
_NULL_AWARE = re.compile(
    r"\b(coalesce|nvl|nvl2|ifnull|isnull|isnotnull|nanvl|isnan|case|if|is|"
    r"nullif|equal_null|greatest|least|concat_ws|array|map|struct|named_struct|"
    r"zeroifnull|try_\w+)\b|<=>", re.IGNORECASE)


def filter_expr(df: DataFrame, condition: str, nan_safe: bool = True) -> DataFrame:
    """Rows for which a Spark SQL condition holds.

    ``==``, ``and`` and double-quoted strings parse as written. With
    ``nan_safe`` the condition sees NaN as NULL, so a comparison with NaN is
    false; the stored values are returned unchanged. When the condition is a
    plain conjunction of comparisons it is also applied to the raw columns
    first, which lets Spark push it into the Parquet scan.
    """
    floats = [f.name for f in df.schema.fields if is_float_type(f.dataType)]
    if not nan_safe or not floats:
        return df.filter(condition)
    pre = df if _NULL_AWARE.search(condition) else df.filter(condition)
    hidden = {c: f"__tk_raw_{i}" for i, c in enumerate(floats)}
    view = pre.select(
        *[q(c).alias(hidden[c]) for c in floats],
        *[F.nanvl(q(c), F.lit(None).cast(df.schema[c].dataType)).alias(c) if c in hidden else q(c)
          for c in df.columns])
    kept = view.filter(condition)
    return kept.select(*[q(hidden[c]).alias(c) if c in hidden else q(c) for c in df.columns])
