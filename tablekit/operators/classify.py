"""Rule-based labels as ordered ``CASE WHEN`` chains (no Python in the plan)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.columns import q, with_column


def band(col: Column, upper_bounds: Sequence[float], labels: Sequence[str],
         missing_label: str | None = None, is_missing: Column | None = None) -> Column:
    """Label of the first band whose exclusive upper bound exceeds the value.

    ``labels`` has one more entry than ``upper_bounds``: the last one takes
    every value not below the last bound. A missing value fails every test and
    so takes the last label too, unless ``missing_label`` is given.
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("labels must have one more entry than upper_bounds")
    expr = None
    if missing_label is not None and is_missing is not None:
        expr = F.when(is_missing, F.lit(missing_label))
    for bound, label in zip(upper_bounds, labels):
        test = col < F.lit(bound)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def bucketize(df: DataFrame, name: str, col: str, upper_bounds: Sequence[float],
              labels: Sequence[str], missing: str = "last") -> DataFrame:
    """Add a band label for ``col``; NaN and NULL fall to the last band by default.

    ``missing="null"`` gives missing values a NULL label instead.
    """
    c = q(col)
    if missing == "null":
        miss = c.isNull() | (F.isnan(c) if df.schema[col].dataType.typeName() in ("double", "float")
                             else F.lit(False))
        value = F.when(miss, F.lit(None).cast("string")).otherwise(band(c, upper_bounds, labels))
    else:
        value = band(c, upper_bounds, labels)
    return with_column(df, name, value)


def rule_label(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """The label of the first rule whose condition is true, else ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def classify(df: DataFrame, name: str, rules: Sequence[tuple[Column, str]],
             default: str) -> DataFrame:
    """Add the label of the first matching rule; a NULL condition does not match."""
    return with_column(df, name, rule_label(rules, default))
