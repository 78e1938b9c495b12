"""Sorting, previews, top-k and repeatable samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.columns import q
from tablekit.operators.positions import SortKey, sort_columns, with_row_index


def head(df: DataFrame, n: int = 5, order_by: Sequence[SortKey] | None = None) -> DataFrame:
    """The first ``n`` rows under ``order_by`` (a top-k); arbitrary rows without an order."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(*sort_columns(df, order_by)).limit(n)


top_k = head


def sort_rows(df: DataFrame, cols: Sequence[str] | str, ascending: Sequence[bool] | bool = True,
              tiebreak: Sequence[SortKey] = (), position: str | None = None) -> DataFrame:
    """Sort by one or more keys, missing values last in both directions.

    ``ascending`` takes one flag per key (0 and 1 work as booleans). With
    ``position`` the result carries each row's zero-based place in the order,
    which survives any later repartitioning; without it the DataFrame is
    globally sorted.
    """
    names = [cols] if isinstance(cols, str) else list(cols)
    flags = [ascending] * len(names) if isinstance(ascending, (bool, int)) else list(ascending)
    if len(flags) != len(names):
        raise ValueError("one ascending flag per sort key")
    keys = [(n, bool(a)) for n, a in zip(names, flags)] + list(tiebreak)
    if position:
        return with_row_index(df, keys, position)
    return df.orderBy(*sort_columns(df, keys))


def sample_n(df: DataFrame, n: int, seed: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for the same seed.

    Rows are ranked by a seeded hash of their values, so the draw does not
    depend on partitioning or file layout, and it runs as a top-k. Exact copies
    hash alike and are drawn next to each other, each at most once.
    """
    cols = list(columns) if columns else df.columns
    h = F.xxhash64(F.lit(seed), *[q(c) for c in cols])
    ordered = [h.asc(), *[q(c).asc_nulls_last() for c in cols]]
    return df.orderBy(*ordered).limit(n)
