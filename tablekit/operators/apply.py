"""Caller-supplied Python functions over one value or one row.

Both run as Arrow-batched pandas UDFs. A NULL double reaches the function
as NaN, so ``x < 165`` is simply false for it, as in pandas. Prefer the
``CASE WHEN`` operators in ``classify`` when a rule can be written as one:
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.operators.columns import q, with_column


def _as_type(return_type) -> T.DataType:
    if isinstance(return_type, str):
        from tablekit.sources.tables import type_of

        return type_of(return_type)
    return return_type


def map_column(df: DataFrame, name: str, col: str, fn: Callable, return_type="string",
               vectorized: bool = False) -> DataFrame:
    """Add ``fn`` applied to each value of ``col``.

    With ``vectorized=True``, ``fn`` receives a whole pandas Series per batch
    and must return a Series of the same length.
    """
    rtype = _as_type(return_type)

    @F.pandas_udf(rtype)
    def _apply(s: pd.Series) -> pd.Series:
        out = fn(s) if vectorized else s.map(fn)
        return pd.Series(out, index=s.index)

    return with_column(df, name, _apply(q(col)))


def map_rows(df: DataFrame, name: str, columns: Sequence[str], fn: Callable,
             return_type="string", vectorized: bool = False) -> DataFrame:
    """Add ``fn`` applied to each row, given as a dict of the named ``columns``.

    Only the named columns are sent to Python, so the scan still prunes the
    others. With ``vectorized=True``, ``fn`` gets a pandas DataFrame per batch.
    """
    rtype = _as_type(return_type)

    @F.pandas_udf(rtype)
    def _apply(pdf: pd.DataFrame) -> pd.Series:
        if vectorized:
            return pd.Series(fn(pdf), index=pdf.index)
        # Plain dicts cost far less per row than the Series that DataFrame.apply builds.
        return pd.Series([fn(row) for row in pdf.to_dict("records")], index=pdf.index,
                         dtype=object)

    return with_column(df, name, _apply(F.struct(*[q(c) for c in columns])))
