"""Text predicates and tokens, all case-sensitive on the stored value."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_token(col: Column, sep: str = " ") -> Column:
    """Text before the first ``sep``, or the whole text when there is none.

    No trimming: a leading separator gives ''. NULL stays NULL.
    """
    return F.substring_index(col, sep, 1)


def token_at(col: Column, index: int, sep: str = " ") -> Column:
    """The ``index``-th token of a split on the literal ``sep``; NULL when out of range."""
    return F.get(F.split(col, re.escape(sep)), index)


def contains_any(col: Column, texts: list[str]) -> Column:
    """True where the text holds any of ``texts`` as a substring.

    Literal ``contains`` tests reach the Parquet reader as pushed filters,
    unlike a regular-expression alternation.
    """
    if not texts:
        return F.lit(False)
    cond = col.contains(texts[0])
    for text in texts[1:]:
        cond = cond | col.contains(text)
    return col.isNotNull() & cond


def has_none_of(col: Column, chars: str) -> Column:
    """True where the text is not NULL and holds none of the characters.

    Only the listed characters count, so accented letters pass; '' passes.
    """
    cls = "".join("\\" + c if c in "\\^-[]" else c for c in chars)
    return col.isNotNull() & ~col.rlike(f"[{cls}]")
