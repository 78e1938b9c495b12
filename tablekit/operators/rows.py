"""Row addressing by label or position, cell updates and keyed corrections.

A row label is an ordinary key column and need not be unique: every
operation applies to all rows carrying a label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.columns import q, with_column
from tablekit.operators.filters import ISIN_LITERAL_LIMIT
from tablekit.operators.sizing import can_broadcast
from tablekit.operators.positions import SortKey, sort_columns, with_row_index

# Position ranges ending before this are served by a top-k instead of a full index.
TOP_K_LIMIT = 100_000
def set_key(df: DataFrame, col: str, name: str = "row_key") -> DataFrame:
    """Relabel rows by a copy of ``col``; the column stays and labels may repeat."""
    return with_column(df, name, q(col))


def row_keys(df: DataFrame, key: str) -> DataFrame:
    """The label of every row, repeats included."""
    return df.select(q(key))


def rows_by_label(df: DataFrame, key: str, labels: Sequence, strict: bool = True,
                  name: str = "request_pos") -> DataFrame:
    """Rows whose label is requested, with the label's position in the request.

    A label asked twice returns its rows twice. With ``strict`` an absent
    label raises ``KeyError`` (the check reads only the requested keys, which
    the scan prunes with a pushed-down IN filter).
    """
    spark = df.sparkSession
    dtype = df.schema[key].dataType.simpleString()
    request = spark.createDataFrame([(i, v) for i, v in enumerate(labels)],
                                    f"{name} long, __tk_label {dtype}")
    if strict:
        # The distinct found labels are bounded by the request's length.
        keys = df.select(q(key).alias("__tk_label"))
        if len(labels) <= ISIN_LITERAL_LIMIT:
            hits = keys.where(F.col("__tk_label").isin(list(set(labels))))
        else:
            wanted = request.select("__tk_label").distinct()
            if can_broadcast(len(labels), request.schema):
                wanted = F.broadcast(wanted)
            hits = keys.join(wanted, "__tk_label", "left_semi")
        found = {r[0] for r in hits.distinct().collect()}
        absent = [v for v in dict.fromkeys(labels) if v not in found]
        if absent:
            raise KeyError(f"labels not found: {absent[:20]}")
    side = F.broadcast(request) if can_broadcast(len(labels), request.schema) else request
    out = df.join(side, q(key) == F.col("__tk_label"))
    return out.select(name, *[q(c) for c in df.columns])


def rows_by_range(df: DataFrame, key: str, start=None, stop=None,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with ``start <= key <= stop`` (both ends included; either may be open)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (q(key) >= F.lit(start))
    if stop is not None:
        cond = cond & (q(key) <= F.lit(stop))
    out = df.filter(cond)
    return out.select(*[q(c) for c in columns]) if columns else out


def rows_by_position(df: DataFrame, order_by: Sequence[SortKey], start: int, stop: int,
                     columns: Sequence[str] | None = None, name: str = "row_pos") -> DataFrame:
    """Rows at zero-based positions ``start`` up to, not including, ``stop``.

    A short prefix is a top-k: each task keeps at most ``stop`` rows. Deeper
    ranges index the whole table with ``with_row_index`` and filter.
    """
    cols = list(columns) if columns else df.columns
    if stop <= start:
        return df.limit(0).select(F.lit(0).cast("long").alias(name), *[q(c) for c in cols])
    keys = sort_columns(df, order_by)
    if stop <= TOP_K_LIMIT:
        top = df.orderBy(*keys).limit(stop)
        pos = F.row_number().over(Window.orderBy(*sort_columns(top, order_by))) - 1
        ranked = top.withColumn(name, pos.cast("long"))
    else:
        ranked = with_row_index(df, order_by, name)
    out = ranked.filter((F.col(name) >= start) & (F.col(name) < stop))
    return out.select(name, *[q(c) for c in cols])


def set_value(df: DataFrame, key: str, label, col: str, value,
              insert_missing: bool = True) -> DataFrame:
    """Set ``col`` to ``value`` on every row labelled ``label``.

    With ``insert_missing``, when no row has the label one row is appended
    holding the label and the value, other columns NULL. Deciding that needs
    only a pushed-down lookup of the label, not a second full pass.
    """
    ctype = df.schema[col].dataType
    ktype = df.schema[key].dataType
    out = df.withColumn(col, F.when(q(key) == F.lit(label).cast(ktype), F.lit(value).cast(ctype))
                        .otherwise(q(col)))
    if not insert_missing:
        return out
    spark = df.sparkSession
    fresh = spark.range(1).select(*[
        (F.lit(label).cast(ktype) if c == key else
         F.lit(value).cast(ctype) if c == col else
         F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in df.columns])
    hit = df.select(q(key).alias("__tk_k")).where(F.col("__tk_k") == F.lit(label).cast(ktype)).limit(1)
    absent = fresh.join(hit, q(key) == F.col("__tk_k"), "left_anti")
    return out.unionByName(absent)


def latest_per_key(updates: DataFrame, key: str, value_cols: Sequence[str],
                   order_by: Sequence[str]) -> DataFrame:
    """Per key, the values of the update that is greatest under ``order_by``.

    ``max(struct(order..., values...))`` is a partial aggregate, so each task
    first reduces its own updates; the result does not depend on arrival order.
    """
    best = F.max(F.struct(*[q(c) for c in order_by], *[q(c) for c in value_cols])).alias("__tk_w")
    return updates.groupBy(q(key).alias(key)).agg(best).select(
        key, *[F.col(f"__tk_w.`{c}`").alias(c) for c in value_cols])


def apply_corrections(table: DataFrame, winners: DataFrame, key: str,
                      value_cols: Sequence[str], broadcast_rows: int | None = None) -> DataFrame:
    """Overwrite ``value_cols`` on every row whose key has a winning update.

    Values are taken even when NULL. A winning key with no row in ``table`` is
    appended as one row with the other columns NULL. ``broadcast_rows`` is the
    winners' row count when known: when they are estimated at no more than
    ``BROADCAST_BYTES_LIMIT`` both joins broadcast them, so the large table is
    never shuffled; otherwise they are shuffle joins, with adaptive execution
    splitting skewed keys.
    """
    small = can_broadcast(broadcast_rows, winners.schema)
    w = winners.select(F.col(key).alias("__tk_k"), F.lit(True).alias("__tk_hit"),
                       *[q(c).alias(f"__tk_new_{i}") for i, c in enumerate(value_cols)])
    w_side = F.broadcast(w) if small else w
    joined = table.join(w_side, q(key) == F.col("__tk_k"), "left")
    index = {c: i for i, c in enumerate(value_cols)}
    updated = joined.select(*[
        F.when(F.col("__tk_hit"), F.col(f"__tk_new_{index[c]}")).otherwise(q(c)).alias(c)
        if c in index else q(c) for c in table.columns])
    if small:
        seen = table.select(q(key).alias("__tk_k")).join(
            F.broadcast(w.select("__tk_k")), "__tk_k", "left_semi").distinct()
        fresh = winners.join(seen, q(key) == F.col("__tk_k"), "left_anti")
    else:
        # distinct() collapses a hot key map-side, and its hash partitioning
        # on the key already suits the anti join.
        keys = table.select(q(key).alias("__tk_k")).distinct()
        fresh = winners.join(keys, q(key) == F.col("__tk_k"), "left_anti")
    appended = fresh.select(*[
        q(c) if c == key or c in index else F.lit(None).cast(table.schema[c].dataType).alias(c)
        for c in table.columns])
    return updated.unionByName(appended)
