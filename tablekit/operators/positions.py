"""Zero-based positions under a total order, computed without one big task.

``row_number()`` over an unpartitioned window moves every row into a single
task. Here the rows are range-partitioned on the order (plus a unique
tiebreak, so one hot key spreads over many partitions), sorted within each
partition and checkpointed, so partition boundaries stay fixed. Only the
per-partition row counts reach the driver (one number per partition); their
running sums are broadcast back as offsets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.missing import is_float_type
from tablekit.operators.columns import q
from tablekit.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in its low 33 bits

SortKey = str | tuple[str, bool] | Column


def sort_columns(df: DataFrame, order_by: Sequence[SortKey]) -> list[Column]:
    """Sort orders with missing values last; NaN sorts as missing.

    Each key is a column name (ascending), a ``(name, ascending)`` pair, or a
    ready sort-order Column.
    """
    out = []
    for key in order_by:
        if isinstance(key, Column):
            out.append(key)
            continue
        name, asc = (key, True) if isinstance(key, str) else key
        c = q(name)
        if is_float_type(df.schema[name].dataType):
            c = F.nanvl(c, F.lit(None).cast(df.schema[name].dataType))
        out.append(c.asc_nulls_last() if asc else c.desc_nulls_last())
    return out


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               df.rdd.getNumPartitions())


def range_sorted(df: DataFrame, order_by: Sequence[SortKey], num_partitions: int | None = None,
                 tie: str = "__tk_tie") -> DataFrame:
    """Range-partitioned and sorted by ``order_by`` plus a unique tiebreak column ``tie``.

    The tiebreak makes the order total, so rows sharing a hot key are cut
    across several partitions instead of landing in one.
    """
    order = [*sort_columns(df, order_by), F.col(tie).asc()]
    return (df.withColumn(tie, F.monotonically_increasing_id())
            .repartitionByRange(_partition_count(df, num_partitions), *order)
            .sortWithinPartitions(*order))


def with_row_index(df: DataFrame, order_by: Sequence[SortKey], name: str = "row_pos",
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's zero-based position under ``order_by``.

    Rows that tie on the order get distinct, consecutive positions. The
    positions take every value 0..n-1 exactly once whatever the partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tie, part, local = "__tk_tie", "__tk_part", "__tk_local"
    ranged = (range_sorted(df, order_by, num_partitions, tie)
              .withColumn(part, F.spark_partition_id())
              .withColumn(local, F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)))
    ranged = ranged.checkpoint(eager=True)
    counts = sorted((r[0], r[1]) for r in ranged.groupBy(part).count().collect())
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    table = spark.createDataFrame(offsets or [(0, 0)], f"{part} int, __tk_offset long")
    out = ranged.join(F.broadcast(table), part, "left")
    return (out.withColumn(name, (F.col("__tk_offset") + F.col(local)).cast("long"))
            .drop(tie, part, local, "__tk_offset"))


def narrowed(value: Column, edges: Sequence[float]) -> Column:
    """``value`` inside the spans ``edges[0]..edges[1]``, ``edges[2]..edges[3]`` and so on, else next to a span's edge.

    This keeps the order of values, so it changes no ranked value that lies in a
    span, and leaves few different values to rank.
    """
    if not edges:
        return value
    out = F.when(value < edges[0], F.lit(math.nextafter(edges[0], -math.inf)))
    for hi, following in zip(edges[1::2], [*edges[2::2], None]):
        beyond = F.lit(math.nextafter(hi, math.inf))
        out = out.when(value <= hi, value)
        out = out.otherwise(beyond) if following is None else out.when(value < following, beyond)
    return out


def spans_missing_ranks(ranged: DataFrame, n_by_col: dict[str, int], edges: dict[str, Sequence[float]],
                        probs: Sequence[float]) -> set[str]:
    """Columns with a quantile outside its span, by the narrowed value counts ``ranged``."""
    tests = {c: F.lit(True) for c in edges}
    for c, ends in edges.items():
        for p, lo, hi in zip(probs, ends[::2], ends[1::2]):
            place = int(p * (n_by_col[c] - 1))
            before, up_to = (F.coalesce(F.sum(F.when((F.col("column_name") == c) & cond, F.col("cnt"))), F.lit(0))
                             for cond in (F.col("v") < lo, F.col("v") <= hi))
            tests[c] = tests[c] & (before <= place) & (up_to >= min(place + 2, n_by_col[c]))
    found = ranged.agg(*[t.alias(c) for c, t in tests.items()]).first() if tests else {}
    return {c for c in edges if not found[c]}


def ranked_value_counts(df: DataFrame, columns: Sequence[str], edges: dict[str, Sequence[float]] | None = None):
    """(column_name, v, cnt) of the non-missing values, range-partitioned and checkpointed.

    Values are ``narrowed`` to the spans between a column's ``edges``, if given.

    Values are reduced with a map-side combine first, so a value held by a
    third of the rows costs one row. Returns the checkpointed table and, per
    column, the running row count before each partition as
    ``[(column_name, partition, offset)]`` plus ``{column_name: n}``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 narrowed(F.nanvl(q(c).cast("double"), F.lit(None).cast("double")), (edges or {}).get(c, ())).alias("v"))
        for c in columns])).alias("s")).select("s.column_name", "s.v").where(F.col("v").isNotNull())
    counted = stacked.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
    part = "__tk_part"
    # Sorted runs make the window's own sort after its exchange cheap.
    ranged = (counted.repartitionByRange(_partition_count(df, None), "column_name", "v")
              .sortWithinPartitions("column_name", "v")
              .withColumn(part, F.spark_partition_id())).checkpoint(eager=True)
    totals = sorted((r[0], r[1], r[2]) for r in
                    ranged.groupBy("column_name", part).agg(F.sum("cnt")).collect())
    offsets, n_by_col = [], {}
    for col, pid, cnt in totals:
        offsets.append((col, pid, n_by_col.get(col, 0)))
        n_by_col[col] = n_by_col.get(col, 0) + cnt
    return ranged, offsets, n_by_col


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    counted=None) -> DataFrame:
    """Linearly interpolated quantiles of each column's non-missing values.

    For sorted values v0..v(n-1), quantile p lies at position p*(n-1). The
    (column, value, count) table from ``ranked_value_counts`` (pass it as
    ``counted`` to reuse it) is ranked like ``with_row_index``, weighted by
    the counts, and only the rows covering the wanted ranks are kept.
    Returns column_name, p, value.
    """
    spark = df.sparkSession
    ranged, offsets, n_by_col = counted or ranked_value_counts(df, columns)
    part = "__tk_part"
    targets = []
    for col, n in n_by_col.items():
        for p in probs:
            pos = p * (n - 1)
            lo = int(pos // 1)
            hi = min(lo + 1, n - 1)
            targets.append((col, float(p), lo, hi, float(pos - lo)))
    off_df = spark.createDataFrame(offsets or [("", 0, 0)],
                                   f"column_name string, {part} int, __tk_offset long")
    tgt_df = spark.createDataFrame(
        targets or [("", 0.0, 0, 0, 0.0)],
        "column_name string, p double, lo long, hi long, frac double")
    from pyspark.sql import Window

    w = Window.partitionBy("column_name", part).orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (ranged.join(F.broadcast(off_df), ["column_name", part])
              .withColumn("__tk_last", F.col("__tk_offset") + F.sum("cnt").over(w) - 1)
              .withColumn("__tk_first", F.col("__tk_last") - F.col("cnt") + 1))
    first, last = ranked["__tk_first"], ranked["__tk_last"]
    covers_lo = (tgt_df["lo"] >= first) & (tgt_df["lo"] <= last)
    covers_hi = (tgt_df["hi"] >= first) & (tgt_df["hi"] <= last)
    hits = ranked.join(F.broadcast(tgt_df),
                       (ranked["column_name"] == tgt_df["column_name"]) & (covers_lo | covers_hi))
    hits = hits.select(tgt_df["column_name"], "p", "frac",
                       F.when(covers_lo, ranked["v"]).alias("v_lo"),
                       F.when(covers_hi, ranked["v"]).alias("v_hi"))
    return (hits.groupBy("column_name", "p")
            .agg(F.max("v_lo").alias("v_lo"), F.max("v_hi").alias("v_hi"), F.first("frac").alias("frac"))
            .select("column_name", "p",
                    (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value")))
