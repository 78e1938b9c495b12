"""A table kept current by a stream of corrections, without rewriting it for each of them.

Every micro-batch adds its newest correction of each key to a log, under the batch's id.
Readers lay the log over the table, so they see each batch as soon as it is written. When
the log outgrows a share of the table, both are folded into a new copy of the table, and
only later batches are laid over that one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.columns import q
from tablekit.operators.rows import apply_corrections
from tablekit.operators.sizing import can_broadcast
from tablekit.session import ensure_checkpoint_dir

# The place in the order of corrections of the one that a row's values come from.
_AT = "__tk_at"


class CorrectedTable:
    """``table`` with ``values`` overwritten by the greatest correction of each ``key`` under ``order``.

    ``path`` holds the log and the folded copies; the same path continues after a stop.
    A repeated batch and corrections that arrive out of order change nothing. Corrections
    of absent keys append a row with the other columns NULL; those without a key are left
    out. Folded copies stay in place, as readers may still use them.
    """

    def __init__(self, table: DataFrame, path: str, key: str, values: Sequence[str], order: Sequence[str],
                 fold_share: float = 0.2):
        self.table, self.path, self.key = table, path, key
        self.values, self.order, self.fold_share = list(values), list(order), fold_share

    def add(self, corrections: DataFrame, batch_id: int) -> None:
        """Add one micro-batch, and fold the log into the table if it has grown too long."""
        at = F.struct(*[q(c) for c in self.order]).alias(_AT)
        rows = corrections.where(q(self.key).isNotNull()).select(q(self.key), at, *[q(c) for c in self.values])
        self._newest(rows).write.mode("append").parquet(f"{self.path}/log/batch={batch_id}")
        base, log, _ = self._parts()
        if log.count() > self.fold_share * base.count():
            self.fold(batch_id)

    def current(self) -> DataFrame:
        """The table as of the last batch."""
        return self._merged().select(*[q(c) for c in self.table.columns])

    def fold(self, batch_id: int) -> None:
        """Write the table as of ``batch_id``, the last batch, as the new copy to start from."""
        copy = f"copy-{uuid.uuid4().hex[:12]}"
        self._merged().write.parquet(f"{self.path}/{copy}")
        # A copy counts once it is listed, so one left unfinished by a stop is never read.
        (self.table.sparkSession.range(1).select(F.lit(batch_id).cast("bigint").alias("batch"), F.lit(copy).alias("copy"))
         .write.mode("append").parquet(f"{self.path}/copies"))

    def _newest(self, rows: DataFrame) -> DataFrame:
        best = F.max(F.struct(_AT, *[q(c) for c in self.values])).alias("w")
        return rows.groupBy(q(self.key)).agg(best).select(q(self.key), "w.*")

    def _parts(self) -> tuple[DataFrame, DataFrame | None, bool]:
        """The table to start from, the log of later batches, and whether that table is a folded copy."""
        spark = self.table.sparkSession
        try:
            # One row per fold.
            last, copy = spark.read.parquet(f"{self.path}/copies").agg(F.max(F.struct("batch", "copy"))).first()[0]
            base = spark.read.parquet(f"{self.path}/{copy}")
        except AnalysisException:
            last, copy, base = -1, None, self.table
        try:
            log = spark.read.parquet(f"{self.path}/log").where(F.col("batch") > last).drop("batch")
        except AnalysisException:
            log = None
        return base, log, copy is not None

    def _merged(self) -> DataFrame:
        base, log, folded = self._parts()
        if log is None:
            return base
        ensure_checkpoint_dir(base.sparkSession)
        # Written out and counted, which proves the size before anything is broadcast.
        newest = self._newest(log).checkpoint()
        size = newest.count()
        if folded:
            side = newest.select(q(self.key).alias("__tk_k"), F.col(_AT).alias("__tk_new"))
            side = F.broadcast(side) if can_broadcast(size, side.schema) else side
            late = (base.where(F.col(_AT).isNotNull()).join(side, q(self.key) == F.col("__tk_k"))
                    .where(F.col(_AT) >= F.col("__tk_new")).select("__tk_k").distinct())
            newest = newest.join(late, q(self.key) == F.col("__tk_k"), "left_anti")
        else:
            base = base.withColumn(_AT, F.lit(None).cast(newest.schema[_AT].dataType))
        return apply_corrections(base, newest, self.key, [*self.values, _AT], broadcast_rows=size)
