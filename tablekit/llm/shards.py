"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone; there is no
ring table to keep. Appending a shard moves only the rows that go into it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.tables import read_table
from tablekit.operators.sizing import can_broadcast


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key, by Lamping and Veach's jump rule.

    Each key walks through the shard counts at which it would move, and stops
    before the first that exceeds ``shards``. All keys walk together.
    """
    state = keys.astype(np.uint64, copy=True)
    place = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        target = ((place[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        stays = target >= shards
        moving, target = moving[~stays], target[~stays]
        place[moving] = target
    return place.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column, from 0 to ``shards - 1``; null keys share one shard."""
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")

    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_shards(hashes.to_numpy(zero_copy_only=False).view(np.uint64), shards))

    return jump(F.xxhash64(key.cast("string")))


def assign_shards(df: DataFrame, key: str, shards: int, columns: list[str | Column] = ()) -> DataFrame:
    """Number the rows of every shard: ``key``, ``columns``, ``shard`` and ``slot``.

    ``slot`` counts from 0 without gaps within a shard, in an order fixed by the
    key; rows with equal keys take neighbouring slots. An empty table gives an
    empty result.

    A shard grows with the table, so no task numbers a whole shard. Its rows are
    dealt into ranges of the hashed key, and each range starts at the number of
    rows before it. There are as many ranges as shuffle partitions, so the table
    of starts stays small.
    """
    spark = df.sparkSession
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = df.select(F.col(key), *columns, shard_of(F.col(key), shards).alias("shard"),
                     F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("range")), F.lit(ranges))
                     .cast("int").alias("_range"))
    sizes = rows.groupBy("shard", "_range").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_range",
                          F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    if can_broadcast(shards * ranges, starts.schema):
        starts = F.broadcast(starts)
    inside = Window.partitionBy("shard", "_range").orderBy(key)
    return (rows.withColumn("_place", F.row_number().over(inside).cast("long") - 1)
            .join(starts, ["shard", "_range"])
            .withColumn("slot", F.col("_start") + F.col("_place"))
            .drop("_range", "_start", "_place"))


def write_shards(df: DataFrame, path: str, key: str, shards: int) -> None:
    """Write ``df`` as Parquet into one folder ``shard=N`` per shard; ``path`` must be new."""
    if "shard" in [c.lower() for c in df.columns]:
        raise ValueError("the table has a column named shard already")
    df.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Place every document in a shard by its id, and say where one more shard would put it."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = assign_shards(docs, "doc_id", shards, [
        (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text).alias("text_crc32")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
