"""Near-duplicate vectors by collision counting on sorted one-dimensional projections.

Vectors are projected on many random lines. On each line, those within a window
around a vector collide with it. Near vectors collide on most lines and distant
ones on few, so the number of collisions tells which pairs to compare in full.
To keep the windows small, a line is sorted within cells: regions of space cut out
by random planes, with planes of its own for each line.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.tables import read_table, saved
from tablekit.llm.words import mix
from tablekit.operators.sizing import can_broadcast


class Lines(NamedTuple):
    """How many lines and planes to use, and how many collisions make a candidate."""

    lines: int
    planes: int
    window: float
    collisions: int


def calibrate(vectors: int, threshold: float, recall: float = 0.995, cell_rows: int = 1000,
              expected: float = 7.0) -> Lines:
    """Settings under which a pair at the threshold passes with probability ``recall``.

    Cells hold about ``cell_rows`` vectors when these are spread evenly, so the
    number of planes grows with the logarithm of the table. There are as many lines
    as give a pair at the threshold ``expected`` collisions on average. The count
    asked for is the highest that such a pair reaches with the wanted recall.
    """
    angle = math.acos(threshold)
    distance = 2 * math.sin(angle / 2)
    window = 2 * distance  # two standard deviations of the distance between projections
    planes = max(0, math.ceil(math.log2(max(vectors, 1) / cell_rows)))
    chance = (1 - angle / math.pi) ** planes * math.erf(window / distance / math.sqrt(2))
    lines = math.ceil(expected / chance)
    missed, count = 0.0, 0
    while count < lines:
        missed += math.comb(lines, count) * chance ** count * (1 - chance) ** (lines - count)
        if missed > 1 - recall:
            break
        count += 1
    return Lines(lines, planes, window, max(count, 1))


def _projections(unit: np.ndarray, setup: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Each unit vector's cell and place on every line. The lines depend on the dimension only."""
    random = np.random.default_rng(unit.shape[1])
    places = unit @ random.standard_normal((unit.shape[1], setup.lines))
    cells = np.empty(places.shape, np.uint64)
    for line in range(setup.lines):
        sides = unit @ random.standard_normal((unit.shape[1], setup.planes)) > 0
        code = np.full(len(unit), line * 100_003 + unit.shape[1], np.uint64)
        for plane in sides.T:
            code = mix(code ^ plane.astype(np.uint64))
        cells[:, line] = mix(code)
    return cells, places


def _unit(rows: pa.Array) -> np.ndarray:
    """Vectors of one dimension as unit vectors in double precision."""
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _cells(setup: Lines):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                cells, _ = _projections(_unit(part["vector"]), setup)
                offsets = np.arange(0, cells.size + 1, setup.lines, dtype=np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(cells.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "cells"])

    return of_batches


def _lowest_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of ``size`` rows over the links ``a``-``b``."""
    labels = np.arange(size)
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _compare(setup: Lines, threshold: float):
    """Count the links within one cell, or between two blocks of a large one.

    A pair may meet in several cells. It is handled on the first line on which it
    collides, and so counts once.
    """
    def of_cell(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        ids, copies = (table[c].to_numpy() for c in ("id", "copies"))
        own, low, high = (table[c].to_numpy() for c in ("own", "low", "high"))
        unit = _unit(table["vector"].combine_chunks())
        cells, places = _projections(unit, setup)
        line = table["line"][0].as_py()
        links = np.zeros(len(ids), np.int64)
        pairs = []
        order = np.argsort(places[:, line], kind="stable")
        on_line = places[order, line]
        for start in range(0, len(order), 256):
            rows = order[start:start + 256]
            # The windows of neighbouring places overlap: one stretch of the line holds them all.
            end = np.searchsorted(on_line, on_line[min(start + 256, len(order)) - 1] + setup.window, "right")
            others = order[start:end]
            count = np.zeros((len(rows), len(others)), np.int16)
            for i in [line, *(i for i in range(setup.lines) if i != line)]:
                hit = ((cells[rows, i][:, None] == cells[others, i])
                       & (np.abs(places[rows, i][:, None] - places[others, i]) <= setup.window))
                if i == line:
                    fits = hit & (np.arange(len(rows))[:, None] < np.arange(len(others)))
                    if low[0] != high[0]:
                        fits &= own[rows][:, None] != own[others]
                elif i < line:
                    fits &= ~hit
                count += hit
            x, y = np.nonzero(fits & (count >= setup.collisions) & (unit[rows] @ unit[others].T >= threshold))
            x, y = rows[x], others[y]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            pairs.append((x, y))
        labels = _lowest_labels(len(ids), *(np.concatenate(p) for p in zip(*pairs)))
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found], "linked_to": ids[labels[found]]})

    return of_cell


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 threshold: float = 0.95, recall: float = 0.995, block_rows: int = 2000) -> DataFrame:
    """Link all pairs of vectors whose cosine is at least ``threshold``.

    Returns one row per row of ``vectors``: the id (a 64-bit integer), ``n_links``
    (the number of other rows linked directly), ``component_id`` (the smallest id
    reachable) and ``kept`` (true for that id's row). Vectors that are null, empty,
    all zero, or hold a null or non-finite component link with nothing. Vectors of
    different length never link. Other columns are not read.

    A pair exactly at the threshold is found with probability ``recall``, nearer
    ones more surely; no pair below the threshold is linked. Equal vectors count as
    one with a number of copies. Cells of more than ``block_rows`` vectors are
    split into blocks, and each pair of blocks is a task's unit of work, so a very
    large group of near copies spreads over the cluster.
    """
    spark = vectors.sparkSession
    vector, item = F.col("vector"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    usable = F.coalesce((F.size(vector) > 0) & ~F.exists(vector, item) & F.exists(vector, lambda x: x != 0),
                        F.lit(False))
    prints = [F.when(usable, F.xxhash64(vector)).alias("print"), F.when(usable, F.hash(vector)).alias("print_2")]
    classes = saved(rows.where(usable).groupBy(*prints).agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    setup = calibrate(classes.count(), threshold, recall)
    kind = classes.schema["vector"].dataType.simpleString()
    placed = saved(classes.select("id", "copies", "vector").mapInArrow(
        _cells(setup), f"id bigint, copies bigint, vector {kind}, cells array<bigint>"), "cells")
    spread = placed.select("id", "copies", "vector", F.posexplode("cells").alias("line", "cell"))
    large = saved(spread.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > block_rows)
                  .select("cell", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")), "cells")
    if can_broadcast(large.count(), large.schema):
        large = F.broadcast(large)
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (spread.join(large, "cell", "left").withColumn("own", F.pmod(F.hash("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
             .drop("blocks", "other"))
    found = saved(dealt.groupBy("cell", "low", "high").applyInArrow(
        _compare(setup, threshold), "id bigint, links bigint, linked_to bigint"), "links")
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    results = (classes.drop("vector").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(joined.withColumnRenamed("node", "id"), "id", "left")
               .select("print", "print_2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return (rows.select("id", *prints).join(results, ["print", "print_2"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
