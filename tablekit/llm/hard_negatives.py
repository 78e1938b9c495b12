"""Hard negatives for training embeddings: rows of another label that score almost like a positive.

Scores are exact integer inner products, found by the method of the four Russians.
Components are integers, held as bit planes, eight dimensions to a byte. For each
anchor and group of eight dimensions a table lists the sum of every subset of its
components. A candidate's byte looks up the sum for one plane; planes are added
from the highest down, doubling in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.tables import saved

# Anchors whose tables are held at one time.
_ANCHORS_AT_ONCE = 64
_SUBSETS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Two's complement bit planes of integer rows, as bytes by plane, row and group of eight."""
    planes = int(max(rows.max(initial=0), -rows.min(initial=0) - 1)).bit_length() + 1
    bits = (rows >> np.arange(planes)[:, None, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of every subset of each group of eight components: by group, subset and anchor."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((len(anchors), groups * 8), np.int64)
    padded[:, :anchors.shape[1]] = anchors
    return np.stack([_SUBSETS @ padded[:, g * 8:g * 8 + 8].T for g in range(groups)])


def exact_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns)."""
    scores = np.zeros((planes.shape[1], sums.shape[2]), np.int64)
    for number, plane in enumerate(planes[::-1]):
        scores *= 2
        for group, table in enumerate(sums):
            # The highest plane of a two's complement number counts negatively.
            if number:
                scores += table[plane[:, group]]
            else:
                scores -= table[plane[:, group]]
    return scores


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def _scored(anchors: pa.Table, candidates: pa.Table, same_label: bool) -> Iterator[tuple]:
    """Each anchor's place, with the scores and ids of the candidates of its own or of other labels.

    Candidates come by descending score, ties by ascending id. An anchor meets only
    the candidates it needs, so no pair is scored for both kinds.
    """
    candidates = candidates.sort_by("id")
    ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
    planes, vectors = bit_planes(_matrix(candidates["vector"])), _matrix(anchors["vector"])
    anchor_labels = anchors["label"].to_numpy()
    for label in np.unique(anchor_labels):
        fits = np.flatnonzero((labels == label) == same_label)
        own = np.flatnonzero(anchor_labels == label)
        for start in range(0, len(own) if len(fits) else 0, _ANCHORS_AT_ONCE):
            block = own[start:start + _ANCHORS_AT_ONCE]
            scores = exact_scores(subset_sums(vectors[block]), planes[:, fits])
            for anchor, column in zip(block, scores.T):
                yield int(anchor), column, ids[fits]


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest scores and their ids; equal scores keep the order of ``ids``."""
    if len(scores) > count:
        kept = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        scores, ids = scores[kept], ids[kept]
    order = np.argsort(-scores, kind="stable")[:count]
    return scores[order], ids[order]


def _positives(count: int):
    def of_blocks(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(candidates):
            anchor_ids = anchors["id"].to_numpy()
            for anchor, scores, ids in _scored(anchors, candidates, same_label=True):
                others = ids != anchor_ids[anchor]
                best, found = _best(scores[others], ids[others], count)
                out.append((np.full(len(best), anchor_ids[anchor]), found, best))
        return _table(["anchor_id", "positive_id", "positive_score"], out)

    return of_blocks


def _negatives(count: int, low: int, high: int):
    def of_blocks(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(candidates):
            anchor_ids, positives = anchors["id"].to_numpy(), anchors["positives"].to_pylist()
            for anchor, scores, ids in _scored(anchors, candidates, same_label=False):
                for positive in positives[anchor]:
                    score = positive["positive_score"]
                    # Whole-number bounds of low * score <= 100 * negative <= high * score.
                    fits = (scores >= -(-low * score // 100)) & (scores <= high * score // 100)
                    best, found = _best(scores[fits], ids[fits], count)
                    size = len(best)
                    out.append((np.full(size, anchor_ids[anchor]), np.full(size, positive["positive_id"]),
                                found, np.full(size, score), best))
        return _table(["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], out)

    return of_blocks


def _table(names: list[str], parts: list[tuple]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def _first(df: DataFrame, group: list[str], score: str, item: str, count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), item)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding", positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256, block_rows: int = 4096) -> DataFrame:
    """The hardest negatives of every anchor and positive, with exact integer scores.

    ``is_anchor`` is a condition on the columns of ``rows`` that selects the anchors.
    Each component x counts as ``floor(scale * x)``. An anchor's positives are the
    ``positives`` highest-scoring other rows of its label. Its negatives for a
    positive are the ``negatives`` highest-scoring rows of other labels that score
    between ``low`` and ``high`` percent of the positive. Equal scores are taken by
    ascending id, which must be unique. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, take
    no part. Vectors of different lengths are never compared. Scores must fit 64
    bits. An anchor without positives or fitting negatives has no rows, and so has
    an empty table. Other columns are not read.

    Anchors and candidates are dealt into blocks of about ``block_rows`` and each
    pair of blocks is one unit of work, whatever the sizes of the labels.
    """
    vector = F.col("vector")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size(vector) > 0) & ~broken)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    table = saved(rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                              F.col(vector_column).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
                  .where(usable).select("id", F.xxhash64("label").alias("label"), whole.alias("vector"),
                                        F.size(vector).alias("width"), "anchor"), "integer-vectors")
    sizes = table.agg(F.count("*"), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = (max(1, -(-n // block_rows)) for n in sizes)

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    key = ["width", "row_block", "anchor_block"]
    candidates = (table.select("id", "label", "vector", "width", block(row_blocks).alias("row_block"),
                               every(anchor_blocks).alias("anchor_block")).groupBy(*key))
    anchors = table.where("anchor").drop("anchor")

    def against_all(df: DataFrame):
        return df.select("*", block(anchor_blocks).alias("anchor_block"),
                         every(row_blocks).alias("row_block")).groupBy(*key)

    near = against_all(anchors).cogroup(candidates).applyInArrow(
        _positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    chosen = (_first(near, ["anchor_id"], "positive_score", "positive_id", positives)
              .groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    with_positives = saved(anchors.join(chosen, "id"), "positives")
    hard = against_all(with_positives).cogroup(candidates).applyInArrow(
        _negatives(negatives, low, high), "anchor_id bigint, positive_id bigint, negative_id bigint, "
                                          "positive_score bigint, negative_score bigint")
    return _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
