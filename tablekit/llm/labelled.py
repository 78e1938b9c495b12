"""Fitting a model on a bounded sample of labelled documents, inside one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, max_rows: int) -> DataFrame:
    """The columns of ``docs`` and ``target`` (0 or 1) for up to ``max_rows`` labelled documents.

    ``learn`` is a condition on ``doc_id`` that admits a label. Which documents are
    taken depends on the hash of their id only. Null labels are left out.
    """
    chosen = (labels.where(learn & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(F.col(label).cast("double")).alias("target"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.join(F.broadcast(chosen), "doc_id")


def fit_in_task(sample: DataFrame, train: Callable[[pa.Table], tuple]) -> tuple | None:
    """Run ``train`` on the whole (bounded) sample in one task; return its model as a plain tuple.

    An empty sample gives None.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            rows = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            model = train(rows)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(model))], pa.binary())], ["model"])

    # Sorted, so that a rerun sees the rows in the same order and makes the same model.
    found = sample.repartition(1).sortWithinPartitions("doc_id").drop("doc_id").mapInArrow(run, "model binary").first()
    return pickle.loads(found["model"]) if found else None


def batches_of(rows: int, size: int, epochs: int, seed: int = 7) -> Iterator[np.ndarray]:
    """Shuffled mini-batches of row numbers, ``epochs`` times over."""
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        order = random.permutation(rows)
        yield from np.array_split(order, max(1, rows // size))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenated index ranges ``start`` to ``start + size``."""
    shift = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - shift, sizes)


def joined_bounds(parts: list[np.ndarray]) -> np.ndarray:
    """The segment bounds of several arrays put end to end."""
    return np.cumsum(np.concatenate([[0], *map(np.diff, parts)]), dtype=np.int64)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``; 0 for an empty segment."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]))
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values[:bounds[-1]], bounds[:-1][filled])
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


class Adagrad:
    """Gradient steps whose size shrinks where gradients have been large."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights, self.rate, self.seen = weights, rate, np.full(weights.shape, 1e-8)

    def step(self, gradient: np.ndarray) -> None:
        self.seen += gradient * gradient
        self.weights -= self.rate * gradient / np.sqrt(self.seen)
