"""Text quality by a factorisation machine.

Hashed words, statistics of the text's structure and numeric metadata are the
features. Each has a weight and a short factor vector; the product of two factor
vectors is the weight of that pair of features. The sum over all pairs equals half
the square of the sum minus the sum of squares, so scoring takes linear time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.labelled import (Adagrad, batches_of, fit_in_task, joined_bounds, labelled_sample,
                                   ranges, segment_sums, sigmoid)
from tablekit.llm.tables import read_table
from tablekit.llm.words import NON_WORD, ByteHasher, slices

WORD_FEATURES = 1 << 16
FACTORS = 4
# Labelled documents used for learning.
MAX_LABELLED = 8000
# Byte classes whose share of the text is a feature.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~",
            b" \t\r\x0b\x0c", b"\n", bytes(range(128, 256))]


class Features(NamedTuple):
    """Sparse word features, with the dense statistics and metadata of every text."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray
    dense: np.ndarray


def features(texts: pa.Array, metadata: list[np.ndarray]) -> Features:
    """``metadata`` holds a number per text, NaN where it is missing."""
    words = ByteHasher(NON_WORD).words(texts)
    rows, counts = len(texts), np.diff(words.bounds)
    owner = np.repeat(np.arange(rows), counts)
    keys, repeats = np.unique(owner * WORD_FEATURES + (words.hashes % np.uint64(WORD_FEATURES)).astype(np.int64),
                              return_counts=True)
    bounds = np.searchsorted(keys, np.arange(rows + 1) * WORD_FEATURES)
    # A text's word features have length 1 together, so long texts don't outweigh short ones.
    lengths = np.sqrt(segment_sums((repeats * repeats).astype(float), bounds))
    value = repeats / np.repeat(lengths, np.diff(bounds))

    kind = np.full(256, len(_CLASSES))
    for i, members in enumerate(_CLASSES):
        kind[list(members)] = i
    sizes = _byte_sizes(texts)
    of_bytes = np.bincount(np.repeat(np.arange(rows), sizes) * (len(_CLASSES) + 1) + kind[words.data],
                           minlength=rows * (len(_CLASSES) + 1)).reshape(rows, -1)
    some = np.maximum(counts, 1)
    again = np.zeros(len(owner))
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    dense = [*np.sqrt(of_bytes[:, :-1] / np.maximum(sizes, 1)[:, None]).T,
             np.log1p(counts), sizes / some, np.diff(bounds) / some / np.maximum(1 / np.sqrt(some), 0.02),
             np.sqrt(segment_sums(again, words.bounds) / some),
             segment_sums((repeats * repeats).astype(float), bounds) / some ** 2,
             *(np.sign(m) * np.log1p(np.abs(m)) for m in metadata)]
    return Features(keys % WORD_FEATURES, value, bounds, np.stack(dense, axis=1))


def features_for_training(texts: pa.Array, metadata: list[np.ndarray]) -> Features:
    """The features of many texts, made about a megabyte of text at a time to keep scratch arrays small."""
    parts = [features(texts[a:b], [m[a:b] for m in metadata]) for a, b in slices(texts)]
    return Features(np.concatenate([f.index for f in parts]), np.concatenate([f.value for f in parts]),
                    joined_bounds([f.bounds for f in parts]), np.concatenate([f.dense for f in parts]))


def _byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


class QualityModel(NamedTuple):
    weights: np.ndarray  # one row per feature: its weight, then its factors
    bias: float
    centre: np.ndarray
    spread: np.ndarray

    def level(self, dense: np.ndarray) -> np.ndarray:
        """Standardised statistics, at most 5 deviations off; a missing one counts as average."""
        return np.clip(np.nan_to_num((dense - self.centre) / self.spread), -5, 5) / 3

    def scores(self, f: Features) -> np.ndarray:
        return sigmoid(_machine(self.weights, self.bias, f.index, f.value, f.bounds, self.level(f.dense))[0])


def _machine(weights, bias, index, value, bounds, dense):
    """Every text's sum of weights and pairwise products, with the inner sums for the gradient."""
    own = weights[index] * value[:, None]
    more = weights[WORD_FEATURES:]
    sums = segment_sums(own, bounds) + dense @ more
    squares = segment_sums(own[:, 1:] ** 2, bounds) + (dense ** 2) @ (more[:, 1:] ** 2)
    return bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1), sums[:, 1:]


def train(sample: pa.Table, epochs: int = 12, rate: float = 0.1) -> QualityModel:
    """Fit by stochastic gradient steps on the logistic loss."""
    target = sample["target"].to_numpy()
    f = features_for_training(sample["text"].combine_chunks(), _metadata(
        [sample[c] for c in sample.column_names if c not in ("text", "target")]))
    centre = np.nan_to_num(np.nanmean(np.where(np.isfinite(f.dense), f.dense, np.nan), axis=0))
    spread = np.nan_to_num(np.nanstd(f.dense, axis=0)) + 1e-6
    weights = np.random.default_rng(3).normal(0, 0.02, (WORD_FEATURES + f.dense.shape[1], 1 + FACTORS))
    weights[:, 0] = 0
    share = np.clip(target.mean(), 0.01, 0.99)
    model = QualityModel(weights, float(np.log(share / (1 - share))), centre, spread)
    dense, sizes = model.level(f.dense), np.diff(f.bounds)
    learn = Adagrad(weights, rate)
    bias = np.array([model.bias])
    learn_bias = Adagrad(bias, rate)
    for rows in batches_of(len(target), 100, epochs):
        at = ranges(f.bounds[rows], sizes[rows])
        index, value, level = f.index[at], f.value[at], dense[rows]
        total, sums = _machine(weights, bias[0], index, value, np.r_[0, np.cumsum(sizes[rows])], level)
        slope = (sigmoid(total) - target[rows]) / len(rows)
        gradient = 1e-5 * weights
        pull = np.repeat(slope, sizes[rows]) * value
        apart = np.repeat(sums, sizes[rows], axis=0) - weights[index, 1:] * value[:, None]
        for column, part in enumerate([pull, *(pull[:, None] * apart).T]):
            gradient[:WORD_FEATURES, column] += np.bincount(index, part, WORD_FEATURES)
        gradient[WORD_FEATURES:, 0] += slope @ level
        gradient[WORD_FEATURES:, 1:] += level.T @ (slope[:, None] * sums) \
            - ((level ** 2).T @ slope)[:, None] * weights[WORD_FEATURES:, 1:]
        learn.step(gradient)
        learn_bias.step(np.array([slope.sum()]))
    return model._replace(weights=weights.astype(np.float32), bias=float(bias[0]))


def _metadata(columns: list) -> list[np.ndarray]:
    return [c.cast(pa.float64()).to_numpy(zero_copy_only=False).astype(float) if isinstance(c, pa.Array)
            else c.cast(pa.float64()).to_numpy().astype(float) for c in columns]


def fit(docs: DataFrame, labels: DataFrame, label: str, learn: Column, metadata: tuple[str, ...] = (),
        max_rows: int = MAX_LABELLED) -> QualityModel:
    """Learn from up to ``max_rows`` documents whose ``doc_id`` meets the condition ``learn``.

    ``metadata`` names numeric columns of ``docs`` to use beside the text. Without a
    labelled document every text scores 0.5.
    """
    columns = [F.col(c).alias(f"metadata_{i}") for i, c in enumerate(metadata)]
    sample = labelled_sample(docs.select("doc_id", "text", *columns), labels, label, learn, max_rows)
    found = fit_in_task(sample, train)
    if found is None:
        statistics = features(pa.array([""]), [np.zeros(1)] * len(metadata)).dense.shape[1]
        weights = np.zeros((WORD_FEATURES + statistics, 1 + FACTORS), np.float32)
        return QualityModel(weights, 0.0, np.zeros(statistics), np.ones(statistics))
    return QualityModel(*found)


def score(text: Column, metadata: list[Column], spark: SparkSession, model: QualityModel) -> Column:
    """The probability of label 1 for every text; null, empty and wordless texts have one too."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score_batch(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        known = QualityModel(*shared.value)
        extra = [numbers.field(i) for i in range(1, numbers.type.num_fields)]
        return pa.array(np.concatenate([*(
            known.scores(features(texts[a:b], _metadata([c[a:b] for c in extra])))
            for a, b in slices(texts)), np.empty(0)]))

    # The struct's first field only keeps it from being empty.
    return score_batch(text, F.struct(F.lit(0).alias("none"), *(
        m.cast("double").alias(f"m{i}") for i, m in enumerate(metadata))))


def may_learn_quality() -> Column:
    """Whether a document's quality label may be learnt from; the others are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 != 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs, read_table(spark, data_dir, "labels"), "quality", may_learn_quality(), ("n_chars",))
    scored = docs.select("doc_id", (~may_learn_quality()).alias("held_out"),
                         score(F.col("text"), [F.col("n_chars")], spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
