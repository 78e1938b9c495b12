"""Toxicity by multiple-instance learning.

Labels are known for documents only. Each sentence gets a probability of its own,
and a document is toxic if any of its sentences is (noisy-or). Learning from the
document labels therefore finds the sentences that explain them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.labelled import (Adagrad, batches_of, fit_in_task, joined_bounds, labelled_sample,
                                   ranges, segment_sums, sigmoid)
from tablekit.llm.tables import read_table
from tablekit.llm.words import NON_WORD, ByteHasher, slices

# Leading bytes of a word that also count as a feature, so inflected forms share what is learnt.
PREFIXES = (4,)
# A feature must occur in this many labelled documents; rarer ones would be learnt by heart.
LEAST_DOCUMENTS = 5
LEAST_SIGMAS = 5
SENTENCE_ENDS = b".!?\n"
# Labelled documents used for learning.
MAX_LABELLED = 8000


class Sentences(NamedTuple):
    """Sentences of a text column, and the features of the words in each."""

    features: np.ndarray  # one row per word: hashes of the word and its prefixes
    bounds: np.ndarray  # where each sentence's words begin
    documents: np.ndarray  # where each document's sentences begin
    word_starts: np.ndarray
    data: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    words = ByteHasher(NON_WORD).words(texts, PREFIXES)
    ends = np.zeros(256, np.uint8)
    ends[list(SENTENCE_ENDS)] = 1
    passed = np.cumsum(ends[words.data], dtype=np.int64)[words.starts] if len(words.starts) else words.starts
    begins = np.ones(len(passed), bool)
    begins[1:] = passed[1:] != passed[:-1]
    begins[words.bounds[:-1][words.bounds[:-1] < len(passed)]] = True
    bounds = np.flatnonzero(begins)
    documents = np.searchsorted(bounds, words.bounds)
    features = np.stack([words.hashes, *words.prefixes], axis=1)
    return Sentences(features, np.r_[bounds, len(passed)], documents, words.starts, words.data)


def split_for_training(texts: pa.Array) -> Sentences:
    """The sentences of many texts, without the texts themselves.

    They are split about a megabyte at a time, as the scratch arrays are many times as large as the text.
    """
    parts = [split_sentences(texts[a:b])._replace(word_starts=None, data=None) for a, b in slices(texts)]
    return Sentences(np.concatenate([s.features for s in parts]), joined_bounds([s.bounds for s in parts]),
                     joined_bounds([s.documents for s in parts]), np.empty(0, np.int64), np.empty(0, np.uint8))


class ToxicityModel(NamedTuple):
    features: np.ndarray  # sorted hashes
    weights: np.ndarray  # one per feature, and a last one of 0 for all others
    bias: float

    def columns(self, features: np.ndarray) -> np.ndarray:
        """The place of each hash among the known features; their number if it isn't one."""
        place = np.searchsorted(self.features, features)
        place[self.features[np.minimum(place, len(self.features) - 1)] != features] = len(self.features)
        return place

    def sentence_scores(self, s: Sentences) -> np.ndarray:
        """The probability of each sentence."""
        return sigmoid(segment_sums(self.weights[self.columns(s.features)].sum(axis=1, dtype=np.float64), s.bounds) + self.bias)

    def document_scores(self, sentences: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Noisy-or over each document's sentences; 0 without a sentence."""
        return -np.expm1(segment_sums(np.log1p(-np.minimum(sentences, 1 - 1e-12)), documents))


def frequent_features(own: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The features that ``LEAST_DOCUMENTS`` or more documents have, sorted, and how many have each.

    ``own`` holds the sorted features of every document. They are counted one range of
    hashes after the other, as sorting those of all documents at once takes several copies of them.
    """
    lasts = np.arange(1, 17, dtype=np.uint64) * np.uint64(1 << 60) - np.uint64(1)
    cuts = np.array([np.r_[0, np.searchsorted(features, lasts, "right")] for features in own])
    found = []
    for starts, ends in zip(cuts.T[:-1], cuts.T[1:]):
        known, documents = np.unique(np.concatenate([x[a:b] for x, a, b in zip(own, starts, ends)]), return_counts=True)
        found.append([x[documents >= LEAST_DOCUMENTS] for x in (known, documents)])
    known, documents = map(np.concatenate, zip(*found))
    return known, documents


def telling_features(s: Sentences, target: np.ndarray) -> np.ndarray:
    """Sorted hashes of the features that toxic documents have much more, or less, often than others.

    The number of toxic documents with a feature must be ``LEAST_SIGMAS`` standard
    deviations off what chance would give.
    """
    edges = s.bounds[s.documents]
    own = [np.unique(s.features[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    known, documents = frequent_features(own)
    toxic = np.zeros(len(known))
    for i in np.flatnonzero(target):
        toxic[np.isin(known, own[i], assume_unique=True)] += target[i]
    share = np.clip(target.mean(), 0.001, 0.999)
    sigmas = (toxic - documents * share) / np.sqrt(documents * share * (1 - share))
    # The last entry stands for none, so there is always one.
    return np.r_[known[np.abs(sigmas) >= LEAST_SIGMAS], np.uint64(2 ** 64 - 1)]


def train(sample: pa.Table, epochs: int = 12, rate: float = 0.3) -> ToxicityModel:
    """Fit sentence weights to document labels by the likelihood of the noisy-or."""
    target = sample["target"].to_numpy()
    s = split_for_training(sample["text"].combine_chunks())
    counts = np.diff(s.documents)
    known = telling_features(s, target)
    weights = np.zeros(len(known) + 1)
    untrained = ToxicityModel(known, weights, 0.0)
    columns = np.concatenate([untrained.columns(x).astype(np.int32) for x in np.array_split(s.features, 32)])
    s = s._replace(features=None)
    # At first all sentences together make a document toxic as often as the labels say.
    share = np.clip(target.mean(), 0.01, 0.5)
    bias = np.array([np.log(share / max(counts.mean(), 1))])
    learn, learn_bias = Adagrad(weights, rate), Adagrad(bias, 0.1)
    for rows in batches_of(len(target), 100, epochs):
        sentences = ranges(s.documents[rows], counts[rows])
        sizes = np.diff(s.bounds)[sentences]
        features = columns[ranges(s.bounds[sentences], sizes)]
        bounds = np.r_[0, np.cumsum(sizes)]
        odds = sigmoid(segment_sums(weights[features].sum(axis=1), bounds) + bias)
        documents = np.r_[0, np.cumsum(counts[rows])]
        clean = np.exp(segment_sums(np.log1p(-np.minimum(odds, 1 - 1e-12)), documents))
        pull = np.where(target[rows] > 0.5, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = odds * np.repeat(pull, counts[rows]) / len(rows)
        per_word = np.repeat(slope, sizes)
        gradient = np.bincount(features.reshape(-1), np.repeat(per_word, features.shape[1]), len(weights))
        gradient[-1] = 0
        learn.step(gradient + 1e-5 * weights)
        learn_bias.step(np.array([slope.sum()]))
    return ToxicityModel(known, weights.astype(np.float32), float(bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label: str, learn: Column, max_rows: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from up to ``max_rows`` documents whose ``doc_id`` meets the condition ``learn``.

    Without a labelled document no text is toxic: all score 0.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, label, learn, max_rows)
    found = fit_in_task(sample, train)
    return ToxicityModel(*found) if found else ToxicityModel(np.zeros(1, np.uint64), np.zeros(2, np.float32), -np.inf)


def score(text: Column, spark: SparkSession, model: ToxicityModel, offending: float = 0.3) -> Column:
    """A struct of ``score`` (0 to 1) and ``sentences``: those with a probability of ``offending`` or more.

    A null or empty text, or one without words, scores 0. Whole texts are scored.
    """
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("score double, sentences array<string>")
    def score_batch(texts: pa.Array) -> pa.Array:
        known = ToxicityModel(*shared.value)
        scores, found = [], []
        for a, b in slices(texts):
            s = split_sentences(texts[a:b])
            odds = known.sentence_scores(s)
            scores.append(known.document_scores(odds, s.documents))
            located = [[] for _ in range(b - a)]
            for i in np.flatnonzero(odds >= offending):
                document = np.searchsorted(s.documents, i, "right") - 1
                start = s.word_starts[s.bounds[i]]
                last = s.word_starts[s.bounds[i + 1] - 1]
                end = last + _word_length(s.data, last)
                located[document].append(s.data[start:end].tobytes().decode("utf-8", "replace"))
            found += located
        return pa.StructArray.from_arrays([pa.array(np.concatenate([*scores, np.empty(0)])),
                                           pa.array(found, pa.list_(pa.string()))], ["score", "sentences"])

    return score_batch(text)


def _word_length(data: np.ndarray, start: int) -> int:
    """Bytes from ``start`` to the end of the word there."""
    size = 64
    while True:
        ends = np.flatnonzero(np.isin(data[start:start + size], list(NON_WORD)))
        if len(ends) or start + size >= len(data):
            return int(ends[0]) if len(ends) else len(data) - start
        size *= 4


def may_learn_toxicity() -> Column:
    """Whether a document's toxicity label may be learnt from; the others are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 != 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, with the sentences that make it toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(docs, read_table(spark, data_dir, "labels"), "toxic", may_learn_toxicity())
    return (docs.select("doc_id", (~may_learn_toxicity()).alias("held_out"), score(F.col("text"), spark, model).alias("s"))
            .select("doc_id", "held_out", "s.score", (F.col("s.score") >= 0.3).cast("int").alias("predicted"),
                    "s.sentences"))
