"""Benchmark passages inside documents, found by latent semantic retrieval.

Benchmark texts and documents are cut into overlapping windows of words, weighted by
TF-IDF. A randomised singular value decomposition of the benchmark's windows gives
its latent topics. Document windows close to a benchmark window there are
candidates, and a word-by-word comparison decides, so that reworded copies are found
and chance likeness is not.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.labelled import ranges, segment_sums
from tablekit.llm.tables import read_table, saved
from tablekit.llm.words import NON_WORD, ByteHasher, Words, slices

# Words in a window, and from one window to the next.
WINDOW, STEP = 16, 8
# Words are weighted by how often their column occurs in all documents.
TERM_COLUMNS = 1 << 18
TOPICS, SPARE_TOPICS, POWER_STEPS = 256, 16, 2
# Least cosine of a candidate. A copy that keeps 0.6 of the words, in windows half a step off, has 0.45.
CANDIDATE_COSINE = 0.4
# Share of a passage's words that must occur in order; the lower one holds if the answer is there too.
COPIED, REWORDED, ANSWERED = 0.75, 0.6, 0.8
# A shorter passage or answer could occur by chance.
LEAST_WORDS, LEAST_ANSWER = 8, 4
# Benchmark passages that share one set of topics; with more, the topics keep too little of each.
BLOCK = 2_000
# Tasks that share a block; each returns a product of the size of the basis.
BLOCK_TASKS = 4


class Windows(NamedTuple):
    starts: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray


def cut(bounds: np.ndarray) -> Windows:
    """Windows over the words of every text; the last one ends with the text."""
    sizes = np.diff(bounds)
    spare = np.maximum(sizes - WINDOW, 0)
    count = np.where(sizes > 0, -(-spare // STEP) + 1, 0)
    owners = np.repeat(np.arange(len(sizes)), count)
    step = ranges(np.zeros(len(count), np.int64), count) * STEP
    return Windows(bounds[owners] + np.minimum(step, spare[owners]), np.minimum(sizes, WINDOW)[owners], owners)


def _columns(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(TERM_COLUMNS)).astype(np.int64)


def term_weights(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """The inverse document frequency of each term column, from all words of all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = ByteHasher(NON_WORD), np.zeros(TERM_COLUMNS, np.int64)
        for batch in batches:
            for a, b in slices(batch.column(0)):
                total += np.bincount(_columns(hasher.words(batch.column(0)[a:b])), minlength=TERM_COLUMNS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    found = (docs.select(text_column).mapInArrow(count, "term bigint, n bigint")
             .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    totals = np.zeros(TERM_COLUMNS)
    totals[found["term"].to_numpy()] = found["n"].to_numpy()
    return (np.log((totals.sum() + 1) / (totals + 1)) + 0.1).astype(np.float32)


def _weighted(basis: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each term's weight times its row of the basis, and a last row of zeros for all other words."""
    return np.concatenate([basis * weights[:, None], np.zeros((1, basis.shape[1]))]).astype(basis.dtype)


def _project(rows: np.ndarray, windows: Windows, weighted: np.ndarray) -> np.ndarray:
    """TF-IDF windows times a basis; ``rows`` names every word's row of ``weighted``, -1 for none."""
    total = np.zeros((len(windows.starts), weighted.shape[1]), weighted.dtype)
    for i in range(WINDOW):
        inside = i < windows.sizes
        at = np.full(len(inside), -1)
        at[inside] = rows[windows.starts[inside] + i]
        total += weighted[at]
    return total


def latent_basis(passages: DataFrame, weights: np.ndarray, places: np.ndarray, terms: int) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF windows (terms by topics).

    ``passages`` stays distributed: in each step every task multiplies its own rows,
    and only sums of the size of the result come back.
    """
    spark = passages.sparkSession
    basis = np.random.default_rng(11).standard_normal((terms, min(TOPICS + SPARE_TOPICS, terms)))
    for _ in range(POWER_STEPS + 1):
        shared = spark.sparkContext.broadcast((weights, places, np.linalg.qr(basis)[0]))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, places, basis = shared.value
            total, weighted = np.zeros(basis.shape), _weighted(basis, weights[places >= 0])
            for batch in batches:
                words = ByteHasher(NON_WORD).words(batch.column(0))
                columns, windows = _columns(words), cut(words.bounds)
                seen = _project(places[columns], windows, weighted)
                at = columns[ranges(windows.starts, windows.sizes)]
                np.add.at(total, places[at], weights[at][:, None] * np.repeat(seen, windows.sizes, axis=0))
            if total.any():
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

        parts = passages.select("text").mapInArrow(multiply, "part binary").toLocalIterator(prefetchPartitions=True)
        start, basis = shared.value[2], np.zeros(basis.shape)
        for row in parts:
            basis += np.frombuffer(row["part"]).reshape(basis.shape)
    # The last product, seen from its own starting basis, holds the squared singular values.
    _, turn = np.linalg.eigh(start.T @ basis)
    return (start @ turn[:, ::-1][:, :TOPICS]).astype(np.float32)


def common_words(wanted: np.ndarray, text: np.ndarray) -> int:
    """The length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for i, word in enumerate(wanted.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(wanted)) - 1
    for word in text.tolist():
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(wanted) - row.bit_count()


class Passages(NamedTuple):
    """A block of the benchmark, ready to be searched for."""

    hashes: np.ndarray
    bounds: np.ndarray
    answers: np.ndarray  # the word at which each answer begins
    windows: tuple
    latent: np.ndarray
    weights: np.ndarray
    rows: np.ndarray  # the row of ``weighted`` of every word of the passages
    places: np.ndarray
    weighted: np.ndarray


def prepare(passages: DataFrame, weights: np.ndarray) -> tuple[pa.Array, Passages]:
    """The ids of a block of passages (``item_id``, ``text``), and what a search needs.

    A passage's last sentence counts as its answer.
    """
    table = passages.toArrow().combine_chunks()
    texts = table["text"].combine_chunks()
    words = ByteHasher(NON_WORD).words(texts)
    columns = _columns(words)
    terms = np.unique(columns)
    places = np.full(TERM_COLUMNS, -1, np.int32)
    places[terms] = np.arange(len(terms))
    basis = latent_basis(passages, weights, places, len(terms)) if len(terms) else np.zeros((0, 1), np.float32)
    windows, weighted = cut(words.bounds), _weighted(basis, weights[terms])
    latent = _project(places[columns], windows, weighted).astype(np.float64)
    # The topics keep only part of a passage window; what they keep is scaled so that a copy has a cosine of 1.
    energy = segment_sums(weights[columns[ranges(windows.starts, windows.sizes)]].astype(np.float64) ** 2,
                          np.r_[0, np.cumsum(windows.sizes)])
    latent *= (np.sqrt(energy) / np.maximum((latent * latent).sum(axis=1), 0.01 * energy))[:, None]
    sentence = np.cumsum(np.isin(words.data, list(b".!?\n")))[words.starts]
    answers = [a + int(np.searchsorted(sentence[a:b], sentence[b - 1])) if b > a else b
               for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    return table["item_id"].combine_chunks(), Passages(
        words.hashes, words.bounds, np.array(answers, np.int64), tuple(windows), latent.astype(np.float32),
        weights, places[columns], places, weighted)


def close_pairs(windows: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row numbers, in order, and the product of all rows whose product is at least ``CANDIDATE_COSINE``.

    A product is at most the product of the lengths. So windows of like length are
    multiplied together, with those passages only that are long enough for them.
    """
    lengths, reach = (np.sqrt((x * x).sum(axis=1)) for x in (windows, passages))
    longest_first = np.argsort(-reach)
    passages, reach = passages[longest_first], reach[longest_first]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
    for group in np.array_split(np.argsort(lengths), len(windows) // 250 + 1):
        # The margin covers rounding.
        enough = int((reach * lengths[group].max(initial=0) >= 0.999 * CANDIDATE_COSINE).sum())
        if enough:
            products = (windows[group] @ passages[:enough].T).reshape(-1)
            at = np.flatnonzero(products >= CANDIDATE_COSINE)
            found.append((group[at // enough], longest_first[at % enough], products[at]))
    i, j, products = map(np.concatenate, zip(*found))
    order = np.lexsort((j, i))
    return i[order], j[order], products[order]


def search(words: Words, p: Passages) -> list[tuple[int, int, float, float, bool]]:
    """Leaks as text number, passage number, cosine, share of words in order, and whether the answer is there."""
    columns, windows = _columns(words), cut(words.bounds)
    energy = p.weights[columns].astype(np.float64) ** 2
    rows = p.places[columns]
    known = np.where(rows >= 0, energy, 0)
    known, energy = (x[windows.starts + windows.sizes] - x[windows.starts]
                     for x in (np.r_[0, np.cumsum(known)], np.r_[0, np.cumsum(energy)]))
    # The squared cosine with any passage is at most the share of the window that benchmark words make up.
    likely = np.flatnonzero(known >= CANDIDATE_COSINE ** 2 * energy)
    own = Windows(*p.windows)
    best: dict[tuple[int, int], tuple[float, float, bool]] = {}
    possible: dict[tuple[int, int], bool] = {}
    current, present = -1, np.zeros(0, bool)
    for some in np.array_split(likely, len(likely) // 2000 + 1):
        part = Windows(*(x[some] for x in windows))
        norms = np.sqrt(energy[some]).astype(np.float32)
        at, of, cosines = close_pairs(_project(rows, part, p.weighted) / norms[:, None], p.latent)
        for i, j, cosine, text, item in zip(at.tolist(), of.tolist(), cosines.tolist(), part.owners[at].tolist(),
                                            own.owners[of].tolist()):
            if not possible.get((text, item), True) or best.get((text, item), (0, 0))[1] >= COPIED:
                continue
            a, b = p.bounds[item], p.bounds[item + 1]
            # A text that lacks too many of the passage's words can't hold it anywhere.
            if (text, item) not in possible:
                if text != current:
                    current, present = text, np.zeros(len(p.weighted), bool)
                    present[rows[words.bounds[text]:words.bounds[text + 1]]] = True
                possible[text, item] = b - a >= LEAST_WORDS and present[p.rows[a:b]].sum() >= REWORDED * (b - a)
            if not possible[text, item]:
                continue
            # Where the passage would lie if the two windows are the same, with some room.
            start, room = part.starts[i] - (own.starts[j] - a), (b - a) // 4 + STEP // 2
            region = words.hashes[max(start - room, words.bounds[text]):min(start + b - a + room, words.bounds[text + 1])]
            share = common_words(p.hashes[a:b], region) / (b - a)
            if share < REWORDED:
                continue
            answer = p.hashes[p.answers[item]:b]
            answered = len(answer) >= LEAST_ANSWER and common_words(answer, region) >= ANSWERED * len(answer)
            if share >= COPIED or answered:
                best[text, item] = max(best.get((text, item), (0.0, 0.0, False)),
                                       (cosine, share, answered), key=lambda x: x[1])
    return [(*key, *value) for key, value in sorted(best.items())]


def find_leaks(text: Column, benchmark: DataFrame, weights: np.ndarray) -> Column:
    """Benchmark passages in each text, as an array of structs; a null or empty text has none.

    ``benchmark`` has the columns ``item_id`` and ``text``. Passages that are null or
    shorter than eight words are not searched for. A benchmark of any size is searched
    for in blocks.
    """
    spark = benchmark.sparkSession
    kind = benchmark.schema["item_id"].dataType.simpleString()
    form = f"array<struct<item_id:{kind},cosine:double,words_in_order:double,answered:boolean>>"
    items = saved(benchmark.select("item_id", "text").where("text IS NOT NULL").distinct().coalesce(BLOCK_TASKS), "passages")
    blocks = -(-items.count() // BLOCK)
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        ids, passages = prepare(part.coalesce(BLOCK_TASKS), weights)
        found.append(_search_column(text, spark.sparkContext.broadcast((ids, tuple(passages))), form))
    return F.flatten(F.array(*found)) if found else F.array().cast(form)


def _search_column(text: Column, shared, form: str) -> Column:
    @F.arrow_udf(form)
    def search_batch(texts: pa.Array) -> pa.Array:
        ids, parts = shared.value
        passages, hasher, rows = Passages(*parts), ByteHasher(NON_WORD), []
        for a, b in slices(texts):
            rows += [(a + text, *rest) for text, *rest in search(hasher.words(texts[a:b]), passages)]
        owner, item, cosine, share, answered = (list(x) for x in zip(*rows)) if rows else ([], [], [], [], [])
        offsets = np.searchsorted(np.array(owner, np.int64), np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
            [ids.take(pa.array(item, pa.int64())), pa.array(cosine, pa.float64()), pa.array(share, pa.float64()),
             pa.array(answered, pa.bool_())], ["item_id", "cosine", "words_in_order", "answered"]))

    return search_batch(text)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage's id; one row per pair."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(F.col("text"), read_table(spark, data_dir, "benchmark"), term_weights(docs))
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
