"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts. A byte is predicted from the longest context
in the trie; if it never followed there, the model pays for an escape and tries the
next shorter context, leaving out the bytes it has ruled out already. The trie
holds every sequence of the training texts: the frequent ones are sent to all tasks,
the others are looked up by joins. Beside it stands a plain word-frequency score, to
compare with.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.tables import read_table, saved
from tablekit.llm.words import ByteHasher, slices, text_bytes

# The longest context, in bytes.
ORDER = 6
# A byte sequence is frequent if it makes up this share of all training bytes, and a word if it
# makes up this share of all training words. So at most 2**24 sequences (of 16 bytes) and 2**18
# words are sent to all tasks, whatever the size of the corpus. The shares don't change any score.
SEQUENCE_SHARE, WORD_SHARE = 2.0 ** -24, 2.0 ** -18
# The trie of at most this many training bytes is sent as a whole.
SMALL_CORPUS = 1 << 21
# Bytes that UTF-8 never uses mark where a text begins and ends.
_BEGIN, _END = 0xFE, 0xFF
_SEQUENCES, _WORDS, _TEXTS = 0, 1, 2


def _marked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in lower case between their marks, and where each one ends."""
    data, offsets = text_bytes(texts)
    lower = data.tobytes().lower()
    begin, end = bytes([_BEGIN]) * ORDER, bytes([_END])
    joined = b"".join([x for a, b in zip(offsets[:-1], offsets[1:]) for x in (begin, lower[a:b], end)])
    return np.frombuffer(joined, np.uint8), np.cumsum(np.diff(offsets) + ORDER + 1)


def _sequences(marked: np.ndarray, piece: int = 1 << 20) -> Iterator[tuple[int, np.ndarray]]:
    """Each byte with the ``ORDER`` bytes before it, packed in an integer; in pieces, with their start."""
    for start in range(ORDER, len(marked), piece):
        end = min(start + piece, len(marked))
        packed = np.zeros(end - start, np.uint64)
        for back in range(ORDER, -1, -1):
            packed = (packed << np.uint64(8)) | marked[start - back:end - back]
        yield start, packed


# Keys a task counts before it hands the counts on; Spark adds them up.
_HELD_KEYS = 3_000_000


class _Tally:
    """Counts of 64-bit keys of one kind, handed on in parts of bounded size."""

    def __init__(self, kind: int):
        self.kind = kind
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, keys: np.ndarray) -> None:
        self.held.append(np.unique(keys, return_counts=True))
        self.waiting += len(self.held[-1][0])

    def take(self) -> Iterator[pa.RecordBatch]:
        """The counts so far, after which the tally starts afresh."""
        if not self.held:
            return
        keys, place = np.unique(np.concatenate([k for k, _ in self.held]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([c for _, c in self.held]), len(keys)).astype(np.int64)
        self.held, self.waiting = [], 0
        for a in range(0, len(keys), 100_000):
            part = keys[a:a + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(part), self.kind, np.int32)), pa.array(part.view(np.int64)),
                 pa.array(counts[a:a + 100_000])], ["kind", "key", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sequences, words, texts = _Tally(_SEQUENCES), _Tally(_WORDS), 0
    hasher = ByteHasher()
    for batch in batches:
        column = batch.column(0)
        texts += len(column)
        for a, b in slices(column, 1 << 20):
            words.add(hasher.words(column[a:b]).hashes)
            for _, packed in _sequences(_marked(column[a:b])[0]):
                sequences.add(packed[packed & np.uint64(0xFF) != _BEGIN])
                if sequences.waiting > _HELD_KEYS:
                    yield from sequences.take()
            if words.waiting > _HELD_KEYS:
                yield from words.take()
    yield from sequences.take()
    yield from words.take()
    yield pa.RecordBatch.from_arrays([pa.array([_TEXTS], pa.int32()), pa.array([0], pa.int64()),
                                      pa.array([texts], pa.int64())], ["kind", "key", "n"])


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key among sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, place, -1)


class Level(NamedTuple):
    """All contexts of one length, and what follows them."""

    sequences: np.ndarray  # context and following byte
    counts: np.ndarray
    owners: np.ndarray  # the context of each sequence
    contexts: np.ndarray
    totals: np.ndarray  # how often each context was followed by anything
    kept: np.ndarray  # the same, by the bytes listed here
    distinct: np.ndarray  # number of those bytes
    below: np.ndarray  # how often those bytes followed the next shorter context


def build_levels(table: pa.Table) -> list[Level]:
    """The trie from rows of ``length``, ``key``, ``n`` and ``total``, shortest contexts first."""
    levels: list[Level] = []
    lengths = table["length"].to_numpy()
    for length in range(ORDER + 1):
        part = table.filter(pa.array(lengths == length)).sort_by("key")
        keys, counts = part["key"].to_numpy().view(np.uint64), part["n"].to_numpy().astype(float)
        contexts, first, owners = np.unique(keys >> np.uint64(8), return_index=True, return_inverse=True)
        add = lambda values: np.bincount(owners, values, len(contexts)).astype(float)
        below = np.zeros(len(contexts))
        if length:
            short = levels[-1]
            below = add(short.counts[_find(short.sequences, keys & np.uint64((1 << 8 * length) - 1))])
        levels.append(Level(keys, counts, owners, contexts, part["total"].to_numpy()[first].astype(float),
                            add(counts), add(np.ones(len(keys))), below))
    return levels


def log_chances(levels: list[Level], packed: np.ndarray) -> np.ndarray:
    """The log10 probability of each sequence's last byte after the bytes before it.

    Each byte that has followed a context gives half a count to the escape (PPM's method D).
    """
    out = np.zeros(len(packed))
    left = np.arange(len(packed))
    ruled_out = np.zeros((2, len(packed)))  # counts, at this context, of the bytes ruled out; their number
    for length in range(ORDER, -1, -1):
        level = Level(*levels[length])
        wanted = packed[left] & np.uint64((1 << 8 * (length + 1)) - 1)
        at = _find(level.sequences, wanted)
        hit = at >= 0
        context = np.empty(len(left), np.int64)
        context[hit] = level.owners[at[hit]]
        context[~hit] = _find(level.contexts, wanted[~hit] >> np.uint64(8))
        known = context >= 0
        c = np.maximum(context, 0)
        if not len(level.contexts):
            continue
        gone, number = ruled_out[:, left]
        fresh = level.distinct[c] - number
        whole = level.totals[c] - gone
        out[left[hit]] += np.log10((level.counts[at[hit]] - 0.5) / whole[hit])
        escapes = known & ~hit & (whole > 0)
        rest = level.totals[c] - level.kept[c] + 0.5 * fresh
        out[left[escapes]] += np.log10(rest[escapes] / whole[escapes])
        ruled_out[:, left[known]] = level.below[c[known]], level.distinct[c[known]]
        left = left[~hit]
        if not len(left):
            return out
    # Any byte can follow but the one that marks a beginning.
    out[left] -= np.log10(255 - ruled_out[1, left])
    return out


class Model(NamedTuple):
    """What scoring needs from the training texts."""

    levels: list[Level]  # the whole trie of a small corpus, else empty
    often: np.ndarray  # otherwise the frequent sequences of full length, sorted
    often_logs: np.ndarray  # and the log10 probability of their last byte
    sequences: DataFrame  # the whole trie: ``length``, ``key``, ``n``, ``context``, its ``total`` and ``distinct``
    frequent: np.ndarray  # sorted hashes of frequent words
    frequent_counts: np.ndarray
    texts: int
    tokens: int  # words and ends of texts
    distinct: int
    counts: DataFrame | None  # all words: ``key``, ``n``


def _hit_log(gone: Column | int = 0) -> Column:
    """The log10 probability of a byte that followed the context, whose bytes ruled out occurred ``gone`` times."""
    return F.log10((F.col("n") - 0.5) / (F.col("total") - gone))


def train(texts: DataFrame) -> Model:
    """Learn from the column ``text`` of all rows; a null text is empty."""
    counts = saved(texts.select("text").mapInArrow(_count, "kind int, key bigint, n bigint")
                   .groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    sums = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("keys")).collect()}
    total = lambda kind: sums[kind]["n"] if kind in sums else 0
    words = counts.where(F.col("kind") == _WORDS).select("key", "n")
    frequent = words.where(F.col("n") >= max(total(_WORDS) * WORD_SHARE, 1)).toArrow().sort_by("key")
    keys = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)

    # Counts of the shorter sequences follow from those of the longest.
    lengths = F.explode(F.array(*(F.struct(F.lit(i).alias("length"), F.col("key").bitwiseAND(
        (1 << 8 * (i + 1)) - 1).alias("key")) for i in range(ORDER + 1))))
    sequences = (counts.where(F.col("kind") == _SEQUENCES).select("n", lengths.alias("s"))
                 .groupBy("s.length", "s.key").agg(F.sum("n").alias("n")))
    follows = Window.partitionBy("length", "context")
    sequences = saved(sequences.withColumn("context", F.shiftrightunsigned("key", 8))
                      .withColumns({"total": F.sum("n").over(follows), "distinct": F.count("*").over(follows)}), "sequences")
    levels, often, often_logs = [], np.empty(0, np.uint64), np.empty(0)
    if total(_SEQUENCES) <= SMALL_CORPUS:
        levels = build_levels(sequences.select("length", "key", "n", "total").toArrow())
    else:
        found = (sequences.where((F.col("length") == ORDER) & (F.col("n") >= total(_SEQUENCES) * SEQUENCE_SHARE))
                 .select("key", _hit_log().alias("log")).toArrow().sort_by("key"))
        often, often_logs = found["key"].to_numpy().view(np.uint64), found["log"].to_numpy()
    return Model(levels, often, often_logs, sequences, keys[order], frequent["n"].to_numpy()[order], total(_TEXTS),
                 total(_WORDS) + total(_TEXTS), (sums[_WORDS]["keys"] if _WORDS in sums else 0) + (total(_TEXTS) > 0),
                 words)


def _score(shared):
    """Score texts; words and byte sequences that aren't frequent are handed on to be looked up."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, often, often_logs, frequent, frequent_counts = shared.value
        hasher, row = ByteHasher(), TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch["text"]
            for a, b in slices(texts, 1 << 20):
                words = hasher.words(texts[a:b])
                at = _find(frequent, words.hashes)
                some = at >= 0
                logs = np.zeros(len(at))
                logs[some] = np.log10(frequent_counts[at[some]] + 0.5)
                known = np.r_[0, np.cumsum(some)][words.bounds]
                marked, ends = _marked(texts[a:b])
                scores, starts = np.zeros(b - a), np.r_[0, ends[:-1]]
                open_keys, open_places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for start, packed in _sequences(marked):
                    # Most sequences occur many times in a piece, and are looked up once.
                    distinct, place = np.unique(packed, return_inverse=True)
                    if levels:
                        chances = log_chances(levels, distinct)
                    else:
                        at = _find(often, distinct)
                        chances = np.r_[often_logs, 0.0][at]
                        missing = np.flatnonzero(((at < 0) & (distinct & np.uint64(0xFF) != _BEGIN))[place])
                        open_keys.append(packed[missing])
                        open_places.append(start + missing)
                    chances[distinct & np.uint64(0xFF) == _BEGIN] = 0
                    chances = chances[place]
                    sums = np.r_[0, np.cumsum(chances)]
                    scores += (sums[np.clip(ends - start, 0, len(packed))]
                               - sums[np.clip(starts - start, 0, len(packed))])
                rare = pa.ListArray.from_arrays((words.bounds - known).astype(np.int32),
                                                pa.array(words.hashes[~some].view(np.int64)))
                bounds = np.searchsorted(np.concatenate(open_places), np.r_[0, ends]).astype(np.int32)
                unsettled = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(open_keys).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][a:b], pa.array(row + np.arange(b - a)), pa.array(np.diff(words.bounds)),
                     pa.array(np.diff(known)), pa.array(np.diff(np.r_[0, np.cumsum(logs)][words.bounds])),
                     pa.array(scores), rare, unsettled],
                    ["id", "row", "n_words", "n_frequent", "frequent_log", "score", "rare", "sequences"])
                row += b - a

    return of_batches


def _by_length(steps: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    """Join on ``length`` and ``key``; the few short keys, which most rows share, are broadcast."""
    short = F.col("length") < 2
    return (steps.where(short).join(F.broadcast(table.where(short)), ["length", key], how)
            .unionByName(steps.where(~short).join(table.where(~short), ["length", key], how)))


def unseen_logs(keys: DataFrame, sequences: DataFrame) -> DataFrame:
    """``key`` and ``log`` of distinct full-length sequences that training never saw.

    The same sums as in ``log_chances``, by joins with the whole trie.
    """
    steps = saved(keys.select("key", F.explode(F.array(*(F.struct(
        F.lit(i).alias("length"), F.col("key").bitwiseAND((1 << 8 * (i + 1)) - 1).alias("sequence"))
        for i in range(ORDER + 1)))).alias("s")).select("key", "s.*")
        .withColumn("context", F.shiftrightunsigned("sequence", 8)), "steps")
    # How often the bytes that followed a context followed the next shorter one.
    shorter = sequences.select((F.col("length") + 1).alias("length"), F.col("key").alias("shorter"), F.col("n").alias("below"))
    contexts = saved(
        sequences.join(steps.select("length", "context").distinct(), ["length", "context"], "left_semi")
        .withColumn("shorter", F.expr("key & (shiftleft(1L, 8 * length) - 1)"))
        .join(shorter, ["length", "shorter"], "left").groupBy("length", "context")
        .agg(F.max("total").alias("total"), F.max("distinct").alias("distinct"), F.sum("below").alias("below")), "contexts")
    counts = sequences.select("length", F.col("key").alias("sequence"), "n")
    steps = _by_length(_by_length(steps, contexts, "context", "inner"), counts, "sequence", "left")
    own = Window.partitionBy("key")
    longest_first = own.orderBy(F.desc("length"))
    gone, number = (F.coalesce(F.lag(x).over(longest_first), F.lit(0)) for x in ("below", "distinct"))
    steps = steps.withColumns({"gone": gone, "number": number, "hit": F.max(F.when(F.col("n").isNotNull(), F.col("length"))).over(own)})
    whole = F.col("total") - F.col("gone")
    escape = F.when(whole > 0, F.log10(0.5 * (F.col("distinct") - F.col("number")) / whole)).otherwise(0.0)
    # A byte that training never saw is any but those seen and the one that marks a beginning.
    new = F.when(F.col("length") == 0, F.log10(255 - F.col("distinct"))).otherwise(0.0)
    return (steps.where(F.col("length") >= F.coalesce("hit", F.lit(0))).groupBy("key")
            .agg(F.sum(F.when(F.col("n").isNotNull(), _hit_log(F.col("gone"))).otherwise(escape - new)).alias("log")))


def _sequence_logs(scored: DataFrame, sequences: DataFrame) -> DataFrame:
    """The summed log10 probabilities (``sequence_log``) of each row's sequences that were left open."""
    seen = sequences.where(F.col("length") == ORDER).select("key", _hit_log().alias("log"))
    # One row for all sequences of a text that training saw, and one for each that it didn't.
    found = saved(scored.select("row", F.explode("sequences").alias("key")).join(seen, "key", "left")
                  .groupBy("row", F.when(F.col("log").isNull(), F.col("key")).alias("key"))
                  .agg(F.sum("log").alias("log"), F.count("*").alias("n")), "found")
    unseen = found.where("key IS NOT NULL").select("row", "key", "n")
    logs = unseen_logs(unseen.select("key").distinct(), sequences)
    return (found.where("key IS NULL").select("row", "log")
            .unionByName(unseen.join(logs, "key").select("row", (F.col("n") * F.col("log")).alias("log")))
            .groupBy("row").agg(F.sum("log").alias("sequence_log")))


def score_texts(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text as a whole; a null text is empty.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (word frequencies with half a count
    added) and ``score`` (the byte model), both as log10 probabilities.

    Frequent words and byte sequences are scored where the text is. Only rare ones are
    joined with the tables of counts, so no key of those joins is held by a large share
    of the rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(([tuple(x) for x in model.levels], model.often, model.often_logs, model.frequent, model.frequent_counts))
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    scored = saved(source.mapInArrow(_score(shared), f"""id {kind}, row bigint, n_words bigint, n_frequent bigint,
        frequent_log double, score double, rare array<bigint>, sequences array<bigint>"""), "scores")
    looked_up = (scored.select("row", F.explode("rare").alias("key")).join(model.counts, "key").groupBy("row")
                 .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 0.5)).alias("rare_log")))
    n_rare, tokens = F.coalesce("n_rare", F.lit(0)), F.col("n_words") + 1
    unknown = F.col("n_words") - F.col("n_frequent") - n_rare
    base = (F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0)) + unknown * F.lit(float(np.log10(0.5)))
            + float(np.log10(model.texts + 0.5)) - tokens * float(np.log10(model.tokens + 0.5 * (model.distinct + 1))))
    rows, score = scored.drop("rare", "sequences").join(looked_up, "row", "left"), F.col("score")
    if not model.levels:
        rows = rows.join(_sequence_logs(scored, model.sequences), "row", "left")
        score += F.coalesce("sequence_log", F.lit(0.0))
    return rows.select(
        F.col("id").alias(id_column), tokens.alias("n_tokens"),
        (F.col("n_frequent") + n_rare + int(model.texts > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), score.alias("score"))


def may_train() -> Column:
    """Whether the language model may learn from a document; the others are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 != 1


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_texts(docs, train(docs.where(may_train())))
    return scores.withColumn("held_out", ~may_train())
