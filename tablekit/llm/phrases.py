"""Phrase mining by Toivonen's method: a sample proposes, full passes count exactly.

Frequent phrases of a sample are proposals. A full pass then counts every proposal
and the negative border: each phrase that was not proposed but whose parts one word
shorter all were. A border phrase that turns out frequent may belong to longer
frequent phrases that were not counted. It joins the proposals, and another pass
counts what that adds, until no such phrase is left.

The proposals are held as a bit table of at most 16 MB. Two phrases may share a bit,
so the table can only cause more to be counted, never less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.tables import read_table, saved
from tablekit.llm.words import ByteHasher, mix, slices, text_bytes

BLANKS = b"\t "
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# Bits of the table of proposals: this many for each phrase of the sample, within bounds.
_BITS_PER_PHRASE = 32
_TABLE_BITS = (1 << 16, 1 << 27)

# A phrase is the 64-bit hashes of its words, end to end, eight bytes each.
_COUNT_SCHEMA = "lang string, phrase binary, count bigint, word string"


def _language_keys(langs: pa.Array) -> np.ndarray:
    """A 64-bit key for each row's language."""
    coded = langs.dictionary_encode()
    names = ByteHasher(b"").words(coded.dictionary)
    keys = np.zeros(len(coded.dictionary) + 1, np.uint64)
    keys[:-1][np.diff(names.bounds) > 0] = names.hashes
    return mix(keys[coded.indices.to_numpy()])


def _longer(keys: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Keys of phrases that are longer by one word."""
    return mix(keys * np.uint64(3) + next_words)


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set; an empty table stands for one with every bit set."""
    if not len(table):
        return np.ones(len(keys), bool)
    bits = keys % np.uint64(64 * len(table))
    return (table[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)


def _word_strings(data: np.ndarray, separator: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The lower-cased words that begin at ``starts``; each ends at a separator or at its text's end."""
    stops = np.flatnonzero(separator[data])
    after = np.searchsorted(stops, starts)
    found = np.minimum(np.r_[stops, len(data)][after], ends)
    # Only ASCII letters change case, and bytes.lower changes no others.
    return [data[a:b].tobytes().lower().decode() for a, b in zip(starts, found)]


def _count(longest: int, proposals: Broadcast, counted: Broadcast | None):
    """Count the phrases that ``proposals`` calls for and that a pass with ``counted`` did not count."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, piece_end = ByteHasher(BLANKS + PIECE_ENDS), np.zeros(256, bool)
        piece_end[list(PIECE_ENDS)] = True
        for batch in batches:
            for a, b in slices(batch["text"], 8 << 20):
                yield from of_texts(hasher, piece_end, batch["text"][a:b], batch["lang"][a:b])

    def of_texts(hasher, piece_end, texts, langs) -> Iterator[pa.RecordBatch]:
        words = hasher.words(texts)
        if not len(words.starts):
            return
        text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        piece = np.cumsum(piece_end[words.data], dtype=np.int32)[words.starts] + text
        keys = [_longer(_language_keys(langs)[text], words.hashes)]
        if counted is None:
            _, first, counts = np.unique(keys[0], return_index=True, return_counts=True)
            _, offsets = text_bytes(texts)
            strings = _word_strings(words.data, hasher.is_separator, words.starts[first], offsets[text[first] + 1])
            yield _batch(langs.take(pa.array(text[first])), words.hashes[first, None], counts, strings)
            # The phrase without words counts all words of a language.
            totals = pc.value_counts(langs.take(pa.array(text)))
            yield _batch(totals.field("values"), np.empty((len(totals), 0), np.uint64),
                         totals.field("counts").to_numpy(), None)
        for size in range(2, longest + 1):
            shorter = keys[-1]
            keys.append(_longer(shorter[:-1], words.hashes[size - 1:]))
            if not len(keys[-1]):
                return
            wanted = piece[:len(keys[-1])] == piece[size - 1:]
            hit = _has(proposals.value, shorter)
            wanted &= hit[:-1] & hit[1:]
            if counted is not None:
                hit = _has(counted.value, shorter)
                wanted &= ~(hit[:-1] & hit[1:])
            places = np.flatnonzero(wanted)
            _, first, counts = np.unique(keys[-1][places], return_index=True, return_counts=True)
            first = places[first]
            yield _batch(langs.take(pa.array(text[first])), words.hashes[first[:, None] + np.arange(size)], counts, None)

    return of_batches


def _batch(langs: pa.Array, hashes: np.ndarray, counts: np.ndarray, strings: list[str] | None) -> pa.RecordBatch:
    offsets = np.arange(len(hashes) + 1, dtype=np.int32) * np.int32(8 * hashes.shape[1])
    phrases = pa.Array.from_buffers(pa.binary(), len(hashes), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(hashes, "<u8").tobytes())])
    names = pa.array(strings, pa.string()) if strings is not None else pa.nulls(len(hashes), pa.string())
    return pa.RecordBatch.from_arrays([langs.cast(pa.string()), phrases, pa.array(counts, pa.int64()), names],
                                      ["lang", "phrase", "count", "word"])


def _missing_bits(table: np.ndarray):
    """The bits of phrases that ``table`` lacks, as a place in the table and a 64-bit mask."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["phrase"]).to_numpy() // 8
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                words = np.frombuffer(b"".join(part["phrase"].to_pylist()), "<u8").reshape(-1, size)
                keys = _language_keys(part["lang"])
                for column in words.T:
                    keys = _longer(keys, column)
                bits = keys[~_has(table, keys)] % np.uint64(64 * len(table))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((bits >> np.uint64(6)).astype(np.int64)),
                     pa.array((np.uint64(1) << (bits & np.uint64(63))).view(np.int64))], ["place", "mask"])

    return of_batches


def _with_phrases(table: np.ndarray, phrases: DataFrame) -> np.ndarray | None:
    """``table`` with the bits of ``phrases`` set, or None if it has them all."""
    new = (phrases.select("lang", "phrase").mapInArrow(_missing_bits(table), "place bigint, mask bigint")
           .groupBy("place").agg(F.bit_or("mask").alias("mask")).toArrow())
    if not len(new):
        return None
    table = table.copy()
    table[new["place"].to_numpy()] |= new["mask"].to_numpy().view(np.uint64)
    return table


def frequent_phrases(docs: DataFrame, longest: int = 3, min_count: int = 10, sample: float = 0.1) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``min_count`` times in their language.

    ``docs`` has columns ``lang`` and ``text``. Returns ``lang``, ``phrase`` (its
    words' hashes), ``count`` and, for single words, ``word``. The empty phrase
    counts all words of a language. ``sample`` is the share of documents that
    propose; it affects the number of passes and not the result.
    """
    spark = docs.sparkSession

    def totals(source: DataFrame, size: int, least: int, *tables) -> DataFrame:
        return (source.mapInArrow(_count(size, *tables), _COUNT_SCHEMA).groupBy("lang", "phrase", "word")
                .agg(F.sum("count").alias("count")).where(F.col("count") >= least))

    size = F.octet_length("phrase") / 8
    proposes = size.between(1, longest - 1)
    everything = spark.sparkContext.broadcast(np.empty(0, np.uint64))
    proposed = saved(totals(docs.sample(sample, seed=7), longest - 1, max(2, int(min_count * sample)),
                            everything, None).where(proposes), "proposals")
    low, high = _TABLE_BITS
    bits = min(max(1 << (_BITS_PER_PHRASE * proposed.count()).bit_length(), low), high)
    empty = np.zeros(bits // 64, np.uint64)
    table = _with_phrases(empty, proposed)
    table = empty if table is None else table
    found, counted = None, None
    while table is not None:
        proposals = spark.sparkContext.broadcast(table)
        new = saved(totals(docs, longest, min_count, proposals, counted), "phrases")
        found = new if found is None else found.unionByName(new)
        counted, table = proposals, _with_phrases(table, new.where(proposes))
    return found


def collocations(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = 3,
                 min_count: int = 10, absorbed: int = 50, per_language: int = 2000) -> DataFrame:
    """The phrases of each language whose parts occur together most strongly.

    Words are split at spaces and tabs, with A-Z lower-cased; phrases do not cross
    ``.,;:!?`` or line ends. A phrase of 2 to ``longest`` words that occurs ``a >=
    min_count`` times is cut in two parts, occurring ``l`` and ``r`` times, where
    ``score = floor(1000000 * a * a / (l * r))`` is lowest (the first such cut). A phrase
    is dropped if a longer one contains it and occurs at least ``absorbed`` percent as
    often. Returns the first ``per_language`` by score, count and phrase: ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    A null language counts as ``und``. Null and empty texts have no words, repeated
    rows count each time, and a table without frequent phrases gives an empty result.
    """
    found = frequent_phrases(docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"),
                                         F.col(text_column).alias("text")), longest, min_count)
    size = (F.octet_length("phrase") / 8).cast("int")
    counts = found.select("lang", "phrase", "count")
    longer = counts.where(size >= 2).withColumn("size", size)

    def words(first, count):
        return F.substring("phrase", first * 8 + 1, count * 8)

    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", F.col("count").alias("a"), "k", words(F.lit(0), F.col("k")).alias("left"),
        words(F.col("k"), F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    # Decimals hold the products, which may pass 64 bits.
    exact = F.expr("CAST((1000000 * CAST(a AS DECIMAL(16, 0)) * CAST(a AS DECIMAL(16, 0)))"
                   " DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0))) AS BIGINT)")
    scored = (cuts.withColumn("score", exact).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))

    inner = (longer.where("size > 2")
             .select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("part"))).alias("first"))
             .groupBy("lang", words(F.col("first"), F.col("part")).alias("phrase"))
             .agg(F.max("count").alias("within")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("within") < absorbed * F.col("a"), F.lit(True))))

    # Ties stay until the words are known, as they decide between them.
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = kept.withColumn("rank", F.rank().over(strongest)).where(F.col("rank") <= per_language).drop("rank")
    names = found.where(size == 1).groupBy(F.col("phrase").alias("hash")).agg(F.min("word").alias("word"))
    spelled = (first.select("*", F.posexplode(F.sequence(F.lit(0), size - 1)).alias("place", "_at"))
               .withColumn("hash", words(F.col("place"), F.lit(1))).join(names, "hash")
               .groupBy("lang", "phrase", "a", "l", "r", "score")
               .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
               .withColumn("phrase", F.concat_ws(" ", "words.word")))
    n = counts.where(size == 0).select("lang", F.col("count").alias("n"))
    return (spelled.withColumn("rank", F.row_number().over(strongest.orderBy(F.desc("score"), F.desc("a"), "phrase")))
            .where(F.col("rank") <= per_language).join(F.broadcast(n), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
