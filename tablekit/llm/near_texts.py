"""Near-duplicate texts: fast similarity sketches, banding and exact verification.

Texts are compared as sets of word shingles. The sketch throws a set's shingles
into bins over several rounds, so that a text of any length fills every bin.
Texts that agree on all bins of a band are candidates. Most of a large group is
joined by comparing it with one member; the others are compared only if they share
a shingle that is rare among them. Candidates are linked only if their whole sets
are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.llm.tables import read_table, saved
from tablekit.llm.words import ByteHasher, Words, mix, slices
from tablekit.operators.sizing import can_broadcast

# 40 bands of 8 bins: sets of similarity 0.8 miss all bands once in 1,500 times, and sets of 0.4, such
# as short texts with a common passage, meet in one band once in 40 times.
BANDS, BAND_BINS = 40, 8
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The distinct shingles of ``size`` words of every text, as sorted hashes.

    A shorter text is one shingle; a text without words has none.
    """
    hashes, bounds = words.hashes, words.bounds
    factors = mix(np.arange(size, dtype=np.uint64)) | np.uint64(1)
    count = max(len(hashes) - size + 1, 0)
    shingles = mix(reduce(np.add, (hashes[i:i + count] * f for i, f in enumerate(factors)))) \
        if count else hashes[:0]
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            sets.append(np.unique(shingles[a:b - size + 1]))
        elif b > a:
            sets.append(mix((hashes[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(hashes[:0])
    return sets


def sketches(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """A sketch of ``bins`` values per set; two sets agree on a bin as often as they are similar.

    In each round every element falls into one bin by its hash, and a bin keeps
    the smallest hash of the first round that reached it. A last series of rounds
    puts all elements into one bin after the other, so none stays empty. Sets
    leave as soon as they are full. An empty set has no sketch: all its bins hold
    the largest value.
    """
    table = np.full((len(sets), bins), _EMPTY)
    values = np.concatenate([*sets, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * bins):
        if not len(values):
            break
        drawn = mix(values ^ mix(np.array([turn], np.uint64)))
        bin_ = (drawn & np.uint64(0xFFFFFFFF)) % np.uint64(bins) if turn < bins else turn - bins
        np.minimum.at(table.reshape(-1), owner * bins + np.asarray(bin_).astype(np.int64),
                      (np.uint64(turn) << np.uint64(32)) | (drawn >> np.uint64(32)))
        open_ = (table == _EMPTY).any(axis=1)[owner]
        values, owner = values[open_], owner[open_]
    return table


def describe_sets(text: Column, shingle_words: int) -> Column:
    """Size, fingerprint and band keys of every text's shingle set."""
    hasher = ByteHasher()

    @F.arrow_udf("size bigint, sum_print bigint, xor_print bigint, bands array<bigint>")
    def describe(texts: pa.Array) -> pa.Array:
        chunks = [describe_slice(texts[a:b]) for a, b in slices(texts)]
        return pa.concat_arrays(chunks) if chunks else describe_slice(texts)

    def describe_slice(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(hasher.words(texts), shingle_words)
        table = sketches(sets, BANDS * BAND_BINS)
        table = table.reshape(len(sets), BANDS, BAND_BINS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), table.shape[:2])
        for i in range(BAND_BINS):
            keys = mix(keys ^ table[:, :, i])
        mixed = [mix(s) for s in sets]
        longs = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
        bands = pa.ListArray.from_arrays((np.arange(len(sets) + 1) * BANDS).astype(np.int32), longs(keys.reshape(-1)))
        return pa.StructArray.from_arrays(
            [pa.array([len(s) for s in sets], pa.int64()),
             longs([m.sum(dtype=np.uint64) for m in mixed]),
             longs([np.bitwise_xor.reduce(m) for m in mixed]), bands],
            ["size", "sum_print", "xor_print", "bands"])

    return describe(text)


def shingle_bytes(text: Column, shingle_words: int) -> Column:
    """Every text's shingle set as sorted 64-bit hashes in a binary value."""
    hasher = ByteHasher()

    @F.arrow_udf("binary")
    def as_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for a, b in slices(texts):
                yield pa.array([s.tobytes() for s in shingle_sets(hasher.words(texts[a:b]), shingle_words)], pa.binary())

    return as_bytes(text)


def shingle_list(text: Column, shingle_words: int) -> Column:
    """Every text's shingle set as an array of sorted 64-bit hashes."""
    hasher = ByteHasher()

    @F.arrow_udf("array<bigint>")
    def as_list(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for a, b in slices(texts):
                yield pa.array([s.view(np.int64) for s in shingle_sets(hasher.words(texts[a:b]), shingle_words)],
                               pa.list_(pa.int64()))

    return as_list(text)


def _similar(left: Column, right: Column, percent: int) -> Column:
    @F.arrow_udf("boolean")
    def similar(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(lefts, rights):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            small, large = sorted((a, b), key=len)
            place = np.minimum(np.searchsorted(large, small), len(large) - 1)
            shared = int((large[place] == small).sum())
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    return similar(left, right)


def _with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts with these ids. Texts are shuffled only if the ids are too many to broadcast."""
    ids = saved(ids.distinct(), "candidates")
    return texts.join(F.broadcast(ids) if can_broadcast(ids.count(), ids.schema) else ids, "id", "left_semi")


class _Verifier:
    """Checks candidate pairs of ids on the whole shingle sets of their texts."""

    def __init__(self, texts: DataFrame, shingle_words: int, percent: int):
        self.texts, self.shingle_words, self.percent = texts, shingle_words, percent

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` that are similar enough. Only their texts are shuffled."""
        pairs = saved(pairs, "candidates")
        texts = _with_ids(self.texts, pairs.select(F.explode(F.array("a", "b")).alias("id")))
        sets = saved(texts.select("id", shingle_bytes(F.col("text"), self.shingle_words).alias("set")), "sets")
        both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b"))
        return saved(both.where(_similar(F.col("set_a"), F.col("set_b"), self.percent))
                     .select("a", "b"), "links")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts whose shingle sets share at least ``percent`` of their union.

    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (true for that id's row).
    A null or empty text has no shingles and links with nothing. Rows that repeat
    an id count as one document with several texts. Other columns are not read.

    Equal sets become one class first. In each bucket of a band, all members are
    compared with the one of smallest id, which joins most of a large group at the
    cost of one comparison each. Texts still apart from others in a bucket are then
    dealt by their rarest shingles, of which similar texts share one at least. Among
    those that share one, the most central text meets all others, and what remains in
    separate components is compared in full. So every candidate pair is verified,
    already joined, or too different by the places of its shared shingles.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sets = saved(rows.select("id", describe_sets(F.col("text"), shingle_words).alias("s"))
                 .select("id", "s.*"), "sketches")
    prints = ["size", "sum_print", "xor_print"]
    classes = saved(sets.where("size > 0").groupBy(*prints)
                    .agg(F.min("id").alias("first_id"), F.first("bands").alias("bands")), "classes")
    members = classes.select(F.col("first_id").alias("id"), "size", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = saved(members.join(shared.drop("n"), "bucket"), "buckets")
    hub_sizes = members.where("id = hub").select("bucket", F.col("size").alias("hub_size"))
    verifier = _Verifier(rows, shingle_words, percent)
    near = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * percent
    starred = (members.where("id != hub").join(hub_sizes, "bucket").where(near("size", "hub_size"))
               .select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct())
    links = verifier.links(starred)
    joined = connected_components(links)
    rare = saved(_rare_shingles(rows, _apart(members, joined).select("id"), shingle_words, percent), "rare")
    for pairs in (_pairs_with_central, _pairs_apart):
        links = links.unionByName(verifier.links(pairs(_apart(rare, joined), percent)))
        joined = connected_components(links)
    found = (classes.drop("bands").join(joined.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select(*prints, F.coalesce("component", "first_id").alias("component")))
    component = F.coalesce("component", "id")
    return sets.drop("bands").join(found, prints, "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _apart(members: DataFrame, joined: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with their own and the bucket's largest one."""
    placed = saved(members.join(joined.withColumnRenamed("node", "id"), "id", "left")
                   .withColumn("component", F.coalesce("component", "id")), "buckets")
    counts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = (counts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"),
                                            F.count("*").alias("parts"))
               .where("parts > 1").select("bucket", F.col("top.component").alias("main")))
    return saved(placed.join(largest, "bucket"), "buckets")


def _rare_shingles(texts: DataFrame, ids: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rarest shingles of the texts with these ids, as buckets.

    Shingles are ordered from rare to common among these texts; ``place`` counts those
    of a text that come before. Where two sets are similar enough, the first shingle
    they share has at least ``percent`` of either set from its place on, so later
    shingles are left out, as are those of one text alone.
    """
    # Saved first: Spark drops empty arrays before an explosion, and would compute the sets of all texts for that.
    sets = saved(_with_ids(texts, ids).select("id", shingle_list(F.col("text"), shingle_words).alias("set")), "sets")
    # The hash comes before the explosion too, or it would be taken anew for every shingle.
    sets = saved(sets.distinct().select("id", "set", F.xxhash64("set").alias("print"), F.size("set").alias("size"))
                 .select("id", "print", "size", F.explode("set").alias("bucket")), "shingles")
    shared = saved(sets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shingles")
    own = Window.partitionBy("id", "print")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "bucket")) - 1
    return (sets.join(shared, "bucket").select("bucket", "id", "size", place.alias("place"))
            .where((F.col("size") - F.col("place")) * 100 >= F.col("size") * percent))


def _may_be_similar(percent: int) -> Column:
    """Whether two sets can be similar enough if the shingle they meet at is the first they share."""
    most_shared = F.least(F.col("size") - F.col("place"), F.col("size_a") - F.col("place_a"))
    return (F.col("component") != F.col("component_a")) & (
        most_shared * (100 + percent) >= (F.col("size") + F.col("size_a")) * percent)


def _pairs_with_central(members: DataFrame, percent: int) -> DataFrame:
    """Every member of a bucket with the one that has the fewest rarer shingles, so the fewest of its own."""
    central = members.groupBy("bucket").agg(F.min(F.struct("place", "id", "size", "component")).alias("c")).select(
        "bucket", *(F.col(f"c.{name}").alias(f"{name}_a") for name in ("place", "id", "size", "component")))
    return _pairs(members.join(central, "bucket").where(_may_be_similar(percent)))


def _pairs_apart(members: DataFrame, percent: int) -> DataFrame:
    """Pairs in one bucket whose components differ.

    The members outside a bucket's largest component meet all others, so members of
    the largest component are never paired with each other.
    """
    rest = members.where("component != main").select(
        "bucket", *(F.col(name).alias(f"{name}_a") for name in ("place", "id", "size", "component")))
    return _pairs(rest.join(members, "bucket").where(
        _may_be_similar(percent) & ((F.col("component") == F.col("main")) | (F.col("id_a") < F.col("id")))))


def _pairs(met: DataFrame) -> DataFrame:
    return met.select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).distinct()


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
