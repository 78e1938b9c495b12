"""Byte-pair encoding of whole texts, and decoding, with a published vocabulary file.

The vocabulary marks word ends, lower-cases text and drops white space. Ids are
those of the library the file was made for.
"""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.tables import read_table
from tablekit.llm.words import slices

# Characters with the Unicode property White_Space, for use inside a character class.
_SPACES = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                            0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_SEPARATORS = regex.compile("[\x1c-\x1f]")
# Distinct words whose ids a task remembers before it starts afresh.
_REMEMBERED = 400_000


class Vocabulary:
    """A vocabulary file of the ``tokenizers`` library: BPE with word ends over byte symbols."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("the vocabulary is not a BPE model with word ends")
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(self.ids[a] << 32) + self.ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        words = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        self.words = regex.compile(words.replace(r"\s", _SPACES))
        self.chunks = regex.compile(f"[^{_SPACES}]+")
        symbols = byte_symbols()
        self.byte_ids = [self.ids[s] for s in symbols]
        self.last_byte_ids = [self.ids[s + self.word_end] for s in symbols]

    def strings(self) -> list[str]:
        """The string of every id, in id order."""
        table = {i: s for s, i in {**self.ids, **self.special}.items()}
        return [table.get(i, "") for i in range(max(table) + 1)]


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


def merge_symbols(symbols: list[int], merges: dict[int, int], merged: list[int]) -> list[int]:
    """Merge neighbouring symbols, always the pair of lowest rank, leftmost first.

    ``merges`` gives the rank of a pair (left id times 2**32 plus right id) and
    ``merged`` the id made by each rank. The symbols form a doubly linked list. A
    heap holds the candidate pairs by rank and place; an entry is stale, and
    skipped, once the pair at its place has another rank.
    """
    size, rank_of = len(symbols), merges.get
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    ranks = [rank_of((a << 32) + b, -1) for a, b in zip(symbols, symbols[1:])] + [-1]
    heap = [rank * size + i for i, rank in enumerate(ranks) if rank >= 0]
    heapq.heapify(heap)
    while heap:
        rank, left = divmod(heapq.heappop(heap), size)
        if ranks[left] != rank:
            continue
        right = after[left]
        symbols[left], symbols[right], ranks[right] = merged[rank], -1, -1
        after[left] = following = after[right]
        previous = before[left]
        if following < size:
            before[following] = left
            ranks[left] = found = rank_of((symbols[left] << 32) + symbols[following], -1)
            if found >= 0:
                heapq.heappush(heap, found * size + left)
        else:
            ranks[left] = -1
        if previous >= 0:
            ranks[previous] = found = rank_of((symbols[previous] << 32) + symbols[left], -1)
            if found >= 0:
                heapq.heappush(heap, found * size + previous)
    return [s for s in symbols if s >= 0]


class _WordIds(dict):
    """Ids of a run of text without white space, as little-endian bytes; computed when first seen."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.parts: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
            self.parts.clear()
        found = b"".join([self.part(p) for p in self.vocabulary.words.findall(chunk)])
        self[chunk] = found
        return found

    def part(self, word: str) -> bytes:
        ids = self.parts.get(word)
        if ids is None:
            v = self.vocabulary
            data = word.encode()
            symbols = [v.byte_ids[b] for b in data]
            symbols[-1] = v.last_byte_ids[data[-1]]
            ids = merge_symbols(symbols, v.merges, v.merged)
            ids = self.parts[word] = struct.pack(f"<{len(ids)}i", *ids)
        return ids


class Encoder:
    """Encodes texts; strings of special tokens inside a text become those tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known = _WordIds(vocabulary)
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian 32-bit integers."""
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        parts = self.special.split(text)
        return b"".join([np.int32(self.vocabulary.special[p]).astype("<i4").tobytes() if i % 2
                         else self._plain(p) for i, p in enumerate(parts)])

    def _plain(self, text: str) -> bytes:
        # Characters are lower-cased one by one, so a capital sigma never becomes a final one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # str.split also splits at the separators U+001C to U+001F, which are not white space here.
        chunks = self.vocabulary.chunks.findall(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.known.__getitem__, chunks))


def read_vocabulary(path: str | None = None) -> str:
    """The content of a vocabulary file; by default ``word_bpe_49k.json`` in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encode_batch(texts: pa.Array, encoder: Encoder) -> pa.Array:
    ids = [encoder.encode(t.as_py() or "") for t in texts]
    offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), "<i4"))


def _decode_batch(batch: pa.Array, strings: pa.Array) -> pa.Array:
    kept = pc.is_valid(batch)
    lists = pc.fill_null(batch, pa.scalar([], batch.type))
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
    found = pa.ListArray.from_arrays(offsets, strings.take(pc.list_flatten(lists)))
    return pc.if_else(kept, pc.binary_join(found, " "), None)


def _encode_and_decode(batches: Iterator[pa.Array], vocabulary: Vocabulary) -> Iterator[pa.Array]:
    """Ids and decoded texts of about a megabyte of text at a time.

    They take several times the text's size, in this process and in the one that receives them.
    """
    encoder, strings = Encoder(vocabulary), pa.array(vocabulary.strings())
    for texts in batches:
        for a, b in slices(texts):
            ids = _encode_batch(texts[a:b], encoder)
            yield pa.StructArray.from_arrays([ids, _decode_batch(ids, strings)], ["ids", "decoded"])


def encode(text: Column, spark: SparkSession, vocabulary: str) -> Column:
    """Token ids of every text as an array; a null or empty text gives an empty array.

    ``vocabulary`` is the file's content (about 2 MB), broadcast once per executor.
    """
    shared = spark.sparkContext.broadcast(vocabulary)
    made: list[Encoder] = []

    @F.arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Encoder(Vocabulary(shared.value)))
        return _encode_batch(texts, made[0])

    return encode_batch(text)


def decode(ids: Column, spark: SparkSession, vocabulary: str) -> Column:
    """The vocabulary strings of an array of token ids, joined by spaces; null gives null."""
    shared = spark.sparkContext.broadcast(vocabulary)
    made: list[pa.Array] = []

    @F.arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        if not made:
            made.append(pa.array(Vocabulary(shared.value).strings()))
        return _decode_batch(batch, made[0])

    return decode_batch(ids)


def encode_and_decode(text: Column, spark: SparkSession, vocabulary: str) -> Column:
    """A struct of ``ids``, as ``encode`` gives them, and ``decoded``, as ``decode`` reads them back.

    Where both are wanted, ``decode(encode(text))`` beside ``encode(text)`` would encode
    every text twice: Spark computes the ids anew within the outer function.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_and_decode(batches, Vocabulary(shared.value))

    return encode_and_decode_batches(text)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and decoded text."""
    return token_digests(read_table(spark, data_dir, "documents"), vocabulary_path)


def token_digests(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every row of ``docs``."""
    spark, vocabulary = docs.sparkSession, read_vocabulary(vocabulary_path)
    tokens = docs.select("doc_id", encode_and_decode(F.col("text"), spark, vocabulary).alias("t"))
    return tokens.select("doc_id", "t.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
