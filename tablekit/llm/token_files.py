"""Token ids in files that give access to any single token without decoding its neighbours.

Ids are stored as directly addressable codes. An id is split into chunks of bits.
The first level holds the low chunk of every id and a bitmap of the ids that
continue; the next level holds the next chunk of those, and so on. A directory of
counts finds an id's place on the next level from its place on this one. Common
tokens have low ids and so take one chunk.

A folder of such files is a Parquet table with one encoded segment per row. Spark
commits it, so a lost executor or a repeated task leaves neither gaps nor copies.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.bpe import byte_symbols
from tablekit.llm.tables import read_table
from tablekit.llm.words import slices
from tablekit.operators.positions import range_sorted
from tablekit.session import work_dir

# Bits of an id held by each level; together they must cover 32 bits.
LEVEL_BITS = (12, 4, 16)
# Bits of a continuation bitmap that share one entry of its directory of counts.
_RANK_BITS = 512
# Where a byte-level vocabulary never joins characters: before a single space between words.
_CUT = re.compile(r"(?<=\S)(?= \S)")
# Words of ASCII and accented Latin letters, whose classes are the same in every version of Unicode, and
# the parts into which byte-level vocabularies split them.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PLAIN = re.compile(f"[\n!-~{_LATIN}]+")
_PARTS = re.compile(rf"'(?:[sdmt]|ll|ve|re)| ?[{_LATIN}]+| ?[0-9]+| ?[^\s0-9{_LATIN}]+|\s+(?!\S)|\s+")
# Byte-level vocabularies spell each byte as one character. A zero byte, which plain words don't have, separates parts.
_SPELLING = dict(enumerate(byte_symbols())) | {0: " "}
# Words whose ids an encoder remembers before those not used for longest make room.
_REMEMBERED = 400_000
# Parts of words that it remembers before it starts afresh. They are shorter, and most new words consist of them.
_REMEMBERED_PARTS = 1_000_000
_HEADER = "<4sIQ"  # mark, number of levels, number of ids
_LEVEL = "<IQ"  # bits of a chunk, number of chunks
_MARK = b"DAC1"

SEGMENT_SCHEMA = ("part int, segment int, part_start bigint, n_ids bigint, doc_ids array<bigint>, "
                  "doc_sizes array<bigint>, codes binary")


def encode_ids(ids: np.ndarray, level_bits: tuple[int, ...] = LEVEL_BITS) -> bytes:
    """Directly addressable codes of unsigned 32-bit ids."""
    if sum(level_bits) < 32:
        raise ValueError(f"the levels hold {sum(level_bits)} bits, and ids have 32")
    rest, levels = ids.astype(np.uint64), []
    for bits in level_bits:
        more = rest >> np.uint64(bits) > 0
        counts = np.add.reduceat(more, np.arange(0, len(more), _RANK_BITS), dtype=np.int64) if len(more) else []
        chunks = np.unpackbits(rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)], axis=1,
                               count=bits, bitorder="little")
        levels.append(b"".join([struct.pack(_LEVEL, bits, len(rest)),
                                np.cumsum([0, *counts]).astype("<u8").tobytes(),
                                np.packbits(more, bitorder="little").tobytes(),
                                np.packbits(chunks, bitorder="little").tobytes()]))
        rest = rest[more] >> np.uint64(bits)
        if not len(rest):
            break
    return struct.pack(_HEADER, _MARK, len(levels), len(ids)) + b"".join(levels)


class TokenCodes:
    """Encoded ids, read in place: ``codes[i]`` is one id and ``codes[a:b]`` an array of ids."""

    def __init__(self, data: bytes):
        mark, levels, self.size = struct.unpack_from(_HEADER, data)
        if mark != _MARK:
            raise ValueError("the data are not directly addressable codes")
        self.levels, place = [], struct.calcsize(_HEADER)
        for _ in range(levels):
            bits, count = struct.unpack_from(_LEVEL, data, place)
            place += struct.calcsize(_LEVEL)
            parts = []
            for kind, length in (("<u8", -(-count // _RANK_BITS) + 1), ("u1", -(-count // 8)),
                                 ("u1", -(-count * bits // 8))):
                parts.append(np.frombuffer(data, kind, length, place))
                place += parts[-1].nbytes
            self.levels.append((bits, *parts))

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, which: int | slice) -> int | np.ndarray:
        if isinstance(which, slice):
            start, stop, step = which.indices(self.size)
            if step != 1:
                raise ValueError("token ranges have no step")
            return self._range(0, start, max(start, stop)).astype(np.uint32)
        if not -self.size <= which < self.size:
            raise IndexError(which)
        place = which % self.size
        return int(self._range(0, place, place + 1)[0])

    def _range(self, level: int, start: int, stop: int) -> np.ndarray:
        """Ids of a range from ``level`` up; those that continue are a range of the next level too."""
        bits, _, more, chunks = self.levels[level]
        digits = _bits(chunks, start * bits, stop * bits).reshape(-1, bits)
        ids = np.zeros((len(digits), 8), np.uint8)
        ids[:, :-(-bits // 8)] = np.packbits(digits, axis=1, bitorder="little")
        ids = ids.view("<u8")[:, 0]
        continues = _bits(more, start, stop).astype(bool)
        if continues.any():
            first = self._rank(level, start)
            higher = self._range(level + 1, first, first + int(continues.sum()))
            ids[continues] |= higher << np.uint64(bits)
        return ids

    def _rank(self, level: int, place: int) -> int:
        """How many ids before ``place`` continue on the next level."""
        _, counts, more, _ = self.levels[level]
        entry = place // _RANK_BITS
        return int(counts[entry]) + int(_bits(more, entry * _RANK_BITS, place).sum())


def _bits(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    first = start // 8
    return np.unpackbits(data[first:-(-stop // 8)], bitorder="little")[start - first * 8:stop - first * 8]


class _Encoder:
    """The library's ids of whole texts, asking it once for each word that repeats.

    Byte-level vocabularies never join a character with a space after it, so texts
    are cut there. With other vocabularies whole texts go to the library.
    """

    def __init__(self, vocabulary: str):
        # Spark's tasks are the parallel units; the library's own threads would compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(vocabulary)
        splits = spec["pre_tokenizer"] or {}
        self.spaced = (spec["normalizer"] is None and splits.get("type") == "ByteLevel"
                  and not splits["add_prefix_space"] and splits.get("use_regex", True)
                  and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]))
        # Every symbol of a byte-level vocabulary stands for one byte.
        sizes = {i: len(s) for s, i in spec["model"]["vocab"].items()}
        sizes |= {t["id"]: len(t["content"].encode()) for t in spec["added_tokens"]}
        self.id_bytes = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
        # Ids of words: those used lately, and those used before.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Parts of words recur in new words. The library's model gets them ready split, which spares most of its work.
        self.parts: dict[str, bytes] = {}
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.model = Tokenizer(self.library.model)
        self.model.pre_tokenizer = CharDelimiterSplit(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as 32-bit integers."""
        if not self.spaced:
            return self._whole(texts)
        parts = [t.split(" ") for t in texts]
        words = chain.from_iterable(text[1:] for text in parts)
        new = set(filterfalse(self.known.__contains__, words))
        if len(self.known) + len(new) > _REMEMBERED:
            self.known, self.older = {}, self.known
            new = set(chain.from_iterable(text[1:] for text in parts))
        again = new & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        new = new.difference(again)
        # White space beside a space belongs to the same token, so no text is cut there.
        unfit = {p for p in new if not p or p[0].isspace() or p[-1].isspace()}
        self._learn([p for p in new if p not in unfit])
        cuts = [_CUT.split(t) if words[0][-1:].isspace() or unfit and not unfit.isdisjoint(words[1:]) else None
                for t, words in zip(texts, parts)]
        alone = {words[0] for words in parts} | {p for cut in cuts if cut for p in cut if p[1:] not in self.known}
        alone |= {cut[0] for cut in cuts if cut}
        apart = dict(zip(alone, self._whole(list(alone))))
        known = self.known.__getitem__
        return [apart[words[0]] + b"".join(map(known, words[1:])) if cut is None
                else apart[cut[0]] + b"".join([apart[p] if p in apart else known(p[1:]) for p in cut[1:]])
                for words, cut in zip(parts, cuts)]

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of many words, each after a space, to those known."""
        plain = [w for w in words if _PLAIN.fullmatch(w)]
        text = " ".join(plain)
        for token in self.added:
            if token in text:
                plain = [w for w in plain if token not in w]
        if plain:
            parts = _PARTS.findall(" " + " ".join(plain))
            if len(self.parts) > _REMEMBERED_PARTS:
                self.parts = {}
            new = list(set(parts).difference(self.parts))
            if new:
                spelt = "\0".join(new).encode().decode("latin-1").translate(_SPELLING)
                ids = self.model.encode_batch_fast([spelt], add_special_tokens=False)[0].ids
                self.parts.update(self._apart(new, [len(p) for p in spelt.split(" ")], np.array(ids, np.uint32)))
            ids = np.frombuffer(b"".join(map(self.parts.__getitem__, parts)), np.uint32)
            self.known.update(self._apart(plain, [len(w.encode()) + 1 for w in plain], ids))
        if len(plain) < len(words):
            rest = list(set(words).difference(plain))
            ids = np.frombuffer(self._whole([" " + " ".join(rest)])[0], np.uint32)
            self.known.update(self._apart(rest, [len(w.encode()) + 1 for w in rest], ids))

    def _apart(self, texts: list[str], sizes: list[int], ids: np.ndarray) -> Iterator[tuple[str, bytes]]:
        """Each text with its own ids, told apart by the bytes that each id covers."""
        ends = (np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum(sizes)) * 4 + 4).tolist()
        data = ids.tobytes()
        return zip(texts, [data[a:b] for a, b in zip([0, *ends], ends)])


def _segments(shared: Broadcast[dict], end_id: int, segment_ids: int):
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker keeps its copy of a broadcast value, so its next task knows the words of this one.
        own = shared.value
        if "encoder" not in own:
            own["encoder"] = _Encoder(own["vocabulary"])
        encoder, end = own["encoder"], np.uint32(end_id).tobytes()
        part, segment, start = TaskContext.get().partitionId(), 0, 0
        docs, ids, size = [], [], 0

        def flush() -> pa.RecordBatch:
            row = {"part": part, "segment": segment, "part_start": start, "n_ids": size, "doc_ids": docs,
                   "doc_sizes": [len(x) for x in ids], "codes": encode_ids(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_SEGMENT)

        for batch in batches:
            for a, b in slices(batch["text"], 1 << 20):
                texts = [t or "" for t in batch["text"][a:b].to_pylist()]
                for doc, found in zip(batch["doc_id"][a:b].to_pylist(), encoder.encode(texts)):
                    docs.append(doc)
                    ids.append(np.frombuffer(found + end, np.uint32))
                    size += len(ids[-1])
                    if size >= segment_ids:
                        yield flush()
                        segment, start = segment + 1, start + size
                        docs, ids, size = [], [], 0
        if docs:
            yield flush()

    return of_partition


_ARROW_SEGMENT = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("part_start", pa.int64()),
                            ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("doc_sizes", pa.list_(pa.int64())), ("codes", pa.binary())])


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", segment_ids: int = 1 << 20) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids to the new folder ``path``.

    ``vocabulary`` is the content of a file of the ``tokenizers`` library. Documents
    follow one another in ascending order of ``id_column``, null ids first; rows with
    equal ids all stay, in any order. A null or empty text holds the end id alone.
    Other columns are not read. An empty table gives an empty folder of files.

    A segment ends with the document that fills it to ``segment_ids``, so a task
    holds one segment and one text at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    (range_sorted(rows, ["doc_id"]).select("doc_id", "text")
     .mapInArrow(_segments(shared, end_id, segment_ids), SEGMENT_SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a folder of token files, each with ``start``: the ids in all segments before it."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per writing task, so this table is small however many ids there are.
    sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("before"))
    return (segments.join(F.broadcast(starts), "part")
            .withColumn("start", F.col("before") + F.col("part_start")).drop("before", "part_start"))


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, docs, sizes, data in zip(*(batch[c] for c in ("start", "doc_ids", "doc_sizes", "codes"))):
            codes = TokenCodes(data.as_py())[:].astype("<u4", copy=False)
            ends = np.cumsum(sizes.values.to_numpy())
            begins = ends - sizes.values.to_numpy()
            sums = [zlib.crc32(codes[a:b]) for a, b in zip(begins, ends)]
            yield pa.RecordBatch.from_arrays(
                [docs.values, pa.array(begins + start.as_py()), sizes.values, pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the token files hold of each document: its first id's place, number of ids and checksum."""
    return read_segments(spark, path).select("start", "doc_ids", "doc_sizes", "codes").mapInArrow(
        _read_documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None,
                         end_id: int = 2) -> DataFrame:
    """Write all documents as token files in the shared folder, and list them as read back.

    The vocabulary is ``byte_bpe_50k.json`` in TOKENIZER_DIR unless a path is given.
    """
    vocabulary_path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    path = work_dir(spark, "llm", "token-files", fresh=True)
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary, end_id)
    return token_file_documents(spark, path)
