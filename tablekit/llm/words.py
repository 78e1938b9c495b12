"""Word hashing over whole Arrow text columns.

The text operators work on 64-bit word hashes. They are computed for all words
of a batch at once with NumPy instead of word by word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b"\t\n\x0b\x0c\r "
# White space and every ASCII character that is neither a letter nor a digit.
NON_WORD = bytes(b for b in range(128) if not chr(b).isalnum())

# Weights repeat after this many bytes of one word.
_WEIGHT_PERIOD = 1 << 16
# Texts are hashed in pieces of about this many bytes, which bounds the scratch arrays.
_PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class ByteHasher:
    """Hashes words of UTF-8 text with A-Z read as a-z; ``separators`` end a word."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        self.is_separator = np.zeros(256, bool)
        self.is_separator[list(separators)] = True
        lower = np.arange(256, dtype=np.uint64)
        lower[ord("A"):ord("Z") + 1] += np.uint64(32)
        self.byte_codes = mix(lower + np.uint64(1000))
        self.byte_codes[self.is_separator] = 0
        self.weights = mix(np.arange(_WEIGHT_PERIOD, dtype=np.uint64)) | np.uint64(1)

    def words(self, texts: pa.Array, prefix_bytes: tuple[int, ...] = ()) -> Words:
        """The words of every text; a null text has none.

        ``prefix_bytes`` adds hashes of that many leading bytes of each word.
        """
        data, offsets = text_bytes(texts)
        separator = self.is_separator[data]
        begins = ~separator
        begins[1:] &= separator[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = ~separator[edges]
        starts = np.flatnonzero(begins)
        hashes = [np.empty(len(starts), np.uint64) for _ in range(1 + len(prefix_bytes))]
        cuts = np.unique(np.r_[np.searchsorted(starts, np.arange(0, len(data), _PIECE_BYTES)),
                               len(starts)])
        for a, b in zip(cuts[:-1], cuts[1:]):
            low, high = starts[a], starts[b] if b < len(starts) else len(data)
            own = starts[a:b] - low
            place = np.arange(high - low) - np.repeat(own, np.diff(np.r_[own, high - low]))
            codes = self.byte_codes[data[low:high]] * self.weights[place % _WEIGHT_PERIOD]
            hashes[0][a:b] = mix(np.add.reduceat(codes, own))
            for out, size in zip(hashes[1:], prefix_bytes):
                out[a:b] = mix(np.add.reduceat(np.where(place < size, codes, 0), own)
                               + np.uint64(size))
        return Words(hashes[0], np.searchsorted(starts, offsets), starts, data, hashes[1:])


class Words(NamedTuple):
    """Words of a text column: text ``i`` owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # the byte at which each word begins, within ``data``
    data: np.ndarray
    prefixes: list[np.ndarray]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each text begins (plus the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, ends, values = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column holding about ``max_bytes`` each, one row at least."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end
