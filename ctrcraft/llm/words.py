"""Hashes of all words and word windows of many texts at once."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are taken in blocks of so many bytes, or one text if it is longer.
BLOCK_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
# Places in a word that have random numbers of their own for each byte value.
_PLACES = 64

#: Bytes of words: all but ASCII white space; or ASCII letters, digits and all beyond ASCII.
NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Bytes as they are, or with A-Z in lower case.
AS_IS = np.arange(256, dtype=np.uint8)
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Only some C libraries have this.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _return_memory() -> None:
    """Gives memory that is no longer used back to the system, as idle Python workers would keep it."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of runs of texts; null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    _return_memory()


_RANDOM = mixed_bits(np.arange(1, _PLACES * 256 + 1, dtype=np.uint64) * _BASE)


def _byte_values(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A random number for every byte and its place in the word that begins last before it."""
    place = np.arange(len(data), dtype=np.int32)
    place -= np.maximum.accumulate(np.where(begins, place, 0))
    values = _RANDOM[((place % _PLACES) << 8) | data]
    far = np.flatnonzero(place >= _PLACES)
    values[far] = mixed_bits(values[far] + (place[far] // _PLACES).astype(np.uint64))
    return values


class Words:
    """Words of one block: the text each is in, where its bytes are, and a hash of them.

    The hash adds up a random number for each byte and place, so words that repeat a pattern
    collide no more often than others.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, member: np.ndarray, fold: np.ndarray) -> None:
        inside = member[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[1:-1]
        before[edges[edges < len(data)]] = False
        after[edges[edges > 0] - 1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.text = np.searchsorted(offsets, self.start, side="right") - 1
        #: Where each text's words begin and end in the arrays above.
        self.first = np.searchsorted(self.text, np.arange(len(offsets)))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(fold[data], inside & ~before), out=sums[1:])
        self.hash = mixed_bits(sums[self.end] - sums[self.start])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words, and which of them lie within one text."""
        n = len(self.hash) - length + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, bool)
        h = np.zeros(n, np.uint64)
        for j in range(length):
            h = h * _BASE + self.hash[j : j + n]
        return mixed_bits(h), self.text[:n] == self.text[length - 1 :]


def word_count(text: Column | str, member: np.ndarray) -> Column:
    """Number of words in a text column; 0 for a null text."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = [np.empty(0, np.int64)]
        for _, data, offsets in blocks(texts):
            inside = member[data]
            begins = inside.copy()
            begins[1:] &= ~inside[:-1]
            edges = offsets[1:-1][offsets[1:-1] < len(data)]
            begins[edges] = inside[edges]
            upto = np.concatenate([[0], np.cumsum(begins)])
            counts.append(upto[offsets[1:]] - upto[offsets[:-1]])
        return pa.array(np.concatenate(counts))

    return count(text)
