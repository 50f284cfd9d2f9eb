"""Hash codes of words and byte windows, computed for whole Arrow batches.

Equal bytes get equal 64-bit codes in every task. A running sum of
``byte code * BASE ** position`` gives the code of any stretch of text by one
subtraction, so no Python code runs per word or per window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 20

BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]

IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
IN_TERM = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble codes so that every bit depends on all bits."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def join_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Code of a pair, depending on its order."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Sequences:
    """Codes of any stretch of some sequences of unit codes, laid end to end.

    Sequence i is units[offsets[i]:offsets[i + 1]].
    """

    def __init__(self, units: np.ndarray, offsets: np.ndarray):
        size = 1 << max(20, len(units).bit_length())
        self.offsets = offsets
        self._inverse = _powers(BASE_INVERSE, size)
        self._sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * _powers(BASE, size)[:len(units)], out=self._sums[1:])

    def stretch(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Codes of the stretches [start, end)."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


class Texts:
    """Some texts as one byte array; text i is bytes[offsets[i]:offsets[i + 1]]."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
        data = column.buffers()[2]
        self.bytes = (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]

    def coded(self, byte_codes: np.ndarray = BYTE_CODES) -> Sequences:
        return Sequences(byte_codes[self.bytes], self.offsets)

    def words(self, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the number of the first word of each text."""
        inside = in_word[self.bytes]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.offsets)


def chunks(batches: Iterator[pa.RecordBatch], text: int = 1,
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``limit`` bytes in column ``text``.

    A longer text gets a slice of its own, so memory follows the longest text.
    """
    for batch in batches:
        column = batch.column(text).cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][1:len(column) + 1]
        at, done = 0, int(ends[0] - len(column[0].as_py())) if len(column) else 0
        while at < len(column):
            end = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, end - at)
            at, done = end, int(ends[end - 1])
