"""Elias-Fano coding of sorted numbers: close to the fewest bits, with constant-time access.

Each number's low bytes are stored as they are.  The high parts become a bit string: a zero for
each step up, a one for each number.  Counts of ones before every 64-bit word let a number, or
the numbers of one high part, be found without decoding the rest.  All lookups take arrays.
"""

from __future__ import annotations

import numpy as np

from casebook.llm.words import U64


def _nth_bit(words: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """The position of the ``nth`` set bit (from 0) of each word."""
    at = np.zeros(len(words), np.int64)
    nth = nth.copy()
    for width in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count((words >> at.astype(U64)) & U64((1 << width) - 1)).astype(np.int64)
        up = nth >= low
        nth -= np.where(up, low, 0)
        at += np.where(up, width, 0)
    return at


class EliasFano:
    """Sorted unsigned numbers over three flat arrays, which may be memory-mapped."""

    def __init__(self, low: np.ndarray, words: np.ndarray, ones: np.ndarray):
        self.low, self._words, self._ones = low, words, ones
        self._shift = U64(8 * low.dtype.itemsize if low.dtype != np.bool_ else 0)

    @classmethod
    def encode(cls, numbers: np.ndarray) -> EliasFano:
        numbers = numbers.astype(U64)
        spread = int(numbers[-1]) // len(numbers) if len(numbers) else 0
        kind = next((t for bits, t in ((40, np.uint32), (12, np.uint16), (5, np.uint8)) if spread >> bits), np.bool_)
        low = np.zeros(len(numbers), kind) if kind is np.bool_ else numbers.astype(kind)
        shift = U64(0 if kind is np.bool_ else 8 * low.dtype.itemsize)
        high = (numbers >> shift).astype(np.int64)
        at = high + np.arange(len(numbers))
        size = (int(at[-1]) if len(at) else 0) // 64 + 2
        bits = np.zeros(64 * size, bool)
        bits[at] = True
        words = np.packbits(bits, bitorder="little").view(U64)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        return cls(low, words, ones)

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.low, self._words, self._ones

    def get(self, i: np.ndarray) -> np.ndarray:
        """The numbers at positions ``i``."""
        word = np.searchsorted(self._ones, i, "right") - 1
        at = 64 * word + _nth_bit(self._words[word], i - self._ones[word])
        high = (at - i).astype(U64)
        return high if self.low.dtype == np.bool_ else (high << self._shift) | self.low[i].astype(U64)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The position of each of ``numbers``, or -1."""
        if not len(self.low):
            return np.full(len(numbers), -1)
        high = (numbers >> self._shift).astype(np.int64)
        begin, end = self._rank(high), self._rank(high + 1)
        if self.low.dtype == np.bool_:
            return np.where(begin < end, begin, -1)
        return search(self.low, begin, end, numbers.astype(self.low.dtype))

    def _rank(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller high part: the ones before the ``high``-th zero."""
        zeros = 64 * np.arange(len(self._ones)) - self._ones
        nth = high - 1  # the zero that opens this high part
        inside = (high > 0) & (nth < zeros[-1])
        nth = np.where(inside, nth, 0)
        word = np.searchsorted(zeros, nth, "right") - 1
        at = 64 * word + _nth_bit(~self._words[word], nth - zeros[word])
        return np.where(high <= 0, 0, np.where(inside, at - nth, len(self.low)))


def search(values: np.ndarray, begin: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each ``wanted`` stands in its own sorted range of ``values``, or -1."""
    found = np.full(len(wanted), -1, np.int64)
    left = np.flatnonzero(begin < end)
    low, high = begin[left].astype(np.int64), end[left].astype(np.int64) - 1
    while len(left):
        middle = (low + high) // 2
        value, want = values[middle], wanted[left]
        hit = value == want
        found[left[hit]] = middle[hit]
        low, high = np.where(value < want, middle + 1, low), np.where(value < want, high, middle - 1)
        on = ~hit & (low <= high)
        left, low, high = left[on], low[on], high[on]
    return found
