"""Words, lines and word sequences of many texts at once, as 64-bit fingerprints.

Python tasks get texts in Arrow batches.  Here a batch is read as one byte array, so that
splitting and hashing are a few numpy passes instead of a Python step for each word.  A
fingerprint is a polynomial over random byte values modulo 2**64, which lets any span's
fingerprint be read off a running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BLOCK_BYTES = 2 << 20
_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240615)).integers(1, 1 << 64, 256, dtype=U64)
_powers = np.ones(1, U64)
_inverses = np.ones(1, U64)

#: The white space that ends a word: tab to carriage return, and the blank.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: All ASCII characters but digits and letters.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = [not chr(i).isalnum() for i in range(128)]

_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        factors = np.full(size, _FACTOR, U64)
        factors[0] = 1
        _powers = np.cumprod(factors)
        factors[1:] = _INVERSE
        _inverses = np.cumprod(factors)
    return _powers, _inverses


class Sums:
    """Running sums over ``values`` from which the fingerprint of any span follows."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, U64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the spans ``[begin, end)``; equal spans have equal ones."""
        return mix((self._sums[end] - self._sums[begin]) * self._inverses[begin])


def text_blocks(
    column: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of rows with at most ``max_bytes`` of text; a longer text stands alone.

    Yields the rows, their bytes and each text's bounds in them.  Null is an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        bounds = offsets[row : stop + 1] - offsets[row]
        yield slice(row, stop), data[offsets[row] : offsets[stop]], bounds
        row = stop


class Words:
    """The words of a block of texts.

    ``start`` and ``end`` are byte positions, ``hash`` the fingerprints, and the words of
    text ``i`` are those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        separators: np.ndarray = SPACES,
        lower: bool = False,
    ):
        inside = ~separators[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        before[bounds] = False
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        after[bounds] = False
        self.start = np.flatnonzero(inside & ~before[:-1])
        self.end = np.flatnonzero(inside & ~after[1:]) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(bounds) - 1), self.counts)
        self.hash = Sums((_LOWER_VALUES if lower else _BYTE_VALUES)[data]).of(self.start, self.end)

    def sums(self) -> Sums:
        return Sums(self.hash)

    def windows(self, length: int) -> np.ndarray:
        """Where ``length`` consecutive words of one text begin."""
        begin = np.arange(max(0, len(self.hash) - length + 1))
        return begin[begin + length <= self.first[1:][self.text[: len(begin)]]]


def byte_sums(data: np.ndarray) -> Sums:
    return Sums(_BYTE_VALUES[data])


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` over each text's range of positions."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def covered(begin: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a span of ``length`` from one of ``begin``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, begin, 1)
    np.subtract.at(steps, np.minimum(begin + length, size), 1)
    return np.cumsum(steps[:-1]) > 0
