"""A minimal perfect hash: each of n keys gets its own number below n."""

from __future__ import annotations

import numpy as np

from casebook.llm.words import U64, mix


class PerfectHash:
    """Levels of bits, each about twice as wide as the keys that reached it.

    A key that is alone on its bit stays on that level; the others go on to the next.  A key's
    number is how many bits are set before its own.  A foreign key gets -1 or some member's
    number, so callers keep a fingerprint for each number.
    """

    def __init__(self, widths: np.ndarray, packed: np.ndarray):
        self.widths, self.packed = widths, packed
        self._bits = np.unpackbits(packed, count=int(widths.sum())).view(bool)
        self._before = np.cumsum(self._bits) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Index distinct unsigned 64-bit ``keys``."""
        widths, levels = [], []
        while len(keys):
            width = 2 * len(keys) + 1
            at = cls._position(keys, len(widths), width)
            alone = np.bincount(at, minlength=width)[at] == 1
            bits = np.zeros(width, bool)
            bits[at[alone]] = True
            widths.append(width)
            levels.append(bits)
            keys = keys[~alone]
        return cls(
            np.array(widths, np.int64), np.packbits(np.concatenate(levels or [np.zeros(0, bool)]))
        )

    @staticmethod
    def _position(keys: np.ndarray, level: int, width: int) -> np.ndarray:
        return (mix(keys + U64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % U64(width)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, in as many steps as there are levels."""
        found = np.full(len(keys), -1, np.int64)
        left, offset = np.arange(len(keys)), 0
        for level, width in enumerate(self.widths.tolist()):
            at = offset + self._position(keys[left], level, width)
            here = self._bits[at]
            found[left[here]] = self._before[at[here]]
            left = left[~here]
            offset += width
        return found
