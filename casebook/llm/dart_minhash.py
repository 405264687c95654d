"""DartMinHash: sparse signatures of weighted sets.

Every unit of an element's weight has an endless row of hashed darts, each with a rank and a
coordinate.  A document throws the darts that land in its elements' weights, lowest ranks
first, and keeps the earliest dart of each coordinate.  Two documents keep the same dart at a
coordinate with the probability of their weighted Jaccard similarity, and the work is a dart
count that depends on the signature's length, not on length times elements.
"""

from __future__ import annotations

import math

import numpy as np

from casebook.llm.words import U64, mix

_UNIT = 2.0**-53
#: Ranks are dealt in layers, so that a document only looks at ranks that it needs.
_FINEST = 1 / 16


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> U64(11)).astype(np.float64) * _UNIT


def _dart_counts(mean: float) -> np.ndarray:
    """Cumulative Poisson probabilities: how many darts a unit of weight has in a layer."""
    top = int(mean + 12 * math.sqrt(mean) + 12)
    n = np.arange(top + 1)
    logs = n * math.log(mean) - mean - np.concatenate([[0], np.cumsum(np.log(n[1:]))])
    return np.cumsum(np.exp(logs))


def signatures(units: np.ndarray, owner: np.ndarray, owners: int, size: int) -> np.ndarray:
    """The lowest rank at each of ``size`` coordinates for each of ``owners`` documents.

    ``units`` are fingerprints of the units of weight, and ``owner`` says whose each one is.
    Equal ranks mean the same dart.  A document without units keeps infinite ranks.
    """
    found = np.full(owners * size, np.inf)
    weight = np.bincount(owner, minlength=owners)
    limit = size * (math.log(size) + 3) / np.maximum(weight, 1)
    open_ = weight > 0
    while open_.any():
        mine = open_[owner]
        left, whose = units[mine], owner[mine]
        low, high, layer = 0.0, _FINEST, 1
        while len(left):
            seed = mix(left + U64(layer))
            darts = np.searchsorted(_dart_counts(high - low), _uniform(seed))
            each = np.repeat(np.arange(len(left)), darts)
            number = np.arange(len(each)) - np.repeat(np.cumsum(darts) - darts, darts)
            dart = mix(seed[each] + number.astype(U64) + U64(1))
            rank = low + (high - low) * _uniform(dart)
            to = whose[each]
            thrown = rank <= limit[to]
            at = to[thrown] * size + (mix(dart[thrown]) % U64(size)).astype(np.int64)
            np.minimum.at(found, at, rank[thrown])
            low, high, layer = high, 2 * high, layer + 1
            more = limit[whose] > low
            left, whose = left[more], whose[more]
        # A coordinate that no dart reached needs later ones.
        open_ &= np.isinf(found.reshape(owners, size)).any(axis=1)
        limit = np.where(open_, 2 * limit, limit)
    return found.reshape(owners, size)


def band_keys(ranks: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` coordinates; documents meet where a key is equal."""
    owners, size = ranks.shape
    values = np.ascontiguousarray(ranks).view(U64).reshape(owners, size // rows, rows)
    keys = np.broadcast_to(np.arange(size // rows, dtype=U64), values.shape[:2]).copy()
    for row in range(rows):
        keys = mix(keys ^ values[:, :, row]) + U64(row + 1)
    return keys
