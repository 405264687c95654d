"""Probabilistic automata inferred from examples of a format.

The examples form a prefix tree with counts.  States whose ways on are statistically alike, by
Hoeffding's bound, are merged, which turns the tree into a small automaton that gives every
string of the format a likelihood, also strings never seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

#: Characters are told apart by class; within one, all are equally likely.
_CLASSES = {"d": "0123456789", "x": "abcdef", "l": "ghijklmnopqrstuvwxyz", "U": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
_CLASS_OF = {c: (name, -math.log(len(chars))) for name, chars in _CLASSES.items() for c in chars}
_END = "end"
#: The chance of a character that the examples never had at a state.
_UNSEEN = 1e-4


class Automaton:
    """States with counts of how often each class of character, or the end, came next."""

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self._counts: list[dict[str, int]] = [{}]
        self._next: list[dict[str, int]] = [{}]
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        for example in examples:
            state = 0
            for character in example:
                name = _CLASS_OF.get(character, (character, 0.0))[0]
                self._counts[state][name] = self._counts[state].get(name, 0) + 1
                if name not in self._next[state]:
                    self._next[state][name] = len(self._next)
                    self._counts.append({})
                    self._next.append({})
                state = self._next[state][name]
            self._counts[state][_END] = self._counts[state].get(_END, 0) + 1
        self._merge()

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            first, second = self._counts[a], self._counts[b]
            n, m = sum(first.values()), sum(second.values())
            if not n or not m:
                continue
            most = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for name in first.keys() | second.keys():
                if abs(first.get(name, 0) / n - second.get(name, 0) / m) > most:
                    return False
            pairs += [(self._next[a][k], self._next[b][k]) for k in self._next[a].keys() & self._next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to the state it was merged into."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            for name, count in self._counts[state].items():
                self._counts[into][name] = self._counts[into].get(name, 0) + count
            for name, target in self._next[state].items():
                if name in self._next[into]:
                    pairs.append((self._next[into][name], target))
                else:
                    self._next[into][name] = target

    def _merge(self) -> None:
        settled = [0]
        fringe = [(0, name) for name in self._next[0]]
        while fringe:
            parent, name = fringe.pop(0)
            state = self._next[parent][name]
            if state in settled:
                continue
            like = next((s for s in settled if self._alike(s, state)), None)
            if like is None:
                settled.append(state)
                fringe += [(state, k) for k in self._next[state]]
            else:
                self._next[parent][name] = like
                self._fold(like, state)
                fringe += [(s, k) for s in settled for k, t in self._next[s].items() if t not in settled and (s, k) not in fringe]
        self.states = len(settled)

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the probability that the format yields ``text``."""
        state: int | None = 0
        total = 0.0
        for character in [*text, _END]:
            name, within = _CLASS_OF.get(character, (character, 0.0))
            counts = self._counts[state] if state is not None else {}
            seen = counts.get(name, 0) / max(1, sum(counts.values()))
            total += math.log(max(seen, _UNSEEN)) + within
            if character != _END:
                state = self._next[state].get(name) if state is not None else None
        return total
