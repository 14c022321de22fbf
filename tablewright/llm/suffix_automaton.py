"""Suffix automaton over sequences of words: all stretches of the sequences added so far."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    def __init__(self):
        self._next: list[dict] = [{}]
        self._link, self._length = [-1], [0]

    def __len__(self) -> int:
        return len(self._next)

    def _state(self, length: int, link: int, moves: dict) -> int:
        self._length.append(length)
        self._link.append(link)
        self._next.append(moves)
        return len(self._next) - 1

    def _split(self, p: int, word) -> int:
        """The state that ``word`` leads to from ``p``, of just the stretches that end there through ``p``."""
        q = self._next[p][word]
        if self._length[q] == self._length[p] + 1:
            return q
        copy = self._state(self._length[p] + 1, self._link[q], dict(self._next[q]))
        self._link[q] = copy
        while p >= 0 and self._next[p].get(word) == q:
            self._next[p][word] = copy
            p = self._link[p]
        return copy

    def add(self, words: Iterable) -> None:
        """Add one sequence; stretches never reach from one sequence into another."""
        last = 0
        for word in words:
            if word in self._next[last]:
                last = self._split(last, word)
                continue
            p, last = last, self._state(self._length[last] + 1, 0, {})
            while p >= 0 and word not in self._next[p]:
                self._next[p][word] = last
                p = self._link[p]
            if p >= 0:
                self._link[last] = self._split(p, word)

    def matches(self, words: Iterable) -> Iterator[int]:
        """Matching statistics: for each word, the length of the longest known stretch that ends with it."""
        state = length = 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if word in self._next[state]:
                state, length = self._next[state][word], length + 1
            yield length
