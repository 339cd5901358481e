"""A suffix automaton over words."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """Recognises every run of words of the texts added so far."""

    def __init__(self):
        self._next: list[dict[Hashable, int]] = [{}]
        self._link, self._length = [-1], [0]

    def _split(self, state: int, word: Hashable) -> int:
        """The state that ``word`` leads to from ``state``, cloned if it also ends longer runs."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = len(self._next)
        self._next.append(dict(self._next[target]))
        self._link.append(self._link[target])
        self._length.append(self._length[state] + 1)
        self._link[target] = clone
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def add(self, words: Sequence[Hashable]) -> None:
        last = 0
        for word in words:
            if word in self._next[last]:
                last = self._split(last, word)
                continue
            new, state = len(self._next), last
            self._next.append({})
            self._length.append(self._length[last] + 1)
            self._link.append(0)
            while state >= 0 and word not in self._next[state]:
                self._next[state][word] = new
                state = self._link[state]
            if state >= 0:
                self._link[new] = self._split(state, word)
            last = new

    def matching_statistics(self, words: Sequence[Hashable]) -> list[int]:
        """For each word, the length of the longest known run that ends there."""
        out, state, length = [], 0, 0
        for word in words:
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if word in self._next[state]:
                state = self._next[state][word]
                length += 1
            else:
                length = 0
            out.append(length)
        return out
