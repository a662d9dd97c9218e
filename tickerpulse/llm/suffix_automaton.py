"""A suffix automaton over words."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np


class SuffixAutomaton:
    """Accepts every run of words of the sequences added to it.

    State ``i`` stands for runs that end at the same places: ``longest[i]`` is the length of
    the longest, ``link[i]`` the state of the next shorter ones elsewhere too, and ``moves[i]``
    where a further word leads.  Sequences have a number, their source; ``least[i]`` is the
    smallest source that ends in state ``i``.
    """

    def __init__(self):
        self.moves: list[dict] = [{}]
        self.link, self.longest = [-1], [0]
        self.least: list[float] = [math.inf]

    def _split(self, p: int, q: int, word) -> int:
        """A copy of state ``q`` for its runs that come from ``p`` and shorter ones."""
        moves, link, longest = self.moves, self.link, self.longest
        copy = len(moves)
        moves.append(moves[q].copy())
        link.append(link[q])
        longest.append(longest[p] + 1)
        self.least.append(math.inf)
        link[q] = copy
        while p >= 0 and moves[p].get(word) == q:
            moves[p][word] = copy
            p = link[p]
        return copy

    def add(self, words: Sequence, source: float = 0) -> None:
        """Add a sequence; runs never reach from one sequence into another."""
        moves, link, longest, least, last = self.moves, self.link, self.longest, self.least, 0
        for word in words:
            known = moves[last].get(word)
            if known is not None:
                last = known if longest[known] == longest[last] + 1 else self._split(last, known, word)
                least[last] = min(least[last], source)
                continue
            new, p = len(moves), last
            moves.append({})
            link.append(0)
            longest.append(longest[last] + 1)
            least.append(source)
            while p >= 0 and word not in moves[p]:
                moves[p][word] = new
                p = link[p]
            if p >= 0:
                q = moves[p][word]
                link[new] = q if longest[q] == longest[p] + 1 else self._split(p, q, word)
            last = new

    def _states(self, words: Sequence) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest run ending there that the automaton accepts."""
        moves, link, longest, state, length = self.moves, self.link, self.longest, 0, 0
        for word in words:
            after = moves[state].get(word)
            while after is None and state:
                state = link[state]
                length = longest[state]
                after = moves[state].get(word)
            if after is not None:
                state, length = after, length + 1
            yield state, length

    def matches(self, words: Sequence) -> list[int]:
        """For each word, the length of the longest run ending there that the automaton accepts."""
        return [length for _, length in self._states(words)]

    def smallest_sources(self, window: int) -> list[float | None]:
        """For each state, the smallest source that has the last ``window`` words of its runs; None for shorter runs."""
        link, longest, least = self.link, self.longest, self.least.copy()
        order = np.argsort(longest).tolist()[1:]
        for state in reversed(order):
            least[link[state]] = min(least[link[state]], least[state])
        found: list[float | None] = [None] * len(link)
        for state in order:
            if longest[state] >= window:
                found[state] = found[link[state]] if longest[link[state]] >= window else least[state]
        return found

    def first_sources(self, words: Sequence, window: int, smallest: list[float | None]) -> list[float | None]:
        """For each word, the smallest source with the ``window`` words that end there, if any has them.

        ``smallest`` is what ``smallest_sources`` gives for the same ``window``.
        """
        return [smallest[state] if length >= window else None for state, length in self._states(words)]
