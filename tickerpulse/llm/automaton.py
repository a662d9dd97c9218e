"""Regular expressions compiled together into one minimal deterministic automaton over bytes."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class _Nfa:
    """Thompson's construction.  Patterns know literals, ``\\xNN`` and other escapes, classes,
    groups with ``|``, and the quantifiers ``? * + {n} {n,m}``; all match single bytes."""

    def __init__(self):
        self.free: list[list[int]] = []  # moves that read nothing
        self.reads: list[tuple[frozenset, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.reads.append(None)
        return len(self.free) - 1

    def add(self, node, start: int, backwards: bool) -> int:
        """Attach a parsed pattern to ``start``; returns its end."""
        kind, value = node[0], node[1]
        if kind == "byte":
            end = self.state()
            self.reads[start] = (value, end)
            return self.join(end)
        if kind == "all":
            for part in reversed(value) if backwards else value:
                start = self.add(part, start, backwards)
            return start
        end = self.state()
        if kind == "any":
            for part in value:
                self.free[self.add(part, self.branch(start), backwards)].append(end)
            return self.join(end)
        low, high = node[2], node[3]
        for _ in range(low):
            start = self.add(value, start, backwards)
        if high is None:
            loop = self.branch(start)
            self.free[self.add(value, self.branch(loop), backwards)].append(loop)
            self.free[loop].append(end)
        else:
            for _ in range(high - low):
                self.free[start].append(end)
                start = self.add(value, self.branch(start), backwards)
            self.free[start].append(end)
        return self.join(end)

    def branch(self, start: int) -> int:
        new = self.state()
        self.free[start].append(new)
        return new

    def join(self, end: int) -> int:
        return self.branch(end)

    def closure(self, states: Iterable[int]) -> frozenset:
        todo, seen = list(states), set(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)


def parse(pattern: str, ignore_case: bool = False):
    """The pattern as nested tuples: ``byte``, ``all``, ``any`` and ``many``."""
    at = 0

    def byte() -> int:
        nonlocal at
        at += 1
        if pattern[at - 1] != "\\":
            return ord(pattern[at - 1])
        if pattern[at] == "x":
            at += 3
            return int(pattern[at - 2:at], 16)
        at += 1
        return ord(pattern[at - 1])

    def both(values: Iterable[int]) -> frozenset:
        values = set(values)
        return frozenset(values | {ord(chr(v).swapcase()) for v in values if ignore_case and v < 128 and chr(v).isalpha()})

    def atom():
        nonlocal at
        if pattern[at] == "(":
            at += 1
            inner = either()
            at += 1
            return inner
        if pattern[at] != "[":
            return "byte", both([byte()])
        at += 1
        values: set[int] = set()
        while pattern[at] != "]":
            low = byte()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                values.update(range(low, byte() + 1))
            else:
                values.add(low)
        at += 1
        return "byte", both(values)

    def sequence():
        nonlocal at
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            part = atom()
            if at < len(pattern) and pattern[at] in "?*+{":
                sign = pattern[at]
                at += 1
                if sign == "{":
                    low, comma, high = pattern[at:pattern.index("}", at)].partition(",")
                    at = pattern.index("}", at) + 1
                    part = "many", part, int(low), int(high or low) if high or not comma else None
                else:
                    part = "many", part, int(sign == "+"), 1 if sign == "?" else None
            parts.append(part)
        return "all", parts

    def either():
        nonlocal at
        parts = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            parts.append(sequence())
        return parts[0] if len(parts) == 1 else ("any", parts)

    return either()


def compile_patterns(patterns: list, search: bool = True, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One automaton for all parsed ``patterns``, by subset construction and minimisation.

    Returns the transition array (state, byte) -> state, starting in state 0, and for each
    state the patterns that end there as a bit mask.  With ``search`` a match may start at
    any byte; ``backwards`` reads the patterns from their ends.
    """
    nfa = _Nfa()
    start = nfa.state()
    ends = {nfa.add(p, nfa.branch(start), backwards): 1 << i for i, p in enumerate(patterns)}
    first = nfa.closure([start])

    # Bytes that no pattern tells apart share a column.
    marks = [0] * 256
    for i, own in enumerate({r[0] for r in nfa.reads if r}):
        for b in own:
            marks[b] |= 1 << i
    columns = {m: i for i, m in enumerate(dict.fromkeys(marks))}
    samples = [marks.index(m) for m in columns]

    states, table, todo = {first: 0}, [], [first]
    for current in todo:
        row = []
        for b in samples:
            moved = {nfa.reads[s][1] for s in current if nfa.reads[s] and b in nfa.reads[s][0]}
            after = nfa.closure(moved) | first if search else nfa.closure(moved)
            if after not in states:
                states[after] = len(states)
                todo.append(after)
            row.append(states[after])
        table.append(row)
    table = np.array(table)
    accepts = np.array([sum(ends[s] for s in state if s in ends) for state in states])

    # States stay together as long as their moves lead to the same groups.
    groups = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([groups, groups[table]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == groups.max():
            break
        groups = finer
    names = {g: i for i, g in enumerate(dict.fromkeys(groups.tolist()))}  # the start state's group is 0
    chosen = [groups.tolist().index(g) for g in names]
    small = np.array([[names[g] for g in groups[table[s]].tolist()] for s in chosen])
    return small[:, [columns[m] for m in marks]], accepts[chosen]


def linked_rows(table: np.ndarray, accepts: np.ndarray) -> list:
    """The start state as a list whose item ``b`` is the next state's list, and item 256 its accept mask."""
    rows = [[None] * 256 + [int(a)] for a in accepts]
    for row, moves in zip(rows, table.tolist(), strict=True):
        row[:256] = [rows[m] for m in moves]
    return rows[0]
