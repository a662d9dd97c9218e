"""A cuckoo filter: approximate set membership with deletion."""

from __future__ import annotations

import numpy as np

#: Fingerprints in a bucket, and moves after which the filter counts as full.
SLOTS, MOVES = 4, 500


class CuckooFilter:
    """Holds 16-bit fingerprints of 64-bit keys in one of two buckets each.

    ``contains`` is true for every key that was added and not removed since, and for
    about one in 8,000 others.
    """

    def __init__(self, capacity: int):
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, capacity) / SLOTS / 0.85))))
        self.table = np.zeros((buckets, SLOTS), dtype=np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.asarray(keys, dtype=np.uint64)
        marks = np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        return bucket ^ (np.asarray(mark, dtype=np.int64) * 0x5BD1E995 & len(self.table) - 1)

    def add(self, key: int) -> None:
        """Add a key; a filter that is too full for it raises OverflowError and stays as it was."""
        (mark,), (a,), (b,) = self._places(np.array([key], dtype=np.uint64))
        for bucket in (a, b):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return
        bucket, moved = a, []
        for move in range(MOVES):
            slot = move % SLOTS
            moved.append((bucket, slot))
            mark, self.table[bucket, slot] = self.table[bucket, slot], mark
            bucket = int(self._other(bucket, mark))
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return
        for bucket, slot in reversed(moved):
            mark, self.table[bucket, slot] = self.table[bucket, slot], mark
        raise OverflowError("cuckoo filter is full")

    def remove(self, key: int) -> bool:
        """Remove one copy of a key that was added; false if it is not there."""
        (mark,), (a,), (b,) = self._places(np.array([key], dtype=np.uint64))
        for bucket in (a, b):
            held = np.flatnonzero(self.table[bucket] == mark)
            if len(held):
                self.table[bucket, held[0]] = 0
                return True
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, a, b = self._places(keys)
        return (self.table[a] == marks[:, None]).any(axis=1) | (self.table[b] == marks[:, None]).any(axis=1)

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter that holds ``keys``, twice as large whenever it proves too small."""
        capacity = len(keys)
        while True:
            made = cls(capacity)
            try:
                for key in keys:
                    made.add(key)
                return made
            except OverflowError:
                capacity *= 2

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        made = cls(1)
        made.table = np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy()
        return made
