"""A wavelet matrix over token ids: the ids as bit planes with rank support.

Plane 0 holds every id's highest bit in text order.  Each next plane holds the
next lower bit after a stable partition of the previous plane, zeros first.  The
planes alone give back any id, and answer how often and where an id occurs,
without decoding the sequence.
"""

from __future__ import annotations

import json

import numpy as np

MAGIC = b"WVMX0001"
#: Bits between two stored rank counts.
BLOCK = 512


class WaveletMatrix:
    """Bit planes (packed), their zero counts, and ones counted before each block."""

    def __init__(self, length: int, planes: list[np.ndarray], zeros: list[int], ranks: list[np.ndarray]):
        self.length, self.planes, self.zeros, self.ranks = length, planes, zeros, ranks

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        """Planes of ``ids``, all of which are below ``2 ** bits``."""
        planes, zeros, ranks = [], [], []
        current = np.ascontiguousarray(ids, dtype=np.uint16 if bits <= 16 else np.uint32)
        for level in range(bits - 1, -1, -1):
            ones = (current & current.dtype.type(1 << level)) != 0
            packed = np.packbits(ones, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % (BLOCK // 8)))
            counts = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.uint32)
            planes.append(packed)
            ranks.append(np.concatenate([[0], np.cumsum(counts, dtype=np.uint32)]).astype(np.uint32))
            zeros.append(len(current) - int(np.count_nonzero(ones)))
            current = np.concatenate([current[~ones], current[ones]])
        return cls(len(ids), planes, zeros, ranks)

    def decode(self) -> np.ndarray:
        """All ids in text order, undoing one partition per plane from the lowest bit up."""
        values = np.zeros(self.length, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level, (packed, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(packed, count=self.length, bitorder="little").view(bool)
            back = np.empty_like(values)
            back[~ones] = values[:zeros]
            back[ones] = values[zeros:] | values.dtype.type(1 << level)
            values = back
        return values

    def _rank(self, plane: int, position: int) -> int:
        """Ones in the plane before ``position``."""
        block = position // BLOCK
        rest = self.planes[plane][block * BLOCK // 8: (position + 7) // 8]
        return int(self.ranks[plane][block]) + int(np.unpackbits(rest, bitorder="little")[: position - block * BLOCK].sum())

    def _select(self, plane: int, bit: int, nth: int) -> int:
        """Position of the plane's ``nth`` (from 0) occurrence of ``bit``."""
        starts = self.ranks[plane].astype(np.int64)
        if not bit:
            starts = np.arange(len(starts)) * BLOCK - starts
        block = int(np.searchsorted(starts, nth, side="right")) - 1
        rest = np.unpackbits(self.planes[plane][block * BLOCK // 8: (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(rest == bit)[nth - starts[block]])

    def access(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            before = self._rank(plane, position)
            bit = self._rank(plane, position + 1) - before
            position = zeros + before if bit else position - before
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._rank(plane, start), self._rank(plane, end)
            one = token >> (len(self.planes) - 1 - plane) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before ``end`` (default: in the whole sequence)."""
        a, b = self._range(token, self.length if end is None else end)
        return b - a

    def find(self, token: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) occurrence of ``token``; IndexError beyond the last."""
        a, b = self._range(token, self.length)
        if not 0 <= nth < b - a:
            raise IndexError(nth)
        position = a + nth
        for plane in range(len(self.planes) - 1, -1, -1):
            bit = token >> (len(self.planes) - 1 - plane) & 1
            position = self._select(plane, bit, position - self.zeros[plane] * bit)
        return position


def write_shard(out, doc_ids: np.ndarray, ends: np.ndarray, matrix: WaveletMatrix) -> None:
    """One shard: magic, header length and header (JSON), then the arrays it lists."""
    arrays = [doc_ids.astype("<i8"), ends.astype("<i8"), *(p for p in matrix.planes), *(r.astype("<u4") for r in matrix.ranks)]
    head = json.dumps({"tokens": matrix.length, "zeros": matrix.zeros,
                       "arrays": [[a.dtype.str, len(a)] for a in arrays]}).encode()
    out.write(MAGIC + len(head).to_bytes(4, "little") + head)
    for a in arrays:
        out.write(memoryview(a).cast("B") if len(a) else b"")


def read_shard(source) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """The shard's doc ids, the end of each document in tokens, and its wavelet matrix."""
    if source.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token shard")
    head = json.loads(source.read(int.from_bytes(source.read(4), "little")))
    arrays = [np.frombuffer(source.read(np.dtype(kind).itemsize * n), dtype=kind) for kind, n in head["arrays"]]
    levels = len(head["zeros"])
    return arrays[0], arrays[1], WaveletMatrix(head["tokens"], arrays[2:2 + levels], head["zeros"], arrays[2 + levels:])
