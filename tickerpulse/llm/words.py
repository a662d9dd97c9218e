"""Words and word runs of a text as 64-bit hashes, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = b" \t\n\v\f\r"
_SPACE = np.isin(np.arange(256), list(BLANK))
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    if len(_powers[0]) < length:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(length, 1 << 16) * 2, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all bits."""
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def bounds(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's UTF-8 bytes, and start and end of each word in them."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    blank = np.concatenate([[True], _SPACE[data], [True]])
    return data, np.flatnonzero(blank[1:] != blank[:-1]).reshape(-1, 2)


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One hash per word; with ``lower``, A-Z count as a-z."""
    data, edges = bounds(text)
    up, down = _grown(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(((_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[edges[:, 1]] - sums[edges[:, 0]]) * down[edges[:, 0]] + (edges[:, 1] - edges[:, 0]).astype(np.uint64))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; a shorter text has one, of all its words."""
    size = min(size, len(words))
    if not size:
        return words
    up, down = _grown(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=sums[1:])
    count = len(words) - size + 1
    return mix((sums[size:] - sums[:count]) * down[:count] + np.uint64(size))
