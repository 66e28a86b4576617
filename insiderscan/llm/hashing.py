"""64-bit hashes of many substrings at once, in numpy.

A polynomial prefix hash gives the hash of any span from two lookups, so hashing all words of a
text, or all of its substrings of one length, takes a few array operations and no Python loop.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps)
    return table


class PrefixHash:
    """Hashes of spans of one sequence of symbols."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        codes = mix(symbols.astype(np.uint64) + np.uint64(1))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * _power_table(_BASE, n)[:n], out=self._sums[1:])
        self._inverse = _power_table(_INVERSE, n + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each span ``[start, end)``; equal spans have equal hashes."""
        raw = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(raw + (ends - starts).astype(np.uint64))
