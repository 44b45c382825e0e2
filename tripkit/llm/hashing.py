"""Hashes of runs of words."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` values."""
    count = len(values) - length + 1
    hashes = np.full(count, length, np.uint64)
    for i in range(length):
        hashes = hashes * _MULTIPLIER + values[i : count + i].astype(np.uint64)
        hashes ^= hashes >> np.uint64(32)
    return hashes * _MULTIPLIER
