"""64-bit fingerprints of byte strings and of their parts, for whole blocks at once."""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(FACTOR, -1, 1 << 64)
_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Fingerprints:
    """64-bit fingerprints of any stretch of a byte string, in constant time each."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        ones = np.ones(n + 1, dtype=np.uint64)
        ones[1:] = FACTOR
        self.factors = np.multiply.accumulate(ones)
        ones[1:] = _INVERSE
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * np.multiply.accumulate(ones)[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.factors[start])

    def windows(self, width: int) -> np.ndarray:
        """Of every window of ``width`` bytes, by start."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.factors[: len(self.sums) - width])
