"""Fingerprints of byte spans and word runs, computed for a whole text at a time with numpy."""

from __future__ import annotations

import numpy as np

_WORD = np.uint64
_SEED = np.random.default_rng(20240607)
_BYTE_VALUES = _SEED.integers(0, 2**63, 256, dtype=np.uint64) * _WORD(2) + _WORD(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_RUN_BASE = 0xC2B2AE3D27D4EB4F

_lower = np.arange(256)
_lower[65:91] += 32
#: The values of bytes once A-Z are lower-cased.
_LOWER_VALUES = _BYTE_VALUES[_lower]

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as the longest text seen needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(2 * len(self.up), n + 1, 1 << 16)
            for name, factor in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[: n + 1]


_POWERS = _Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> _WORD(33))
    h *= _WORD(0xFF51AFD7ED558CCD)
    h ^= h >> _WORD(33)
    h *= _WORD(0xC4CEB9FE1A85EC53)
    h ^= h >> _WORD(33)
    return h


class SpanHasher:
    """Hashes of any spans of one text, each found in constant time from running sums."""

    def __init__(self, data: np.ndarray, lower: bool = False) -> None:
        n = len(data)
        up, self._down = _POWERS.upto(n)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * up, out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def every(self, width: int) -> np.ndarray:
        """The hash of each span of ``width`` bytes."""
        return mix((self._sums[width:] - self._sums[:-width]) * self._down[: len(self._sums) - width])


def as_bytes(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", dtype=np.uint8)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than white space (0x20, 0x09-0x0D)."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACE[data], out=solid[1:-1])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes | None, lower: bool = False) -> np.ndarray:
    data = as_bytes(text)
    return SpanHasher(data, lower)(*word_bounds(data))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` consecutive words, from the words' hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total *= _WORD(_RUN_BASE)
        total += words[k : k + n]
    return mix(total)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` consecutive values, in log(width) passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values
