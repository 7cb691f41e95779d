"""64-bit hashes of words, of runs of words and of byte strings, computed a whole text at a time.

A run ``v[i], ..., v[i + k - 1]`` hashes to ``sum(v[i + j] * P**j) mod 2**64``,
passed through a final mix.  With ``P`` odd, powers have inverses modulo
``2**64``, so every run comes out of one prefix sum.  Long inputs are worked
off in blocks, which bounds the memory by the block, not by the text.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 16


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class _Powers:
    """Powers of the base and of its inverse, extended when a longer run asks for more."""

    size = 0

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > self.size:
            self.size = max(size, 2 * _BLOCK)
            self.up = _powers(_BASE, self.size)
            self.down = _powers(pow(_BASE, -1, 1 << 64), self.size)
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def run_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive values; empty when there are fewer than ``k``."""
    count = len(values) - k + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(count, np.uint64)
    for at in range(0, count, _BLOCK):
        n = min(_BLOCK, count - at)
        up, down = _POWERS.upto(n + k)
        sums = np.zeros(n + k, np.uint64)
        np.cumsum(values[at : at + n + k - 1].astype(np.uint64) * up[: n + k - 1], out=sums[1:])
        out[at : at + n] = mix((sums[k:] - sums[:n]) * down[:n])
    return out


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in UTF-8 bytes; words end at a space or at one of ``\\t \\n \\v \\f \\r``."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data - np.uint8(9)) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice ``data[start:end]``; slices may overlap, but starts and ends must both ascend."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, first + _BLOCK, side="right")))
        last = ends[upto - 1]
        up, down = _POWERS.upto(int(last - first) + 1)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum((data[first:last].astype(np.uint64) + np.uint64(1)) * up[: last - first], out=sums[1:])
        lo, hi = starts[at:upto] - first, ends[at:upto] - first
        out[at:upto] = mix((sums[hi] - sums[lo]) * down[lo])
        at = upto
    return out


def utf8(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; a missing text has none."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the position of its least value, the first of equals.

    The position depends on nothing outside the window, so texts that share a
    whole window choose the same place in it.
    """
    n = len(keys) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    at = np.arange(len(keys))
    span = 1
    while span < width:
        # Windows of twice the span, or of the full width in the last step.
        step = min(span, width - span)
        left, right = at[: len(at) - step], at[step:]
        at = np.where(keys[right] < keys[left], right, left)
        span += step
    return at
