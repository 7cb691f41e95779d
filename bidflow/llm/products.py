"""Exact products of integer matrices by Strassen's recursion."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# A product with a side of at most this length is multiplied directly.
LEAF = 32


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices, by seven products of half the size instead of eight.

    Sides of odd length are padded with zeros.  Sums and products wrap around at
    64 bits, so every entry that fits in 64 bits is exact, whatever the steps on
    the way to it.
    """
    (rows, inner), cols = a.shape, b.shape[1]
    if min(rows, inner, cols) <= LEAF:
        return a @ b
    a, b = np.pad(a, ((0, rows % 2), (0, inner % 2))), np.pad(b, ((0, inner % 2), (0, cols % 2)))
    i, k, j = (side // 2 for side in (*a.shape, b.shape[1]))
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    out = np.empty((2 * i, 2 * j), np.int64)
    m = product(a11 + a22, b11 + b22)
    out[:i, :j] = m
    out[i:, j:] = m
    m = product(a21 + a22, b11)
    out[i:, :j] = m
    out[i:, j:] -= m
    m = product(a11, b12 - b22)
    out[:i, j:] = m
    out[i:, j:] += m
    m = product(a22, b21 - b11)
    out[:i, :j] += m
    out[i:, :j] += m
    m = product(a11 + a12, b22)
    out[:i, :j] -= m
    out[:i, j:] += m
    out[i:, j:] += product(a21 - a11, b11 + b12)
    out[:i, :j] += product(a12 - a22, b21 + b22)
    return out[:rows, :cols]


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per list of integers; lists shorter than ``width`` end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out
