"""Strassen's matrix product in whole numbers.

Seven products of half the size replace eight.  Sums are taken in 64-bit integers,
which wrap around, so a result that fits in 64 bits is exact even where a sum on the
way did not fit.
"""

from __future__ import annotations

import numpy as np

#: Matrices with a side of at most this length are multiplied directly.
LEAF = 32


def _reach(a: np.ndarray) -> int:
    """The greatest distance of an entry from zero."""
    return max(int(a.max()), -int(a.min())) if a.size else 0


def largest_product(a: np.ndarray, b: np.ndarray) -> int:
    """A bound on the entries of ``a @ b``."""
    return a.shape[1] * _reach(a) * _reach(b)


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if largest_product(a, b) < 1 << 53:
        # Doubles hold all these sums exactly, and are multiplied much faster.
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for two matrices of 64-bit integers."""
    if min(*a.shape, b.shape[1]) <= LEAF:
        return _direct(a, b)
    rows, columns = a.shape[0], b.shape[1]
    # Zeros fill odd sides up.
    a = np.pad(a, [(0, n % 2) for n in a.shape])
    b = np.pad(b, [(0, n % 2) for n in b.shape])
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.empty((2 * m, 2 * n), np.int64)
    both = multiply(a11 + a22, b11 + b22)
    low = multiply(a21 + a22, b11)
    right = multiply(a11, b12 - b22)
    left = multiply(a22, b21 - b11)
    top = multiply(a11 + a12, b22)
    out[:m, :n] = both + left - top + multiply(a12 - a22, b21 + b22)
    out[:m, n:] = right + top
    out[m:, :n] = low + left
    out[m:, n:] = both - low + right + multiply(a21 - a11, b11 + b12)
    return out[:rows, :columns]
