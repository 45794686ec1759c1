"""Hashes of every part of a sequence from one pass over it.

A sequence of codes has the hash sum(code_i * BASE**i), modulo 2**64. With the
running sums at hand, the hash of any part is one subtraction and one product.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**n, modulo 2**64."""
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def running_hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, ... codes of each row (the last axis)."""
    sums = np.zeros((*codes.shape[:-1], codes.shape[-1] + 1), np.uint64)
    np.cumsum(codes * powers(BASE, codes.shape[-1])[:-1], axis=-1, out=sums[..., 1:])
    return sums
