"""Hashed character n-grams of whole texts, and logistic regression on them."""

from __future__ import annotations

import numpy as np

# Everything but letters separates words; bytes from 0x80 on belong to letters of other scripts.
WORDS_ONLY = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def folded(text: str) -> bytes:
    """Lower-case words between single spaces, with a space at both ends, in UTF-8."""
    return b" " + b" ".join(text.lower().encode().translate(WORDS_ONLY).split()) + b" "


def hashed_ngrams(text: bytes, width: int, bits: int) -> np.ndarray:
    """A number below ``2 ** bits`` for every run of ``width`` bytes (8 at most)."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    if len(data) < width:
        return np.empty(0, np.int32)
    code = np.zeros(len(data) - width + 1, np.uint64)
    for i in range(width):
        code |= data[i : len(code) + i] << np.uint64(8 * i)
    return (code * MIX >> np.uint64(64 - bits)).astype(np.int32)


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int, penalty: float, steps: int) -> np.ndarray:
    """Weights of a logistic regression on sparse features; the last weight is the intercept.

    Accelerated gradient steps.  Each feature's step is as long as its curvature allows,
    so rare features and the intercept settle as fast as common ones.
    """
    weights = np.zeros(width + 1)
    ahead, momentum = weights.copy(), 1.0
    n = len(labels)
    size = np.abs(values)
    reach = np.bincount(rows, size, n) + 1
    curvature = np.append(np.bincount(columns, size * reach[rows], width), reach.sum()) / (4 * max(n, 1)) + penalty
    for _ in range(steps):
        score = np.bincount(rows, values * ahead[columns], n) + ahead[-1]
        miss = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = np.append(np.bincount(columns, values * miss[rows], width), miss.sum()) / max(n, 1)
        slope[:-1] += penalty * ahead[:-1]
        last, weights = weights, ahead - slope / curvature
        last_momentum, momentum = momentum, (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = weights + (last_momentum - 1) / momentum * (weights - last)
    return weights
