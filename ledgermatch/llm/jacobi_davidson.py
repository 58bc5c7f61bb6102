"""Largest eigenpairs of a symmetric matrix that is known only by its products with blocks of vectors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]
PRECISION = 2.0**-44  # residual over the largest eigenvalue; rounding in long sums allows no less
INNER_STEPS = 12
LARGEST_SPACE = 12  # search vectors for each wanted pair, before the space shrinks to its best ones


def minres(product: Product, right: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Solve a symmetric system for each column of ``right``, all columns in step, so each step is one product."""
    size = np.linalg.norm(right, axis=0)
    safe = lambda x: np.where(x == 0, 1.0, x)
    answer = before = way = older_way = np.zeros_like(right)
    now, beta, rest = right / safe(size), size, size
    cosine = older_cosine = np.ones_like(size)
    sine = older_sine = np.zeros_like(size)
    for _ in range(steps):
        ahead = product(now)
        alpha = (now * ahead).sum(axis=0)
        ahead = ahead - alpha * now - beta * before
        next_beta = np.linalg.norm(ahead, axis=0)
        delta = cosine * alpha - older_cosine * sine * beta
        near, far = sine * alpha + older_cosine * cosine * beta, older_sine * beta
        radius = safe(np.hypot(delta, next_beta))
        older_cosine, older_sine, cosine, sine = cosine, sine, delta / radius, next_beta / radius
        way, older_way = (now - far * older_way - near * way) / radius, way
        answer = answer + cosine * rest * way
        rest = -sine * rest
        before, now, beta = now, ahead / safe(next_beta), next_beta
        if (np.abs(rest) <= tolerance * size).all():
            break
    return answer


def orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """Unit vectors for what ``block`` adds to the orthonormal columns of ``against``; what adds nothing is left out."""
    kept = against
    for column in block.T:
        for _ in range(3):  # once more than enough for full precision
            length = np.linalg.norm(column)
            if length == 0:
                break
            column = column / length
            column = column - kept @ (kept.T @ column)
        length = np.linalg.norm(column)
        if length > 0.5:  # by the last pass hardly anything is taken off a new direction
            kept = np.column_stack([kept, column / length])
    return kept[:, against.shape[1] :]


def largest_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Jacobi-Davidson: the best pairs in a search space (Rayleigh-Ritz) are corrected by
    MINRES in the complement of all pairs at hand, and the corrections widen the space.
    A pair is locked once its residual is down to double precision.
    """
    wanted = min(wanted, size)
    random = np.random.default_rng(0)
    locked, values = np.empty((size, 0)), []
    space = orthonormal(random.standard_normal((size, min(size, wanted + 2))), locked)
    image, largest = product(space), 0.0
    while True:
        left = wanted - len(values)
        found, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        pairs, theta = space[:, :left], found[:left]
        off = image[:, :left] - pairs * theta
        off -= locked @ (locked.T @ off)
        residual = np.linalg.norm(off, axis=0)
        largest = max(largest, float(np.abs(found).max()))
        done = residual <= PRECISION * largest
        if space.shape[1] + len(values) == size:
            done[:] = True  # nothing is left to search
        ready = int(np.argmin(done)) if not done.all() else len(done)  # only in order, so none is skipped
        if ready:
            locked = np.column_stack([locked, pairs[:, :ready]])
            values += theta[:ready].tolist()
            space, image = space[:, ready:], image[:, ready:]
            off, theta, pairs = off[:, ready:], theta[ready:], pairs[:, ready:]
        if len(values) == wanted:
            return np.array(values), locked
        if space.shape[1] >= LARGEST_SPACE * wanted:
            space, image = space[:, : 4 * wanted], image[:, : 4 * wanted]
        known = np.column_stack([locked, pairs])
        outside = lambda block: block - known @ (known.T @ block)
        shifted = lambda block: outside(product(outside(block)) - outside(block) * theta)
        steps = minres(shifted, -outside(off), INNER_STEPS, 1e-3)
        fresh = orthonormal(steps, np.column_stack([locked, space]))
        if not fresh.shape[1]:
            fresh = orthonormal(random.standard_normal((size, 1)), np.column_stack([locked, space]))
        space, image = np.column_stack([space, fresh]), np.column_stack([image, product(fresh)])
