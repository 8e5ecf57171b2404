"""Eigenvectors of a symmetric matrix by contour integration.

A projector onto the eigenvectors of an interval is the integral of the resolvent along a
circle around it. Quadrature turns that into a few solves with complex shifts (the FEAST
method), and a Rayleigh-Ritz step in the small projected space gives the eigenpairs.
Intervals are independent of each other. The inertia of shifted matrices, the number of
their negative eigenvalues, says beforehand how many eigenvalues each interval holds.
"""

from __future__ import annotations

import numpy as np

#: Quadrature points on the upper half of the circle; the lower half mirrors it.
POINTS = 8
#: Intervals are halved until they hold at most so many eigenvalues.
MOST_INSIDE = 12
MOST_STEPS = 40


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are less than ``shift``.

    Counts the negative pivots of an elimination with pivots of one or two rows.
    """
    rest = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(rest):
        size = np.abs(rest)
        own = int(size.diagonal().argmax())
        row, column = np.unravel_index(int(size.argmax()), size.shape)
        # a large entry off the diagonal makes a pair of pivots, one of them negative
        pivot = [own] if size[own, own] >= 0.64 * size[row, column] else [int(row), int(column)]
        block = rest[np.ix_(pivot, pivot)]
        below += int(rest[own, own] < 0) if len(pivot) == 1 else 1
        others = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)]
        if block.any():
            rest = rest - across @ np.linalg.solve(block, across.T)
    return below


def _intervals(matrix: np.ndarray, low: float, high: float, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals from ``high`` down to ``low`` that hold the ``wanted`` greatest eigenvalues, and their numbers."""
    size = len(matrix)
    least = 1e-9 * (high - low)
    found, held = [], 0
    waiting = [(low, high, size - eigenvalues_below(matrix, low))]
    while waiting and held < wanted:
        a, b, inside = waiting.pop()
        if inside == 0:
            continue
        if inside <= MOST_INSIDE or b - a < 64 * least:
            found.append((a, b, inside))
            held += inside
            continue
        # cut where no eigenvalue is near, as one on the border would belong to neither side
        for part in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65, 0.3, 0.7):
            cut = a + part * (b - a)
            under = eigenvalues_below(matrix, cut)
            if eigenvalues_below(matrix, cut - least) == eigenvalues_below(matrix, cut + least):
                break
        above = size - under - held
        waiting += [(a, cut, inside - above), (cut, b, above)]
    return found


def _inside(matrix: np.ndarray, low: float, high: float, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` eigenpairs between ``low`` and ``high``."""
    size = len(matrix)
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 + nodes))
    resolvents = [np.linalg.inv((middle + radius * turn) * np.eye(size) - matrix) for turn in turns]
    # the sum of solves with complex shifts
    project = sum((weight * radius / 2 * turn * resolvent).real for weight, turn, resolvent in zip(weights, turns, resolvents, strict=True))
    space = np.random.default_rng(1).standard_normal((size, min(size, 2 * number + 8)))
    scale, best = np.abs(matrix).sum(1).max(), np.inf
    for _ in range(MOST_STEPS):
        space = np.linalg.qr(project @ space)[0]
        values, turned = np.linalg.eigh(space.T @ matrix @ space)
        space = space @ turned
        inside = np.flatnonzero((values > low) & (values <= high))
        if len(inside) != number:
            continue
        error = np.abs(matrix @ space[:, inside] - space[:, inside] * values[inside]).max()
        # go on until rounding is all that is left
        if error < 1e-14 * scale or error > 0.9 * best and best < 1e-11 * scale:
            return values[inside], space[:, inside]
        best = min(best, error)
    raise ArithmeticError(f"{number} eigenvalues lie between {low} and {high}, but they were not all found")


def greatest_eigenpairs(matrix: np.ndarray, wanted: int, least_share: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that are less than ``least_share`` of the trace count as zero and are left out,
    so there may be fewer.
    """
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    high = float(np.abs(matrix).sum(1).max()) * (1 + 1e-6)
    pairs = [_inside(matrix, *x) for x in _intervals(matrix, least_share * trace, high, wanted)]
    if not pairs:
        return np.zeros(0), np.zeros((len(matrix), 0))
    values, vectors = np.concatenate([x for x, _ in pairs]), np.concatenate([x for _, x in pairs], axis=1)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order]
