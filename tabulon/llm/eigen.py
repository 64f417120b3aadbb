"""Leading eigenvectors of a symmetric matrix: tridiagonal form, bisection, inverse iteration."""

from __future__ import annotations

import numpy as np

CLUSTER_GAP = 1e-3
INVERSE_STEPS = 3


def tridiagonal_form(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal ``turn`` with ``turn.T @ matrix @ turn`` tridiagonal, by Householder reflections."""
    work, turn = np.array(matrix, np.float64), np.eye(len(matrix))
    for k in range(len(work) - 2):
        mirror = work[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        if length == np.abs(mirror[0]):
            continue
        mirror[0] += np.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        work[k + 1 :] -= 2 * np.outer(mirror, mirror @ work[k + 1 :])
        work[:, k + 1 :] -= 2 * np.outer(work[:, k + 1 :] @ mirror, mirror)
        turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ mirror, mirror)
    return np.diag(work).copy(), np.diag(work, 1).copy(), turn


def count_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point: the negative terms of its Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    below, pivot = np.zeros(len(points), np.int64), np.ones(len(points))
    for d, square in zip(diagonal, np.concatenate([[0.0], beside**2])):
        pivot = d - points - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, largest first, each bisected until its bounds meet in double precision."""
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(count)  # eigenvalues that are smaller than the one sought
    while True:
        middle = low + (high - low) / 2
        open_ = (low < middle) & (middle < high)
        if not open_.any():
            return high
        above = count_below(diagonal, beside, middle) <= wanted
        low, high = np.where(open_ & above, middle, low), np.where(open_ & ~above, middle, high)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, largest first, and their unit eigenvectors as columns.

    Inverse iteration finds each vector of the tridiagonal form. Where eigenvalues lie close
    together it would find the same vector again, so each new one is made orthogonal to
    those already found for its cluster.
    """
    diagonal, beside, turn = tridiagonal_form(matrix)
    values = leading_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    scale = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0), np.finfo(float).tiny)
    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    start, vectors = np.random.default_rng(0), np.zeros((len(diagonal), len(values)))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * scale:
            first = k
        # Slightly beside the eigenvalue the system can be solved, and no two shifts of a cluster agree.
        shifted = band - (value + (1 + k - first) * 4 * np.finfo(float).eps * scale) * np.eye(len(diagonal))
        vector, cluster = start.normal(size=len(diagonal)), vectors[:, first:k]
        for _ in range(INVERSE_STEPS):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector = vector - cluster @ (cluster.T @ (vector / np.linalg.norm(vector))) * np.linalg.norm(vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    return values, turn @ vectors
