"""Cutting stock by column generation: how to fill equal bins from counted piece sizes.

The linear program has one row for each size and one column for each pattern (how
many pieces of each size share a bin). Only useful columns are ever made: a knapsack
over the dual prices finds the pattern that would lower the number of bins most.
The work depends on the number of sizes, never on the number of pieces.
"""

from __future__ import annotations

import numpy as np

# Pattern: sizes of the pieces in a bin, each as often as it occurs; and the number of such bins.
Plan = list[tuple[list[int], int]]


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable filling of one bin: unbounded knapsack by dynamic programming over the room used."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(sizes, room, side="right")
        value[room] = value[room - 1]
        if fitting:
            gains = prices[:fitting] + value[room - sizes[:fitting]]
            if gains[k := int(gains.argmax())] > value[room] + 1e-12:
                value[room], last[room] = gains[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return value[capacity], pattern


def solve_relaxed(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and their fractional numbers, within ``gap`` of the optimum.

    Prices swing widely from step to step. Patterns are therefore sought near the prices
    with the best lower bound so far, and at the exact prices once that finds none.
    """
    patterns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    amounts = inverse @ demand
    steady, bound = sizes / capacity, demand @ sizes / capacity
    while True:
        exact = inverse.sum(axis=0)
        for prices in (0.8 * steady + 0.2 * exact, exact):
            value, pattern = best_pattern(prices, sizes, capacity)
            if demand @ prices / value > bound:
                steady, bound = prices / value, demand @ prices / value
            if exact @ pattern > 1 + 1e-9:
                break
        if amounts.sum() <= (1 + gap) * bound or exact @ pattern <= 1 + 1e-9:
            return patterns, amounts
        change = inverse @ pattern
        ratios = np.divide(amounts, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[leaving] = step
        patterns[:, leaving] = pattern
        pivot = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, pivot)
        inverse[leaving] = pivot


def first_fit(pieces: list[int], capacity: int) -> list[list[int]]:
    """Bins for a few pieces, largest first, each into the first bin with room."""
    bins: list[list[int]] = []
    room: list[int] = []
    for size in sorted(pieces, reverse=True):
        k = next((k for k, free in enumerate(room) if free >= size), len(bins))
        if k == len(bins):
            bins.append([])
            room.append(capacity)
        bins[k].append(size)
        room[k] -= size
    return bins


def plan_bins(histogram: dict[int, int], capacity: int, gap: float = 0.002) -> Plan:
    """Bins that hold exactly the pieces counted in ``histogram`` (size to number).

    The numbers of the relaxed solution are rounded down; what is left, at most a few
    pieces for each pattern, is filled in by first fit.
    """
    sizes = np.array(sorted(s for s, n in histogram.items() if n > 0))
    if not len(sizes):
        return []
    if sizes[0] < 1 or sizes[-1] > capacity:
        raise ValueError(f"Sizes must be from 1 to {capacity}")
    demand = np.array([histogram[int(s)] for s in sizes], float)
    patterns, amounts = solve_relaxed(sizes, demand, capacity, gap)
    numbers = np.floor(amounts + 1e-6).astype(int)
    rest = demand.astype(int) - patterns.astype(int) @ numbers
    while (rest < 0).any():  # rounding noise took one bin too many
        numbers[np.argmax((patterns[rest < 0].sum(axis=0) > 0) & (numbers > 0))] -= 1
        rest = demand.astype(int) - patterns.astype(int) @ numbers
    unfold = lambda counts: [int(s) for s, n in zip(sizes, counts) for _ in range(int(n))]
    plan = [(unfold(patterns[:, k]), int(n)) for k, n in enumerate(numbers) if n]
    return plan + [(pieces, 1) for pieces in first_fit(unfold(rest), capacity)]
