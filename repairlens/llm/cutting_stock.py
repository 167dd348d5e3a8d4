"""Cutting-stock solver for a histogram of item sizes (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size go into one bin. The solver uses column generation:
a linear program chooses how often to use each pattern, and a knapsack over its dual prices finds
the next pattern to add. Runtime depends on the number of distinct sizes, not the number of items.
"""

import numpy as np

# Stop pivoting once within this relative gap, or half a bin, of a proven lower bound.
_OPTIMALITY_GAP = 2e-4
_PIVOTS_PER_SIZE = 40
_EPSILON = 1e-9

Plan = list[tuple[np.ndarray, int]]


def find_best_pattern(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-priced pattern by dynamic programming. ``sizes`` must be ascending."""
    values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for space, n_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right")
    ):
        if n_fitting:
            candidates = values[space - sizes[:n_fitting]] + prices[:n_fitting]
            item = candidates.argmax()
            if candidates[item] > 0:
                values[space], last_item[space] = candidates[item], item
    pattern = np.zeros(len(sizes), np.int64)
    space = capacity
    while (item := last_item[space]) >= 0:
        pattern[item] += 1
        space -= sizes[item]
    return pattern


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return patterns and fractional bin counts that meet the demand, using revised simplex."""
    patterns = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    counts = basis_inv @ demand
    lower_bound = sizes @ demand / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = basis_inv.sum(axis=0)
        entering = find_best_pattern(sizes, prices, capacity)
        lower_bound = max(lower_bound, counts.sum() / (prices @ entering))
        if counts.sum() - lower_bound <= max(_OPTIMALITY_GAP * lower_bound, 0.5):
            break
        items = np.flatnonzero(entering)
        direction = basis_inv[:, items] @ entering[items]
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[np.argmin(counts[candidates] / direction[candidates])]
        step = counts[leaving] / direction[leaving]
        row = basis_inv[leaving] / direction[leaving]
        counts = np.maximum(counts - step * direction, 0)
        basis_inv -= np.outer(direction, row)
        counts[leaving], basis_inv[leaving], patterns[leaving] = step, row, entering
    return patterns, counts


def _build_greedy_pattern(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    for item in np.flatnonzero(demand)[::-1]:
        pattern[item] = min(demand[item], capacity // sizes[item])
        capacity -= pattern[item] * sizes[item]
    return pattern


def solve(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Plan:
    """Return patterns and integer bin counts that meet the demand exactly.

    Fractional counts are rounded down, then up where enough items remain, largest fraction first.
    The residual demand, less than one bin per size, is packed greedily.
    """
    plan, remaining = [], demand.copy()

    def add_pattern(pattern: np.ndarray, max_count: int) -> None:
        items = np.flatnonzero(pattern)
        if count := int(min(max_count, *remaining[items] // pattern[items])):
            plan.append((pattern, count))
            remaining[items] -= count * pattern[items]

    patterns, counts = solve_lp_relaxation(sizes, demand, capacity)
    fractions, integer_counts = np.modf(counts + _EPSILON)
    for pattern, count in zip(patterns, integer_counts):
        add_pattern(pattern, count)
    for index in np.argsort(-fractions, kind="stable"):
        if fractions[index] >= 0.5:
            add_pattern(patterns[index], 1)
    while remaining.any():
        add_pattern(_build_greedy_pattern(sizes, remaining, capacity), remaining.max())
    return plan
