"""Patterns for filling sequences, by column generation.

A pattern says how many pieces of each size share one sequence.  A linear
program over the patterns found so far gives each size a price; a knapsack
over those prices finds the pattern that would help most.  When none helps,
the numbers of patterns are rounded down and the few pieces left over are
placed largest first.
"""

from __future__ import annotations

import numpy as np

CLOSE = 1e-9
# Weight of the best prices so far when looking for a pattern; it keeps prices from swinging.
STEADY = 0.9


def best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes 1..len(prices) that fits into ``room``, and its value."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        largest = min(r, len(prices))
        options = prices[:largest] + value[r - largest: r][::-1]
        size = int(options.argmax())
        value[r] = value[r - 1]
        if options[size] > value[r]:
            value[r], last[r] = options[size], size
    pattern, r = np.zeros(len(prices), int), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            pattern[last[r]] += 1
            r -= last[r] + 1
    return float(value[room]), pattern


def relaxed_plan(demand: np.ndarray, room: int, gap: float, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns, one per row, and how often the linear program uses each.

    Ends when the plan is within ``gap`` of the best possible, or after ``rounds``.
    """
    patterns = np.diag(room // np.arange(1, len(demand) + 1))
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand
    bound, steady = 0.0, inverse.sum(axis=0)
    for _ in range(rounds):
        prices = inverse.sum(axis=0)
        for tried in (STEADY * steady + (1 - STEADY) * prices, prices):
            value, column = best_pattern(tried, room)
            # Prices divided by the best value allow no pattern above one, which bounds every plan.
            if tried @ demand / max(value, 1) > bound:
                bound, steady = tried @ demand / max(value, 1), tried / max(value, 1)
            if column @ prices > 1 + CLOSE:
                break
        else:
            break
        if used.sum() <= bound * (1 + gap):
            break
        direction = inverse @ column
        steps = np.full(len(used), np.inf)
        np.divide(used, direction, out=steps, where=direction > CLOSE)
        leaving = int(steps.argmin())
        used = np.maximum(used - steps[leaving] * direction, 0)
        used[leaving] = steps[leaving]
        patterns[leaving] = column
        row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        inverse[leaving] = row
    return patterns, used


def cut(demand: np.ndarray, room: int, gap: float = 0.001, rounds: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and whole numbers that place exactly ``demand[i]`` pieces of size ``i + 1``."""
    present = np.flatnonzero(demand)
    if not len(present):
        return np.zeros((0, len(demand)), int), np.zeros(0, int)
    patterns, used = relaxed_plan(demand.astype(float), room, gap, rounds)
    times = np.floor(used + 1e-6).astype(int)
    left = demand - times @ patterns
    while (left < 0).any():
        # Rounding errors can leave a size with more places than pieces.
        size = int(np.flatnonzero(left < 0)[0])
        pattern = int(np.flatnonzero((patterns[:, size] > 0) & (times > 0))[0])
        times[pattern] -= 1
        left = demand - times @ patterns
    patterns, times = patterns[times > 0], times[times > 0]
    rest = []
    while left.any():
        pattern, free = np.zeros(len(demand), int), room
        for size in np.flatnonzero(left)[::-1]:
            pattern[size] = min(left[size], free // (size + 1))
            free -= pattern[size] * (size + 1)
        again = int((left[pattern > 0] // pattern[pattern > 0]).min())
        rest.append((pattern, again))
        left = left - again * pattern
    if rest:
        patterns = np.vstack([patterns, *(p for p, _ in rest)])
        times = np.r_[times, [n for _, n in rest]]
    return patterns, times
