"""Plan which chunk sizes to pack into a window together, and how often, from a size histogram.

See Krell et al., Efficient Sequence Packing without Cross-contamination (2021). The cost depends
only on the number of distinct sizes, not on the number of chunks.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

# The chunk sizes packed into one window, and the number of windows with that layout.
PackingStrategy = tuple[tuple[int, ...], int]


def plan_packing(histogram: np.ndarray, depth: int) -> list[PackingStrategy]:
    """Return strategies that pack exactly `histogram[size]` chunks of each size from 1 up.

    The window capacity is `len(histogram) - 1`. Repeat counts for exact-fit combinations of up to
    `depth` sizes come from non-negative least squares. Chunks left after rounding are packed
    greedily.
    """
    remaining = histogram.astype(np.int64)
    distinct_sizes = np.flatnonzero(remaining)[::-1].tolist()
    combinations = list(
        exact_fit_combinations(distinct_sizes, len(remaining) - 1, depth)
    )
    strategies = []
    if combinations:
        padded = np.array(
            [sizes + (0,) * (depth - len(sizes)) for sizes in combinations]
        )
        repeats = solve_repeat_counts(padded, histogram)
        for i in np.argsort(-repeats, kind="stable")[
            : np.count_nonzero(repeats >= 0.5)
        ]:
            strategies.append(
                _allocate_windows(remaining, combinations[i], int(repeats[i] + 0.5))
            )
    while remaining.any():
        strategies.append(
            _allocate_windows(
                remaining, _pack_longest_first(remaining), int(remaining.max())
            )
        )
    return [(sizes, count) for sizes, count in strategies if count]


def exact_fit_combinations(
    sizes: Sequence[int], capacity: int, depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield each combination of up to `depth` sizes, allowing repeats, that sums to `capacity`.

    `sizes` must be in descending order.
    """
    for i, size in enumerate(sizes):
        if size * depth < capacity:
            return
        if size == capacity:
            yield (size,)
        elif size < capacity:
            for rest in exact_fit_combinations(sizes[i:], capacity - size, depth - 1):
                yield (size, *rest)


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts whose size usage best fits `histogram`.

    Each row of `combinations` is a zero-padded list of sizes. This is the Lawson-Hanson active-set
    method, which selects at most as many combinations as there are sizes and so keeps the
    rounding error small.
    """
    target = histogram / histogram.max()
    active, weights = np.empty(0, int), np.empty(0)
    usage = np.empty((len(target), 0))
    residual, error = target, np.inf
    while residual @ residual < error:
        error = residual @ residual
        gains = residual[combinations].sum(axis=1)
        best_index = gains.argmax()
        if gains[best_index] < 1e-9:
            break
        column = np.bincount(combinations[best_index], minlength=len(target))
        column[0] = 0
        active = np.append(active, best_index)
        weights = np.append(weights, 0)
        usage = np.column_stack([usage, column])
        while (
            unconstrained := np.linalg.solve(usage.T @ usage, usage.T @ target)
        ).min() < 0:
            is_negative = unconstrained < 0
            step = np.min(
                weights[is_negative]
                / (weights[is_negative] - unconstrained[is_negative])
            )
            weights = weights + step * (unconstrained - weights)
            keep_mask = ~is_negative | (weights > 1e-14)
            active = active[keep_mask]
            weights = weights[keep_mask]
            usage = usage[:, keep_mask]
        weights = unconstrained
        residual = target - usage @ weights
    repeats = np.zeros(len(combinations))
    repeats[active] = weights * histogram.max()
    return repeats


def _allocate_windows(
    remaining: np.ndarray, sizes: tuple[int, ...], max_windows: int
) -> PackingStrategy:
    """Allocate up to `max_windows` windows of `sizes`, decrementing `remaining` in place."""
    size_counts = Counter(sizes)
    count = min(
        max_windows,
        *(
            int(remaining[size]) // per_window
            for size, per_window in size_counts.items()
        ),
    )
    for size, per_window in size_counts.items():
        remaining[size] -= count * per_window
    return sizes, count


def _pack_longest_first(remaining: np.ndarray) -> tuple[int, ...]:
    """Greedily fill one window with the longest remaining chunks that fit."""
    capacity, sizes = len(remaining) - 1, []
    for size in np.flatnonzero(remaining)[::-1].tolist():
        count = min(int(remaining[size]), capacity // size)
        sizes += [size] * count
        capacity -= size * count
    return tuple(sizes)
