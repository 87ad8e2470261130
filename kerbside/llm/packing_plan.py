"""Bin packing over a histogram of item lengths, using linear grouping.

Implements the scheme of Fernandez de la Vega and Lueker (1981), with configurations chosen by
column generation (Gilmore and Gomory, 1961). Bins with identical contents are handled as one batch,
so runtime and plan size depend on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops once no configuration can reduce the bin count by this fraction.
OPTIMALITY_GAP = 1e-4


class BinBatch(NamedTuple):
    """`count` identical bins, each with items of the given `lengths` and `free` unused capacity."""

    free: int
    lengths: tuple[int, ...]
    count: int


def plan_bins(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_item_ratio: float
) -> list[BinBatch]:
    """Compute a bin packing for `histogram[length]` items of each length.

    Items longer than `small_item_ratio * capacity` are split into `n_groups` groups of equal
    cardinality and rounded up to their group's maximum length. The rounded sizes are packed
    near-optimally, then replaced with the actual items. Small items, and the few large ones left
    over from rounding down the bin counts, are placed with best-fit decreasing. Items that fill
    an entire bin skip grouping.
    """
    threshold = small_item_ratio * capacity
    large_items = {
        length: n for length, n in histogram.items() if threshold < length < capacity
    }
    queues = _round_up_lengths(large_items, n_groups)
    batches = []
    if queues:
        demands = [sum(n for _, n in queue) for queue in queues.values()]
        for sizes, count in _solve_configuration_lp(
            np.array(list(queues)), np.array(demands), capacity
        ):
            contents = [((), count)]
            for size in sizes:
                contents = [
                    ((*lengths, length), n_dequeued)
                    for lengths, n in contents
                    for length, n_dequeued in _dequeue_items(queues[size], n)
                ]
            batches += [
                BinBatch(capacity - sum(lengths), lengths, n) for lengths, n in contents
            ]
    remaining = Counter(
        {length: n for length, n in histogram.items() if length not in large_items}
    )
    for queue in queues.values():
        for length, n in queue:
            remaining[length] += n
    return _best_fit_decreasing(batches, remaining, capacity)


def _dequeue_items(
    queue: deque[tuple[int, int]], n_items: int
) -> list[tuple[int, int]]:
    """Remove and return up to `n_items` items from the front of a queue of (length, count) runs."""
    dequeued = []
    while n_items and queue:
        length, n = queue.popleft()
        if n > n_items:
            queue.appendleft((length, n - n_items))
        dequeued.append((length, min(n, n_items)))
        n_items -= min(n, n_items)
    return dequeued


def _round_up_lengths(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded-up size to a queue of its original (length, count) runs."""
    remaining = deque(sorted(histogram.items(), reverse=True))
    cardinality = -(-sum(histogram.values()) // n_groups)
    queues = defaultdict(deque)
    while group := _dequeue_items(remaining, cardinality):
        queues[group[0][0]].extend(group)
    return queues


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Minimize the number of bins, yielding each configuration's sizes and rounded-down bin count.

    The simplex method starts from single-size configurations and repeatedly pivots in the
    configuration with the highest value at the current dual prices.
    """
    # Update the inverse incrementally: OpenBLAS factorization can hang after a process has forked.
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to break ties, since equal demands can make the simplex method cycle.
    solution = inverse @ (
        demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    while True:
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + OPTIMALITY_GAP:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        pivot = direction / direction[leaving]
        pivot[leaving] -= 1 / direction[leaving]
        inverse -= np.outer(pivot, inverse[leaving])
        solution = np.maximum(solution - pivot * solution[leaving], 0)
        basis[:, leaving] = entering

    remaining = demands.copy()
    for config, n_bins in zip(basis.T, inverse @ demands):
        count = min(
            int(n_bins + 1e-6), int((remaining[config > 0] // config[config > 0]).min())
        )
        if count > 0:
            remaining -= count * config
            yield np.repeat(sizes, config).tolist(), count


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the optimal item count for each size."""
    # Pad with -inf so that items that don't fit, whose negative indexes wrap around, are rejected.
    values = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    choice = np.zeros(capacity + 1, np.int64)
    step = sizes.min()
    for start in range(step, capacity + 1, step):
        block = np.arange(start, min(start + step, capacity + 1))
        options = values[block[:, None] - sizes] + prices
        choice[block], values[block] = options.argmax(axis=1), np.maximum(
            options.max(axis=1), 0
        )
    item_counts = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while values[remaining] > 0:
        item_counts[choice[remaining]] += 1
        remaining -= sizes[choice[remaining]]
    return item_counts


def _best_fit_decreasing(
    batches: list[BinBatch], histogram: Mapping[int, int], capacity: int
) -> list[BinBatch]:
    """Place each item, longest first, in the fullest bin it fits, opening a new bin if needed."""
    batches = sorted(batches)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(batches, (length,))
            batch = (
                batches.pop(idx)
                if idx < len(batches)
                else BinBatch(capacity, (), remaining)
            )
            # A bin stays the best fit for this length until it has no room for another item.
            items_per_bin = min(batch.free // length, remaining)
            n_filled = min(batch.count, remaining // items_per_bin)
            lengths = batch.lengths + (length,) * items_per_bin
            insort(
                batches,
                BinBatch(batch.free - items_per_bin * length, lengths, n_filled),
            )
            if batch.lengths and n_filled < batch.count:
                insort(batches, batch._replace(count=batch.count - n_filled))
            remaining -= items_per_bin * n_filled
    return batches
