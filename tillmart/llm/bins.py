"""Bin packing within one task: best-fit decreasing, and a lower bound that can prove optimality."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_ROUNDINGS = 20


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in input order, to the fullest bin with enough remaining capacity.

    Return each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    sorted_free_spaces: list[int] = []
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths.tolist()):
        bin_id, free_space = item_index, capacity
        best_fit_index = bisect_left(sorted_free_spaces, length)
        if best_fit_index < len(sorted_free_spaces):
            free_space = sorted_free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del sorted_free_spaces[best_fit_index]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if remaining := free_space - length:
            if not bins_by_free_space[remaining]:
                insort(sorted_free_spaces, remaining)
            bins_by_free_space[remaining].append(bin_id)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function transforms sizes so that any items that fit in a bin still fit, so the
    transformed total gives a bound. This takes the best of two families and their compositions,
    following Fekete and Schepers, "New classes of fast lower bounds for bin packing problems"
    (2001). One rounds sizes down to multiples of 1/k of a bin. The other drops items below a
    threshold and counts items that leave less free space than the threshold as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    full_bins = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(scaled_sizes: np.ndarray, scaled_capacity: int) -> int:
        cumulative_sizes = np.cumsum(scaled_sizes * counts)
        medium_item_totals = (
            cumulative_sizes[capacity - thresholds] - cumulative_sizes[thresholds - 1]
        )
        return int((full_bins - (-medium_item_totals // scaled_capacity)).max())

    def round_sizes(k: int) -> np.ndarray:
        quotients, remainders = np.divmod(sizes * (k + 1), capacity)
        return np.where(remainders == 0, sizes * k, quotients * capacity)

    rounded_bounds = (
        compute_bound(round_sizes(k), capacity * k) for k in range(1, _ROUNDINGS + 1)
    )
    return max(compute_bound(sizes, capacity), *rounded_bounds)
