"""Best-fit decreasing bin packing, with a lower bound for measuring the optimality gap."""

from bisect import bisect_left
from collections import defaultdict

import numpy as np

_ROUNDING_STEPS = 20


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items largest first into the fullest bin that fits them."""
    order = np.argsort(-sizes, kind="stable")
    residual_capacities: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    assignments, num_bins = [], 0
    for size in sizes[order].tolist():
        index = bisect_left(residual_capacities, size)
        if index == len(residual_capacities):
            residual = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            residual = residual_capacities[index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residual_capacities[index]
        if residual := residual - size:
            if not bins_by_residual[residual]:
                residual_capacities.insert(
                    bisect_left(residual_capacities, residual), residual
                )
            bins_by_residual[residual].append(bin_id)
        assignments.append(bin_id)
    bins = np.empty(len(sizes), np.int64)
    bins[order] = assignments
    return bins


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    A dual-feasible function maps sizes so that items that fit in one bin still do, so the mapped total gives a lower
    bound. This composes the two families from Fekete and Schepers, "New classes of fast lower bounds for bin packing
    problems" (2001). The first drops items below a threshold and counts items above ``capacity - threshold`` as full
    bins. The second rounds sizes down to multiples of ``1 / (k + 1)`` of a bin and counts each step as ``1 / k``.
    """
    unique_sizes, counts = np.unique(sizes, return_counts=True)
    thresholds = np.concatenate(
        [[0, capacity // 2], unique_sizes[2 * unique_sizes <= capacity]]
    )
    medium_start = np.searchsorted(unique_sizes, thresholds)
    large_start = np.searchsorted(unique_sizes, capacity - thresholds, "right")
    num_large = len(sizes) - np.concatenate([[0], np.cumsum(counts)])[large_start]

    mappings = [(unique_sizes, capacity)]
    for k in range(1, _ROUNDING_STEPS + 1):
        steps, remainder = np.divmod(unique_sizes * (k + 1), capacity)
        mappings.append(
            (np.where(remainder == 0, unique_sizes * k, steps * capacity), capacity * k)
        )
    bounds = []
    for mapped_sizes, mapped_capacity in mappings:
        prefix_sums = np.concatenate([[0], np.cumsum(mapped_sizes * counts)])
        bounds.append(
            (
                num_large
                - (prefix_sums[medium_start] - prefix_sums[large_start])
                // mapped_capacity
            ).max()
        )
    return int(max(bounds))
