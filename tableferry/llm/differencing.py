"""Multiway number partitioning by largest differencing (Karmarkar and Karp, 1982)."""

import heapq
import math

import numpy as np

_NO_ITEM = -1
_MAJORITY_FRACTION = 0.8
_INITIAL_RESERVE_FRACTION = 0.005


def balance(sizes: np.ndarray, num_bins: int) -> np.ndarray:
    """Assign each item a zero-based bin index so that bin totals are approximately equal.

    Every item starts as its own partial partition. The two partitions with the greatest spread
    are merged, pairing the largest bin of one with the smallest of the other, until one remains.
    A partition stores only its non-empty bins, largest first, each identified by one of its items.
    """
    items = np.arange(len(sizes))
    parent = items.copy()
    heap = [
        (-size, i, sizes[i : i + 1], items[i : i + 1])
        for i, size in enumerate(sizes.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, sums, bin_ids = heapq.heappop(heap)
        _, _, other_sums, other_ids = heapq.heappop(heap)
        num_filled = min(num_bins, len(sums) + len(other_sums))
        merged_sums = np.zeros(num_filled, np.int64)
        merged_ids = np.full(num_filled, _NO_ITEM)
        merged_sums[::-1][: len(other_sums)] = other_sums
        merged_ids[::-1][: len(other_ids)] = other_ids
        merged_sums[: len(sums)] += sums
        merged_ids[: len(bin_ids)] = bin_ids
        parent[other_ids] = merged_ids[::-1][: len(other_ids)]
        order = np.argsort(-merged_sums, kind="stable")
        sums = merged_sums[order]
        bin_ids = merged_ids[order]
        spread = sums[0] - (sums[-1] if num_filled == num_bins else 0)
        heapq.heappush(heap, (-int(spread), tiebreaker, sums, bin_ids))
    while not np.array_equal(parent[parent], parent):
        parent = parent[parent]
    return np.unique(parent, return_inverse=True)[1]


def assign_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin-pack items into windows of size `capacity` and return each item's window index.

    Packing starts with the fewest windows that could hold the total size. Windows within capacity
    are final. Items in overflowing windows are rebalanced over enough windows to cover the excess,
    plus a reserve that grows while most windows still overflow.
    """
    if not 0 < sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"every size must lie between 1 and {capacity}")
    window_ids = np.zeros(len(sizes), int)
    pending = np.arange(len(sizes))
    offset = 0
    reserve = 0.0
    while len(pending):
        num_windows = math.ceil(sizes[pending].sum() * (1 + reserve) / capacity)
        bin_ids = balance(sizes[pending], num_windows)
        overflows = np.bincount(bin_ids, sizes[pending]) > capacity
        window_ids[pending], offset = offset + bin_ids, offset + num_windows
        pending = pending[overflows[bin_ids]]
        if overflows.mean() > _MAJORITY_FRACTION:
            reserve = max(2 * reserve, _INITIAL_RESERVE_FRACTION)
    return np.unique(window_ids, return_inverse=True)[1]
