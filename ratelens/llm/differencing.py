"""Multiway number partitioning into windows of near-equal sum by the largest differencing method.

Karmarkar and Karp (1982): each number starts in its own partition, with all other windows empty.
The two partitions with the largest spread are repeatedly merged, pairing the largest windows of
one with the smallest of the other, until one partition remains.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# A window is a (sum, item indices) tuple. A partition is a min-heap of its non-empty windows.
Window = tuple[int, list[int]]


def balance_windows(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Partition positive `sizes` into at most `n_windows` balanced windows."""
    heap = [(-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, max_sum, windows), (_, _, other_max_sum, other_windows) = (
            heappop(heap),
            heappop(heap),
        )
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_sum = max(max_sum, other_max_sum)

        # The largest windows pair with empty ones, so only the smallest on each side need merging.
        n_overlapping = len(windows) + len(other_windows) - n_windows
        smallest_windows = [heappop(windows) for _ in range(n_overlapping)]
        for total, indices in reversed(smallest_windows):
            other_total, other_indices = heappop(other_windows)
            heappush(windows, (total + other_total, indices + other_indices))
            max_sum = max(max_sum, total + other_total)
        for window in other_windows:
            heappush(windows, window)

        min_sum = windows[0][0] if len(windows) == n_windows else 0
        heappush(heap, (min_sum - max_sum, tiebreaker, max_sum, windows))
    return heap[0][3] if heap else []


def fit_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack `sizes` into balanced windows of at most `capacity` and return each window's indices.

    Start with the lower bound on the window count. While any window overflows, add enough windows
    to hold the total overflow and rebalance.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError(f"a size of {max(sizes)} fits no window of {capacity}")
    windows, n_windows, overflow = [], 0, sum(sizes)
    while overflow:
        n_windows += -(-overflow // capacity)
        windows = balance_windows(sizes, n_windows)
        overflow = sum(total - capacity for total, _ in windows if total > capacity)
    return [sorted(indices) for _, indices in windows]
