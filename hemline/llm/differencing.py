"""Balanced window packing using the Karmarkar-Karp multiway differencing method."""

import heapq
from collections.abc import Sequence

# A window's total length and the indices of its items.
Window = tuple[int, list[int]]


def balance(lengths: Sequence[int], n_windows: int) -> list[Window]:
    """Partition items into at most ``n_windows`` windows of nearly equal total length.

    Each item starts as its own partial partition. The two partitions with the greatest spread in
    window totals are merged until one remains, pairing the largest windows with the smallest so
    that their imbalances cancel. Each partition is stored as a min-heap of its non-empty windows.
    """
    partitions = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, max_total, windows = heapq.heappop(partitions)
        _, _, other_max_total, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # Each side's largest windows pair with the other's empty ones, so only the smallest need merging.
        n_merges = max(0, len(windows) + len(other_windows) - n_windows)
        ascending = [heapq.heappop(windows) for _ in range(n_merges)]
        descending = [heapq.heappop(other_windows) for _ in range(n_merges)][::-1]
        merged = [
            (a + b, items_a + items_b)
            for (a, items_a), (b, items_b) in zip(ascending, descending)
        ]
        for window in (*merged, *other_windows):
            heapq.heappush(windows, window)
        max_total = max(max_total, other_max_total, *(total for total, _ in merged))
        min_total = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(
            partitions, (min_total - max_total, tiebreaker, max_total, windows)
        )
    return partitions[0][3] if partitions else []
