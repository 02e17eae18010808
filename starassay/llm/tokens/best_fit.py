"""Best-fit-decreasing bin packing in O(n log capacity).

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024).
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items largest first where they leave the least free space.

    Sizes must be between 1 and ``capacity``. Items of equal size are placed in input order.
    """
    assignments = np.empty(len(sizes), np.int64)
    num_bins = 0
    open_bins = _BinCapacityTree(capacity)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if free_space := open_bins.tightest(size):
            bin_id = open_bins.take(free_space)
        else:
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        assignments[item] = bin_id
        if free_space > size:
            open_bins.put(bin_id, free_space - size)
    return assignments


class _BinCapacityTree:
    """Max segment tree that indexes open bins by free space.

    Leaf ``i`` stores ``i`` if any bin has exactly that much free space, otherwise 0. Each internal
    node stores the maximum of its children.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def tightest(self, size: int) -> int:
        """Return the smallest free space among bins that can hold ``size``, or 0 if none can."""
        if self._largest[1] < size:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        return node - self._leaves

    def put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take(self, free_space: int) -> int:
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        value = free_space if self._bins[free_space] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])
