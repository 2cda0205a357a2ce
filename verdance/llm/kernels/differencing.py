"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush


def partition_evenly(sizes: Sequence[int], n_parts: int) -> list[int]:
    """Assign each item to a part so that the part sums are balanced. Parts are numbered by descending sum.

    Each item starts as its own partial partition. The two with the largest spread of sums are repeatedly merged,
    pairing the largest subset of one with the smallest of the other, until one is left. A partition stores only its
    non-empty subsets, largest first, each as its sum and its root (representative) item.
    """
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapify(heap)
    unions = []
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heappop(heap), heappop(heap)
        # The largest subsets of each partition are paired with empty subsets of the other, so they are unchanged.
        n_first = n_parts - len(second)
        n_second = n_parts - len(first)
        subsets = first[:n_first] + second[:n_second]
        for (size, root), (other_size, child) in zip(
            first[n_first:], reversed(second[n_second:])
        ):
            subsets.append((size + other_size, root))
            unions.append((root, child))
        subsets.sort(reverse=True)
        min_sum = subsets[-1][0] if len(subsets) == n_parts else 0
        heappush(heap, (min_sum - subsets[0][0], tiebreaker, subsets))

    assignments = [0] * len(sizes)
    for part, (_, root) in enumerate(heap[0][2] if heap else []):
        assignments[root] = part
    for root, child in reversed(unions):
        assignments[child] = assignments[root]
    return assignments
