"""Array utilities shared by several kernels."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: the range id and the index of every element."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + lengths - np.cumsum(lengths))[range_ids],
    )


def bit_flip_masks(bits: Iterable[int], count: int) -> np.ndarray:
    """Return all bitmasks with exactly ``count`` of the given bit positions set."""
    return np.array(
        [sum(1 << bit for bit in positions) for positions in combinations(bits, count)],
        np.uint64,
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
