"""Count the rows that pass each subset of filters, given row counts per combination of failed filters.

Filter subsets and failure combinations are both bitmasks with one bit per filter.
"""

from __future__ import annotations

import numpy as np


def survivors_by_subset(
    failure_masks: np.ndarray, counts: np.ndarray, n_filters: int
) -> np.ndarray:
    """For each filter subset, sum the rows of ``counts`` whose failure mask contains none of its filters.

    Subsets are visited in Gray code order, so consecutive subsets differ by one filter. Each row tracks how many
    active filters it fails, and updates the running total only when that counter changes from or to zero.
    """
    subset_totals = np.empty((1 << n_filters, counts.shape[1]), np.int64)
    active_failures = np.zeros(len(failure_masks), np.int64)
    subset = 0
    running_total = counts.sum(axis=0)
    subset_totals[subset] = running_total
    for step in range(1, len(subset_totals)):
        toggled_bit = step & -step
        subset ^= toggled_bit
        fails_filter = failure_masks & toggled_bit != 0
        if subset & toggled_bit:
            running_total -= counts[fails_filter & (active_failures == 0)].sum(axis=0)
            active_failures += fails_filter
        else:
            active_failures -= fails_filter
            running_total += counts[fails_filter & (active_failures == 0)].sum(axis=0)
        subset_totals[subset] = running_total
    return subset_totals
