"""The generalised pigeonhole principle for Hamming search (Qin et al., 2018).

Split the 64 bits into partitions and assign each a threshold of at least -1, such that ``threshold + 1`` sums to
``distance + 1`` over all partitions. Two codes within ``distance`` then differ by no more than the threshold in at
least one partition. Any such allocation gives exact results, so each code uses the one with the lowest expected
probe and candidate cost. A threshold of -1 lets a code skip probing a partition where it has too many candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import comb

import numpy as np

from verdance.llm.kernels.arrays import bit_flip_masks

CODE_BITS = 64
SEGMENT_BITS = 11
PROBE_COST = 25
"""Cost of shuffling one probe, relative to the cost of verifying one candidate."""

_PROBE_BATCH_SIZE = 1 << 19

BitPartition = tuple[int, ...]


def unpack_bits(codes: np.ndarray) -> np.ndarray:
    """Unpack each code into a row of 64 bits, least significant bit first."""
    return np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def count_bit_pairs(codes: np.ndarray) -> np.ndarray:
    """Return the co-occurrence matrix: for each pair of bits, the number of codes with both set."""
    bits = unpack_bits(codes).astype(float)
    return (bits.T @ bits).astype(np.int64)


def partition_bits(
    pair_counts: np.ndarray,
    n_codes: int,
    distance: int,
    max_partitions: int = CODE_BITS,
) -> list[BitPartition]:
    """Split the bits into partitions of roughly equal width, grouping correlated bits together.

    This confines skew to a few partitions, which threshold allocation can then avoid.
    """
    means = np.diag(pair_counts) / n_codes
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    correlation = np.abs(pair_counts / n_codes - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(CODE_BITS))
    partitions = []
    for width in _choose_partition_widths(
        n_codes, distance, min(max_partitions, distance + 1)
    ):
        members = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(members) < width:
            members.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, members)].sum(axis=1).argmax()
                )
            )
        partitions.append(tuple(members))
    return partitions


def split_into_segments(partitions: Sequence[BitPartition]) -> list[BitPartition]:
    """Split the partitions into segments narrow enough for exact histograms."""
    return [
        bits[start : start + SEGMENT_BITS]
        for bits in partitions
        for start in range(0, len(bits), SEGMENT_BITS)
    ]


def count_segment_values(
    codes: np.ndarray, partitions: Sequence[BitPartition]
) -> np.ndarray:
    """Return a histogram of the codes' values for each segment."""
    bits = unpack_bits(codes)
    return np.stack(
        [
            np.bincount(_segment_values(bits, segment), minlength=1 << SEGMENT_BITS)
            for segment in split_into_segments(partitions)
        ]
    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, indexed by partition and code.

    ``costs`` is indexed by partition, ``threshold + 1`` and code. Dynamic programming tracks the minimum cost for each
    total budget allocated to the partitions processed so far.
    """
    n_options = costs.shape[1]
    code_idx = np.arange(costs.shape[2])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_options)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(len(code_idx), n_options - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, code_idx])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and, for each segment, the fraction of codes at each Hamming distance from each segment value."""

    partitions: list[BitPartition]
    shares: dict[BitPartition, np.ndarray]
    n_codes: int
    distance: int

    @classmethod
    def from_counts(
        cls, partitions: list[BitPartition], histograms: np.ndarray, distance: int
    ) -> ProbePlan:
        """Build the plan from the :func:`count_segment_values` histograms, summed over all codes."""
        n_codes, fractions = int(histograms[0].sum()), {}
        for segment, histogram in zip(split_into_segments(partitions), histograms):
            values = np.arange(1 << len(segment), dtype=np.uint64)[:, None]
            counts_by_distance = [
                histogram[values ^ bit_flip_masks(range(len(segment)), n)].sum(axis=1)
                for n in range(distance + 1)
            ]
            fractions[segment] = np.stack(counts_by_distance) / n_codes
        return cls(partitions, fractions, n_codes, distance)

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, indexed by partition and code."""
        bits = unpack_bits(codes)
        return allocate_thresholds(
            np.stack(
                [
                    _threshold_costs(len(part), self._candidates(bits, part))
                    for part in self.partitions
                ]
            )
        )

    def fewest_probes(self) -> int:
        """Return the number of buckets a code probes when its thresholds are allocated evenly."""
        n_partitions = len(self.partitions)
        thresholds = (
            (self.distance - index) // n_partitions for index in range(n_partitions)
        )
        return sum(
            comb(len(bits), n)
            for bits, threshold in zip(self.partitions, thresholds)
            for n in range(threshold + 1)
        )

    def entries(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the buckets each code is stored in or probes, as arrays of ``(bucket, code, is_stored, is_probe)``."""
        for partition, thresholds in zip(self.partitions, self.thresholds(codes)):
            home_buckets = codes & np.uint64(sum(1 << bit for bit in partition))
            yield home_buckets, codes, np.ones(len(codes), bool), thresholds >= 0
            for n_flips in range(1, thresholds.max(initial=0) + 1):
                masks = bit_flip_masks(partition, n_flips)
                probing_idx = np.flatnonzero(thresholds >= n_flips)
                for batch in np.array_split(
                    probing_idx, 1 + len(probing_idx) * len(masks) // _PROBE_BATCH_SIZE
                ):
                    buckets = (home_buckets[batch, None] ^ masks).ravel()
                    is_probe = np.ones(len(buckets), bool)
                    yield buckets, np.repeat(
                        codes[batch], len(masks)
                    ), ~is_probe, is_probe

    def _candidates(self, bits: np.ndarray, partition: BitPartition) -> np.ndarray:
        """Estimate the number of codes at each distance in a partition, assuming its segments are independent."""
        expected = np.zeros((self.distance + 1, len(bits)))
        expected[0] = self.n_codes
        for segment in split_into_segments([partition]):
            fractions = self.shares[segment][:, _segment_values(bits, segment)]
            expected = np.stack(
                [
                    (expected[: n + 1] * fractions[n::-1]).sum(axis=0)
                    for n in range(self.distance + 1)
                ]
            )
        return expected


def _segment_values(bits: np.ndarray, segment: BitPartition) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _threshold_costs(width: int, candidates: np.ndarray) -> np.ndarray:
    """Return the cost of each threshold, starting at -1, given the candidate count at each distance."""
    probes = np.array([[comb(width, n)] for n in range(len(candidates))])
    return np.pad(np.cumsum(PROBE_COST * probes + candidates, axis=0), [(1, 0), (0, 0)])


def _choose_partition_widths(
    n_codes: int, distance: int, max_partitions: int
) -> list[int]:
    """Return the minimum-cost widths for ``n_codes`` random codes. Larger datasets need fewer, wider partitions."""

    def total_cost(widths: list[int]) -> float:
        candidate_counts = [
            np.array(
                [[n_codes * comb(width, n) / 2**width] for n in range(distance + 1)]
            )
            for width in widths
        ]
        costs = np.stack(
            [
                _threshold_costs(width, counts)
                for width, counts in zip(widths, candidate_counts)
            ]
        )
        return costs[np.arange(len(widths)), allocate_thresholds(costs)[:, 0] + 1].sum()

    splits = (
        [(CODE_BITS + index) // count for index in range(count)]
        for count in range(1, max_partitions + 1)
    )
    return min(splits, key=total_cost)
