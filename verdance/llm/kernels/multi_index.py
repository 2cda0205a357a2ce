"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over learned binary codes (Gong and Lazebnik, 2011).

Each code is split into substrings, and each substring indexes one hash table. If two codes of ``m`` substrings differ
in at most ``m * s + t`` bits, they differ in at most ``s`` bits in one of the first ``t + 1`` substrings, or in fewer
than ``s`` bits in one of the rest. Probing each table up to its own radius therefore retrieves every code within the
overall Hamming radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np

from verdance.llm.kernels.arrays import bit_flip_masks, expand_ranges

CODE_BITS = 192

_SUBSTRING_WIDTHS = (8, 12, 16, 24, 32)
_ROTATION_ITERATIONS = 20
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes a unit vector as the sign bits of its centred, rotated components."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def learn(cls, points: np.ndarray, seed: int) -> BinaryEncoder:
        """Fit the encoder by iterative quantization (ITQ), alternately optimising the codes and the rotation."""
        centre = points.mean(axis=0)
        centred = (points - centre).astype(np.float32)
        rotation = np.random.default_rng(seed).standard_normal(
            (points.shape[1], CODE_BITS), np.float32
        )
        for _ in range(_ROTATION_ITERATIONS):
            u, _, vt = np.linalg.svd(
                centred.T @ np.sign(centred @ rotation), full_matrices=False
            )
            rotation = u @ vt
        return cls(centre, rotation)

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Return each point's binary code, packed into a row of 64-bit words."""
        return np.packbits(
            (points - self.centre) @ self.rotation > 0, axis=1, bitorder="little"
        ).view(np.uint64)


def project_to_unit_sphere(
    vectors: np.ndarray, scale: float | None = None
) -> np.ndarray:
    """Map vectors to unit vectors with an extra dimension, so that inner products can be ranked by angle.

    Indexed vectors are divided by ``scale``, their maximum norm, and the extra component pads them to unit norm
    (Neyshabur and Srebro, 2015). Queries are passed without a scale and are simply normalised.
    """
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    relative_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    scaled_norms = (
        np.minimum(relative_norms * (max_abs / scale), 1)
        if scale and np.isfinite(scale)
        else np.ones_like(relative_norms)
    )
    return np.hstack(
        [
            vectors / max_abs / relative_norms * scaled_norms,
            np.sqrt(1 - scaled_norms**2),
        ]
    )


def hamming_distances(queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances, indexed by query and code."""
    return sum(
        np.bitwise_count(query_words[:, None] ^ code_words)
        for query_words, code_words in zip(queries.T, codes.T)
    )


def rank_by_distance(
    query_ids: np.ndarray, distances: np.ndarray, n_queries: int
) -> np.ndarray:
    """Return each pair's zero-based rank: the number of pairs for the same query with a smaller distance."""
    counts = np.bincount(
        query_ids * (CODE_BITS + 1) + distances, minlength=n_queries * (CODE_BITS + 1)
    )
    counts = counts.reshape(n_queries, -1)
    return (counts.cumsum(axis=1) - counts)[query_ids, distances]


@dataclass(frozen=True)
class IndexLayout:
    """Defines how codes are split into substrings, and how each table is partitioned into cells by substring prefix."""

    substring_bits: int
    prefix_bits: int

    @classmethod
    def for_size(cls, n_codes: int, codes_per_cell: int) -> IndexLayout:
        """Choose the widest substrings that average at least one code per bucket, so few probes hit empty buckets."""
        width = max(
            (bits for bits in _SUBSTRING_WIDTHS if 2**bits <= n_codes),
            default=_SUBSTRING_WIDTHS[0],
        )
        return cls(width, min(width, max(0, ceil(log2(n_codes / codes_per_cell)))))

    @property
    def n_tables(self) -> int:
        """The number of hash tables, one per substring."""
        return CODE_BITS // self.substring_bits

    def visits(
        self, codes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the cells that each code must probe to cover ``radius``, as arrays of code indices and cell IDs.

        With a radius of ``n_tables - 1``, these are the cells in which the codes are stored.
        """
        prefixes = self._substrings(codes).astype(np.int64) >> self._suffix_bits
        for table, table_radius in enumerate(self._rings(radius)):
            for n_flips in range(min(table_radius, self.prefix_bits) + 1):
                masks = bit_flip_masks(range(self.prefix_bits), n_flips).astype(
                    np.int64
                )
                for batch in _split_into_batches(np.arange(len(codes)), len(masks)):
                    cells = (
                        prefixes[batch, table, None] ^ masks
                    ) | table << self.prefix_bits
                    yield np.repeat(batch, len(masks)), cells.ravel()

    def search(
        self, cell: int, codes: np.ndarray, queries: np.ndarray, radius: int, top_k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield a cell's codes within ``radius`` of its queries, as arrays of query index, code index and distance.

        To avoid duplicates, a pair is emitted only by the first table that can find it. A code is pruned if ``top_k``
        other candidates in this cell are strictly closer to the query.
        """
        (table, prefix), radii = divmod(cell, 1 << self.prefix_bits), self._rings(
            radius
        )
        suffixes = np.arange(1 << self._suffix_bits)
        code_substrings = self._substrings(codes)
        query_substrings = self._substrings(queries)
        order = np.argsort(code_substrings[:, table], kind="stable")
        lengths = np.bincount(
            code_substrings[:, table] & suffixes[-1], minlength=len(suffixes)
        )
        starts = np.cumsum(lengths) - lengths
        words = np.ascontiguousarray(codes[order].T)
        prefix_distances = np.bitwise_count(
            (query_substrings[:, table] >> self._suffix_bits) ^ prefix
        )
        for prefix_distance in np.unique(prefix_distances).tolist():
            masks = suffixes[
                np.bitwise_count(suffixes) <= radii[table] - prefix_distance
            ]
            for batch in _split_into_batches(
                np.flatnonzero(prefix_distances == prefix_distance),
                max(len(codes), len(masks)),
            ):
                keys = (
                    (query_substrings[batch, table, None] & suffixes[-1]) ^ masks
                ).ravel()
                _, code_pos = expand_ranges(starts[keys], lengths[keys])
                query_pos = np.repeat(
                    np.arange(len(batch)),
                    lengths[keys].reshape(len(batch), -1).sum(axis=1),
                )
                distances = sum(
                    np.bitwise_count(a[code_pos] ^ b[query_pos])
                    for a, b in zip(words, queries[batch].T)
                )
                matches = np.flatnonzero(distances <= radius)
                matches = matches[
                    rank_by_distance(query_pos[matches], distances[matches], len(batch))
                    < top_k
                ]
                query_idx = batch[query_pos[matches]]
                code_idx = order[code_pos[matches]]
                is_first = (
                    np.bitwise_count(
                        code_substrings[code_idx, :table]
                        ^ query_substrings[query_idx, :table]
                    )
                    > radii[:table]
                ).all(axis=1)
                yield query_idx[is_first], code_idx[is_first], distances[matches][
                    is_first
                ]

    @property
    def _suffix_bits(self) -> int:
        return self.substring_bits - self.prefix_bits

    def _rings(self, radius: int) -> np.ndarray:
        return ((radius - np.arange(self.n_tables)) // self.n_tables).astype(np.int8)

    def _substrings(self, codes: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(codes.view(np.uint8), axis=1, bitorder="little")
        return bits.reshape(-1, self.n_tables, self.substring_bits) @ (
            1 << np.arange(self.substring_bits, dtype="u4")
        )


def _split_into_batches(items: np.ndarray, pairs_per_item: int) -> list[np.ndarray]:
    batch_size = max(1, _PAIR_BATCH_SIZE // pairs_per_item)
    return [
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    ]
