"""Exact Hamming distance similarity join on 64-bit codes, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdance.llm.batches import aggregate_counts
from verdance.llm.components import EDGE_DDL, local_connected_components
from verdance.llm.kernels.arrays import expand_ranges
from verdance.llm.kernels.pigeonhole import (
    CODE_BITS,
    SEGMENT_BITS,
    ProbePlan,
    count_bit_pairs,
    count_segment_values,
    partition_bits,
    split_into_segments,
)
from verdance.scaling.lookup import LookupTable
from verdance.scaling.staging import repartition_by_keys, get_num_partitions
from verdance.sources.tables import empty_table

_MAX_PROBES_PER_GROUP = 24_576
_PAIR_BATCH_SIZE = 1 << 20


def find_hamming_edges(
    codes: DataFrame,
    n_codes: int,
    max_distance: int,
    max_bucket_size: int,
    max_partitions: int = CODE_BITS,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``code`` values within Hamming distance ``max_distance``.

    The edges are reduced: they give the same connected components as all matching pairs, but may link a code
    directly to a component root that is further away.

    Each code is indexed by its value in every bit partition, and probes the buckets selected by its thresholds.
    Codes that are stored in or probe a hot bucket (more than ``max_bucket_size`` codes) are searched recursively:
    their bits are regrouped into fewer, wider partitions using their own statistics, and thresholds are reallocated.
    Recursion ends at one partition at the latest, where a bucket holds one code. ``codes`` is scanned several times.
    """
    if n_codes < 2:
        return empty_table(codes.sparkSession, EDGE_DDL)
    plan = _plan_probes(codes, n_codes, max_distance, max_partitions)
    entries = _entries(codes, plan)
    is_hot = F.count("*") > max(max_bucket_size, 1)
    buckets = (
        entries.filter("is_stored").groupBy("bucket").agg(is_hot.alias("is_crowded"))
    )
    hot_buckets = LookupTable(buckets.filter("is_crowded").select("bucket"), ["bucket"])
    if hot_buckets.is_empty:
        return _probe_and_verify(entries, n_codes, plan)

    # A pair with a non-hot code is found by that code's probes, so hot codes don't need to probe in this pass.
    hot_codes = hot_buckets.join(entries, "left_semi").select("code").distinct()
    hot_lookup = LookupTable(
        repartition_by_keys(hot_codes.withColumn("in_crowd", F.lit(True)), "code"),
        ["code"],
    )
    flagged = hot_lookup.join(hot_buckets.join(entries, "left_anti"), "left")
    cold_entries = flagged.withColumn(
        "is_probe", F.col("is_probe") & F.isnull("in_crowd")
    ).filter("is_stored OR is_probe")
    recursive_args = (
        hot_lookup.table.select("code"),
        hot_lookup.facts["n_rows"],
        max_distance,
        max_bucket_size,
        len(plan.partitions) - 1,
    )
    return _probe_and_verify(cold_entries, n_codes, plan).union(
        find_hamming_edges(*recursive_args)
    )


def _codes_to_numpy(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["code"].to_numpy().view(np.uint64)


def _plan_probes(
    codes: DataFrame, n_codes: int, max_distance: int, max_partitions: int
) -> ProbePlan:
    """Partition the bits and estimate candidate counts from fixed-size statistics over all codes."""
    pair_counts = aggregate_counts(
        codes,
        CODE_BITS * CODE_BITS,
        lambda batch: count_bit_pairs(_codes_to_numpy(batch)).ravel(),
    )
    partitions = partition_bits(
        pair_counts.reshape(CODE_BITS, CODE_BITS), n_codes, max_distance, max_partitions
    )
    n_bins = len(split_into_segments(partitions)) << SEGMENT_BITS
    histograms = aggregate_counts(
        codes,
        n_bins,
        lambda batch: count_segment_values(_codes_to_numpy(batch), partitions).ravel(),
    )
    return ProbePlan.from_counts(
        partitions, histograms.reshape(-1, 1 << SEGMENT_BITS), max_distance
    )


def _entries(codes: DataFrame, plan: ProbePlan) -> DataFrame:
    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets, entry_codes, is_stored, is_probe in plan.entries(
                _codes_to_numpy(batch)
            ):
                columns = [
                    buckets.view(np.int64),
                    entry_codes.view(np.int64),
                    is_stored,
                    is_probe,
                ]
                yield pa.record_batch(
                    columns, names=["bucket", "code", "is_stored", "is_probe"]
                )

    return codes.mapInArrow(
        generate_entries,
        "bucket bigint, code bigint, is_stored boolean, is_probe boolean",
    )


def _probe_and_verify(entries: DataFrame, n_codes: int, plan: ProbePlan) -> DataFrame:
    """Compare each probe with the codes in its bucket. Each group of buckets emits at most one edge per code."""

    def verify_candidates(group: pa.Table) -> pa.Table:
        stored = group.filter(group["is_stored"]).sort_by("bucket")
        probes = group.filter(group["is_probe"])
        stored_buckets = stored["bucket"].to_numpy()
        probe_buckets = probes["bucket"].to_numpy()
        starts = np.searchsorted(stored_buckets, probe_buckets)
        lengths = np.searchsorted(stored_buckets, probe_buckets, side="right") - starts
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(lengths) // _PAIR_BATCH_SIZE)) + 1
        )
        probe_codes = _codes_to_numpy(probes)
        stored_codes = _codes_to_numpy(stored)
        nodes = roots = np.empty(0, np.uint64)
        for batch in np.split(np.arange(len(probe_buckets)), split_points):
            probe_indices, candidate_indices = expand_ranges(
                starts[batch], lengths[batch]
            )
            a = probe_codes[batch][probe_indices]
            b = stored_codes[candidate_indices]
            is_match = (np.bitwise_count(a ^ b) <= plan.distance) & (a != b)
            nodes, roots = local_connected_components(
                np.concatenate([nodes, a[is_match]]),
                np.concatenate([roots, b[is_match]]),
            )
        is_non_root = nodes != roots
        return pa.table(
            {
                "a": nodes[is_non_root].view(np.int64),
                "b": roots[is_non_root].view(np.int64),
            }
        )

    n_groups = max(
        4 * get_num_partitions(entries.sparkSession),
        n_codes * plan.fewest_probes() // _MAX_PROBES_PER_GROUP,
    )
    grouped = entries.withColumn("group", F.pmod(F.xxhash64("bucket"), F.lit(n_groups)))
    return (
        repartition_by_keys(grouped, "group")
        .groupBy("group")
        .applyInArrow(verify_candidates, EDGE_DDL)
    )
