"""Tests for SimHash fingerprints, Hamming edges and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.builders import collect_sorted_rows, table
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.plain.geometry import components
from verdance.llm import queries
from verdance.llm.components import EDGE_DDL, connected_components
from verdance.llm.hamming_links import find_hamming_edges
from verdance.llm.kernels import pigeonhole
from verdance.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from verdance.scaling.lookup import BROADCAST_SETTING


def make_clustered_codes(seed: int, count: int) -> list[int]:
    """Generate codes by random walks of 1-4 bit flips per step, including a skewed group sharing its 30 lowest bits."""
    rng = random.Random(seed)
    codes = [rng.getrandbits(64) for _ in range(count // 5)] + [
        rng.getrandbits(34) << 30 for _ in range(count // 3)
    ]
    while len(codes) < count:
        codes.append(
            rng.choice(codes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(set(codes))


def make_probe_plan(codes: np.ndarray, distance: int) -> pigeonhole.ProbePlan:
    partitions = pigeonhole.partition_bits(
        pigeonhole.count_bit_pairs(codes), len(codes), distance
    )
    return pigeonhole.ProbePlan.from_counts(
        partitions, pigeonhole.count_segment_values(codes, partitions), distance
    )


def expected_cluster_ids(texts: dict, distance: int = 2) -> dict:
    groups = plain.hamming_clusters(
        {doc_id: plain.simhash(text) for doc_id, text in texts.items()}, distance
    )
    return {doc_id: min(group) for group in groups for doc_id in group}


def test_threshold_allocation_minimises_cost():
    costs = np.random.default_rng(0).random((3, 4, 200)).cumsum(axis=1)
    allocations = [units for units in product(range(4), repeat=3) if sum(units) == 3]
    expected = [
        min(allocations, key=lambda units: costs[range(3), units, code].sum())
        for code in range(200)
    ]
    assert np.array_equal(pigeonhole.allocate_thresholds(costs).T + 1, expected)


def test_correlated_bits_share_partition_that_skewed_codes_skip():
    rng = np.random.default_rng(1)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    codes = rng.integers(2**64, size=30_000, dtype=np.uint64)
    codes[:10_000] |= np.uint64(correlated_mask)
    plan = make_probe_plan(codes, 2)
    assert sorted(plan.partitions[0]) == list(range(0, 63, 3))
    thresholds = plan.thresholds(codes)
    assert (
        set(thresholds[0, :10_000]) == {-1}
        and not thresholds[:, 10_000:].any()
        and not thresholds.sum(axis=0).any()
    )


def test_large_corpus_uses_wider_bit_partitions():
    def get_partition_widths(n_codes: int) -> list[int]:
        return [
            len(bits)
            for bits in pigeonhole.partition_bits(
                (np.eye(64) + 1) * n_codes / 4, n_codes, 2
            )
        ]

    assert get_partition_widths(10**6) == [21, 21, 22] and get_partition_widths(
        10**10
    ) == [32, 32]


@pytest.mark.parametrize(
    ("distance", "bucket_limit"),
    [(0, 4096), (1, 3), (2, 4096), (2, 40), (3, 4096), (3, 400)],
)
def test_hamming_edges_yield_same_components_as_all_pairs(
    spark, distance, bucket_limit
):
    codes = make_clustered_codes(distance, 1500 if bucket_limit > 400 else 900)
    signed_codes_df = table(
        spark,
        "code bigint",
        [(code,) for code in np.array(codes, np.uint64).view(np.int64).tolist()],
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_sorted_rows(
            find_hamming_edges(signed_codes_df, len(codes), distance, bucket_limit)
        )
    ]
    expected = plain.hamming_clusters({code: code for code in codes}, distance)
    assert sorted(map(sorted, components(codes, edges))) == sorted(
        map(sorted, expected)
    )
    assert len(edges) < 4 * len(codes)


def test_chain_and_star_components_each_get_one_root(spark, setting):
    setting(BROADCAST_SETTING, 1000)
    chain = random.Random(2).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (2000, 2001),
        (2001, 2000),
    ]
    nodes_by_root = defaultdict(list)
    for node, root in collect_sorted_rows(
        connected_components(table(spark, EDGE_DDL, edges), task_links=30)
    ):
        nodes_by_root[root].append(node)
    assert list(nodes_by_root.values()) == [
        sorted(chain),
        list(range(1000, 1300)),
        [2000, 2001],
    ]
    assert all(root in nodes for root, nodes in nodes_by_root.items())


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_handles_edge_case_rows_and_conflicting_columns(spark, shingle_words):
    ids = [7, 1, None, None, 4, 5, 6, 6, 8, 9]
    groups = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS, ids)),
        shingle_words=shingle_words,
    )
    actual = [
        (doc_id, code % 2**64, group)
        for doc_id, code, group in collect_sorted_rows(groups)
    ]
    codes = [plain.simhash(text, shingle_words) for text in EDGE_CASE_TEXTS]
    assert sorted(actual, key=str) == sorted(
        zip(ids, codes, [1, 1, 1, None, 4, 5, 6, 6, 8, 9]), key=str
    )


def test_keeps_one_row_per_duplicate_group(spark):
    first, second, third, fourth = (prose(seed, 3000) for seed in range(4))
    rows = [
        (5, first),
        (5, first),
        (6, first.upper()),
        (None, first + " more"),
        (6, second),
        (None, third),
    ]
    ids, texts = zip(*rows, (None, third), (9, fourth), (8, f"new {fourth}"))
    docs = with_conflicting_columns(make_documents_df(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, third),
        (5, first),
        (6, second),
        (8, f"new {fourth}"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_near_duplicates(make_documents_df(spark, []))) == []


def test_simhash_groups_query_matches_reference(spark, data_dir):
    texts = read_pandas_table(data_dir, "documents").set_index("doc_id").text.to_dict()
    expected = sorted(
        (doc_id, f"{plain.simhash(texts[doc_id]):016x}", group)
        for doc_id, group in expected_cluster_ids(texts).items()
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, data_dir)) == expected
