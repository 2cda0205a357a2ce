"""Tests for Karmarkar-Karp partitioning and for shard balance, duplicate co-location and slot assignment."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_query_plan,
    read_pandas_table,
    with_conflicting_columns,
)
from verdance.llm import queries
from verdance.llm.kernels.differencing import partition_evenly
from verdance.llm.sharding import assign_shards, write_shards


def partition_sums(sizes, n_parts: int) -> np.ndarray:
    return np.bincount(np.array(partition_evenly(sizes, n_parts), int), sizes, n_parts)


def reference_karmarkar_karp(sizes: list[int], n_parts: int) -> list[int]:
    partitions = [
        (item_idx, [size] + [0] * (n_parts - 1)) for item_idx, size in enumerate(sizes)
    ]
    while len(partitions) > 1:
        (partition_id, first), (_, second), *partitions = sorted(
            partitions, key=lambda p: (p[1][-1] - p[1][0], p[0])
        )
        partitions.append(
            (partition_id, sorted(map(sum, zip(first, reversed(second))), reverse=True))
        )
    return partitions[0][1]


def validate_and_get_shard_sizes(df: pd.DataFrame) -> pd.Series:
    """Assert correct row sizes, one shard per distinct text and contiguous slots, then return bytes per shard."""
    texts = df.text.fillna("")
    assert df["size"].tolist() == [len(text.encode()) + 16 for text in texts]
    assert df.groupby(texts).shard.nunique().max() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in df.groupby("shard").slot
    )
    return df.groupby("shard")["size"].sum()


def test_partition_sums_match_textbook_examples():
    assert partition_sums([8, 7, 6, 5, 4], 2).tolist() == [16, 14]
    assert partition_sums([8, 7, 6, 5, 4], 3).tolist() == [11, 11, 8]


@given(st.lists(st.integers(1, 10**6), max_size=60), st.integers(1, 9))
@settings(max_examples=200, deadline=None, derandomize=True)
def test_partition_sums_differ_by_at_most_largest_item(sizes, n_parts):
    sums = partition_sums(sizes, n_parts)
    assert len(sums) == n_parts and np.ptp(sums) <= max(sizes, default=0)


def test_karmarkar_karp_balances_better_than_greedy():
    sizes = np.random.default_rng(0).integers(10**5, 10**6, 1003).tolist()
    greedy_sums = np.zeros(8)
    for size in sorted(sizes, reverse=True):
        greedy_sums[greedy_sums.argmin()] += size
    assert np.ptp(partition_sums(sizes, 8)) < np.ptp(greedy_sums) / 100


def test_isolates_oversized_group_and_balances_remaining_shards(spark):
    text_expr = "IF(id % 3 = 0, repeat('copy', 50), concat(id % 9000, repeat('x', pmod(hash(id % 9000), 400))))"
    docs = spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    sharded_df = assign_shards(docs, 7)
    rows = sharded_df.toPandas()
    sizes = validate_and_get_shard_sizes(rows)
    assert (
        set(rows.text[rows.shard == 0]) == {"copy" * 50}
        and len(sizes) == 7
        and np.ptp(sizes[1:]) <= 16
    )
    assert collect_sorted_rows(
        assign_shards(docs.repartition(3), 7)
    ) == collect_sorted_rows(sharded_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS, [None, None, *range(2, 7), 6, 8, 9])
    )
    sharded_df = assign_shards(docs, 40)
    assert sharded_df.columns == docs.columns
    rows = sharded_df.toPandas()
    assert (
        validate_and_get_shard_sizes(rows).index.tolist() == list(range(8))
        and len(rows) == 10
        and set(rows.placing) == {"extra"}
    )
    assert collect_sorted_rows(assign_shards(make_documents_df(spark, []), 3)) == []
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(docs, 0)


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        spark.range(500).selectExpr("id AS doc_id", "repeat('ab', id % 200) AS text"), 3
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        doc_id
        for path in files
        for doc_id in pq.ParquetFile(path).read()["doc_id"].to_pylist()
    ]
    assert written_ids == [
        doc_id
        for _, _, doc_id in collect_sorted_rows(sharded_df, "shard", "slot", "doc_id")
    ]


def test_document_shards_query_balances_shards_without_shuffling_text(
    spark, data_dir, capsys
):
    docs = read_pandas_table(data_dir, "documents")
    result = queries.document_shards(spark, data_dir)
    shuffles = [
        node
        for node in get_query_plan(result, capsys).split("\n\n")[1:]
        if ") Exchange" in node
    ]
    assert len(shuffles) == 1 and "text#" not in shuffles[0]
    rows = result.toPandas().merge(docs, validate="1:1")
    sizes = validate_and_get_shard_sizes(rows)
    assert rows.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in rows.text
    ] and len(rows) == len(docs)
    assert set(rows.law) == {"bytes"} and rows.grown_shard.isna().all()
    multi_group_sizes = sizes[rows.groupby("shard").text.nunique() > 1]
    assert (
        len(sizes) == 40
        and np.ptp(multi_group_sizes) <= 0.002 * multi_group_sizes.mean()
    )


@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=60), st.integers(1, 7))
def test_heap_partitioning_matches_reference_karmarkar_karp(sizes, n_parts):
    assert partition_sums(sizes, n_parts).tolist() == reference_karmarkar_karp(
        sizes, n_parts
    )
