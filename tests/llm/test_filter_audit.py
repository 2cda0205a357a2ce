"""Test the filter audit against a reference that applies the filters in every order."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows, table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from verdance.llm import queries, queries_sql
from verdance.llm.filter_audit import audit_filters, count_survivors_by_subset
from verdance.llm.kernels.gray_walk import survivors_by_subset
from verdance.llm.signals import compute_text_signals
from verdance.scaling.lookup import BROADCAST_SETTING

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def reference_audit(
    rows: list[tuple[str, set, bool]], filter_names: list[str]
) -> list[tuple]:
    """Compute the audit by brute force. Each input row is (group key, failed filter names, ``precious`` flag)."""
    steps, shapley = [], Counter()
    for group_key in {row[0] for row in rows}:
        group_rows = [row[1:] for row in rows if row[0] == group_key]
        for order in permutations(filter_names):
            remaining = group_rows
            for step, name in enumerate(order, start=1):
                removed = [
                    is_flagged for failed, is_flagged in remaining if name in failed
                ]
                remaining = [row for row in remaining if name not in row[0]]
                n_redundant = sum(
                    name in failed and bool(failed & set(order[: step - 1]))
                    for failed, _ in group_rows
                )
                n_unique = sum(failed == {name} for failed, _ in group_rows)
                counts = (
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_unique,
                    removed.count(True),
                )
                steps.append((group_key, ">".join(order), step, *counts, name))
                shapley[group_key, name] += len(removed)
    return [(*step[:-1], shapley[step[0], step[-1]], step[-1]) for step in steps]


@given(
    st.lists(
        st.tuples(st.integers(0, 63), st.integers(0, 10**12), st.integers(0, 9)),
        min_size=1,
    )
)
def test_gray_code_walk_matches_brute_force(mask_counts):
    masks = np.array(mask_counts)[:, 0]
    counts = np.array(mask_counts)[:, 1:]
    expected = [counts[masks & subset == 0].sum(axis=0) for subset in range(64)]
    assert (survivors_by_subset(masks, counts, 6) == expected).all()


def test_audit_matches_applying_filters_in_every_order(spark):
    rng = random.Random(2)
    filter_names = ["short", "loud", "copy", "never"]
    rows = [
        (
            rng.choice(["en", "en", "de", "", None]),
            *rng.choices([True, False, False, None], k=4),
        )
        for _ in range(300)
    ]
    flags_df = table(
        spark,
        "lang string, short boolean, loud boolean, copy boolean, precious boolean",
        rows,
    )
    failure_conditions = {name: F.col(name) for name in filter_names[:3]} | {
        "never": F.lit(False)
    }
    result = audit_filters(
        with_conflicting_columns(flags_df),
        failure_conditions,
        F.col("lang"),
        {"precious": F.col("precious")},
    )
    reference_rows = [
        (lang or "", {n for n, fails in zip(filter_names, flags) if fails}, is_flagged)
        for lang, *flags, is_flagged in rows
    ]
    assert result.columns[-3:] == ["precious_lost", "shapley", "filter"]
    assert_same_rows(result, reference_audit(reference_rows, filter_names))


def test_counts_subsets_of_many_filters_without_enumerating_orders(spark):
    failure_conditions = {f"bit_{n}": F.getbit("id", F.lit(n)) == 1 for n in range(10)}
    [(group_key, subset_counts)] = collect_sorted_rows(
        count_survivors_by_subset(spark.range(1024), failure_conditions, F.lit(None))
    )
    assert group_key == "" and subset_counts == [
        [1024 >> subset.bit_count()] for subset in range(1024)
    ]


def test_accepts_empty_input_and_rejects_empty_filters(spark):
    assert (
        collect_sorted_rows(
            audit_filters(spark.range(0), {"A": F.lit(True)}, F.col("id"))
        )
        == []
    )
    assert collect_sorted_rows(compute_text_signals(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="filter"):
        audit_filters(spark.range(1), {}, F.col("id"))


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_computes_signals_for_edge_case_rows(spark, setting, broadcast_bytes):
    setting(BROADCAST_SETTING, broadcast_bytes)
    rows = [
        *((doc_id, "Éa A a a") for doc_id in (None, 1, 1, 2)),
        (3, ""),
        (4, None),
        (5, "🙂|\x85\x0bb"),
    ]
    docs = with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))
    assert collect_sorted_rows(compute_text_signals(docs)) == [
        *((doc_id, 4, 3, 8, 1, False, doc_id == 2) for doc_id in (None, 1, 1, 2)),
        (3, 0, 0, 0, 0, False, False),
        (4, 0, 0, 0, 0, False, True),
        (5, 2, 2, 5, 0, True, False),
    ]


def test_query_matches_reference_sql(spark, data_dir, tmp_path):
    distinct_words = [f"w{n}" for n in range(100)]
    boundary_texts = [
        " ".join(distinct_words[:99]),
        *(" ".join((distinct_words[:n] * 2)[:100]) for n in (79, 80, 100)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "Aéééééééé",
        "Aééééééééé",
        *[prose(1, 120) + " $"] * 30,
    ]
    rows = [(n, text, [None, "", "en"][n % 3], None) for n, text in enumerate(texts)]
    with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(n, [1, 0, None][n % 3], [1, None][n % 2]) for n in range(5, 60)]
    table(spark, LABELS_SCHEMA, [*labels, *labels[:9], (None, 1, 1)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    for input_dir in (data_dir, str(tmp_path)):
        expected = run_corpus_sql(input_dir, queries_sql.FILTER_INTERACTIONS)
        assert expected.num_rows in (1200, 2400)
        assert_same_rows(queries.filter_interactions(spark, input_dir), expected)
