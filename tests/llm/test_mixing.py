"""Tests for source mixing: targets against a water-filling reference, and balanced, unbiased cube method sampling."""

from __future__ import annotations

from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows, table
from tests.llm import plain
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_pandas_table,
    with_conflicting_columns,
)
from verdance.llm import queries
from verdance.llm.kernels.cube import run_landing_phase, run_flight_phase
from verdance.llm.mixing import apply_mix, cyclic_weights, plan_mix

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def make_totals(sizes) -> np.ndarray:
    return np.column_stack([sizes, np.ones(len(sizes))]).astype(float)


@pytest.mark.parametrize(
    "sizes",
    [
        np.arange(1, 901) ** 2 // 700,
        np.full(500, 7),
        np.zeros(300),
        [10**6] + [3] * 400,
    ],
)
def test_flight_phase_preserves_size_and_count_totals(sizes):
    totals = make_totals(sizes)
    inclusion_probs = np.full(len(sizes), 0.37)
    updated_probs = run_flight_phase(
        inclusion_probs, totals, 2, np.random.default_rng(0)
    )
    assert (
        updated_probs @ totals == pytest.approx(inclusion_probs @ totals)
        and 0 <= updated_probs.min() <= updated_probs.max() <= 1
    )
    assert np.count_nonzero(updated_probs % 1) <= 2


def test_preserves_inclusion_probability_regardless_of_document_size():
    rng = np.random.default_rng(1)
    totals = make_totals([900, *rng.integers(1, 200, 59)])
    inclusion_probs = np.full(60, 0.3)
    samples = np.stack(
        [
            run_landing_phase(
                run_flight_phase(inclusion_probs, totals, 20, rng), totals, rng
            )
            for _ in range(800)
        ]
    )
    assert set(samples.ravel()) == {0, 1} and samples.mean(axis=0) == pytest.approx(
        inclusion_probs, abs=0.07
    )
    bernoulli_samples = rng.random(samples.shape) < inclusion_probs
    assert (samples @ totals[:, 0]).std() < 0.15 * (
        bernoulli_samples @ totals[:, 0]
    ).std()
    assert np.abs(samples.sum(axis=1) - 18).max() <= 1


def test_weights_cycle_over_sources_in_code_point_order(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = sorted([f"s{n}" for n in range(200)] + ["", "Z", "é", "￿", "🙂"])
    docs = table(spark, "source string", [(name,) for name in [None, *names] * 2])
    assert dict(collect_sorted_rows(cyclic_weights(docs, (5, 2, 1)))) == dict(
        zip([*names, None], cycle((5, 2, 1)))
    )


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'hot', string(id % 4)) AS source",
        "1 + pmod(hash(id), 300) AS tokens",
    )
    weights = cyclic_weights(docs, (5, 2, 1))
    size = F.col("tokens")
    plan, repartitioned_plan = (
        plan_mix(df, weights, size=size, block_rows=256)
        for df in (docs, docs.repartition(3))
    )
    assert collect_sorted_rows(plan) == collect_sorted_rows(repartitioned_plan)
    for _, rows in plan.toPandas().groupby("source"):
        rate = rows.target.iloc[0] / rows.source_size.iloc[0]
        assert set(rows.copies) <= {np.floor(rate), np.ceil(rate)}
        assert abs(rows.copies @ rows["size"] - rows.target.iloc[0]) <= 150
        assert abs(rows.copies.sum() - rate * len(rows)) < 2


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = dict(a=1, b=70, c=300, d=629)
    weights = dict(a=5, b=2, c=2, d=1)
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (n, "w " * size, None, source)
            for n, (source, size) in enumerate(sizes.items())
        ],
    )
    targets = dict(
        collect_sorted_rows(
            plan_mix(docs, table(spark, WEIGHTS_SCHEMA, weights.items())),
            "source",
            "target",
        )
    )
    assert targets == pytest.approx(reference_targets(sizes, weights)) and (
        targets["a"],
        targets["b"],
    ) == (3, 210)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    edge_case_docs = make_documents_df(
        spark, EDGE_CASE_TEXTS, [None, *range(1, 7), 6, 8, 9]
    )
    other_docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(20, None, None, "blank"), (21, "a b", None, "unweighted")],
    )
    docs = with_conflicting_columns(edge_case_docs.union(other_docs))
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [(None, 1), (None, 4), ("blank", 1), ("unweighted", None), ("absent", 9)],
    )
    plan = plan_mix(docs, weights, budget_share=9.0)
    assert collect_sorted_rows(plan, "id", "size", "copies") == [
        *(
            (doc_id, size, 3)
            for doc_id, size in zip(
                [None, 1, 2, 3, 4, 5, 6, 8, 9], [0, 0, 0, 1, 3, 9, 8, 1, 70_000]
            )
        ),
        (20, 0, 0),
        (21, 2, 0),
    ]
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert Counter(collect_sorted_rows(mixed_df)) == Counter(
        collect_sorted_rows(docs.where("source IS NULL")) * 3
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert (
        collect_sorted_rows(
            apply_mix(docs, plan_mix(docs, cyclic_weights(docs, (5, 2, 1))))
        )
        == []
    )


def test_source_mix_query_meets_source_targets(spark, data_dir):
    docs = read_pandas_table(data_dir, "documents")
    result = queries.source_mix(spark, data_dir).toPandas().merge(docs, validate="1:1")
    assert len(result) == len(docs) and result["size"].tolist() == [
        len(plain.split_on_whitespace(t)) for t in result.text
    ]
    sizes = result.groupby("source")["size"].sum().to_dict()
    targets = reference_targets(sizes, dict(zip(sorted(sizes), cycle((5, 2, 1)))))
    for source, rows in result.groupby("source"):
        assert set(rows.source_size) == {
            sizes[source]
        } and rows.target.to_numpy() == pytest.approx(targets[source])
        assert abs(rows.taken.sum() - targets[source]) <= rows["size"].max() / 2
    assert (result.taken <= 3 * result["size"]).all()
    assert result.taken.sum() == pytest.approx(result["size"].sum(), rel=0.01)


def test_landing_phase_draws_uniformly_from_enumerated_balanced_samples():
    totals = make_totals([9, 9, 9, 2, 2, 2])
    inclusion_probs = np.full(6, 1 / 3)
    balanced_samples = {
        sample
        for sample in product((0, 1), repeat=6)
        if np.allclose(sample @ totals, inclusion_probs @ totals)
    }
    sample_counts = Counter(
        tuple(run_landing_phase(inclusion_probs, totals, np.random.default_rng(seed)))
        for seed in range(1800)
    )
    assert set(sample_counts) == balanced_samples and list(
        sample_counts.values()
    ) == pytest.approx([200] * 9, abs=50)
