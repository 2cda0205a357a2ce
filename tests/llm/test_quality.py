"""Tests for the byte-level quality classifier: gradients, full-text coverage and accuracy on held-out labels."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest

from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_query_plan,
    prose,
    read_pandas_table,
    with_conflicting_columns,
)
from verdance.llm import quality, queries
from verdance.llm.kernels import byte_network
from verdance.llm.kernels.byte_network import FILTER_WIDTH, chunk_text, probabilities
from verdance.llm.quality import fit_quality_model, filter_by_quality, score_quality
from verdance.scaling.lookup import BROADCAST_SETTING

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text by uppercasing synthetic prose and inserting exclamation marks."""
    return prose(seed, n_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [(prose if n % 2 else junk)(n, 5 + n % 60) for n in range(120)]
    return make_documents_df(spark, texts), table(
        spark, LABELS_SCHEMA, [(n, n % 2) for n in range(120)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled, steps=80)


@pytest.mark.parametrize("length", [0, 4, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_filter_window(length):
    text = np.random.default_rng(length).bytes(length)
    chunks = [chunk.tobytes() for chunk in chunk_text(text)]
    assert chunks and all(
        any(text[start : start + FILTER_WIDTH] in chunk for chunk in chunks)
        for start in range(length)
    )


@pytest.mark.parametrize("n_words", [60, 2000])
def test_gradients_match_finite_differences(n_words):
    rng = np.random.default_rng(1)
    untrained = byte_network.train([], np.array([]), steps=0, seed=0)
    network = byte_network.ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in untrained)
    )
    texts = [prose(1, n_words).encode(), junk(2, 9).encode()]
    labels = np.array([1.0, 0.0])
    gradients = byte_network.loss_gradients(
        network, [chunk_text(text) for text in texts], labels
    )

    def compute_loss(**overrides: np.ndarray) -> float:
        return -np.log(
            np.abs(1 - labels - probabilities(network._replace(**overrides), texts))
        ).mean()

    for name, weights in network._asdict().items():
        perturbation = rng.normal(0, 1e-7, weights.shape)
        central_difference = (
            compute_loss(**{name: weights + perturbation})
            - compute_loss(**{name: weights - perturbation})
        ) / 2
        assert central_difference == pytest.approx(
            (getattr(gradients, name) * perturbation).sum(), rel=1e-4
        )


def test_scores_match_reference_forward_pass(model):
    def compute_chunk_logit(chunk: bytes) -> float:
        windows = [
            chunk[start : start + FILTER_WIDTH]
            for start in range(len(chunk) - FILTER_WIDTH + 1)
        ]
        activations = [
            sum(model.filters[offset, byte] for offset, byte in enumerate(window))
            for window in windows
        ]
        pooled = [
            max(activation[filter_idx] for activation in activations)
            for filter_idx in range(byte_network.N_FILTERS)
        ]
        hidden_units = zip(model.hidden.T, model.hidden_bias, model.output)
        return sum(
            output_weight * math.tanh(bias + sum(map(float, input_weights * pooled)))
            for input_weights, bias, output_weight in hidden_units
        )

    texts = [
        text.encode()
        for text in ("né", prose(1, 9), junk(2, 50), prose(3, 700) + junk(4, 600))
    ]
    for text, score in zip(texts, probabilities(model, texts)):
        padded = text.ljust(128, b"\xff")
        logits = [
            compute_chunk_logit(padded[start : start + 128])
            for start in {*range(0, len(padded) - 128, 120), len(padded) - 128}
        ]
        assert score == pytest.approx(
            1 / (1 + math.exp(-sum(logits) / len(logits) - model.output_bias[0])),
            rel=1e-5,
        )


def test_blank_texts_score_zero(spark, model):
    assert (
        collect_sorted_rows(
            score_quality(make_documents_df(spark, EDGE_CASE_TEXTS[:3]), model), "score"
        )
        == [(0,)] * 3
    )


def test_training_runs_at_least_one_epoch():
    seen = set()

    def record_batch(network, batch):
        seen.update(batch.tolist())
        return byte_network.ByteNetwork(*map(np.zeros_like, network))

    byte_network.train_with_adam(record_batch, np.arange(1000) % 2, steps=2, seed=0)
    assert len(seen) == 1000


def test_score_weights_start_and_end_of_long_text_equally(model):
    good = prose(500, 4000).encode()
    bad = junk(501, 20_000).encode()
    clean_score, bad_end_score, bad_start_score = probabilities(
        model, [good, good + bad, bad + good]
    )
    assert (
        clean_score > 0.9
        and bad_end_score < 0.3
        and bad_end_score == pytest.approx(bad_start_score, abs=0.01)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model, capsys):
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS, [None, *range(1, 7), 6, 8, 9])
    )
    scored_df = score_quality(docs, model)
    assert sorted(scored_df.columns) == sorted(
        docs.columns
    ) and "Exchange" not in get_query_plan(scored_df, capsys)
    rows = collect_sorted_rows(scored_df, "text", "score")
    assert [score for _, score in rows] == pytest.approx(
        [probabilities(model, [(text or "").encode()])[0] for text, _ in rows]
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert collect_sorted_rows(score_quality(docs.limit(0), model)) == []


def test_filtering_keeps_good_rows_unchanged(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [prose(700, 80), junk(701, 80), prose(700, 80)], [1, 2, 1]
        )
    )
    assert collect_sorted_rows(filter_by_quality(docs, model)) == collect_sorted_rows(
        docs.where("doc_id = 1")
    )


def test_fit_ignores_row_order_duplicates_and_invalid_labels(spark, labelled, model):
    docs, labels = labelled
    noisy_docs = with_conflicting_columns(
        docs.union(docs).union(
            make_documents_df(spark, ["a", "b", "c"], [None, 200, 201])
        )
    )
    invalid_labels = table(
        spark, LABELS_SCHEMA, [(None, 1), (200, None), (201, 7), (202, 0)]
    )
    refitted_model = fit_quality_model(
        noisy_docs.repartition(5), labels.union(labels).union(invalid_labels), steps=80
    )
    assert all(np.array_equal(*pair) for pair in zip(model, refitted_model))


def test_training_sample_limits_rows_without_truncating_texts(
    spark, labelled, monkeypatch
):
    texts = [prose(n, 600) for n in range(120)]
    monkeypatch.setattr(
        quality, "train", lambda examples, *_: [chunks.tobytes() for chunks in examples]
    )
    sampled_examples = fit_quality_model(
        make_documents_df(spark, texts), labelled[1], max_examples=30
    )
    full_examples = {chunk_text(text.encode()).tobytes() for text in texts}
    assert (
        len(sampled_examples) == len(full_examples.intersection(sampled_examples)) == 30
    )


def test_one_epoch_uses_every_example_once(monkeypatch):
    seen = []
    monkeypatch.setattr(
        byte_network,
        "loss_gradients",
        lambda network, batch, _: seen.extend(batch) or network,
    )
    byte_network.train(range(128), np.arange(128) % 2, steps=4, seed=0)
    assert sorted(seen) == list(range(128))


def test_distributed_training_matches_driver_training(
    spark, labelled, setting, monkeypatch
):
    docs = make_documents_df(
        spark, [None, *((prose if n % 2 else junk)(n, 150 * n) for n in range(1, 12))]
    )
    driver_model = fit_quality_model(docs, labelled[1], steps=4)
    setting(BROADCAST_SETTING, 0)
    monkeypatch.delattr(quality, "train")
    distributed_model = fit_quality_model(docs, labelled[1], steps=4)
    assert driver_model.output.any() and all(
        np.array_equal(*pair) for pair in zip(driver_model, distributed_model)
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_fits_constant_model_when_a_class_is_missing(spark, labels, score):
    docs = make_documents_df(spark, ["some text", None])
    constant_model = fit_quality_model(docs, table(spark, LABELS_SCHEMA, labels))
    assert collect_sorted_rows(score_quality(docs, constant_model), "score") == [
        (0,),
        (score,),
    ]


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    docs = read_pandas_table(data_dir, "documents")
    labels = read_pandas_table(data_dir, "labels")
    result = (
        queries.quality_scores(spark, data_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert (
        result.doc_id.tolist() == sorted(docs.doc_id)
        and (result.predicted == (result.score >= 0.7)).all()
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    held_out_df = result[result.held_out].merge(labels)
    recall = (
        (held_out_df.predicted == held_out_df.quality)
        .groupby(held_out_df.quality)
        .mean()
    )
    assert recall[1] >= 0.97 and recall[0] >= 0.85

    flipped_labels = labels.assign(
        quality=labels.quality.where(
            ~labels.doc_id.isin(held_out_df.doc_id), 1 - labels.quality
        )
    )
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang="xx", source="other").to_parquet(tmp_path / "documents.parquet")
    rerun_result = (
        queries.quality_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert rerun_result.score.tolist() == pytest.approx(result.score.tolist())
