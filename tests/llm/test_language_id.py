"""Test language identification on synthetic languages and held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    prose,
    read_pandas_table,
    with_conflicting_columns,
)
from verdance.llm import language_id, queries
from verdance.llm.kernels import centroids
from verdance.llm.language_id import (
    UNDETERMINED,
    StoredCentroids,
    fit_language_model,
    identify_languages,
)
from verdance.scaling.lookup import BROADCAST_SETTING

# Language "bb" is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", SYLLABLES),
    ("bb", "sch ung pf ück ach zw eit".split()),
    ("bb", "ша жу ко ми ре до ва".split()),
]


def identify(model, text: bytes) -> tuple[str, str, float]:
    return model.identify([text])[0]


def reference_ngram_counts(text: str) -> Counter:
    def hash_ngram(ngram: str) -> int:
        return (
            reduce(lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0)
            >> 17
        )

    return Counter(
        hash_ngram(f" {text} "[start : start + n])
        for n in (1, 2, 3)
        for start in range(len(text) + 3 - n)
    )


def l2_normalize(vector: dict) -> Counter:
    norm = math.hypot(*vector.values())
    return Counter({feature: weight / norm for feature, weight in vector.items()})


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, prose(n, 20 + n, syllables), language, None)
        for n in range(40)
        for language, syllables in LANGUAGE_SYLLABLES
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_ngrams_ignore_case_and_punctuation_and_span_chunk_boundaries(monkeypatch):
    text = prose(1, 300).encode()
    features, counts = centroids.count_ngrams(text)
    assert counts.sum() == 3 * (len(text) + 2) - 3
    monkeypatch.setattr(centroids, "_CHARACTERS_AT_ONCE", 7)
    assert np.array_equal(
        centroids.count_ngrams(text.upper().replace(b" ", b" 12, ")), (features, counts)
    )


def test_each_script_of_a_language_gets_its_own_centroid(labelled, model):
    assert np.linalg.norm(model.centroids.vectors, axis=0) == pytest.approx(1, abs=1e-5)
    texts = [prose(100, 60, syllables).encode() for _, syllables in LANGUAGE_SYLLABLES]
    assert [identify(model, text)[0] for text in texts] == ["aa", "bb", "bb"]
    # A single centroid lies halfway between the two scripts, 45 degrees from each.
    single_centroid_model = fit_language_model(labelled, centroids_per_language=1)
    similarity_ratios = [
        identify(model, text)[2] / identify(single_centroid_model, text)[2]
        for text in texts
    ]
    assert similarity_ratios == pytest.approx([1, 2**0.5, 2**0.5], rel=0.06)


def test_rejects_unknown_language_with_low_similarity(model):
    language, nearest, similarity = identify(
        model, prose(2, 60, "qy xo θα λε gh dj".split()).encode()
    )
    assert language == UNDETERMINED and nearest in ("aa", "bb") and similarity < 0.3


def test_prediction_uses_full_text(model):
    assert (
        identify(
            model,
            f"{prose(3, 8, LANGUAGE_SYLLABLES[1][1])} {'. ' * 200_000} {prose(4, 5000)}".encode(),
        )[1]
        == "aa"
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    predictions_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS)), model
    )
    assert len(predictions_df.columns) == len(set(predictions_df.columns))
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            predictions_df, "doc_id", "nearest_language", "similarity"
        )
    ]
    assert [n for n, row in enumerate(actual) if row == (UNDETERMINED, 0)] == [
        0,
        1,
        2,
        4,
    ]
    assert (
        actual[6] == actual[7]
        and actual[9][0] == "aa"
        and all(0 <= similarity <= 1 for _, similarity in actual)
    )
    assert (
        collect_sorted_rows(identify_languages(make_documents_df(spark, []), model))
        == []
    )


def test_fit_skips_invalid_rows_and_ignores_row_order(spark, labelled, model):
    invalid_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, None, "cc", None), (2, "12 ?", "cc", None), (None, "words", None, None)],
    )
    refitted_model = fit_language_model(
        with_conflicting_columns(labelled.union(invalid_df)).repartition(5)
    )
    assert refitted_model.centroids.languages == model.centroids.languages
    assert np.array_equal(refitted_model.centroids.vectors, model.centroids.vectors)


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "same words", language, None) for language in ("zz", "yy", "yy")],
    )
    assert identify(fit_language_model(tied_df), b"same words") == (
        "yy",
        "yy",
        pytest.approx(1),
    )
    assert identify(fit_language_model(tied_df.limit(0)), b"same words") == (
        UNDETERMINED,
        UNDETERMINED,
        0,
    )


def test_scores_match_reference_tfidf_cosine_similarity(labelled):
    examples = [
        (language, reference_ngram_counts(text))
        for text, language in collect_sorted_rows(labelled, "text", "lang")
    ]
    doc_freq = Counter(feature for _, ngrams in examples for feature in ngrams)

    def compute_tfidf(ngrams: Counter) -> Counter:
        return l2_normalize(
            {
                f: (1 + math.log(n)) * math.log((2 + len(examples)) / (1 + doc_freq[f]))
                for f, n in ngrams.items()
            }
        )

    vector_sums = {
        name: sum(
            (compute_tfidf(ngrams) for label, ngrams in examples if label == name),
            Counter(),
        )
        for name in ("aa", "bb")
    }
    single_centroid_model = fit_language_model(labelled, centroids_per_language=1)
    for text in (
        prose(n, 3 + n, LANGUAGE_SYLLABLES[n % 3][1] + LANGUAGE_SYLLABLES[n % 2][1])
        for n in range(12)
    ):
        query_vector = compute_tfidf(reference_ngram_counts(text))
        cosine, nearest = max(
            (sum(query_vector[f] * w for f, w in l2_normalize(total).items()), name)
            for name, total in vector_sums.items()
        )
        assert identify(single_centroid_model, text.encode())[1:] == (
            nearest,
            pytest.approx(cosine),
        )


def test_sampling_keeps_all_distinct_texts_up_to_per_language_limit(labelled):
    examples_df = labelled.union(labelled).selectExpr("lang AS language", "text")
    assert collect_sorted_rows(
        language_id._sample_examples(examples_df, 50).groupBy("language").count()
    ) == [("aa", 40), ("bb", 50)]


def test_broadcast_and_stored_centroids_score_equally_for_1000_languages(
    spark, setting
):
    rows = [
        (
            n,
            prose(n, 30, [chr(0x4E00 + 3 * n + k) for k in range(5)]),
            f"x{n:03d}",
            None,
        )
        for n in range(1000)
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    stored_model = fit_language_model(docs, centroids_per_language=1)
    setting(BROADCAST_SETTING, 2**28)
    broadcast_model = fit_language_model(docs, centroids_per_language=1)
    assert (
        isinstance(stored_model.centroids, StoredCentroids)
        and len(broadcast_model.centroids.languages) == 1000
    )
    actual = collect_sorted_rows(
        identify_languages(docs, stored_model),
        "doc_id",
        "language",
        "nearest_language",
        "similarity",
    )
    expected = broadcast_model.identify([text.encode() for _, text, *_ in rows])
    assert (
        [row[1:3] for row in actual]
        == [row[:2] for row in expected]
        == [(row[2], row[2]) for row in rows]
    )
    assert [row[3] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-11
    )


def test_predicts_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = read_pandas_table(data_dir, "documents")
    predictions_df = queries.document_languages(spark, data_dir)
    result = docs.merge(predictions_df.toPandas(), validate="1:1")
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in docs.doc_id
    ]
    test_set = result[result.held_out]
    assert (
        test_set.lang == test_set.lang_pred
    ).mean() >= 0.98 and test_set.rejected.mean() < 0.05

    docs.assign(
        lang=docs.lang.where(~result.held_out, "xx"), source="other"
    ).to_parquet(tmp_path / "documents.parquet")
    assert collect_sorted_rows(
        queries.document_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(predictions_df)
