"""Test benchmark overlap detection against a brute-force comparison of every window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows, table
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from verdance.llm import decontamination, queries, queries_sql
from verdance.llm.decontamination import drop_contaminated, find_contamination
from verdance.llm.kernels.winnowing import winnow
from verdance.scaling.lookup import BROADCAST_SETTING, LookupTable

BENCHMARK_SCHEMA = "item_id bigint, text string"


def assert_overlaps_match_reference(
    overlaps_df, texts: list, items: list[tuple]
) -> None:
    rows = sorted(overlaps_df.collect())
    assert [row.id for row in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts):
        matched_positions, item_ids = plain.find_overlap(text, items)
        assert (row.n_words, row.item_ids) == (
            len(plain.plain_words(text)),
            sorted(item_ids),
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            matched_positions
        )
        assert all(
            earlier.stop < later.start
            for earlier, later in zip(row.spans, row.spans[1:])
        )


def test_fingerprints_are_sparse_and_cover_every_window_once():
    text = prose(1, 5000)
    [n_words], [fingerprints] = winnow([text.encode()], [10], gram_words=6)
    starts = [
        start + offset
        for _, length, start, words in fingerprints
        for offset in range(len(words) - length + 1)
    ]
    assert starts == list(range(n_words - 9)) and len(fingerprints) == pytest.approx(
        n_words / 3, rel=0.05
    )
    assert all(
        words == text.split()[start : start + len(words)]
        for _, _, start, words in fingerprints
    )


@pytest.mark.parametrize("gram_words", [1, 6, 10])
def test_detects_only_overlaps_of_at_least_ten_words(spark, gram_words):
    item_words = prose(2, 40).split()
    ngrams = [
        " ".join(item_words[start : start + length])
        for length in (9, 10, 11, 25)
        for start in range(41 - length)
    ]
    texts = [
        f"{'filler ' * (n % 7)}{ngram.upper().replace(' ', ',_ ')}{' end' * (n % 2)}"
        for n, ngram in enumerate(ngrams)
    ]
    items = [(1, " ".join(item_words))]
    overlaps_df = find_contamination(
        make_documents_df(spark, texts),
        table(spark, BENCHMARK_SCHEMA, items),
        gram_words=gram_words,
    )
    assert_overlaps_match_reference(overlaps_df, texts, items)


def test_handles_repetitive_texts_with_saturated_filter_and_no_broadcast(
    spark, setting, monkeypatch
):
    setting(BROADCAST_SETTING, 0)
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 1)
    # The first two words collide: they differ only in the middle, which the word hash ignores.
    rng = random.Random(3)
    words = ["abcdefgh1abcdefgh", "abcdefgh2abcdefgh", "é"]
    items = [
        (n, " ".join(rng.choices(words, k=length)))
        for n, length in enumerate([5, 6, 7, 9, 10, 14, 60, 200])
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(120))) for _ in range(150)]
    assert_overlaps_match_reference(
        find_contamination(
            make_documents_df(spark, texts), table(spark, BENCHMARK_SCHEMA, items)
        ),
        texts,
        items,
    )


def test_prompt_shared_by_thousands_of_items_and_documents_is_resolved_once(
    spark, monkeypatch
):
    prompt = prose(6, 12)
    n = 3000
    lookups = []
    original_init = LookupTable.__init__

    def init_and_record(lookup, *args, **kwargs):
        original_init(lookup, *args, **kwargs)
        lookups.append(lookup)

    monkeypatch.setattr(LookupTable, "__init__", init_and_record)
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(item_id, f"{prompt} q{item_id}") for item_id in range(n)]
        + [(n, "a short item")],
    )
    texts = [f"d{doc_id} {prompt}" for doc_id in range(n)] + [
        f"{prompt} q7 a short item",
        "a short item",
        "clean",
    ]
    aggregations = {"n_items": F.count("item_id"), "last_item": F.max("item_id")}
    overlaps_df = find_contamination(
        make_documents_df(spark, texts), benchmark, item_summary=aggregations
    ).select("id", *aggregations)
    expected = [(doc_id, n, n - 1) for doc_id in range(n)] + [
        (n, n + 1, n),
        (n + 1, 1, n),
        (n + 2, 0, None),
    ]
    assert sorted(map(tuple, overlaps_df.collect())) == expected
    assert max(lookup.facts["n_bytes"] for lookup in lookups) < 500 * n


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text_suffix = " ".join(EDGE_CASE_TEXTS[-1].split()[-12:])
    items = [
        (1, None),
        (2, "?!"),
        (3, "X"),
        (4, "the same"),
        (4, "the same"),
        (10, "same text"),
        (None, "34"),
    ]
    items += [(5, long_text_suffix), (6, "école"), (7, "x 12")]
    input_dfs = (
        with_conflicting_columns(df)
        for df in (
            make_documents_df(spark, EDGE_CASE_TEXTS),
            table(spark, BENCHMARK_SCHEMA, items),
        )
    )
    assert_overlaps_match_reference(
        find_contamination(*input_dfs), EDGE_CASE_TEXTS, items
    )


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    contaminated = f"before {prose(4, 10)} after"
    clean = prose(5, 30)
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [contaminated, clean, contaminated, clean, clean, None],
            [1, 1, None, None, None, 2],
        )
    )
    decontaminated_df = drop_contaminated(
        docs, table(spark, BENCHMARK_SCHEMA, [(1, prose(4, 20))])
    )
    assert collect_sorted_rows(decontaminated_df) == [
        row for row in collect_sorted_rows(docs) if row[1] != contaminated
    ]


def test_handles_empty_documents_or_benchmark(spark):
    docs = make_documents_df(spark, ["two words"])
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "words")])
    assert collect_sorted_rows(
        find_contamination(docs, table(spark, BENCHMARK_SCHEMA, []))
    ) == [(0, 2, [], [])]
    assert (
        collect_sorted_rows(drop_contaminated(make_documents_df(spark, []), benchmark))
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, queries_sql.BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)
