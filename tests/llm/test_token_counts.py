"""Tests for BPE token counting, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_pandas_table,
    with_conflicting_columns,
)
from verdance.llm import queries
from verdance.llm.kernels import byte_pairs
from verdance.llm.token_counts import count_tokens, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_count(vocabulary_file):
    tokenizer = Tokenizer.from_file(str(vocabulary_file))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@given(
    st.text("ab", max_size=30),
    st.permutations([(a, b) for a in ("a", "b", "aa", "ab") for b in ("a", "b", "ba")]),
)
@settings(max_examples=300, deadline=None, derandomize=True)
def test_heap_based_bpe_matches_naive_bpe(text, merges):
    symbols = list(text)
    while candidate_merges := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        _, pos = min(candidate_merges)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    merge_table = byte_pairs.build_merge_table(
        [(left.encode(), right.encode()) for left, right in merges]
    )
    assert byte_pairs.count_bpe_tokens(text.encode(), merge_table) == len(symbols)


def test_token_count_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED_PIECES", 5)
    cache = byte_pairs.TokenCountCache(byte_pairs.build_merge_table([(b"a", b"a")]))
    assert [cache["a" * length] for length in range(200)] == [
        (length + 1) // 2 for length in range(200)
    ]
    assert len(cache) <= 5 and max(map(len, cache)) <= 64


def test_handles_edge_case_rows_and_conflicting_columns(
    spark, vocabulary_file, library_count
):
    fragments = [
        *"ab Z9'\n\t\r.-\x00\x1c\x85  　é́²漢🙂",
        "  ",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|end",
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 5000,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)),
    ]
    vocabulary = read_vocabulary(vocabulary_file)
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, texts)), vocabulary
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(library_count, texts))
    )
    assert (
        collect_sorted_rows(count_tokens(make_documents_df(spark, []), vocabulary))
        == []
    )


def test_counts_match_tokenizers_library_across_unicode(
    spark, vocabulary_file, library_count
):
    vocabulary = read_vocabulary(vocabulary_file)
    sampled_chars = [
        chr(code_point)
        for code_point in range(0, 0x40000, 53)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        f"a{c}'s {c}1{c}'ll<|endoftext|> {c}."
        for c in sampled_chars + sorted(vocabulary.unknown_letters)[:200]
    ]
    counts_df = count_tokens(make_documents_df(spark, texts), vocabulary)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(library_count, texts))
    )


def test_rejects_non_byte_level_vocabulary(vocabulary_file):
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(vocabulary_file.with_name("word_bpe_49k.json"))


def test_token_counts_query_matches_tokenizers_library(spark, data_dir, library_count):
    docs = read_pandas_table(data_dir, "documents")
    expected_counts = (
        (doc_id, len(text.encode()), library_count(text))
        for doc_id, text in zip(docs.doc_id, docs.text)
    )
    assert collect_sorted_rows(queries.token_counts(spark, data_dir)) == sorted(
        (*row, row[2] > 512) for row in expected_counts
    )
