"""Test fill-in-the-middle against a reference that slices decoded strings, and check that it round-trips exactly."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows, table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_query_plan,
    run_corpus_sql,
    with_conflicting_columns,
)
from verdance.llm import queries, queries_sql
from verdance.llm.infilling import (
    CHARACTERS,
    LINES,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from verdance.llm.kernels.multibyte import MultibyteIndex

RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")
TEXT_FRAGMENTS = [
    "a",
    "bc ",
    "\n",
    "\n",
    "\r",
    "\r\n",
    "é",
    "漢",
    "🙂",
    " ",
    "\x85",
    "<",
    "S>",
    "<M",
    "é",
    "\0",
]
TEXTS = [
    *("".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 30)) for n in range(300)),
    *EDGE_CASE_TEXTS,
    *(
        "\n",
        "\n\n\n",
        "a <P> b\n",
        "<S>",
        "x\n<M>",
        "<p>\nlower case\n",
        "🙂漢é\n" * 50_000,
    ),
]


def reference_infill(
    doc_id: int | None,
    text: str | None,
    unit: str,
    percent: int,
    suffix_first_percent: int,
    seed: int,
) -> tuple:
    text = text or ""
    units = list(text) if unit == CHARACTERS else re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if hash_values[3] % 100 < suffix_first_percent:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@given(st.text())
def test_index_converts_all_offsets_and_stores_only_multibyte_characters(text):
    index = MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    char_offsets = np.arange(len(text) + 1)
    byte_offsets = np.array([len(text[:offset].encode()) for offset in char_offsets])
    assert (index.to_bytes(char_offsets) == byte_offsets).all() and (
        index.to_chars(byte_offsets) == char_offsets
    ).all()
    assert len(index.byte_starts) == sum(not character.isascii() for character in text)


@pytest.mark.parametrize("unit", [CHARACTERS, LINES])
def test_matches_reference_and_round_trips(spark, setting, unit):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    ids = [-5, 2**62, *range(len(TEXTS) - 2)]
    result = fill_in_middle(
        make_documents_df(spark, TEXTS, ids),
        unit=unit,
        percent=80,
        suffix_first_percent=30,
        seed=3,
    )
    actual = collect_sorted_rows(
        result.withColumn("restored", restore_text("output", "form")),
        "doc_id",
        *RESULT_COLUMNS,
        "restored",
    )
    expected = [
        (doc_id, *reference_infill(doc_id, text, unit, 80, 30, 3), text or "")
        for doc_id, text in zip(ids, TEXTS)
    ]
    assert actual == sorted(expected) and {row[2] for row in actual} == {
        "plain",
        "psm",
        "spm",
    }


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    ids = [None, 1, 1]
    texts = ["no id\nat all\n", "said\ntwice", "said\ntwice"]
    docs = with_conflicting_columns(make_documents_df(spark, texts, ids))
    result = fill_in_middle(docs, percent=100)
    assert sorted(result.columns) == sorted(
        [*docs.columns, "prefix_chars", "middle_chars"]
    )
    expected = [
        ("extra", doc_id, *reference_infill(doc_id, text, CHARACTERS, 100, 50, 0))
        for doc_id, text in zip(ids, texts)
    ]
    assert collect_sorted_rows(result, "cuts", "doc_id", *RESULT_COLUMNS) == expected
    assert (
        collect_sorted_rows(
            fill_in_middle(make_documents_df(spark, [None, ""]), unit=LINES),
            "n_units",
            "form",
        )
        == [(0, "plain")] * 2
    )
    assert collect_sorted_rows(fill_in_middle(make_documents_df(spark, []))) == []


def test_input_columns_can_share_names_with_output_columns(spark):
    docs = table(spark, "form bigint, output string", [(4, "one\ntwo\nthree")])
    result = fill_in_middle(
        docs, unit=LINES, percent=100, id_col="form", text_col="output"
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [
        reference_infill(4, "one\ntwo\nthree", LINES, 100, 50, 0)
    ]


def test_invalid_utf8_passes_through_without_corrupting_adjacent_rows(spark):
    # Synthetic bytes: the first text ends with a truncated multibyte character.
    raw_df = table(
        spark, "doc_id bigint, data binary", [(0, b"cut\xf0"), (1, "é漢🙂x".encode())]
    ).coalesce(1)
    result = fill_in_middle(
        raw_df.withColumn("text", F.col("data").cast("string")), percent=100
    )
    _, form, *_, output = reference_infill(1, "é漢🙂x", CHARACTERS, 100, 50, 0)
    actual = collect_sorted_rows(
        result.select("doc_id", "form", F.col("output").cast("binary"))
    )
    assert actual == [(0, "plain", b"cut\xf0"), (1, form, output.encode())]


def test_supports_custom_sentinels(spark):
    sentinels = Sentinels("«pre»", "«suf»", "«mid»")
    result = fill_in_middle(
        make_documents_df(spark, ["a <P> b", "a «mid» b"]),
        percent=100,
        sentinels=sentinels,
    )
    restored_df = result.select(
        restore_text("output", "form", sentinels), F.col("output").contains("«suf»")
    )
    assert collect_sorted_rows(restored_df) == [("a <P> b", True), ("a «mid» b", False)]


@pytest.mark.parametrize(
    "marks",
    [("a", "a", "b"), ("<P>", "", "<M>"), ("<P>", ">S", "<M>"), ("##", "<S>", "<M>")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinel"):
        Sentinels(*marks)


def test_plan_has_one_python_udf_evaluation_and_no_shuffle(spark, capsys):
    plan = get_query_plan(
        fill_in_middle(make_documents_df(spark, ["text"])).filter(
            "form <> 'plain' AND prefix_chars > 1"
        ),
        capsys,
    )
    assert (
        len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1
        and "Exchange" not in plan
    )


def test_query_matches_reference_sql(spark, data_dir, tmp_path):
    make_documents_df(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    for input_dir in (data_dir, str(tmp_path)):
        expected = run_corpus_sql(input_dir, queries_sql.INFILLED_DOCUMENTS)
        assert_same_rows(queries.infilled_documents(spark, input_dir), expected)
