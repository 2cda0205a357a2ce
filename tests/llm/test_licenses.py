"""Tests for license detection, using hand-written cases and a brute-force phrase search as the reference."""

from __future__ import annotations

import random
import re

import pytest

from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_query_plan,
    prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from verdance.llm import queries, queries_sql
from verdance.llm.license_templates import (
    MENTION_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from verdance.llm.licenses import scan_licenses


def collect_license_matches(spark, texts: list, *templates) -> list[list]:
    return [
        row.licenses
        for row in sorted(
            scan_licenses(
                make_documents_df(spark, texts).coalesce(4), *templates
            ).collect()
        )
    ]


def test_detects_every_notice_inside_code_comment(spark):
    notice_texts = [
        re.sub("[{}]", "", notice.text).upper().replace(" ", "\n * ")
        for notice in NOTICE_TEMPLATES
    ]
    matches_per_doc = collect_license_matches(
        spark,
        [
            f"{prose(1, 30)} /* {notice_text} */ {prose(2, 30)}"
            for notice_text in notice_texts
        ],
        NOTICE_TEMPLATES,
    )
    for template_idx, (notice, matches) in enumerate(
        zip(NOTICE_TEMPLATES, matches_per_doc)
    ):
        assert [match.score for match in matches if match.template == template_idx] == [
            1
        ]
        assert {match.label for match in matches} <= {
            notice.label,
            notice.label.partition("-")[0],
        }


def test_labels_versions_variants_and_spdx_tags(spark):
    cases = {
        "Foo version 2 is released under the GNU General Public License version 3": "gpl gpl-3.0",
        "under the GNU General Public License. Get version 2 of Foo": "gpl",
        "Licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License": "cc-by-nc-sa",
        "CC BY 3.0, or CC BY-NC": "cc-by cc-by-nc",
        "send a cc by mail": "",
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: MIT-0": "mit-0",
        "/* SPDX-License-Identifier: GPL-2.0-only */": "gpl-2.0",
        "SPDX-License-Identifier: (Apache-2.0 OR LGPL-2.1-or-later) AND ISC": "apache-2.0 isc lgpl-2.1",
        "public domain, not free and unencumbered software": "",
    }
    actual = [
        " ".join(sorted({match.label for match in matches}))
        for matches in collect_license_matches(spark, list(cases))
    ]
    assert actual == list(cases.values())


def test_matches_agree_with_brute_force_search(spark):
    def matches_at(words: list, start: int, parts: list, not_before: tuple) -> bool:
        phrase, gap_words, *rest = parts
        end = start + len(phrase)
        if words[start:end] != phrase:
            return False
        if not rest:
            return not set(words[end : end + 1]) & set(not_before)
        return any(
            matches_at(words, end + gap, rest, not_before)
            for gap in range(len(gap_words) + 11)
        )

    def perturb_template(template: LicenseTemplate) -> str:
        fragments = [
            *re.split("[{}]", template.text),
            rng.choice(["nd", "0", "sa", ""]),
        ]
        fragments.insert(
            rng.randrange(len(fragments)), prose(1, rng.choice([0, 3, 10, 11]))
        )
        return " ".join(
            rng.choice(
                [
                    fragments,
                    fragments,
                    fragments[::-1],
                    rng.sample(fragments, len(fragments) - 1),
                ]
            )
        )

    rng = random.Random(3)
    templates = MENTION_TEMPLATES + NOTICE_TEMPLATES
    texts = [
        " ".join(map(perturb_template, rng.sample(templates, 2))) for _ in range(400)
    ]
    parsed = [
        (list(map(plain.plain_words, re.split("[{}]", t.text)))[1:], t.not_before)
        for t in templates
    ]
    expected = [
        {
            n
            for n, template in enumerate(parsed)
            for start in range(len(words))
            if matches_at(words, start, *template)
        }
        for words in map(plain.plain_words, texts)
    ]
    assert [
        {match.template for match in matches}
        for matches in collect_license_matches(spark, texts)
    ] == expected


def test_requires_all_key_phrases_within_gap_tolerance(spark):
    template = LicenseTemplate(
        "made-up", "you {may copy this} work if you {keep the notice} intact"
    )
    texts = [
        "you may copy this work if you keep the notice intact",
        "may copy this keep the notice",
        f"may copy this {'x ' * 13} keep the notice",
        f"may copy this {'x ' * 14} keep the notice",
        "you may copy this work if you keep a notice intact",
        "you may not copy this work if you keep the notice intact",
        "you may copy this work if you keep the notices intact",
    ]
    scores = [
        [match.score for match in matches]
        for matches in collect_license_matches(spark, texts, [template])
    ]
    assert [len(doc_scores) for doc_scores in scores] == [1, 1, 1, 0, 0, 0, 0]
    assert 1 == scores[0][0] > scores[1][0] == pytest.approx(0.6)


def test_looks_up_only_rarest_words(spark, capsys):
    texts = ["the odd", "the of", "the of odd", "of the", "the quaint terms of odd"]
    scanned_df = scan_licenses(
        make_documents_df(spark, texts).repartition(1),
        [LicenseTemplate("made-up", "{the quaint terms of odd}")],
    )
    plan = get_query_plan(scanned_df, capsys)
    assert "IN (quaint,terms)" in plan and plan.count("regexp_extract_all") == 1
    assert collect_sorted_rows(
        scanned_df.selectExpr("doc_id", "explode(licenses.start)")
    ) == [(4, 0)]


def test_random_mentions_match_sql_reference(spark, tmp_path):
    rng = random.Random(1)
    words = [
        "MIT",
        "mit",
        "License",
        "license.",
        "apache",
        "general",
        "public",
        "licenses",
        "émit",
        "lİcense",
        "_",
    ]
    texts = [
        " ".join(rng.choices(words, [1, 1, 3, 3, 1, 3, 3, 1, 1, 1, 1], k=n % 40))
        for n in range(400)
    ]
    make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = run_corpus_sql(str(tmp_path), queries_sql.LICENSE_MENTIONS)
    assert "apache,gpl,mit" in expected["base_labels"].to_pylist()
    assert_same_rows(
        queries.license_labels(spark, str(tmp_path)).select(*expected.column_names),
        expected,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " mit license",
        "mit license " * 5000,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts)).coalesce(4)
    scanned_df = scan_licenses(docs)
    assert sorted(scanned_df.columns) == sorted(docs.columns)
    assert collect_sorted_rows(
        scanned_df.selectExpr("doc_id", "n_words", "size(licenses)", "words")
    ) == [
        (n, len(plain.plain_words(text)), (text or "").count("mit license"), "extra")
        for n, text in enumerate(texts)
    ]
    assert collect_sorted_rows(scan_licenses(make_documents_df(spark, []))) == []


def test_single_word_templates_both_match_at_same_position(spark):
    [matches] = collect_license_matches(
        spark,
        ["a Zlib b"],
        [
            LicenseTemplate("first", "{zlib}"),
            LicenseTemplate("second", "the {zlib} terms"),
        ],
    )
    assert [(match.start, match.label) for match in matches] == [
        (1, "first"),
        (1, "second"),
    ]


@pytest.mark.parametrize(
    "templates", [[], [LicenseTemplate("made-up", "no key phrase {!}")]]
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="template"):
        scan_licenses(make_documents_df(spark, ["text"]), templates)


def test_license_labels_query_matches_sql_without_python_udfs(spark, data_dir, capsys):
    result = queries.license_labels(spark, data_dir)
    expected = run_corpus_sql(data_dir, queries_sql.LICENSE_MENTIONS)
    plan = get_query_plan(result, capsys)
    assert (
        not re.search("Python|InArrow|InPandas|Join", plan)
        and plan.count("regexp_extract_all") == 1
    )
    assert_same_rows(result.select(*expected.column_names), expected)
    rows = collect_sorted_rows(result, "base_labels", "labels", "score")
    assert all(
        set(base.split(",")) - {""} <= set(labels.split(","))
        for base, labels, _ in rows
    )
    assert all((score > 0) == bool(labels) and score <= 1 for _, labels, score in rows)
    assert {"apache,apache-2.0", "cc-by-nc", "gpl,gpl-3.0"} <= {
        labels for _, labels, _ in rows
    }
