"""Test URL rules on explicit cases and the language models against a reference implementation. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from base64 import urlsafe_b64encode
from collections import Counter
from itertools import product
from urllib.parse import urlsplit

import numpy as np
import pytest

from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import prose, read_pandas_table, with_conflicting_columns
from verdance.llm import queries
from verdance.llm.kernels.arrays import sigmoid
from verdance.llm.kernels.markov import MarkovModelPair, fit_calibration, extract_ngrams
from verdance.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    filter_urls,
    fit_url_model,
    score_urls,
)
from verdance.scaling.lookup import BROADCAST_SETTING

EXAMPLES_SCHEMA = "url string, verdict string"
GAMBLING_WORDS = "win bet 777 spin cash luck".split()


def make_labeled_urls(seeds: range) -> list[tuple[str, str]]:
    allowed = [
        (f"https://{prose(seed, 1)}.example/{prose(seed, 3).replace(' ', '/')}", ALLOW)
        for seed in seeds
    ]
    return allowed + [
        (
            f"http://{prose(seed, 2, GAMBLING_WORDS).replace(' ', '-')}.example/?id={seed}",
            BLOCK,
        )
        for seed in seeds
    ]


def reference_log_likelihood(url: str, training_urls: list[str], order: int) -> float:
    def ngrams_by_position(text: str) -> list[list[str]]:
        padded = "^" * order + text + "$"
        return [
            [padded[i - context_len : i + 1] for context_len in range(order + 1)]
            for i in range(order, len(padded))
        ]

    counts = Counter(
        ngram
        for text in training_urls
        for ngrams in ngrams_by_position(text)
        for ngram in ngrams
    )
    total = 0.0
    for ngrams in ngrams_by_position(url):
        probability = 1 / 256
        for ngram in ngrams:
            if context_counts := [
                count for other, count in counts.items() if other[:-1] == ngram[:-1]
            ]:
                probability = (counts[ngram] + len(context_counts) * probability) / (
                    sum(context_counts) + len(context_counts)
                )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "ftp://net/": ("net", "/", "net/", BLOCK),
        "http://example.net": ("example.net", "", None, None),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://internet/": ("internet", "/", None, None),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
        "http://É.org/fr/a\nb#://x.net/": ("É.org", "/fr/a\nb", "org/fr/", ALLOW),
        "a/b?next=http://x.example.com/de/": (
            "x.example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        "example.net/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        table(spark, "url string", [(url,) for url in cases]), queries.URL_RULES
    )
    assert {
        url: tuple(rest)
        for url, *rest in collect_sorted_rows(
            result_df, "url", "host", "path", "rule", "verdict"
        )
    } == cases


def test_block_rule_wins_ties_and_unknown_verdict_raises(spark):
    pages_df = table(spark, "url string", [("http://a.example/",)])
    rules = [UrlRule("example", "/", ALLOW), UrlRule("example", "/", BLOCK)]
    assert collect_sorted_rows(apply_rules(pages_df, rules), "verdict") == [(BLOCK,)]
    with pytest.raises(ValueError, match="maybe"):
        apply_rules(pages_df, [UrlRule("example", "/", "maybe")])


def test_log_ratios_match_witten_bell_reference(spark):
    labeled_df = table(
        spark,
        EXAMPLES_SCHEMA,
        make_labeled_urls(range(12)) * 2 + [("http://unjudged.example/", None)],
    )
    training_rows = collect_sorted_rows(labeled_df.where("pmod(xxhash64(url), 5) <> 0"))
    model = fit_url_model(labeled_df, order=3)
    for url, log_ratio in collect_sorted_rows(
        score_urls(
            table(spark, EXAMPLES_SCHEMA, make_labeled_urls(range(11, 13))), model
        ),
        "url",
        "log_ratio",
    ):
        blocked, allowed = (
            [text for text, verdict in training_rows if verdict == label]
            for label in (BLOCK, ALLOW)
        )
        assert log_ratio == pytest.approx(
            reference_log_likelihood(url, blocked, 3)
            - reference_log_likelihood(url, allowed, 3)
        )


def test_rare_ngrams_are_not_pruned(spark):
    ids = [
        urlsafe_b64encode(random.Random(seed).randbytes(90)).decode()
        for seed in range(1500)
    ]
    rare_rows = [(f"http://{n}.example/ü", BLOCK) for n in range(3)]
    labeled_df = table(
        spark,
        EXAMPLES_SCHEMA,
        [(f"http://ids.example/{key}", ALLOW) for key in ids] + rare_rows,
    )
    training_urls = [
        url.encode()
        for (url,) in collect_sorted_rows(
            labeled_df.where("pmod(xxhash64(url), 5) <> 0"), "url"
        )
    ]
    expected_ngrams = np.unique(np.concatenate(extract_ngrams(training_urls, 4)[1]))
    model_ngrams = fit_url_model(labeled_df).models.grams
    assert len(model_ngrams) == len(expected_ngrams) > 400_000 and np.array_equal(
        model_ngrams, expected_ngrams
    )


def test_model_too_large_to_broadcast_gives_same_scores(spark, setting):
    labeled_df = table(spark, EXAMPLES_SCHEMA, make_labeled_urls(range(300)))
    edge_case_urls = [
        None,
        "",
        "http://é.example/🙂",
        "http://long.example/" + "a/" * 400_000,
    ]
    urls = (edge_case_urls + [url for url, _ in make_labeled_urls(range(250, 350))]) * 2
    pages_df = with_conflicting_columns(
        table(spark, "url string", [(url,) for url in urls])
    )
    pages_df = pages_df.selectExpr("*", "1 AS url_bytes", "2 AS log_ratio")
    broadcast_model = fit_url_model(labeled_df)
    expected_df = score_urls(pages_df, broadcast_model)

    setting(BROADCAST_SETTING, 0)
    distributed_model = fit_url_model(labeled_df)
    assert isinstance(broadcast_model.models, MarkovModelPair) and not isinstance(
        distributed_model.models, MarkovModelPair
    )
    actual_df = score_urls(pages_df, distributed_model)
    assert actual_df.columns == expected_df.columns and Counter(
        actual_df.collect()
    ) == Counter(expected_df.collect())
    assert score_urls(pages_df.limit(0), distributed_model).collect() == []


def test_models_are_normalised_and_accurate(spark):
    model = fit_url_model(table(spark, EXAMPLES_SCHEMA, make_labeled_urls(range(300))))
    for prefix in (b"", b"http", b"https://ka", b"never seen"):
        _, ngrams = extract_ngrams(
            [prefix + bytes([byte]) for byte in range(256)], model.models.order
        )
        next_byte_ngrams = [ngram.reshape(256, -1)[:, len(prefix)] for ngram in ngrams]
        assert model.models.probabilities(next_byte_ngrams).sum(
            axis=0
        ) == pytest.approx([1, 1])
    held_out_rows = make_labeled_urls(range(1000, 1100))
    assert collect_sorted_rows(
        filter_urls(table(spark, EXAMPLES_SCHEMA, held_out_rows), [], model),
        "url",
        "verdict",
    ) == sorted(held_out_rows)


def test_calibration_recovers_known_curve():
    log_ratios = np.linspace(-2.5, 3.5, 61)
    block_probabilities = sigmoid(3 * (log_ratios - 0.5))
    counts = np.concatenate(
        [5000 * block_probabilities, 90_000 * (1 - block_probabilities)]
    )
    coefficients = fit_calibration(
        np.tile(log_ratios, 2), np.repeat([True, False], 61), counts
    )
    assert coefficients == pytest.approx((3, -1.5), abs=0.01)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    edge_case_urls = [
        None,
        "",
        "no scheme",
        "http://é.example/🙂",
        "http://long.example/" + "a/" * 200_000,
    ]
    matched_urls = [
        "http://a.example/ok/1",
        "http://a.example/ok/2",
        "http://b.example/1",
        "http://b.example/2",
    ]
    pages_df = table(
        spark,
        "page_id bigint, url string",
        [(None, url) for url in (edge_case_urls + matched_urls) * 2],
    )
    rules = [UrlRule("a.example", "/ok/", ALLOW), UrlRule("b.example", "/", BLOCK)]
    result_df = filter_urls(with_conflicting_columns(pages_df), rules)
    assert len(result_df.columns) == len(set(result_df.columns))
    rows = collect_sorted_rows(result_df, "url", "rule", "verdict", "block_probability")
    assert len(rows) == 18 and rows[::2] == rows[1::2] and rows[0][1:] == rows[2][1:]
    assert all(
        verdict == (BLOCK if probability > 0.5 else ALLOW)
        for _, rule, verdict, probability in rows
        if rule is None
    )


@pytest.mark.parametrize(
    "urls",
    [[], ["http://a.example/"], ["http://a.example/", *["http://b.example/"] * 9]],
)
def test_only_rules_block_when_training_data_lacks_a_class(spark, urls):
    result_df = filter_urls(
        table(spark, "url string", [(url,) for url in urls]),
        [UrlRule("b.example", "/", BLOCK)],
    )
    assert collect_sorted_rows(result_df, "url", "verdict") == [
        (url, BLOCK if "//b" in url else ALLOW) for url in urls
    ]


def test_url_verdicts_query_on_pages_table(spark, data_dir):
    pages = read_pandas_table(data_dir, "pages")
    result = (
        queries.url_verdicts(spark, data_dir).toPandas().merge(pages, validate="1:1")
    )
    assert list(zip(result.host, result.path)) == [
        (url.netloc.lower(), url.path) for url in map(urlsplit, result.url)
    ]
    matched = result[result.rule.notna()]
    unmatched = result[result.rule.isna()]
    assert len(result) == len(pages) and set(unmatched.verdict) == {ALLOW, BLOCK}
    assert set(zip(matched.rule, matched.verdict)) == {
        (rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES
    }
    assert (
        (matched.block_probability > 0.5) == (matched.verdict == BLOCK)
    ).mean() > 0.95


def test_selected_rule_matches_brute_force_search(spark):
    def find_longest_rule(host: str, path: str) -> tuple:
        labels = host.lower().split(".")
        domains = {".".join(labels[i:]) for i in range(len(labels))}
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if rule.host in domains and path.startswith(rule.path)
        ]
        longest = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        return (
            (longest.host + longest.path, longest.verdict) if longest else (None, None)
        )

    hosts = map(
        "".join,
        product(
            ["", "a.", "EXAMPLE.", "x.example.", "myexample.", "my"],
            ["net", "com", "Org", ""],
        ),
    )
    url_parts = list(
        product(
            hosts,
            ["", "/", "/en", "/en/a", "/EN/", "/de/", "/fr/x", "/x/fr/"],
            ["", "?/fr/", "#.net/"],
        )
    )
    pages_df = table(
        spark, "url string", [(f"http://{''.join(parts)}",) for parts in url_parts]
    )
    actual = collect_sorted_rows(
        apply_rules(pages_df, queries.URL_RULES), "url", "rule", "verdict"
    )
    assert actual == sorted(
        (f"http://{''.join(parts)}", *find_longest_rule(*parts[:2]))
        for parts in url_parts
    )
