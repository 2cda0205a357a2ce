"""URL filtering by explicit rules, falling back to the likelihood ratio of two character-level language models."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdance.llm.batches import CHUNK_BYTES, chunk_texts, map_text_to_struct
from verdance.llm.columns import (
    ascii_lower,
    null_to_empty,
    unique_column_name,
    encode_utf8,
    with_struct_fields,
)
from verdance.llm.kernels.arrays import sigmoid
from verdance.llm.kernels.markov import (
    MAX_ORDER,
    MarkovModelPair,
    fit_calibration,
    extract_ngrams,
    ngram_lookup_keys,
)
from verdance.scaling.lookup import LookupTable, lookup_join
from verdance.scaling.staging import materialize_and_measure, repartition_by_keys

ALLOW, BLOCK = "allow", "block"
_CALIBRATION_FOLDS = 5
_SCORE_SCHEMA = "log_ratio double, block_probability double"


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains. ``host`` must be lowercase."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class StoredMarkovModelPair:
    """A :class:`MarkovModelPair` too large to send to tasks, stored as a table of n-gram keys and weights."""

    order: int
    shares: LookupTable


@dataclass(frozen=True)
class UrlModel:
    """Language models for allowed and blocked URLs, with a linear calibration from log ratio to log odds."""

    models: MarkovModelPair | StoredMarkovModelPair
    slope: float = 1.0
    intercept: float = 0.0


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    *,
    block_threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Classify each URL, adding the columns of :func:`score_urls` and :func:`apply_rules` with a non-null ``verdict``.

    A URL that matches no rule is blocked if its block probability is strictly greater than ``block_threshold``. If
    ``model`` is omitted, one is trained on the URLs that match a rule. All rows are preserved, including duplicates.
    A null URL is treated as empty, and existing columns with the same names are overwritten.
    """
    model = model or fit_url_model(
        apply_rules(pages.select(F.col(url_col).alias("url")), rules)
    )
    classified = apply_rules(
        score_urls(pages, model, url_col=url_col), rules, url_col=url_col
    )
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    return classified.withColumn("verdict", F.coalesce("verdict", model_verdict))


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], *, url_col: str = "url"
) -> DataFrame:
    """Add ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict`` (both null if none matches).

    The host follows the first ``://`` and is ASCII-lowercased, and the path ends before ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. Block rules take precedence among rules of equal length.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    host, path = (
        F.regexp_extract(null_to_empty(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )

    def build_result(rule: str | None, verdict: str | None) -> Column:
        return F.struct(
            F.lit(rule).cast("string").alias("rule"),
            F.lit(verdict).cast("string").alias("verdict"),
        )

    def matches_rule(rule: UrlRule) -> Column:
        return F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)

    ranked_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rule_results = [
        F.when(matches_rule(rule), build_result(rule.host + rule.path, rule.verdict))
        for rule in ranked_rules
    ]
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    return with_struct_fields(
        parsed, F.coalesce(*rule_results, build_result(None, None))
    )


def fit_url_model(
    examples: DataFrame,
    *,
    order: int = 4,
    url_col: str = "url",
    verdict_col: str = "verdict",
) -> UrlModel:
    """Train on the URLs labelled ``allow`` or ``block``, counting duplicates and ignoring all other rows.

    N-grams are counted on four fifths of the URLs, and the remaining fifth is held out for calibration. No n-grams
    are pruned. The model is sent to tasks if it fits within ``spark.verdance.broadcastBytes`` and is otherwise kept
    as a session-scoped table; scores are identical either way. If either class has no n-gram counts, the model
    blocks nothing.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    valid_examples = examples.filter(F.col(verdict_col).isin(ALLOW, BLOCK))
    labelled = valid_examples.select(
        null_to_empty(url_col).alias("url"),
        (F.col(verdict_col) == BLOCK).alias("is_blocked"),
    )
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0

    ngram_counts = {
        verdict: F.count_if((F.col("key") > 0) & (F.col(verdict) > 0))
        for verdict in (ALLOW, BLOCK)
    }
    weights = LookupTable(
        _compute_ngram_weights(labelled.filter(~is_held_out), order),
        ["key"],
        **ngram_counts,
    )
    models = (
        _build_model_pair(order, weights.table.toArrow())
        if weights.is_small
        else StoredMarkovModelPair(order, weights)
    )
    if not (weights.facts[ALLOW] and weights.facts[BLOCK]):
        return UrlModel(models, slope=0.0, intercept=-np.inf)
    held_out = score_urls(labelled.filter(is_held_out), UrlModel(models))
    histogram = (
        held_out.groupBy(F.round("log_ratio", 2).alias("ratio"), "is_blocked")
        .count()
        .toArrow()
    )
    sorted_histogram = histogram.sort_by(
        [("ratio", "ascending"), ("is_blocked", "ascending")]
    )
    return UrlModel(
        models,
        *fit_calibration(*(column.to_numpy() for column in sorted_histogram.columns)),
    )


def score_urls(pages: DataFrame, model: UrlModel, *, url_col: str = "url") -> DataFrame:
    """Add the length-normalised ``log_ratio`` and calibrated ``block_probability`` of each full URL."""
    models = model.models
    slope = model.slope
    intercept = model.intercept

    def to_scores(ratios: np.ndarray) -> dict:
        return {
            "log_ratio": ratios,
            "block_probability": sigmoid(slope * ratios + intercept),
        }

    if isinstance(models, StoredMarkovModelPair):
        return _score_by_join(pages, models, to_scores, url_col)
    return with_struct_fields(
        pages,
        map_text_to_struct(
            url_col, _SCORE_SCHEMA, lambda urls: to_scores(models.log_ratios(urls))
        ),
    )


def _score_by_join(
    pages: DataFrame,
    models: StoredMarkovModelPair,
    to_scores: Callable[[np.ndarray], dict],
    url_col: str,
) -> DataFrame:
    """Hash-partition the distinct URLs into small chunks and score each chunk with only the weights it needs.

    Lookup keys are deduplicated per chunk, so even an n-gram present in every URL adds only one join row per chunk.
    """
    order = models.order
    key_col = unique_column_name(pages, "url_bytes")

    def extract_lookup_keys(chunk: pa.Table) -> pa.Table:
        keys = ngram_lookup_keys(chunk["url"].to_pylist(), order)
        return pa.table({"asker": pa.repeat(chunk["piece"][0], len(keys)), "key": keys})

    def score_chunk(chunk: pa.Table, weights: pa.Table) -> pa.Table:
        ratios = _build_model_pair(order, weights).log_ratios(chunk["url"].to_pylist())
        return pa.table({key_col: chunk["url"], **to_scores(ratios)})

    distinct_urls = pages.select(encode_utf8(url_col).alias("url")).distinct()
    urls, stats = materialize_and_measure(
        distinct_urls, n_bytes=F.sum(F.octet_length("url") + 1)
    )
    n_chunks = (stats["n_bytes"] or 0) // CHUNK_BYTES + 1
    chunks = repartition_by_keys(
        urls.withColumn("piece", F.pmod(F.xxhash64("url"), F.lit(n_chunks))), "piece"
    ).groupBy("piece")
    chunk_weights = models.shares.join(
        chunks.applyInArrow(extract_lookup_keys, "asker bigint, key bigint")
    )
    scored = chunks.cogroup(chunk_weights.groupBy("asker")).applyInArrow(
        score_chunk, f"{key_col} binary, {_SCORE_SCHEMA}"
    )
    keyed = pages.withColumn(key_col, encode_utf8(url_col)).drop(*scored.columns[1:])
    return lookup_join(keyed, scored, [key_col], "left").drop(key_col)


def _build_model_pair(order: int, weights: pa.Table) -> MarkovModelPair:
    weights_by_verdict = np.column_stack(
        [weights[ALLOW].to_numpy(), weights[BLOCK].to_numpy()]
    )
    return MarkovModelPair.from_shares(
        order, weights["key"].to_numpy(), weights_by_verdict
    )


def _compute_ngram_weights(labelled: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's direct weight and each context's backoff weight per verdict. Context keys are negated."""
    context = F.shiftright("gram", 8)
    context_window = Window.partitionBy(context)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_blocked in (False, True):
                for urls in chunk_texts(
                    batch["url"].filter(pc.equal(batch["is_blocked"], is_blocked))
                ):
                    ngrams, counts = np.unique(
                        np.concatenate(extract_ngrams(urls, order)[1]),
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        {
                            "gram": ngrams,
                            ALLOW: counts * (not is_blocked),
                            BLOCK: counts * is_blocked,
                        }
                    )

    def normalise(numerator: Column, verdict: str, default: float) -> Column:
        """Divide by the context's count plus its number of distinct continuations (at most 256), as in Witten-Bell."""
        denominator = F.sum(F.col(verdict) + F.signum(verdict)).over(context_window)
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(default)).alias(
            verdict
        )

    urls = labelled.withColumn("url", encode_utf8("url"))
    partial_counts = urls.mapInArrow(
        count_ngrams, f"gram bigint, {ALLOW} bigint, {BLOCK} bigint"
    )
    counts = partial_counts.groupBy("gram").agg(
        F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK)
    )
    direct = [normalise(F.col(verdict), verdict, 0.0) for verdict in (ALLOW, BLOCK)]
    backoff = [
        normalise(F.sum(F.signum(verdict)).over(context_window), verdict, 1.0)
        for verdict in (ALLOW, BLOCK)
    ]
    entries = F.array(
        F.struct(F.col("gram").alias("key"), *direct),
        F.struct((-context).alias("key"), *backoff),
    )
    is_first = F.col("gram") == F.min("gram").over(context_window)
    return counts.select(
        F.slice(entries, 1, F.when(is_first, 2).otherwise(1)).alias("shares")
    ).select(F.inline("shares"))
