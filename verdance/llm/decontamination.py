"""Detect overlap between training documents and benchmark items using winnowing.

Both sides are fingerprinted with the minimum k-gram hash of each word window. Document fingerprints that also occur in
the benchmark are expanded to the windows that selected them, and those windows are compared word for word. Every
shared window is therefore found, and hash collisions cannot cause false positives.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.llm.batches import map_text_to_struct
from verdance.llm.columns import with_struct_fields
from verdance.llm.decisions import document_key, apply_copy_counts
from verdance.llm.kernels.winnowing import BLOOM_SHIFTS, count_words, winnow
from verdance.scaling.lookup import LookupTable, lookup_join
from verdance.scaling.staging import materialize, repartition_by_keys

_FINGERPRINTS_DDL = "marks array<struct<fingerprint bigint, length int, first_word bigint, words array<string>>>"
_MAX_FILTER_WORDS = 1 << 21
_WINDOW_KEYS = ["fingerprint", "window"]
_EMPTY_ITEM_SET = ""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    gram_words: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_summary: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each row's ``id``, ``n_words``, the ``spans`` that overlap the benchmark, and the matching ``item_ids``.

    A window is ``window_words`` consecutive words of a benchmark item (``item_id``, ``text``), or the whole item if it
    is shorter. Spans are the half-open ranges [``start``, ``stop``) of document words covered by matching windows.
    Words are sequences of letters, digits and non-ASCII characters, with ASCII letters lowercased. ``gram_words``, the
    k-gram length, affects only performance.

    Texts are read once and never shuffled: a Bloom filter of at most 16 MiB discards fingerprints that cannot be in
    the benchmark. The benchmark itself can be of any size.

    A prompt shared by many items produces long id lists. Matches therefore carry only a digest of their window's item
    set, and the items are looked up once per distinct combination of digests. ``item_summary`` maps output names to
    aggregates over the distinct ``item_id`` values. These replace the list, which is then never copied to each
    document. The aggregates must ignore nulls, because a clean document is represented by a single null item.

    Null and empty texts have no words, on either side. Duplicate rows each produce an output row, and duplicate item
    ids are listed once. An item with a null id contributes to spans but is not listed. Other columns are not read, and
    an empty benchmark leaves all documents clean.
    """
    item_windows = materialize(
        _build_benchmark_windows(benchmark, window_words, gram_words)
    )
    windows = _deduplicate_windows(item_windows)
    doc_stats, matches = _find_window_matches(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
        windows,
        gram_words,
    )
    matches_by_row = matches.groupBy("row").agg(
        _array_union_agg(F.sequence("start", F.col("stop") - 1)).alias("covered"),
        F.sort_array(F.collect_set("holders")).alias("holders"),
    )
    overlap_cols = {
        "spans": _consecutive_ranges(F.col("covered")),
        "item_set": F.sha2(F.to_json("holders"), 256),
    }
    overlaps = LookupTable(
        matches_by_row.withColumns(overlap_cols).drop("covered"), ["row"]
    )

    aggregates = item_summary or {"item_ids": F.sort_array(F.collect_list("item_id"))}
    items = _explode_item_sets(overlaps.table, windows.join(item_windows))
    summaries = items.groupBy("item_set").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    with_overlaps = overlaps.join(doc_stats, "left").fillna(
        {"item_set": _EMPTY_ITEM_SET}
    )
    with_summaries = lookup_join(with_overlaps, summaries, ["item_set"])
    return with_summaries.select(
        "id", "n_words", F.coalesce("spans", F.array()).alias("spans"), *aggregates
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    gram_words: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that share a window with the benchmark, without looking up which items they match.

    Null and empty texts are kept. Rows are keyed on both id and text, so a clean row is not dropped just because its
    id is null or shared with a contaminated row. Duplicate rows are kept or dropped together. Remaining rows are
    unchanged, and no input column is overwritten, whatever its name.
    """
    key = document_key(id_col, text_col)
    windows = _deduplicate_windows(
        _build_benchmark_windows(benchmark, window_words, gram_words)
    )
    _, matches = _find_window_matches(
        docs.select(key.alias("id"), F.col(text_col).alias("text")), windows, gram_words
    )
    return apply_copy_counts(
        docs,
        key,
        matches.select(F.col("id").alias("key"), F.lit(0).alias("copies")).distinct(),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return the distinct windows of each benchmark item, with their fingerprints and lengths."""

    def winnow_items(texts: list[bytes]) -> dict:
        lengths = [min(window_words, count_words(text)) or 1 for text in texts]
        return {
            "marks": [
                winnow([text], [length], gram_words)[1][0]
                for text, length in zip(texts, lengths)
            ]
        }

    fingerprints = benchmark.select(
        "item_id",
        F.inline(map_text_to_struct("text", _FINGERPRINTS_DDL, winnow_items)["marks"]),
    )
    length = (F.col("stop") - F.col("start")).cast("int")
    return (
        _expand_to_windows(fingerprints, "item_id")
        .select(*_WINDOW_KEYS, length.alias("length"), "item_id")
        .distinct()
    )


def _deduplicate_windows(item_windows: DataFrame) -> LookupTable:
    """Return one row per window, with ``holders``: an order-independent 128-bit digest of the items containing it."""
    digest_halves = (
        F.bit_xor(F.xxhash64(F.lit(half), "item_id")).alias(half)
        for half in ("high", "low")
    )
    windows = item_windows.groupBy(*_WINDOW_KEYS, "length").agg(
        F.struct(*digest_halves).alias("holders")
    )
    return LookupTable(windows, _WINDOW_KEYS, lengths=F.collect_set("length"))


def _find_window_matches(
    docs: DataFrame, windows: LookupTable, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each document's ``row`` number, ``id`` and ``n_words``, and all window matches."""
    benchmark_fingerprints = LookupTable(
        windows.table.select("fingerprint", "length").distinct(),
        ["fingerprint", "length"],
    )
    lengths = sorted(windows.facts["lengths"])
    bloom = _build_bloom_filter(benchmark_fingerprints)

    def winnow_documents(texts: list[bytes]) -> dict:
        n_words, fingerprints = winnow(texts, lengths, gram_words, bloom)
        return {"n_words": n_words, "marks": fingerprints}

    fingerprinted = with_struct_fields(
        docs,
        map_text_to_struct(
            "text", f"n_words bigint, {_FINGERPRINTS_DDL}", winnow_documents
        ),
    ).drop("text")
    fingerprinted = materialize(
        fingerprinted.withColumn("row", F.monotonically_increasing_id())
    )
    candidates = benchmark_fingerprints.join(
        fingerprinted.select("row", "id", F.inline("marks")), "left_semi"
    )
    return fingerprinted.drop("marks"), windows.join(
        _expand_to_windows(candidates, "row", "id")
    )


def _explode_item_sets(overlaps: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return one row per distinct ``item_set`` and ``item_id``, plus a row with a null item for clean documents."""
    item_sets = repartition_by_keys(
        overlaps.select("item_set", F.explode("holders").alias("holders")).distinct(),
        "item_set",
    )
    items = lookup_join(
        item_sets, item_windows.select("holders", "item_id").distinct(), ["holders"]
    )
    empty_item_set = overlaps.sparkSession.range(1).select(
        F.lit(_EMPTY_ITEM_SET).alias("item_set")
    )
    return (
        items.select("item_set", "item_id")
        .distinct()
        .unionByName(empty_item_set, allowMissingColumns=True)
    )


def _expand_to_windows(marks: DataFrame, *id_cols: str) -> DataFrame:
    """Expand each fingerprint into the word windows that selected it."""
    exploded = marks.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    )
    start = F.col("first_word") + F.col("shift")
    window = F.array_join(F.slice("words", F.col("shift") + 1, F.col("length")), " ")
    stop = start + F.col("length")
    return exploded.select(
        *id_cols,
        "fingerprint",
        window.alias("window"),
        start.alias("start"),
        stop.alias("stop"),
    )


def _build_bloom_filter(fingerprints: LookupTable) -> np.ndarray:
    bloom = np.zeros(
        min(_MAX_FILTER_WORDS, 2 << fingerprints.facts["n_rows"].bit_length()), np.int64
    )
    bit_masks = [
        F.expr(f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))")
        for shift in BLOOM_SHIFTS
    ]
    by_word = fingerprints.table.groupBy(
        F.col("fingerprint").bitwiseAND(len(bloom) - 1).alias("word")
    )
    nonzero_words = by_word.agg(
        F.bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("bits")
    ).toArrow()
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _array_union_agg(values: Column) -> Column:
    """Aggregate arrays into a single sorted array of distinct elements."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(values))))


def _consecutive_ranges(positions: Column) -> Column:
    """Return the ``start`` and exclusive ``stop`` of each run of consecutive integers in a sorted array."""
    run_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("stop")),
    )
