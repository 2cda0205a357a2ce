"""Text statistics used by rule-based filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.llm.columns import WHITESPACE_TOKEN_PATTERN, null_to_empty
from verdance.scaling.lookup import lookup_join
from verdance.scaling.staging import materialize

SYMBOL_PATTERN = "[#$%&*|]"


def compute_text_signals(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **extra_cols: Column,
) -> DataFrame:
    """Return one row per document with its ``id``, the ``extra_cols`` and signals computed over its full text.

    The signals are ``n_words`` and ``n_distinct_words`` (split on ASCII whitespace, case-sensitive), ``n_chars``
    (code points), ``n_capitals`` (A to Z), ``has_symbol`` and ``is_repeat`` (a smaller id has the same text).
    Texts are scanned once and compared by SHA-256, so the text itself is never shuffled.

    Null text is treated as empty. All rows are preserved. Rows with the same id do not count as duplicates of each
    other, and rows with a null id are excluded from duplicate detection.
    """
    text = null_to_empty(text_col)
    words = F.col("words")
    tokenized = docs.select(
        F.struct(
            F.col(id_col).alias("id"),
            *(value.alias(name) for name, value in extra_cols.items()),
        ).alias("kept"),
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WHITESPACE_TOKEN_PATTERN), 0).alias("words"),
    )
    signals = materialize(
        tokenized.select(
            "kept.*",
            F.size(words).cast("long").alias("n_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
            F.length("text").cast("long").alias("n_chars"),
            F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
            F.col("text").rlike(SYMBOL_PATTERN).alias("has_symbol"),
            F.unhex(F.sha2("text", 256)).alias("_digest"),
        )
    )
    id_ranges = signals.groupBy("_digest").agg(
        F.min("id").alias("_first_id"), F.max("id").alias("_last_id")
    )
    duplicate_digests = id_ranges.filter(F.col("_first_id") < F.col("_last_id")).drop(
        "_last_id"
    )
    is_duplicate = F.coalesce(F.col("id") > F.col("_first_id"), F.lit(False))
    flagged = lookup_join(signals, duplicate_digests, ["_digest"], "left").withColumn(
        "is_repeat", is_duplicate
    )
    return flagged.drop("_digest", "_first_id")
