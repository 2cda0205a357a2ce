"""Column expressions and naming helpers shared by the corpus operators."""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a sequence of characters other than ASCII whitespace."""

ALNUM_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""Matches a sequence of digits, lowercase ASCII letters and non-ASCII characters."""


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WHITESPACE_TOKEN_PATTERN)).cast(
        "long"
    )


def nested_literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal of any size from a JSON string, which the optimizer parses only once."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it only once and replacing columns with the same names.

    Spark duplicates an expression when it pushes a downstream filter through a projection, but it never pushes the
    filter through a generator.
    """
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, struct_col)
    field_names = with_struct.schema[temp_col].dataType.names
    return (
        with_struct.drop(*field_names)
        .select("*", F.inline_outer(F.array(temp_col)))
        .drop(temp_col)
    )
