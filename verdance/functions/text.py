"""String column helpers for whitespace handling and strict number and date parsing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\r\f\v"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ends_with_any(text: Column, suffixes: Iterable[str]) -> Column:
    """Check whether the string ends with any of the suffixes (case-sensitive)."""
    return reduce(or_, (text.endswith(suffix) for suffix in suffixes), F.lit(False))


def parse_number(text: Column) -> Column:
    """Parse a decimal number, or return null if invalid. A plain cast would also accept ``4d`` or ``NaN``."""
    return F.when(matches_fully(text, NUMBER_PATTERN), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, or return null if invalid."""
    return F.when(
        matches_fully(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def parse_date_prefix(text: Column) -> Column:
    """Parse the leading ``YYYY-MM-DD`` of a timestamp string, or return null if invalid."""
    return parse_iso_date(F.substring(text, 1, 10))


def map_lookup(key: Column, mapping: Mapping[str, Any]) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )
