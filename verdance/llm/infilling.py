"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its exact inverse.

Each text is split into prefix, middle and suffix, and the middle is moved to the end so that a left-to-right model
learns infilling. Split points are computed on the raw bytes, using a sparse index of multibyte characters to convert
between byte and code point offsets. The Python UDF returns only the split points; Spark slices and concatenates the
texts. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.llm.columns import null_to_empty, unique_column_name, with_struct_fields
from verdance.llm.kernels.multibyte import MultibyteIndex

CHARACTERS, LINES = "characters", "lines"
PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_SPLIT_FIELDS = (
    "n_units",
    "prefix_bytes",
    "middle_bytes",
    "prefix_chars",
    "middle_chars",
)
_HEX_DIGITS_PER_DRAW = 8


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the prefix, suffix and middle.

    They must not overlap, or the start or end of a segment could combine with one to form a spurious sentinel.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        has_overlap = any(
            b.startswith(a[i:])
            for a, b in product(tokens, tokens)
            for i in range(1, len(a))
        )
        if is_nested or has_overlap:
            raise ValueError(
                "no sentinel may contain another, or end as any of them begins"
            )


def fill_in_middle(
    docs: DataFrame,
    *,
    unit: str = CHARACTERS,
    percent: int = 50,
    suffix_first_percent: int = 50,
    seed: int = 0,
    sentinels: Sentinels = Sentinels(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply FIM to whole texts, adding ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Two split points are sampled uniformly from the unit boundaries, including both ends. A unit is a code point, or a
    line with its line feed. About ``percent`` of the texts are transformed, of which ``suffix_first_percent`` use
    suffix-prefix-middle order (``spm``) and the rest prefix-suffix-middle (``psm``). The four random draws are the
    first 32-bit words of the SHA-256 of ``<seed>:<id>``, so results don't depend on partitioning or task retries.

    A text stays ``plain``, with null lengths, if it isn't sampled, is empty, contains a sentinel or is invalid UTF-8.
    Null texts and ids are treated as empty strings. Equal split points give an empty middle. All rows are kept,
    duplicate rows get identical results, and existing columns with the same names are overwritten.
    """
    if unit not in (CHARACTERS, LINES):
        raise ValueError(f"unit must be {CHARACTERS} or {LINES}")
    if not (0 <= percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("a percentage must lie between 0 and 100")
    text = null_to_empty(text_col)
    splits_col = unique_column_name(docs, "cuts")
    first_draw, second_draw, sample_draw, order_draw = _random_draws(
        F.col(id_col), seed
    )

    @F.arrow_udf(", ".join(f"{field} bigint" for field in _SPLIT_FIELDS))
    def compute_splits_udf(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        return _compute_splits(
            texts, np.stack([first_draws.to_numpy(), second_draws.to_numpy()]), unit
        )

    has_sentinel = reduce(or_, map(text.contains, astuple(sentinels)))
    is_plain = (
        (text == "")
        | (sample_draw % 100 >= percent)
        | has_sentinel
        | ~F.is_valid_utf8(text)
    )
    form = (
        F.when(is_plain, PLAIN)
        .when(order_draw % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    splits = compute_splits_udf(
        F.make_valid_utf8(text).cast("binary"), first_draw, second_draw
    )
    with_splits = with_struct_fields(
        docs, F.struct(splits.withField("form", form).alias(splits_col))
    )
    return with_struct_fields(
        with_splits, _format_fim_text(text, F.col(splits_col), sentinels)
    ).drop(splits_col)


def restore_text(
    output: Column | str, form: Column | str, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the exact original text from a :func:`fill_in_middle` ``output``; null for an unknown form."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(output, end_token, 1), start_token, -1
        )

    def has_form(name: str) -> Column:
        return F.equal_null(form, F.lit(name))

    p, s, m = astuple(sentinels)
    middle = F.substring_index(output, m, -1)
    return (
        F.when(has_form(PLAIN), null_to_empty(output))
        .when(
            has_form(PREFIX_FIRST),
            F.concat(extract_between(p, s), middle, extract_between(s, m)),
        )
        .when(
            has_form(SUFFIX_FIRST),
            F.concat(extract_between(p, m), middle, extract_between(s, p)),
        )
    )


def _random_draws(key: Column, seed: int) -> list[Column]:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), null_to_empty(key.cast("string"))), 256)
    return [
        F.conv(
            F.substring(digest, n * _HEX_DIGITS_PER_DRAW + 1, _HEX_DIGITS_PER_DRAW),
            16,
            10,
        ).cast("long")
        for n in range(4)
    ]


def _compute_splits(texts: pa.Array, draws: np.ndarray, unit: str) -> pa.StructArray:
    """Compute the splits for a batch, concatenating its texts into one buffer so that they share one index."""
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar(b"", texts.type)
    )
    data = np.frombuffer(joined[0].as_buffer(), np.uint8)
    index = MultibyteIndex(data)
    starts = offsets[:-1]
    stops = offsets[1:]
    char_starts = index.to_chars(starts)
    if unit == CHARACTERS:
        n_units = index.to_chars(stops) - char_starts
        char_splits = char_starts + np.sort(draws % (n_units + 1), axis=0)
        byte_splits = index.to_bytes(char_splits)
    else:
        line_offsets = np.union1d(offsets, np.flatnonzero(data == ord("\n")) + 1)
        first_lines = np.searchsorted(line_offsets, starts)
        n_units = np.searchsorted(line_offsets, stops) - first_lines
        byte_splits = line_offsets[first_lines + np.sort(draws % (n_units + 1), axis=0)]
        char_splits = index.to_chars(byte_splits)
    lengths = [
        *np.diff([starts, *byte_splits], axis=0),
        *np.diff([char_starts, *char_splits], axis=0),
    ]
    return pa.StructArray.from_arrays([n_units, *lengths], _SPLIT_FIELDS)


def _format_fim_text(text: Column, splits: Column, sentinels: Sentinels) -> Column:
    """Build the FIM output struct. Slicing by byte offset avoids scanning the characters before a split point."""
    data = text.cast("binary")
    n_prefix = splits["prefix_bytes"].cast("int")
    n_middle = splits["middle_bytes"].cast("int")
    prefix = F.concat(
        F.lit(sentinels.prefix.encode()), F.substr(data, F.lit(1), n_prefix)
    )
    middle = F.concat(
        F.lit(sentinels.middle.encode()), F.substr(data, n_prefix + 1, n_middle)
    )
    suffix = F.concat(
        F.lit(sentinels.suffix.encode()), F.substr(data, n_prefix + n_middle + 1)
    )
    form = splits["form"]
    output = (
        F.when(form == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .when(form == SUFFIX_FIRST, F.concat(suffix, prefix, middle))
        .otherwise(data)
    )
    lengths = (
        F.when(form != PLAIN, splits[field]).alias(field)
        for field in ("prefix_chars", "middle_chars")
    )
    n_units = splits["n_units"].alias("n_units")
    return F.struct(
        n_units, form.alias("form"), *lengths, output.cast("string").alias("output")
    )
