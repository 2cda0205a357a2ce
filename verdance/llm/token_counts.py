"""Exact token counting with a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from verdance.llm.batches import map_text_to_struct
from verdance.llm.columns import with_struct_fields
from verdance.llm.kernels.byte_pairs import (
    MergeTable,
    TokenCountCache,
    build_merge_table,
)

# The standard byte-level pre-tokenizer regex. BPE merges never cross pre-token boundaries.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_ASCII = bytes(range(128))
_PROBE_PUNCTUATION = "!"


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge rules and special tokens, each of which encodes to a single token.

    ``unknown_letters`` holds letters and digits newer than the tokenizer's Unicode version, which it pre-tokenizes
    as punctuation.
    """

    merges: MergeTable
    special_strings: tuple[str, ...] = ()
    unknown_letters: frozenset[str] = frozenset()


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a local byte-level BPE file in ``tokenizers`` JSON format. Other tokenizer types raise ``ValueError``."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    # The file encodes printable bytes as themselves and maps the rest, in order, to code points starting at 256.
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable)}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = build_merge_table(
        [
            tuple(symbol.translate(byte_decoder).encode("latin-1") for symbol in pair)
            for pair in pairs
        ]
    )
    return Vocabulary(
        merges,
        tuple(token["content"] for token in spec["added_tokens"]),
        _find_unknown_letters(),
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, without adding BOS or EOS tokens.

    A special token in the text counts as one token. Null and empty texts have zero tokens. All rows are preserved,
    including duplicates, and an existing ``n_tokens`` column is overwritten. No shuffle is needed, and the
    vocabulary is serialized in the task closure.
    """
    pretoken_pattern = regex.compile(PRETOKENIZER_PATTERN)
    count_cache = TokenCountCache(vocabulary.merges)
    longest_first = sorted(vocabulary.special_strings, key=len, reverse=True)
    special_pattern = regex.compile(
        "|".join(map(regex.escape, longest_first)) or "(?!)"
    )
    unknown_letters = vocabulary.unknown_letters

    def pretokenize(segment: str) -> list[str]:
        return pretoken_pattern.findall(segment, concurrent=False)

    def pretokenize_with_unknown(segment: str) -> list[str]:
        masked = "".join(
            _PROBE_PUNCTUATION if char in unknown_letters else char for char in segment
        )
        return [
            segment[match.start() : match.end()]
            for match in pretoken_pattern.finditer(masked)
        ]

    def count_text_tokens(text: bytes) -> int:
        all_known = unknown_letters.isdisjoint(
            text.translate(None, _ASCII).decode(errors="replace")
        )
        segments = special_pattern.split(text.decode(errors="replace"))
        pretokens = chain.from_iterable(
            map(pretokenize if all_known else pretokenize_with_unknown, segments)
        )
        return sum(map(count_cache.__getitem__, pretokens)) + len(segments) - 1

    def count_batch_tokens(texts: list[bytes]) -> dict:
        return {"n_tokens": [count_text_tokens(text) for text in texts]}

    return with_struct_fields(
        docs, map_text_to_struct(text_col, "n_tokens bigint", count_batch_tokens)
    )


def _find_unknown_letters() -> frozenset[str]:
    """Find characters that are letters or digits in ``regex`` but that ``tokenizers`` groups with punctuation."""
    letters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    pretokenizer = ByteLevel(add_prefix_space=False)
    return frozenset(
        letter
        for letter in letters
        if len(pretokenizer.pre_tokenize_str(_PROBE_PUNCTUATION + letter)) == 1
    )


def _is_plain_byte_level(spec: dict) -> bool:
    """Check that the tokenizer uses only the standard pre-tokenizer, BPE merges and literal special tokens."""
    model = spec["model"]
    pretokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        ),
        *(
            token.get(name)
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
