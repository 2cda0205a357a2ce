"""License detection using a positional inverted index of rare words, built entirely from Spark SQL expressions.

Each template is indexed by the two words with the highest inverse document frequency (IDF) in its rarest key phrase,
the *anchor*. Texts are searched only for these indexed words. A template becomes a candidate when both words occur
at the same relative offset as in the template. Its key phrases are then verified to match exactly and in order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.llm.columns import (
    ALNUM_TOKEN_PATTERN,
    ascii_lower,
    nested_literal,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from verdance.llm.license_templates import (
    MENTION_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)

_INDEX_ENTRY_SCHEMA = """struct<
    label string, pattern string, n_before int, n_onward int, words array<string>, weights array<double>>"""

# Marks the expected start of the anchor phrase. This character cannot occur in a token.
_ANCHOR_MARKER = "@"


class _Phrase(NamedTuple):
    offset: int
    words: list[str]


class _ParsedTemplate(NamedTuple):
    template: LicenseTemplate
    words: list[str]
    phrases: list[_Phrase]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = MENTION_TEMPLATES + NOTICE_TEMPLATES,
    *,
    slack: int = 10,
    text_col: str = "text",
) -> DataFrame:
    """Scan each full text and add its word count (``n_words``) and all ``licenses`` matches, ordered by position.

    Each match contains the zero-based word offset of its rarest key phrase (``start``), its ``template`` index, its
    ``label``, and a ``score`` of at most 1: the IDF-weighted fraction of the template's words found near the match,
    with IDF computed over the templates. A text may have up to ``slack`` more words than the template between two
    key phrases. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, so line breaks and
    comment markers are ignored.

    Runs in a single pass without a shuffle. Null and empty texts have no words and no matches. If several templates
    match at the same position, all are reported. All rows are preserved, including duplicates, and existing columns
    with the output names are overwritten.
    """
    if not templates:
        raise ValueError("at least one template is needed")
    index = _TemplateIndex([_parse_template(template) for template in templates], slack)
    words_col = unique_column_name(docs, "words")
    positions_col = unique_column_name(docs, "places")
    words = F.col(words_col)
    positions = F.col(positions_col)
    tokenized_df = docs.withColumn(
        words_col,
        F.regexp_extract_all(
            ascii_lower(null_to_empty(text_col)), F.lit(ALNUM_TOKEN_PATTERN), 0
        ),
    )
    positions_df = tokenized_df.withColumn(positions_col, index.rare_places(words))
    verified = F.transform(
        index.candidates(words, positions),
        lambda candidate: index.verify(words, candidate),
    )
    matches = F.sort_array(F.array_compact(verified))
    result = F.struct(
        F.size(words).cast("long").alias("n_words"), matches.alias("licenses")
    )
    return with_struct_fields(positions_df, result).drop(words_col, positions_col)


class _TemplateIndex:
    """Template entries and two posting maps (each anchor's rarest and second rarest word), stored as Spark literals.

    A candidate is encoded as a single integer: ``anchor_position * n_templates + template_index``.
    """

    def __init__(self, parsed_templates: Sequence[_ParsedTemplate], slack: int):
        self.n_templates = len(parsed_templates)
        doc_freqs = Counter(
            word for parsed in parsed_templates for word in set(parsed.words)
        )
        idf = {
            word: log(1 + self.n_templates / count) for word, count in doc_freqs.items()
        }
        postings, entries = ({}, {}), []
        for template_idx, parsed in enumerate(parsed_templates):
            anchor = max(
                parsed.phrases,
                key=lambda phrase: sorted(map(idf.get, phrase.words), reverse=True),
            )
            # Break IDF ties by length, since longer words tend to be rarer outside the templates.
            rarest = sorted(
                enumerate(anchor.words), key=lambda item: (-idf[item[1]], -len(item[1]))
            )[:2]
            for posting, (offset, word) in zip(postings, (rarest[0], rarest[-1])):
                posting.setdefault(word, []).append(
                    template_idx - offset * self.n_templates
                )
            entries.append(_build_index_entry(parsed, anchor, idf, slack))
        self.rare_words = sorted({word for posting in postings for word in posting})
        self.postings = [
            nested_literal(posting, "map<string, array<bigint>>")
            for posting in postings
        ]
        self.entries = nested_literal(entries, f"array<{_INDEX_ENTRY_SCHEMA}>")

    def rare_places(self, words: Column) -> Column:
        """Return the positions in ``words`` that contain an indexed word."""
        return F.array_compact(
            F.transform(
                words, lambda word, pos: F.when(word.isin(self.rare_words), pos)
            )
        )

    def candidates(self, words: Column, positions: Column) -> Column:
        """Return the encoded (position, template) candidates found in both posting maps."""

        def lookup_candidates(posting: Column) -> Column:
            def encode_candidates(pos: Column) -> Column:
                return F.transform(
                    posting[words[pos]],
                    lambda offset: pos.cast("long") * self.n_templates + offset,
                )

            return F.flatten(F.array_compact(F.transform(positions, encode_candidates)))

        return F.filter(
            F.array_intersect(*map(lookup_candidates, self.postings)),
            lambda candidate: candidate >= 0,
        )

    def verify(self, words: Column, candidate: Column) -> Column:
        """Return the candidate's match struct, or null if its key phrases are missing or out of order."""
        template_idx = (candidate % self.n_templates).cast("int")
        start = F.floor(candidate / self.n_templates)
        return F.transform(
            F.array(self.entries[template_idx]),
            lambda entry: self._match(words, template_idx, entry, start),
        )[0]

    @staticmethod
    def _match(
        words: Column, template_idx: Column, entry: Column, start: Column
    ) -> Column:
        anchor_pos = start.cast("int")
        n_before = F.least(entry["n_before"], anchor_pos)
        left_context = F.slice(words, anchor_pos - n_before + 1, n_before)
        right_context = F.slice(words, anchor_pos + 1, entry["n_onward"])
        passage = F.concat_ws(
            " ",
            F.lit(""),
            left_context,
            F.lit(_ANCHOR_MARKER),
            right_context,
            F.lit(""),
        )

        def add_weight(acc: Column, word: Column) -> Column:
            return acc + F.element_at(
                entry["weights"], F.array_position(entry["words"], word).cast("int")
            )

        missing_weight = F.aggregate(
            F.array_except(entry["words"], F.concat(left_context, right_context)),
            F.lit(0.0),
            add_weight,
        )
        label = entry["label"].alias("label")
        score = (1 - missing_weight).alias("score")
        match = F.struct(
            start.alias("start"), template_idx.alias("template"), label, score
        )
        return F.when(F.regexp_like(passage, entry["pattern"]), match)


def _build_index_entry(
    parsed: _ParsedTemplate, anchor: _Phrase, idf: dict[str, float], slack: int
) -> dict:
    """Build a template's verification data: the context window around its anchor, a regex and normalized IDF weights."""
    max_gaps = [
        curr.offset - prev.offset - len(prev.words) + slack
        for prev, curr in pairwise(parsed.phrases)
    ]
    pattern = " "
    for max_gap, phrase in zip([0, *max_gaps], parsed.phrases):
        pattern += (
            f"(?:[^ ]+ ){{0,{max_gap}}}"
            + " ".join([_ANCHOR_MARKER] * (phrase is anchor) + phrase.words)
            + " "
        )
    pattern += "".join(f"(?!{re.escape(word)} )" for word in parsed.template.not_before)
    words = sorted(set(parsed.words))
    total_slack = slack * len(parsed.phrases)
    return dict(
        label=parsed.template.label,
        pattern=pattern,
        n_before=anchor.offset + total_slack,
        n_onward=len(parsed.words) - anchor.offset + total_slack + 1,
        words=words,
        weights=[idf[word] / sum(map(idf.get, words)) for word in words],
    )


def _parse_template(template: LicenseTemplate) -> _ParsedTemplate:
    words, phrases = [], []
    for i, segment in enumerate(
        re.split("[{}]", template.text.encode().lower().decode())
    ):
        tokens = re.findall(ALNUM_TOKEN_PATTERN, segment)
        if i % 2 and tokens:
            phrases.append(_Phrase(len(words), tokens))
        words += tokens
    if not phrases:
        raise ValueError(f"a template of {template.label} has no key phrase in braces")
    return _ParsedTemplate(template, words, phrases)
