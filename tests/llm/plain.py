"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from itertools import combinations

import xxhash

from tests.plain.geometry import components


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = split_on_whitespace(text)
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    shingles = (" ".join(words[start : start + shingle_words]) for start in starts)
    hash_bits = [
        f"{xxhash.xxh64(shingle.encode(), 42).intdigest():064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - i
        for i, bits in enumerate(zip(*hash_bits))
        if 2 * bits.count("1") > len(hash_bits)
    )


def hamming_clusters(fingerprints: dict, max_distance: int) -> list[set]:
    """Return the connected components of keys within the given Hamming distance, comparing all pairs."""
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return components(fingerprints, edges)


def find_overlap(
    text: str | None, items: list[tuple], window_words: int = 10
) -> tuple[set[int], set]:
    """Return the word positions covered by a window shared with a benchmark item, and the ids of the matching items."""
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        length = min(window_words, len(item_words))
        windows = (
            {
                tuple(item_words[start : start + length])
                for start in range(len(item_words) - length + 1)
            }
            if item_words
            else set()
        )
        for start in range(len(words) - length + 1):
            if tuple(words[start : start + length]) in windows:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return matched_positions, matched_ids - {None}
