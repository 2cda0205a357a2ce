"""Count byte-pair encoding (BPE) tokens without materializing them."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

_REMEMBERED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 64
_NULL_SYMBOL = 256


class MergeTable(NamedTuple):
    """BPE merge rules: ``ranks[left][right]`` is a mergeable pair's rank, and ``makes[rank]`` the merged symbol.

    Symbols are integer ids: the 256 bytes, then the null symbol, then the merged symbols.
    """

    ranks: list[dict[int, int]]
    makes: list[int]


def build_merge_table(pairs: Sequence[tuple[bytes, bytes]]) -> MergeTable:
    """Build a merge table from pairs of byte strings given in rank order."""
    symbol_ids = {bytes([byte]): byte for byte in range(256)} | {b"": _NULL_SYMBOL}
    merge_rules = [
        [
            symbol_ids.setdefault(token, len(symbol_ids))
            for token in (*pair, b"".join(pair))
        ]
        for pair in pairs
    ]
    ranks: list[dict[int, int]] = [{} for _ in symbol_ids]
    for rank, (left, right, _) in enumerate(merge_rules):
        ranks[left][right] = rank
    return MergeTable(ranks, [merged for _, _, merged in merge_rules])


def count_bpe_tokens(piece: bytes, merges: MergeTable) -> int:
    """Return the number of BPE tokens in a piece: its length in bytes minus the number of merges applied.

    Merges are applied lowest rank first, with ties broken leftmost first. Symbols are kept in a linked list and
    candidate pairs in a heap, so a piece of n bytes takes O(n log n). Each heap entry packs a rank and a position,
    and is skipped as stale if the pair at that position has changed since it was pushed.
    """
    (ranks, merged_symbols), size = merges, len(piece)
    symbols = [*piece, _NULL_SYMBOL]
    prev_pos = [*range(-1, size)]
    next_pos = [*range(1, size + 1)]
    heap = [
        rank * size + pos
        for pos in range(size - 1)
        if (rank := ranks[piece[pos]].get(piece[pos + 1])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, pos = divmod(heappop(heap), size)
        right = next_pos[pos]
        if ranks[symbols[pos]].get(symbols[right]) != rank:
            continue
        symbols[pos] = merged = merged_symbols[rank]
        symbols[right] = _NULL_SYMBOL
        next_pos[pos] = successor = next_pos[right]
        prev_pos[successor] = pos
        n_merges += 1
        if (rank := ranks[symbols[prev_pos[pos]]].get(merged)) is not None:
            heappush(heap, rank * size + prev_pos[pos])
        if (rank := ranks[merged].get(symbols[successor])) is not None:
            heappush(heap, rank * size + pos)
    return size - n_merges


class TokenCountCache(dict):
    """Token counts by piece of text, computed on demand. Only short pieces are cached, and the size is bounded."""

    def __init__(self, merges: MergeTable):
        super().__init__()
        self.merges = merges

    def __missing__(self, piece: str) -> int:
        count = count_bpe_tokens(piece.encode(), self.merges)
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _REMEMBERED_PIECES:
                self.clear()
            self[piece] = count
        return count
