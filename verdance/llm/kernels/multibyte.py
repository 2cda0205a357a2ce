"""Conversion between byte offsets and code point offsets in UTF-8 data, without decoding it."""

from __future__ import annotations

import numpy as np

# Lower bounds for the lead byte of two-, three- and four-byte characters.
_LEAD_BYTES = np.array([0xC0, 0xE0, 0xF0], np.uint8)


class MultibyteIndex:
    """Index of the multibyte characters in valid UTF-8, with the number of continuation bytes before each.

    Byte and code point offsets differ by a constant between consecutive multibyte characters, so ASCII characters
    need no index entries.
    """

    def __init__(self, data: np.ndarray):
        self.byte_starts = np.flatnonzero(data >= _LEAD_BYTES[0])
        continuation_counts = np.searchsorted(
            _LEAD_BYTES, data[self.byte_starts], side="right"
        )
        self.excess_before = np.concatenate([[0], np.cumsum(continuation_counts)])
        self.char_starts = self.byte_starts - self.excess_before[:-1]

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must fall on character boundaries, to code point offsets."""
        return (
            byte_offsets
            - self.excess_before[np.searchsorted(self.byte_starts, byte_offsets)]
        )

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            char_offsets
            + self.excess_before[np.searchsorted(self.char_starts, char_offsets)]
        )
