"""Vectorised word tokenisation, dictionary encoding and hashing on raw UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendlens.llm.arrays import (
    distinct_per_row,
    from_binary,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    to_binary,
    to_lists,
    to_struct,
)

# Lookup tables of the bytes allowed in a word. Both accept all non-ASCII characters.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 0x7F for byte in range(256))

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte ranges in one buffer with a space on both sides of each text."""

    data: np.ndarray
    text_offsets: np.ndarray  # per-text byte offsets into ``data``
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # per-text offsets into ``starts`` and ``ends``

    @classmethod
    def split(
        cls, texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
    ) -> Words:
        """Split non-null texts into maximal runs of ``word_bytes``. ``lower`` lower-cases ASCII letters only."""
        data, text_offsets = from_binary(
            pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
        )
        raw = data.tobytes().lower() if lower else data.tobytes()
        is_word_byte = np.frombuffer(raw.translate(word_bytes), bool)
        bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts, ends = bounds[0::2] + 1, bounds[1::2] + 1
        return cls(
            np.frombuffer(raw, np.uint8),
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def numbered(self) -> pa.DictionaryArray:
        """Dictionary-encode the words."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return (
            to_binary(self.data, bounds)
            .take(np.arange(0, len(bounds) - 1, 2))
            .dictionary_encode()
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends - self.starts)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct hashes of each text's ``width``-word shingles, and per-text offsets.

        A text shorter than ``width`` words yields a single shingle; a text with no words yields none.
        """
        counts, padding = self.counts, width - 1
        padded_offsets = lengths_to_offsets(counts + padding)
        padded = np.zeros(padded_offsets[-1] + padding, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.hashes
        shingles = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            shingles *= _GOLDEN_RATIO
            shingles += padded[shift : shift + len(shingles)]
        shingle_counts = np.maximum(counts - padding, np.minimum(counts, 1))
        return distinct_per_row(
            shingles[concat_ranges(padded_offsets[:-1], shingle_counts)],
            lengths_to_offsets(shingle_counts),
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def merge_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort half-open word ranges and merge those that overlap or are adjacent within the same text."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_range_start = run_start_mask(self.text_of(starts))
        is_range_start[1:] |= starts[1:] > max_ends[:-1]
        return starts[is_range_start], max_ends[np.roll(is_range_start, -1)]

    def code_points_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets."""
        return positions - np.searchsorted(self._continuation_bytes, positions)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def character_spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert sorted word ranges to per-text lists of ``start, end`` code point offsets within that text."""
        offsets = np.searchsorted(starts, self.offsets)
        text_starts = self.code_points_before(self.text_offsets[:-1] + 1)[
            offsets_to_row_indices(offsets)
        ]
        start, end = (
            self.code_points_before(positions) - text_starts
            for positions in (self.starts[starts], self.ends[ends - 1])
        )
        return to_lists(to_struct(start=start, end=end), offsets)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in eight-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        values = blocks[positions] & _LOW_BYTES.take(remaining, mode="clip")
        return mix64(values + remaining.astype(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_blocks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_indices] - 1) >> 3
    offsets = concat_ranges(1, n_extra) << 3
    tail_hashes = hash_blocks(
        np.repeat(starts[long_indices], n_extra) + offsets,
        np.repeat(lengths[long_indices], n_extra) - offsets,
    )
    hashes[long_indices] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_extra)[:-1]
    )
    return hashes


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_ids = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    line_ids = (
        lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    pairs = np.sort(text_ids << 32 | line_ids)
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        pairs[~run_start_mask(pairs)] >> 32, minlength=len(texts)
    )
