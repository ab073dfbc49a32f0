"""A word-level FM-index (Ferragina and Manzini, 2000) over a shard of texts, with batched queries."""

from __future__ import annotations

import numpy as np

from spendlens.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from spendlens.llm.suffixes import build_suffix_array, concat_with_sentinels

# Padding value for phrases shorter than the width of the phrase matrix.
NO_WORD = -1
SUFFIX_SAMPLE_INTERVAL = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._cells = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._cells))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._cells[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        cell_indices = positions >> 6
        masks = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[cell_indices] + np.bitwise_count(
            self._cells[cell_indices] & masks
        )


class WaveletTree:
    """A balanced wavelet tree stored as one bit vector per level, with all left children first.

    Following a position down to the leaves gives its symbol's first leaf position plus its rank.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            bits = symbols & (1 << shift) != 0
            left = symbols.compress(~bits)
            self._levels.append((shift, RankBitVector(bits), len(left)))
            symbols = np.concatenate([left, symbols.compress(bits)])
        leaves = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_starts[symbols[leaves]] = leaves

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the given position. Every symbol must exist in the tree."""
        for shift, bits, left_size in self._levels:
            ones = bits.rank(positions)
            positions = np.where(
                symbols & (1 << shift), left_size + ones, positions - ones
            )
        return positions - self._leaf_starts[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, left_size in self._levels:
            go_right = bits.at(positions)
            ones = bits.rank(positions)
            symbols = 2 * symbols + go_right
            positions = np.where(go_right, left_size + ones, positions - ones)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """The Burrows-Wheeler transform (BWT) of a sequence of word ids, with a sampled suffix array.

    The start of every text is sampled, so locating a match never crosses a text boundary.
    """

    def __init__(
        self,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        sample_interval: int = SUFFIX_SAMPLE_INTERVAL,
    ) -> None:
        text_count = len(offsets) - 1
        symbols = concat_with_sentinels(word_ids, offsets)
        suffix_array = build_suffix_array(symbols)
        # In the BWT, all sentinels are symbol 0 and word ``w`` is ``w + 1``.
        bwt = np.maximum(symbols[suffix_array - 1] - (text_count - 1), 0)
        is_sampled = (suffix_array % sample_interval == 0) | (bwt == 0)
        self._tree = WaveletTree(bwt)
        self._smaller = lengths_to_offsets(np.bincount(bwt))
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)
        self._end_marks = offsets[1:] + np.arange(text_count)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index in ``phrases`` and the starting word offset of every match."""
        low, high = self._search(phrases)
        positions = self._locate(concat_ranges(low, high - low))
        return np.repeat(
            np.arange(len(phrases)), high - low
        ), positions - np.searchsorted(self._end_marks, positions)

    def _search(self, phrases: np.ndarray) -> np.ndarray:
        """Find each phrase's suffix array range by backward search."""
        bounds = np.zeros((2, len(phrases)), np.int64)
        bounds[1] = self._smaller[-1]
        for words in phrases.T[::-1]:
            active = np.flatnonzero((words != NO_WORD) & (bounds[0] < bounds[1]))
            symbols = words[active] + 1
            bounds[:, active] = self._smaller[symbols] + self._tree.rank(
                symbols, bounds[:, active]
            )
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying LF-mapping until a sampled row is reached."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._tree.access(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._smaller[symbols] + ranks
            steps = steps + 1
        return positions
