"""Word-level suffix arrays and longest common prefix (LCP) arrays for a chunk of texts."""

from __future__ import annotations

import numpy as np

from spendlens.llm.arrays import run_start_mask


def concat_with_sentinels(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate ``n`` texts into a symbol array: text ``i`` ends in sentinel ``i``, and word ``w`` becomes ``n + w``.

    Each sentinel is unique, so no common prefix crosses a text boundary.
    """
    n_texts = len(offsets) - 1
    return np.insert(word_ids + n_texts, offsets[1:], np.arange(n_texts))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of a sentinel-terminated string's suffixes in lexicographic order.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes that still tie.
    """
    suffix_array = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    tied_indices = suffix_array.copy()
    prefix_length = 1
    while len(tied_indices):
        suffixes = suffix_array[tied_indices]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied_indices] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(tied_indices * is_run_start)
        tied_indices = tied_indices.compress(
            ~(is_run_start & np.roll(is_run_start, -1))
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` and its predecessor.

    Only irreducible pairs (not extendable to the left) are compared; every other value is one less than at the
    previous text position (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    This bounds the work to ``O(n log n)`` however repetitive the text is.
    """
    positions = np.arange(len(symbols))
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    has_common_prefix = (symbols == symbols[predecessors]) & (predecessors != positions)
    is_reducible = np.roll(has_common_prefix, 1) & (
        predecessors == np.roll(predecessors, 1) + 1
    )

    lengths = np.zeros(len(symbols), np.int64)
    active_pairs = np.flatnonzero(has_common_prefix & ~is_reducible)
    stride = 1
    lengths[active_pairs] = 1
    while len(active_pairs):
        lookahead = np.arange(stride, 2 * stride)[:, None]
        is_equal = symbols.take(active_pairs + lookahead, mode="clip") == symbols.take(
            predecessors[active_pairs] + lookahead, mode="clip"
        )
        match_lengths = np.logical_and.accumulate(is_equal).sum(axis=0)
        lengths[active_pairs] += match_lengths
        active_pairs = active_pairs[match_lengths == stride]
        stride = 2 * stride
    return (np.maximum.accumulate(positions + lengths) - positions)[suffix_array]
