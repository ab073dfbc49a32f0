"""Adaptive prefix filtering for set similarity joins, with exact verification between two blocks of sets.

Sort each set's tokens by ascending frequency. A set of ``n`` tokens shares at least ``ceil(t * n)``
with any set of Jaccard similarity ``t``, so the first ``m`` tokens they share lie among its first
``n - ceil(t * n) + m``. A longer prefix means more postings to read, but lets the set require ``m``
matches instead of one, leaving fewer candidates to verify (Wang, Li and Feng, "Can We Beat the Prefix
Filtering?", 2012). ``m`` is chosen per set; a candidate pair must reach the smaller of its two values.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from spendlens.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_binary,
    to_lists,
)

MAX_MATCHES = 16
# Cost model: verifying this many tokens of a set costs about as much as reading one posting.
TOKENS_PER_POSTING = 8

PREFIXED_SET_SCHEMA = """set_id bigint, size bigint, copies bigint, matches bigint, anchor bigint, n_shared bigint,
    prefix array<bigint>, tokens binary"""
TILE_LINK_SCHEMA = "set_id bigint, root bigint, n_links bigint"


def choose_match_count(
    frequencies: np.ndarray, size: int, percent: int
) -> tuple[int, int]:
    """Return the lowest-cost match count for a set and the number of shared tokens in the resulting prefix.

    ``frequencies`` covers the tokens shared with any other set, in ascending order. Tokens unique to the set
    sort first and never match. The set must have enough shared tokens to reach the similarity threshold.
    """
    min_overlap = -(-percent * size // 100)
    slack = len(frequencies) - min_overlap
    match_counts = np.arange(1, min(MAX_MATCHES, min_overlap) + 1)
    posting_counts = np.cumsum(frequencies - 1)[slack + match_counts - 1]
    # Each candidate accounts for ``m`` postings, and is also a candidate for every shorter prefix.
    candidate_counts = np.minimum.accumulate(posting_counts // match_counts)
    best_count = int(
        match_counts[
            np.argmin(posting_counts + candidate_counts * size / TOKENS_PER_POSTING)
        ]
    )
    return best_count, slack + best_count


def add_prefixes(sets: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Convert each set's ``shared`` list of (token, frequency) pairs into sorted ``tokens`` and a ``prefix``.

    ``anchor`` is the minimum token in the rarer half of that list. Near-duplicates usually have the same anchor.
    """
    offsets = lengths_to_offsets(sets["shared"].value_lengths().to_numpy())
    tokens, frequencies = (
        field.to_numpy().copy() for field in sets["shared"].flatten().flatten()
    )
    match_counts, prefix_lengths, anchors = np.zeros((3, len(sets)), np.int64)
    for row, size in enumerate(sets["size"].to_pylist()):
        token_slice = slice(offsets[row], offsets[row + 1])
        order = np.lexsort([tokens[token_slice], frequencies[token_slice]])
        tokens[token_slice] = tokens[token_slice][order]
        match_counts[row], prefix_lengths[row] = choose_match_count(
            frequencies[token_slice][order], size, percent
        )
        anchors[row] = tokens[token_slice][: (len(order) + 1) // 2].min()
    return pa.record_batch(
        {
            **{name: sets[name] for name in ("set_id", "size", "copies")},
            "matches": match_counts,
            "anchor": anchors,
            "n_shared": np.diff(offsets),
            "prefix": to_lists(
                tokens[concat_ranges(offsets[:-1], prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
            "tokens": to_binary(tokens, offsets),
        }
    )


def link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Link similar sets within one block or between two blocks, without materializing the pairs.

    Returns one row per linked set, with the minimum id of its connected component within the tile and the
    number of documents it links to there. Sets with the same ``crowd`` value are not compared.
    """
    tile = tile.sort_by("set_id")
    set_ids, blocks, group_ids, sizes, copies, match_counts, prefix_lengths = (
        tile[name].to_numpy()
        for name in (
            "set_id",
            "block",
            "crowd",
            "size",
            "copies",
            "matches",
            "prefix_length",
        )
    )
    tokens, offsets = from_binary(tile["tokens"], np.int64)
    tokens = pa.array(tokens).dictionary_encode().indices.to_numpy()
    postings, posting_offsets = _prefix_postings(tokens, offsets, prefix_lengths)
    bitmaps = _Bitmaps(tokens, offsets)
    is_self_join = tile["low"][0] == tile["high"][0]

    roots = np.arange(len(set_ids))
    link_counts = np.zeros(len(set_ids), np.int64)
    for row in (
        range(len(set_ids)) if is_self_join else np.flatnonzero(blocks == blocks.min())
    ):
        prefix = tokens[offsets[row] : offsets[row] + prefix_lengths[row]]
        starts = posting_offsets[prefix]
        prefix_overlaps = np.bincount(
            postings[concat_ranges(starts, posting_offsets[prefix + 1] - starts)],
            minlength=len(set_ids),
        )
        prefix_overlaps[slice(row + 1) if is_self_join else blocks == blocks[row]] = 0
        candidates = np.flatnonzero(
            (prefix_overlaps >= np.minimum(match_counts, match_counts[row]))
            & (group_ids != group_ids[row])
        )
        candidates = candidates[
            100 * np.minimum(sizes[candidates], sizes[row])
            >= percent * np.maximum(sizes[candidates], sizes[row])
        ]
        if len(candidates):
            overlaps = bitmaps.common(row, candidates)
            linked = candidates[
                100 * overlaps >= percent * (sizes[candidates] + sizes[row] - overlaps)
            ]
            link_counts[row] += copies[linked].sum()
            link_counts[linked] += copies[row]
            merge_mask = np.zeros(len(set_ids), bool)
            merge_mask[roots[linked]] = merge_mask[roots[row]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return pa.table(
        {"set_id": set_ids, "root": set_ids[roots], "n_links": link_counts}
    ).filter(link_counts > 0)


def _prefix_postings(
    tokens: np.ndarray, offsets: np.ndarray, prefix_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build an inverted index from each token to the sets whose prefix contains it."""
    prefix_tokens = tokens[concat_ranges(offsets[:-1], prefix_lengths)]
    postings = offsets_to_row_indices(lengths_to_offsets(prefix_lengths))[
        np.argsort(prefix_tokens)
    ]
    return postings, lengths_to_offsets(
        np.bincount(prefix_tokens, minlength=tokens.max() + 1)
    )


class _Bitmaps:
    """One membership bitmap per set, covering the tokens that occur in more than one set of a tile."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        is_shared = np.bincount(tokens) > 1
        shared_mask = is_shared[tokens]
        bit_indices = (np.cumsum(is_shared) - 1)[tokens[shared_mask]]
        self._cells = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
        cell_indices = offsets_to_row_indices(offsets)[shared_mask] * self._cells.shape[
            1
        ] + (bit_indices >> 6)
        np.bitwise_or.at(
            self._cells.reshape(-1),
            cell_indices,
            1 << (bit_indices & 63).astype(np.uint64),
        )

    def common(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size between the set at ``row`` and each candidate."""
        nonzero_cells = np.flatnonzero(self._cells[row])
        return np.bitwise_count(
            self._cells[candidates[:, None], nonzero_cells]
            & self._cells[row, nonzero_cells]
        ).sum(axis=1, dtype=np.int64)
