"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spendlens.llm.arrays import offsets_to_row_indices, concat_ranges, run_start_mask

BLOCK_SIZE = 64


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR format. Each row has terms in ascending order and positive weights."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.terms[row_slice], self.weights[row_slice]

    def filled_rows(self) -> list[int]:
        return np.flatnonzero(np.diff(self.offsets)).tolist()


class BlockMaxIndex:
    """Inverted index that partitions vectors into blocks and stores each term's maximum weight per block.

    Vectors are clustered by their highest-weighted term, which keeps the block upper bounds tight.
    """

    def __init__(
        self, vectors: SparseVectors, term_count: int, block_size: int = BLOCK_SIZE
    ) -> None:
        rows = np.array(vectors.filled_rows(), np.int64)
        top_terms = [
            terms[weights.argmax()] for terms, weights in map(vectors.row, rows)
        ]
        self._rows = rows[np.argsort(top_terms, kind="stable")]
        positions = np.zeros(len(vectors), np.int64)
        positions[self._rows] = np.arange(len(rows))
        positions = positions[offsets_to_row_indices(vectors.offsets)]

        order = np.lexsort([positions, vectors.terms])
        terms = vectors.terms[order]
        self._places = positions[order]
        self._weights = vectors.weights[order]
        # A segment is the part of one term's posting list that falls in one block.
        starts = np.flatnonzero(
            run_start_mask(terms) | run_start_mask(self._places // block_size)
        )
        self._segment_offsets = np.append(starts, len(terms))
        self._segment_blocks = self._places[starts] // block_size
        self._segment_maxima = np.maximum.reduceat(self._weights, starts)
        self._term_offsets = np.searchsorted(terms[starts], np.arange(term_count + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` rows with the highest positive dot products, along with their scores.

        Blocks are scored in descending order of upper bound until no remaining block can reach the
        ``k``-th best score. Ties go to the lower row index.
        """
        counts = self._term_offsets[terms + 1] - self._term_offsets[terms]
        segments = concat_ranges(self._term_offsets[terms], counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._segment_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._segment_maxima[segments]
        )

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2
        while upper_bounds.any():
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[np.argsort(-upper_bounds)[:batch_size]] = True
            segment_mask = (block_mask & (upper_bounds > 0))[blocks]
            new_rows, new_scores = self._score(
                segments[segment_mask], query_weights[segment_mask]
            )
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort([rows, -scores])[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            batch_size = 4 * batch_size
            upper_bounds[block_mask] = 0
            if len(rows) == k:
                upper_bounds[upper_bounds < scores[-1]] = 0
        return rows, scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._segment_offsets[segments + 1] - self._segment_offsets[segments]
        postings = concat_ranges(self._segment_offsets[segments], sizes)
        scores = np.bincount(
            self._places[postings],
            np.repeat(query_weights, sizes) * self._weights[postings],
        )
        positions = np.flatnonzero(scores > 0)
        return self._rows[positions], scores[positions]
