"""A discrete hidden Markov model, using the scaled recursions from Rabiner's tutorial (1989).

Sequences are processed in batches, one time step at a time, so each step is a small matrix product.
Sequences are never split or truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spendlens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_row_slices,
)

# Sequences of similar length are grouped into batches of about this many symbols to bound memory use.
MAX_BATCH_SYMBOLS = 1 << 20

_COUNTING_ROWS = 1 << 15
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Model probabilities: ``start[state]``, ``transitions[state, next state]`` and ``emissions[symbol, state]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, symbol_counts: np.ndarray, num_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialize with high self-transition probabilities and randomly perturbed symbol frequencies per state."""
        noise = np.random.default_rng(seed).lognormal(
            sigma=1.0, size=(len(symbol_counts), num_states)
        )
        emissions = (symbol_counts[:, None] + 1) * noise
        transitions = 0.9 * np.eye(num_states) + 0.1 / num_states
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Estimate a model from summed :meth:`expected_counts` (M-step), smoothed to avoid zero probabilities."""
        start, transitions, emissions = np.split(
            counts + _PSEUDO_COUNT, [1, 1 + counts.shape[1]]
        )
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(
            start[0] / start.sum(), transitions, emissions / emissions.sum(axis=0)
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        """Shape of the counts: a start row, a row per source state, then a row per symbol; a column per state."""
        return 1 + len(self.start) + len(self.emissions), len(self.start)

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each non-empty sequence, marginalized over all state paths."""
        result = np.zeros(len(offsets) - 1)
        for sequence_indices, batch_symbols, step_offsets in _iter_time_major_batches(
            symbols, offsets
        ):
            scales = np.empty(len(batch_symbols))
            predicted = self.start[None]
            for start, end in zip(step_offsets, step_offsets[1:]):
                belief = (
                    self.emissions.take(batch_symbols[start:end], axis=0)
                    * predicted[: end - start]
                )
                scales[start:end] = belief.sum(axis=1)
                predicted = (belief / scales[start:end, None]) @ self.transitions
            result[sequence_indices] = np.bincount(
                concat_ranges(0, np.diff(step_offsets)), np.log10(scales)
            )
        return result

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts for the sequences (E-step)."""
        counts = np.zeros(self.counts_shape)
        num_states = len(self.start)
        for _, batch_symbols, step_offsets in _iter_time_major_batches(
            symbols, offsets
        ):
            posteriors, transition_counts = self._forward_backward(
                batch_symbols, step_offsets
            )
            counts[0] += posteriors[: step_offsets[1]].sum(axis=0, dtype=np.float64)
            counts[1 : 1 + num_states] += transition_counts
            for chunk_start in range(0, len(batch_symbols), _COUNTING_ROWS):
                chunk_symbols = batch_symbols[
                    chunk_start : chunk_start + _COUNTING_ROWS
                ].astype(np.intp)
                for state, weights in enumerate(
                    posteriors[chunk_start : chunk_start + _COUNTING_ROWS].T
                ):
                    counts[1 + num_states :, state] += np.bincount(
                        chunk_symbols, weights, len(self.emissions)
                    )
        return counts

    def _forward_backward(
        self, batch_symbols: np.ndarray, step_offsets: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state posteriors at each position and the expected transition counts."""
        transitions = self.transitions.astype(np.float32)
        emissions = self.emissions.astype(np.float32)
        ones = np.ones_like(transitions)
        beliefs = emissions.take(batch_symbols, axis=0)
        predicted = self.start[None].astype(np.float32)
        for start, end in zip(step_offsets, step_offsets[1:]):
            belief = beliefs[start:end]
            belief *= predicted[: end - start]
            belief /= belief.dot(ones)
            predicted = belief.dot(transitions)

        # Backward pass: smooth the previous step's beliefs in place using the posterior-to-prediction ratio.
        transition_counts = np.zeros(transitions.shape)
        transitions_t = np.ascontiguousarray(transitions.T)
        for prev_start, start, end in zip(
            step_offsets[-3::-1], step_offsets[-2::-1], step_offsets[::-1]
        ):
            prev_beliefs = beliefs[prev_start : prev_start + end - start]
            ratios = beliefs[start:end] / prev_beliefs.dot(transitions)
            transition_counts += prev_beliefs.T.dot(ratios)
            prev_beliefs *= ratios.dot(transitions_t)
        return beliefs, transition_counts * self.transitions


def _iter_time_major_batches(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Yield each batch's sequence indices (longest first), symbols in time-major order, and time step offsets."""
    lengths = np.diff(offsets)
    length_order = np.argsort(-lengths, kind="stable")
    for batch_slice in iter_row_slices(
        lengths_to_offsets(lengths[length_order]), MAX_BATCH_SYMBOLS, len(lengths)
    ):
        sequence_indices = length_order[batch_slice]
        active_counts = (
            len(sequence_indices)
            - np.cumsum(np.bincount(lengths[sequence_indices]))[:-1]
        )
        step_offsets = lengths_to_offsets(active_counts)
        yield sequence_indices, symbols[
            offsets[sequence_indices][concat_ranges(0, active_counts)]
            + offsets_to_row_indices(step_offsets)
        ], step_offsets.tolist()
