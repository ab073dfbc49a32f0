"""Quality rules for within-document repetition, measured exactly with a suffix array.

Suffixes that begin with the same words are adjacent in a suffix array, in an interval whose longest
common prefix (LCP) is a right-maximal repeat. The deepest LCP interval containing a suffix gives
the longest repeat that starts at its first word. The union of these spans is the union of all
maximal repeats, regardless of length, so no n-gram size has to be chosen in advance.

Each text is evaluated independently, so the plan is a single scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.arrays import offsets_to_row_indices, row_maxima, row_sums, to_struct
from spendlens.llm.batches import SPANS_TYPE, make_chunked_udf, text_of, expand_struct
from spendlens.llm.suffixes import (
    build_lcp_array,
    build_suffix_array,
    concat_with_sentinels,
)
from spendlens.llm.words import Words, count_lines

_SYMBOL_LOOKUP = bytes(byte in b"#*$%&|<>" for byte in range(256))
_METRICS_SCHEMA = f"""n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_passage_words bigint, longest_repeat bigint, repeated_passages {SPANS_TYPE}"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition rules. Lengths are in words; a value equal to its limit passes."""

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 8
    max_passage_percent: int = 40
    max_repeat_words: int = 200


def apply_repetition_rules(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag to each document.

    Words are split on ASCII whitespace and compared exactly. Every occurrence of a repeat counts,
    including the first and any that overlap.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences of ``#*$%&|<>``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``, ``n_passage_words``: words inside repeats of at least phrase or passage length
    - ``longest_repeat`` in words, and ``repeated_passages`` as merged code-point spans
    - ``base_failed``: too few words, or too many in repeated phrases
    - ``kept``: not ``base_failed``, and both passage coverage and the longest repeat are within their limits

    A null or empty text gets 0 for every metric and is not kept. Duplicate rows get identical results.
    """
    metrics_df = expand_struct(
        docs,
        make_chunked_udf(
            partial(_compute_repetition_metrics, limits=limits), _METRICS_SCHEMA
        )(text_of()),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_phrase_percent * n_words
    )
    exceeds_passage_limit = (
        100 * F.col("n_passage_words") > limits.max_passage_percent * n_words
    )
    exceeds_repeat_limit = F.col("longest_repeat") > limits.max_repeat_words
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | exceeds_passage_limit | exceeds_repeat_limit),
        }
    )


def _compute_repetition_metrics(
    texts: pa.Array, limits: RepetitionLimits
) -> pa.StructArray:
    words = Words.split(texts)
    repeat_lengths = _longest_repeats(words)
    phrase_ranges = _repeated_ranges(words, repeat_lengths, limits.phrase_words)
    passage_ranges = _repeated_ranges(words, repeat_lengths, limits.passage_words)

    def count_covered_words(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return row_sums(ends - starts, np.searchsorted(starts, words.offsets))

    whitespace_counts = np.diff(words.text_offsets) - row_sums(
        words.ends - words.starts, words.offsets
    )
    symbol_positions = np.flatnonzero(
        np.frombuffer(words.data.tobytes().translate(_SYMBOL_LOOKUP), bool)
    )
    return to_struct(
        n_words=words.counts,
        word_chars=np.diff(words.code_points_before(words.text_offsets))
        - whitespace_counts,
        n_symbols=np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        n_dup_lines=count_lines(texts)[1],
        n_repeat_words=count_covered_words(*phrase_ranges),
        n_passage_words=count_covered_words(*passage_ranges),
        longest_repeat=row_maxima(repeat_lengths, words.offsets),
        repeated_passages=words.character_spans(*passage_ranges),
    )


def _longest_repeats(words: Words) -> np.ndarray:
    """Return, for each word, the length of the longest sequence starting there that occurs elsewhere in its text."""
    symbols = concat_with_sentinels(words.numbered().indices.to_numpy(), words.offsets)
    text_bounds = words.offsets + np.arange(len(words.offsets))
    suffix_array = build_suffix_array(symbols)
    suffix_array = suffix_array[
        np.argsort(
            offsets_to_row_indices(text_bounds, np.uint16)[suffix_array], kind="stable"
        )
    ]
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return np.delete(repeat_lengths, text_bounds[1:] - 1)


def _repeated_ranges(
    words: Words, repeat_lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(repeat_lengths >= min_length)
    return words.merge_ranges(starts, starts + repeat_lengths[starts])
