"""A quality classifier using gradient-boosted trees over language-independent text features.

Executors compute a small feature vector for each document in a bounded labelled sample, and the trees are
trained on those vectors. The forest is a few kilobytes of arrays, and scoring is a single scan with no shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.arrays import (
    from_binary,
    offsets_to_row_indices,
    row_maxima,
    row_sums,
    to_binary,
)
from spendlens.llm.batches import make_chunked_udf, text_of
from spendlens.llm.boosting import BoostingParams, Forest, fit_forest
from spendlens.llm.labels import sample_labelled_docs
from spendlens.llm.words import Words, count_lines

MAX_EXAMPLES = 50_000
MIN_SCORE = 0.3

# ASCII character classes. All remaining bytes belong to the "other" class.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "full_stop": ".",
    "pause": ",;:",
    "emphasis": "!?",
    "quote": "\"'()-",
    "separator": "|/\\<>[]{}=_",
    "symbol": "#$%&*+@^`~",
}
_CLASS_NAMES = [*_CHARACTER_CLASSES, "other"]
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values())
            if chr(byte) in chars
        ),
        len(_CLASS_NAMES) - 1,
    )
    for byte in range(256)
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a classifier for the 0/1 target ``labels[label]`` on the texts of at most ``max_examples`` documents.

    The forest does not depend on row order or partitioning. If there are no valid labels, it
    scores every text 0.5.
    """
    features_udf = make_chunked_udf(_serialize_features, "binary")
    sample_df = sample_labelled_docs(docs, labels, label, max_examples)
    examples = (
        sample_df.select("doc_id", "label", features_udf("text").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = from_binary(examples["statistics"], np.float64)[0].reshape(
        len(examples), len(get_feature_names())
    )
    return fit_forest(features, examples["label"].to_numpy(), boosting_params)


def score_quality(
    docs: DataFrame, forest: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``: 1 if ``score >= min_score``, else 0.

    The score depends only on the text, so identical texts get the same score. A null text is treated as empty.
    """
    scored_df = docs.withColumn("score", _score(forest))
    return scored_df.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, forest: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(_score(forest) >= min_score)


def _score(forest: Forest) -> Column:
    return make_chunked_udf(
        lambda texts: pa.array(forest.probabilities(_build_feature_matrix(texts))),
        "double",
    )(text_of())


def compute_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the features by name, with one value per text. Ratios with a zero denominator are 0."""
    words = Words.split(texts)
    num_classes = len(_CLASS_NAMES)
    word_counts = words.counts
    word_lengths = words.ends - words.starts
    byte_classes = np.frombuffer(
        words.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    line_counts, repeated_lines = count_lines(texts)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.offsets) / np.maximum(word_counts, 1)

    def count_classes(class_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        flat_indices = offsets_to_row_indices(offsets) * num_classes + class_ids
        return np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
            -1, num_classes
        )

    def compute_class_ratios(
        suffix: str, class_counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        totals = np.maximum(class_counts.sum(axis=1), 1)
        return {
            f"{name}_{suffix}": column / totals
            for name, column in zip(_CLASS_NAMES, class_counts.T)
        }

    def compute_distinct_ratio(ngram_size: int) -> np.ndarray:
        return np.diff(words.shingle_sets(ngram_size)[1]) / np.maximum(
            word_counts - ngram_size + 1, 1
        )

    byte_counts = count_classes(byte_classes, words.text_offsets)
    byte_counts[:, _CLASS_NAMES.index("space")] -= 2
    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[words.offsets[:-1][word_counts > 0]] = False
    return {
        "words": word_counts,
        "words_per_line": word_counts / np.maximum(line_counts, 1),
        "repeated_lines": repeated_lines / np.maximum(line_counts, 1),
        "mean_word_bytes": mean_per_word(word_lengths),
        "longest_word_bytes": row_maxima(word_lengths, words.offsets),
        "short_words": mean_per_word(word_lengths <= 3),
        "long_words": mean_per_word(word_lengths >= 15),
        "capitalised_words": mean_per_word(
            byte_classes[words.starts] == _CLASS_NAMES.index("upper_case")
        ),
        "echoed_words": mean_per_word(repeats_previous),
        "distinct_words": compute_distinct_ratio(1),
        "distinct_trigrams": compute_distinct_ratio(3),
        **compute_class_ratios("bytes", byte_counts),
        **compute_class_ratios(
            "word_ends", count_classes(byte_classes[words.ends - 1], words.offsets)
        ),
    }


def get_feature_names() -> list[str]:
    """Return the feature names, ordered by the forest's feature indices."""
    return list(compute_text_features(pa.array([""])))


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_features(texts).values()))


def _serialize_features(texts: pa.Array) -> pa.Array:
    matrix = _build_feature_matrix(texts)
    return to_binary(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])
