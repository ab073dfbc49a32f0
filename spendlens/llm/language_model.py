"""Score texts with a hidden Markov language model trained on the corpus itself.

A state emits a word class, and the class emits a word in proportion to its exact corpus count.
Each frequent word has its own class, and the rest are hashed into classes by suffix. Every word
therefore has its own probability, while the parameters sent to training tasks have a fixed size.

The vocabulary grows with the corpus, so it is stored as a table. Words are deduplicated within each
shard, so even the most frequent word adds only one row per shard to the aggregation and the join. The
texts are then saved at two bytes per token, and each Baum-Welch pass is a scan of that table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.arrays import from_binary, lengths_to_offsets, row_sums, to_binary
from spendlens.llm.batches import (
    iter_batch_chunks,
    iter_chunk_slices,
    map_batches,
    sum_over_partitions,
    text_of,
)
from spendlens.llm.markov import HiddenMarkovModel
from spendlens.llm.words import Words
from spendlens.operators.joins import join_lookup
from spendlens.storage import save_table, temporary_tables

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
SHARD_BYTES = 16 << 20

# Each shard row holds either a text or a distinct word. Texts reference words by dictionary index (slot).
_SHARD_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "doc_id": pa.int64(),
        "is_training": pa.bool_(),
        "slots": pa.binary(),
        "slot": pa.int32(),
        "word": pa.string(),
        "count": pa.int64(),
    }
)
_SHARD_SCHEMA = "shard bigint, doc_id bigint, is_training boolean, slots binary, slot int, word string, count bigint"
_ENCODED_SCHEMA = """doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, unigram_score double,
    word_score double, classes binary"""


@dataclass(frozen=True)
class TrainingParams:
    """Model size and the number of Baum-Welch passes over the training texts."""

    states: int = 8
    passes: int = 6
    frequent_words: int = 4096
    ending_classes: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Every training ``word`` with its ``count``, plus the class assignments and per-class totals."""

    words: DataFrame
    frequent: DataFrame
    ending_classes: int
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.class_tokens.sum())


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    chain: HiddenMarkovModel


def train_and_score(
    docs: DataFrame, is_training: Column, params: TrainingParams = TrainingParams()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows where ``is_training`` is true, and score all rows as :func:`score_texts` does.

    With no training rows, the vocabulary is empty but every text still gets a finite score.
    """
    if params.frequent_words + params.ending_classes > 2**16:
        raise ValueError("There can be at most 65,536 classes of words")
    with temporary_tables(docs.sparkSession, "language-model") as save:
        with temporary_tables(docs.sparkSession, "language-model") as save_staging:
            texts_df, words_df = _build_shards(docs, is_training, save_staging)
            vocabulary = _build_vocabulary(words_df, params)
            encoded_df = save(
                _encode(
                    texts_df,
                    save_staging(_join_vocabulary(words_df, vocabulary)),
                    vocabulary,
                )
            )
        hmm = HiddenMarkovModel.initial(
            vocabulary.class_tokens, params.states, params.seed
        )
        for _ in range(params.passes):
            hmm = _baum_welch_pass(
                encoded_df.filter("is_training").select("classes"), hmm
            )
        model = LanguageModel(vocabulary, hmm)
        return model, save_table(_score(encoded_df, model), "text-scores")


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each text's log10 probabilities, one row per input row, including null and duplicate ids.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null
    or empty text consists of the end token only.

    - ``doc_id``, ``is_training``, ``n_tokens``, and ``n_known`` (the number of tokens seen in training)
    - ``train_tokens``: the size of the training corpus
    - ``unigram_score``: the baseline score from add-one smoothed word counts
    - ``score``: the hidden Markov model's score, with its per-token ``perplexity``
    """
    with temporary_tables(docs.sparkSession, "language-model") as save:
        texts_df, words_df = _build_shards(docs, F.lit(False), save)
        encoded_df = save(
            _encode(
                texts_df,
                save(_join_vocabulary(words_df, model.vocabulary)),
                model.vocabulary,
            )
        )
        return save_table(_score(encoded_df, model), "text-scores")


def _build_shards(
    docs: DataFrame, is_training: Column, save: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the dictionary-encoded texts, and each shard's dictionary with its training counts."""
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(is_training, F.lit(False)), text_of()
    )
    shards_df = save(
        map_batches(
            texts_df.toDF("doc_id", "is_training", "text"),
            _dictionary_encode_words,
            _SHARD_SCHEMA,
        )
    )
    return (
        shards_df.select("shard", "doc_id", "is_training", "slots").dropna(
            subset="slots"
        ),
        shards_df.select("shard", "slot", "word", "count").dropna(subset="word"),
    )


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard_index, shard in enumerate(
        iter_batch_chunks(batches, max_bytes=SHARD_BYTES)
    ):
        encoded_chunks, lengths = [], []
        for row_slice in iter_chunk_slices(shard["text"]):
            tokenized = Words.split(shard["text"][row_slice], lower=True)
            encoded_chunks.append(tokenized.numbered())
            lengths.append(tokenized.counts)
        combined = pa.chunked_array(encoded_chunks).combine_chunks()
        offsets = lengths_to_offsets(np.concatenate(lengths))
        words = pa.concat_arrays(
            [combined.dictionary.view(pa.string()), pa.array([END_TOKEN])]
        )
        slots = np.insert(combined.indices.to_numpy(), offsets[1:], len(words) - 1)
        offsets += np.arange(len(offsets))
        is_training = np.repeat(
            shard["is_training"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        counts = np.bincount(slots[is_training], minlength=len(words))

        shard_id = TaskContext.get().partitionId() << 32 | shard_index
        encoded_texts = to_binary(slots, offsets)
        yield _make_shard_batch(
            shard_id,
            doc_id=shard["doc_id"],
            is_training=shard["is_training"],
            slots=encoded_texts,
        )
        yield _make_shard_batch(
            shard_id,
            slot=np.arange(len(words), dtype=np.int32),
            word=words,
            count=counts,
        )


def _make_shard_batch(
    shard_id: int, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    columns["shard"] = np.full(num_rows, shard_id)
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _SHARD_ARROW_SCHEMA
        ],
        _SHARD_ARROW_SCHEMA,
    )


def _build_vocabulary(shard_words_df: DataFrame, params: TrainingParams) -> Vocabulary:
    counts_df = (
        shard_words_df.filter(F.col("count") > 0)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    words_df = save_table(counts_df, "vocabulary")
    top_words = (
        words_df.orderBy(F.desc("count"), "word").limit(params.frequent_words).toArrow()
    )
    class_ids = params.ending_classes + np.arange(len(top_words), dtype=np.int32)
    frequent_df = words_df.sparkSession.createDataFrame(
        pa.table({"word": top_words["word"], "own_class": class_ids})
    )

    class_totals = np.zeros((2, params.ending_classes + len(top_words)), np.int64)
    classified_df = _with_word_class(words_df, frequent_df, params.ending_classes)
    for word_class, num_tokens, num_words in (
        classified_df.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    ):
        class_totals[:, word_class] = num_tokens, num_words
    return Vocabulary(words_df, frequent_df, params.ending_classes, *class_totals)


def _with_word_class(
    words_df: DataFrame, frequent_df: DataFrame, num_suffix_classes: int
) -> DataFrame:
    suffix_class = F.pmod(F.hash(F.right("word", F.lit(3))), F.lit(num_suffix_classes))
    return words_df.join(F.broadcast(frequent_df), "word", "left").withColumn(
        "class", F.coalesce("own_class", suffix_class)
    )


def _join_vocabulary(shard_words_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Look up the corpus ``count`` and ``class`` of every word in each shard's dictionary."""
    counts_df = join_lookup(
        shard_words_df.drop("count"), vocabulary.words, ["word"], "left"
    )
    classified_df = _with_word_class(
        counts_df, vocabulary.frequent, vocabulary.ending_classes
    )
    return classified_df.select(
        "shard", "slot", "class", F.coalesce("count", F.lit(0)).alias("count")
    )


def _encode(
    texts_df: DataFrame, dictionary_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Encode each text as a sequence of class ids and compute its state-independent score terms."""
    # Add-one smoothing, with one extra outcome for out-of-vocabulary words.
    log_class_totals = np.log10(vocabulary.class_tokens + vocabulary.class_words + 1)
    log_total = np.log10(vocabulary.tokens + vocabulary.class_words.sum() + 1)

    def encode_shard(shard: pa.Table, words: pa.Table) -> pa.Table:
        counts = np.zeros(len(words), np.int64)
        classes = np.zeros(len(words), np.uint16)
        counts[words["slot"].to_numpy()] = words["count"].to_numpy()
        classes[words["slot"].to_numpy()] = words["class"].to_numpy()
        log_counts = np.log10(counts + 1)
        slots, offsets = from_binary(shard["slots"], np.int32)
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "is_training": shard["is_training"],
                "n_tokens": np.diff(offsets),
                "n_known": row_sums((counts > 0)[slots], offsets),
                "unigram_score": row_sums(
                    (log_counts - log_total)[slots], offsets, np.float64
                ),
                "word_score": row_sums(
                    (log_counts - log_class_totals[classes])[slots], offsets, np.float64
                ),
                "classes": to_binary(classes[slots], offsets),
            }
        )

    return (
        texts_df.groupBy("shard")
        .cogroup(dictionary_df.groupBy("shard"))
        .applyInArrow(encode_shard, _ENCODED_SCHEMA)
    )


def _baum_welch_pass(
    sequences_df: DataFrame, hmm: HiddenMarkovModel
) -> HiddenMarkovModel:
    def compute_expected_counts(batch: pa.RecordBatch) -> np.ndarray:
        return hmm.expected_counts(*from_binary(batch["classes"], np.uint16))

    return HiddenMarkovModel.from_counts(
        sum_over_partitions(sequences_df, compute_expected_counts, hmm.counts_shape)
    )


def _score(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    hmm = model.chain

    def score_classes(classes: pa.Array) -> pa.Array:
        return pa.array(hmm.log10_likelihoods(*from_binary(classes, np.uint16)))

    scored_df = encoded_df.withColumn(
        "score", F.col("word_score") + F.arrow_udf(score_classes, "double")("classes")
    )
    return scored_df.select(
        *("doc_id", "is_training", "n_tokens", "n_known"),
        F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens"),
        *("unigram_score", "score"),
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
