"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

A few abusive words make a long text toxic but barely affect cosine similarity over the full
vocabulary, so its neighbours would only share its topic. The TF-IDF vectors therefore use only terms
associated with the label by a likelihood-ratio test (Yang and Pedersen, "A Comparative Study on
Feature Selection in Text Categorization", 1997). The search is exact in that feature space.

Feature selection runs on a bounded sample of labelled documents, while document frequencies are
computed over the whole corpus. The index has a bounded number of postings, tens of megabytes at
most, so it is broadcast and scoring takes a single scan with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.arrays import (
    distinct_per_row,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    to_lists,
    to_struct,
)
from spendlens.llm.batches import (
    iter_batch_chunks,
    make_chunked_udf,
    iter_chunk_slices,
    map_batches,
    sum_over_partitions,
    text_of,
    expand_struct,
)
from spendlens.llm.block_max import BlockMaxIndex, SparseVectors
from spendlens.llm.boosting import sigmoid
from spendlens.llm.labels import sample_labelled_docs
from spendlens.llm.shingles import shingle_set
from spendlens.llm.words import ALPHANUMERIC, Words, hash_ranges
from spendlens.storage import temporary_tables

MAX_EXAMPLES = 20_000
MAX_TERMS = 4096
MAX_POSTINGS = 2_000_000
NEIGHBOURS = 15
MIN_SCORE = 0.5

# Word prefixes of these byte lengths are also indexed as terms, so that inflected forms match.
_STEM_BYTES = range(3, 9)
# A sketch holds an example's smallest shingle hashes. This many matches with earlier sketches mark a near-duplicate.
_SKETCH_SIZE, _SKETCH_MATCHES = 8, 3
# Minimum effect size: in a large sample, even a term that barely changes the label's odds is significant.
_MIN_ODDS_RATIO = 3
# Votes are smoothed with one non-toxic pseudo-neighbour of this similarity.
_PRIOR_SIMILARITY = 0.3
_FILTER_BITS = 18

_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id: bigint, label: int, similarity: double>>"


@dataclass(frozen=True)
class Vocabulary:
    """Sorted term hashes and their inverse document frequencies."""

    hashes: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalised ``(1 + ln tf) * idf`` vectors, empty for texts with no vocabulary terms."""
        terms, frequencies, offsets = _term_frequencies(texts, self.hashes)
        weights = (1 + np.log(frequencies)) * self.idf[terms]
        norms = np.sqrt(row_sums(weights**2, offsets, np.float64))
        return SparseVectors(
            terms, weights / norms[offsets_to_row_indices(offsets)], offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with a logistic calibration that maps their votes to a probability."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    intercept: float = 0.0
    slope: float = 0.0

    def search(self, vectors: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each vector's ``k`` nearest examples, zero-padded."""
        indices = np.zeros((len(vectors), k), np.int64)
        similarities = np.zeros((len(vectors), k))
        for row in vectors.filled_rows():
            matches, dot_products = self.index.nearest(*vectors.row(row), k)
            indices[row, : len(matches)], similarities[row, : len(matches)] = (
                matches,
                dot_products,
            )
        return indices, similarities

    def toxic_share(self, indices: np.ndarray, similarities: np.ndarray) -> np.ndarray:
        """Return the toxic share of the neighbours' votes, weighted by squared cosine similarity."""
        weights = similarities**2
        is_toxic = np.append(self.labels, 0)[indices]
        return (weights * is_toxic).sum(axis=1) / (
            weights.sum(axis=1) + _PRIOR_SIMILARITY**2
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        indices, similarities = self.search(
            self.vocabulary.vectors(texts), self.neighbours
        )
        is_match = similarities > 0
        matches = indices[is_match]
        evidence = to_struct(
            doc_id=self.example_ids[matches],
            label=self.labels[matches],
            similarity=similarities[is_match],
        )
        return to_struct(
            score=sigmoid(
                self.intercept + self.slope * self.toxic_share(indices, similarities)
            ),
            evidence=to_lists(evidence, lengths_to_offsets(is_match.sum(axis=1))),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    max_postings: int = MAX_POSTINGS,
    neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit a k-NN model on a sample of the documents labelled 0 or 1 in ``labels[label]``.

    The sample is capped at ``max_examples`` documents and the index at ``max_postings`` entries.
    Scores are calibrated on leave-one-out votes. If there are no usable labels or no discriminative
    terms, every text gets the same score and no evidence.
    """
    with temporary_tables(docs.sparkSession, "toxicity") as materialize:
        sample = materialize(
            _drop_near_duplicates(
                materialize(sample_labelled_docs(docs, labels, label, max_examples))
            )
        )
        hashes = _select_discriminative_terms(
            materialize(_term_counts(sample)), sample, max_terms
        )
        vocabulary = Vocabulary(hashes, _inverse_document_frequencies(docs, hashes))
        example_ids, example_labels, vectors = _collect_examples(
            materialize(_example_vectors(sample, vocabulary)), max_postings
        )
        index = BlockMaxIndex(vectors, len(hashes))
        model = ToxicityModel(
            vocabulary, index, example_ids, example_labels, neighbours
        )
        intercept, slope = _fit_logistic_curve(*_leave_one_out_votes(sample, model))
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= min_score``, else 0) and ``evidence`` columns.

    The evidence lists the nearest examples with their label and cosine similarity, ordered by descending
    similarity and then id. Scores depend only on the text. A text that is null, empty or matches no
    example has no evidence, and its score is the toxic rate among such training examples.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scored = expand_struct(
        docs,
        make_chunked_udf(
            lambda texts: broadcast_model.value.judge(texts), _PREDICTION_SCHEMA
        )(text_of()),
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def _term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield term hashes and per-text offsets, first for whole words and then for each stem length."""
    words = Words.split(texts, ALPHANUMERIC, lower=True)
    yield words.hashes.view(np.int64), words.offsets
    for length in _STEM_BYTES:
        long_indices = np.flatnonzero(words.ends - words.starts >= length)
        # Invert the hash bits to distinguish a stem from an identical whole word.
        stems = ~hash_ranges(
            words.data, words.starts[long_indices], np.full(len(long_indices), length)
        )
        yield stems.view(np.int64), np.searchsorted(long_indices, words.offsets)


def _term_frequencies(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's term frequencies in CSR form: vocabulary indices, counts and row offsets."""
    mask = (1 << _FILTER_BITS) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[vocabulary & mask] = True
    matches = []
    for hashes, offsets in _term_hashes(texts):
        candidates = np.flatnonzero(prefilter[hashes & mask])
        terms = np.searchsorted(vocabulary, hashes[candidates])
        in_vocabulary = vocabulary.take(terms, mode="clip") == hashes[candidates]
        matches.append(
            (np.searchsorted(offsets, candidates[in_vocabulary], "right") - 1) << 32
            | terms[in_vocabulary]
        )
    pairs, frequencies = np.unique(np.concatenate(matches), return_counts=True)
    return (
        pairs & 0xFFFFFFFF,
        frequencies,
        np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates within each label, so that words in repeated texts do not look discriminative."""
    sketch = F.slice(shingle_set(F.col("text"), width=3), 1, _SKETCH_SIZE)
    min_doc_id = F.min("doc_id").over(Window.partitionBy("label", "shingle"))
    duplicate_flags = (
        sample.select("doc_id", "label", sketch.alias("sketch"))
        .withColumn("shingle", F.explode("sketch"))
        .withColumn("matched", min_doc_id < F.col("doc_id"))
        .groupBy("doc_id")
        .agg(
            (
                F.count_if("matched") >= F.least(F.count("*"), F.lit(_SKETCH_MATCHES))
            ).alias("is_copy")
        )
    )
    return sample.join(
        F.broadcast(duplicate_flags.filter("is_copy")), "doc_id", "left_anti"
    )


def _term_counts(sample: DataFrame) -> DataFrame:
    """Count the ``examples`` and ``toxic`` examples containing each term, dropping terms found in only one."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches):
            for hashes_and_offsets in _term_hashes(chunk["text"]):
                hashes, offsets = distinct_per_row(*hashes_and_offsets)
                terms, inverse, n_examples = np.unique(
                    hashes, return_inverse=True, return_counts=True
                )
                n_toxic = np.bincount(
                    inverse[
                        chunk["label"].to_numpy()[offsets_to_row_indices(offsets)] == 1
                    ],
                    minlength=len(terms),
                )
                yield pa.record_batch(
                    {"term": terms, "examples": n_examples, "toxic": n_toxic}
                )

    partial_counts = map_batches(
        sample, count_terms, "term bigint, examples bigint, toxic bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("examples", "toxic"))
    )
    return totals.filter(F.col("examples") > 1)


def _select_discriminative_terms(
    counts: DataFrame, sample: DataFrame, max_terms: int
) -> np.ndarray:
    """Return sorted hashes of the top terms that pass the odds-ratio filter and a G-test adjusted for multiple testing."""
    total, total_toxic = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    n_examples = F.col("examples")
    n_toxic = F.col("toxic")
    contingency = [
        (n_toxic, n_examples, total_toxic),
        (n_examples - n_toxic, n_examples, total - total_toxic),
        (total_toxic - n_toxic, total - n_examples, total_toxic),
        (
            total - total_toxic - n_examples + n_toxic,
            total - n_examples,
            total - total_toxic,
        ),
    ]
    g_statistic = 2 * sum(
        F.when(
            observed > 0,
            observed * F.log(observed * total / (row_total * column_total)),
        ).otherwise(0.0)
        for observed, row_total, column_total in contingency
    )
    concordant = contingency[0][0] * contingency[3][0]
    discordant = contingency[1][0] * contingency[2][0]
    candidates = counts.filter(
        F.greatest(concordant, discordant)
        >= _MIN_ODDS_RATIO * F.least(concordant, discordant)
    )
    significant = candidates.withColumn("statistic", g_statistic).filter(
        F.col("statistic") > 2 * math.log(counts.count() + 1)
    )
    return np.sort(
        significant.orderBy(F.desc("statistic"), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _inverse_document_frequencies(docs: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Compute the smoothed IDF, ``1 + ln((1 + N) / (1 + df))``, over all ``N`` documents."""

    def count_documents(batch: pa.RecordBatch) -> np.ndarray:
        terms = [
            _term_frequencies(batch["text"][row_slice], hashes)[0]
            for row_slice in iter_chunk_slices(batch["text"])
        ]
        return np.append(
            np.bincount(np.concatenate(terms), minlength=len(hashes)), len(batch)
        )

    counts = sum_over_partitions(
        docs.select(text_of().alias("text")), count_documents, (len(hashes) + 1,)
    )
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _example_vectors(sample: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = vocabulary.vectors(texts)
        return to_lists(
            to_struct(term=vectors.terms, weight=vectors.weights), vectors.offsets
        )

    vectorize_udf = make_chunked_udf(
        vectorize, "array<struct<term: bigint, weight: double>>"
    )
    return sample.select(
        F.col("doc_id").cast("bigint"), "label", vectorize_udf("text").alias("vector")
    )


def _collect_examples(
    examples: DataFrame, max_postings: int
) -> tuple[np.ndarray, np.ndarray, SparseVectors]:
    """Collect examples in sampling order up to ``max_postings``; return their ids, labels and vectors sorted by id."""
    cumulative_postings = F.sum(F.size("vector")).over(
        Window.orderBy(F.xxhash64("doc_id"))
    )
    selected = examples.select("doc_id", cumulative_postings.alias("postings")).filter(
        F.col("postings") <= max_postings
    )
    table = (
        examples.join(F.broadcast(selected), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    ids, labels, vectors = (column.combine_chunks() for column in table.columns)
    terms, weights = (field.to_numpy() for field in vectors.flatten().flatten())
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    return ids.to_numpy(), labels.to_numpy(), SparseVectors(terms, weights, offsets)


def _leave_one_out_votes(
    sample: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's toxic vote share, excluding its own vote, and its label."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    def compute_shares(texts: pa.Array, doc_ids: pa.Array) -> pa.Array:
        knn = broadcast_model.value
        indices, similarities = knn.search(
            knn.vocabulary.vectors(texts), knn.neighbours + 1
        )
        not_self = (
            indices
            != pc.index_in(doc_ids, pa.array(knn.example_ids))
            .fill_null(-1)
            .to_numpy()[:, None]
        )
        return pa.array(
            knn.toxic_share(
                indices,
                similarities * (not_self & (not_self.cumsum(axis=1) <= knn.neighbours)),
            )
        )

    share = make_chunked_udf(compute_shares, "double")(
        "text", F.col("doc_id").cast("bigint")
    ).alias("share")
    votes = sample.select("doc_id", share, "label").toArrow().sort_by("doc_id")
    return votes["share"].to_numpy(), votes["label"].to_numpy()


def _fit_logistic_curve(shares: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope by Newton's method, weakly regularised towards a majority-vote prior."""
    features = np.column_stack([np.ones(len(shares)), shares])
    prior = np.array([-2.0, 4.0])
    l2_penalty = 0.05
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - labels) + l2_penalty * (
            coefficients - prior
        )
        step = np.linalg.solve(
            (features.T * predicted * (1 - predicted)) @ features
            + l2_penalty * np.eye(2),
            gradient,
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
