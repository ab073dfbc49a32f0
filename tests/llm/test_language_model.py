import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm.arrays import lengths_to_offsets
from spendlens.llm.language_model import TrainingParams, score_texts, train_and_score
from spendlens.llm.markov import HiddenMarkovModel
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
)

SEQUENCES = [[0], [1, 2, 0, 3, 3], [3, 3], [2, 1, 0, 0, 1], [0, 1, 2]]
SYMBOLS = np.concatenate(SEQUENCES).astype(np.uint16)
OFFSETS = lengths_to_offsets(list(map(len, SEQUENCES)))


def test_forward_backward_matches_brute_force_path_enumeration():
    model = HiddenMarkovModel.from_counts(np.random.default_rng(1).random((8, 3)))
    likelihoods = []
    counts = np.zeros(model.counts_shape)
    for sequence in SEQUENCES:
        path_probabilities = {
            path: model.start[path[0]]
            * math.prod(model.transitions[transition] for transition in pairwise(path))
            * math.prod(model.emissions[sequence, path])
            for path in product(range(3), repeat=len(sequence))
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(counts, (rows, [*path, *path]), probability / likelihoods[-1])
    assert model.log10_likelihoods(SYMBOLS, OFFSETS) == pytest.approx(
        np.log10(likelihoods), rel=1e-12
    )
    assert model.expected_counts(SYMBOLS, OFFSETS) == pytest.approx(counts, rel=1e-4)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def trained(spark):
    """Train and score on texts that each use one of two synthetic languages, holding out every fourth."""
    rng = random.Random(2)
    texts = [
        " ".join(f"{language}{rng.randrange(30)}" for _ in range(60))
        for language in "abb" * 40
    ]
    texts += [*EDGE_CASE_TEXTS, "", LONG_TEXT]
    params = TrainingParams(states=4, passes=8, frequent_words=50, ending_classes=64)
    model, scores = train_and_score(
        create_documents_df(spark, texts), F.col("doc_id") % 4 > 0, params
    )
    return texts, model, collect_by_doc_id(scores)


def test_token_counts_and_unigram_baseline_match_brute_force(trained):
    texts, _, results = trained
    counts = Counter(
        token
        for doc_id, text in enumerate(texts)
        if doc_id % 4
        for token in tokens(text)
    )
    for doc_id, text in enumerate(texts):
        row, token_counts = results[doc_id], [counts[token] for token in tokens(text)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        expected = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert row.unigram_score == pytest.approx(expected, rel=1e-10)
        assert -math.inf < row.score < 0 and row.is_training == (doc_id % 4 > 0)


def test_hmm_outperforms_unigram_baseline_on_held_out_texts(trained):
    _, _, results = trained
    assert all(
        results[doc_id].score > results[doc_id].unigram_score + 3
        for doc_id in range(0, 120, 4)
    )


def test_trained_model_scores_new_texts(spark, trained):
    texts, model, results = trained
    rows = [
        (None, texts[0]),
        (None, texts[0]),
        (1, "a1 a2 a3 b1 b2 b3"),
        (2, "a1 b1 a2 b2 a3 b3"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"score": F.lit("old"), "shard": F.lit(1)}
    )
    scores = [row.score for row in score_texts(docs, model).orderBy("doc_id").collect()]
    assert scores[:2] == pytest.approx([results[0].score] * 2) and scores[2] > scores[3]


def test_handles_empty_training_set_and_empty_input(spark):
    _, scores = train_and_score(
        create_documents_df(spark, ["a b"]),
        F.lit(None).cast("boolean"),
        TrainingParams(passes=1),
    )
    row = scores.first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.unigram_score) == (
        3,
        0,
        0,
        0,
    ) and math.isfinite(row.score)
    assert (
        train_and_score(
            create_documents_df(spark, []), F.lit(True), TrainingParams(passes=1)
        )[1].collect()
        == []
    )
