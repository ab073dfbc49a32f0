"""Tests for the toxicity and quality classifiers. The insults and corrupted texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlens.llm.arrays import lengths_to_offsets
from spendlens.llm.block_max import BlockMaxIndex, SparseVectors
from spendlens.llm.boosting import BoostingParams, fit_forest
from spendlens.llm.labels import sample_labelled_docs
from spendlens.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    compute_text_features,
)
from spendlens.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
INSULTS = ["grubnose", "snarfle", "blockwit", "dunderclod", "mudgeon"]


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        terms, matrix[rows, terms], lengths_to_offsets((matrix > 0).sum(axis=1))
    )


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_block_max_search_matches_brute_force(block_size):
    rng = np.random.default_rng(2)
    # A few discrete weights produce many exact ties between dot products.
    examples, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) / 4 for n in (400, 60)
    )
    index = BlockMaxIndex(to_sparse_vectors(examples), 30, block_size)
    for query_id, dot_products in enumerate(queries @ examples.T):
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[row] > 0
        ]
        rows, scores = index.nearest(*to_sparse_vectors(queries).row(query_id), 7)
        assert (rows.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


@pytest.fixture(scope="module")
def toxic_corpus(spark):
    """Build 600 texts, with two insults in every eighth, and fit a model with labels for the first 400."""
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(600)]
    texts[::8] = [f"{text} {' '.join(rng.sample(INSULTS, 2))}!" for text in texts[::8]]
    labels = spark.createDataFrame(
        [(doc_id, None, int(doc_id % 8 == 0)) for doc_id in range(400)], LABEL_SCHEMA
    )
    docs = create_documents_df(spark, texts)
    return texts, docs, fit_toxicity_model(docs, labels)


def test_detects_held_out_toxic_texts_with_exact_nearest_neighbours(toxic_corpus):
    texts, docs, model = toxic_corpus
    results = collect_by_doc_id(score_toxicity(docs, model))
    assert [results[doc_id].predicted for doc_id in range(400, 600)] == [
        doc_id % 8 == 0 for doc_id in range(400, 600)
    ]
    assert np.mean(
        [results[doc_id].score for doc_id in range(400, 600)]
    ) == pytest.approx(1 / 8, abs=0.01)

    vectors = model.vocabulary.vectors(pa.array(texts))
    dense = np.zeros((len(texts), len(model.vocabulary.hashes)))
    for doc_id in range(len(texts)):
        np.put(dense[doc_id], *vectors.row(doc_id))
    for doc_id in range(400, 600, 8):
        similarities = np.sort(dense[model.example_ids] @ dense[doc_id])[::-1][:15]
        assert [
            neighbour.similarity for neighbour in results[doc_id].evidence
        ] == pytest.approx(similarities[similarities > 0])
        assert all(
            neighbour.doc_id < 400 and neighbour.label == 1
            for neighbour in results[doc_id].evidence
        )


def test_idf_is_computed_over_full_corpus(toxic_corpus):
    texts, _, model = toxic_corpus
    terms, _ = model.vocabulary.vectors(pa.array(["snarfle"])).row(0)
    doc_frequency = sum("snarfle" in text for text in texts)
    assert len(terms) and model.vocabulary.idf[terms] == pytest.approx(
        1 + np.log(601 / (1 + doc_frequency))
    )


def test_index_respects_max_postings(spark, toxic_corpus):
    texts, docs, _ = toxic_corpus
    labels = spark.createDataFrame(
        [(doc_id, None, int(doc_id % 8 == 0)) for doc_id in range(400)], LABEL_SCHEMA
    )
    model = fit_toxicity_model(docs, labels, max_postings=100)
    assert (
        80
        < len(model.vocabulary.vectors(pa.array(texts).take(model.example_ids)).terms)
        <= 100
    )


def test_toxicity_scoring_handles_edge_cases(spark, toxic_corpus):
    docs = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, f"{LONG_TEXT} MUDGEON"]
    ).withColumn("score", F.lit("old"))
    scored = score_toxicity(docs.union(docs), toxic_corpus[2]).collect()
    assert [row.predicted for row in scored] == ([0] * len(EDGE_CASE_TEXTS) + [1]) * 2
    assert all(0 <= row.score <= 1 for row in scored)


def test_flat_traversal_matches_per_tree_traversal():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(1500, 4))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(int)
    forest = fit_forest(rows[:1000], labels[:1000], BoostingParams(trees=30, depth=3))

    def traverse_tree(row, root):
        node = 0
        while node < 7:
            node = (
                2 * node
                + 1
                + (row[forest.features[root + node]] > forest.thresholds[root + node])
            )
        return forest.values[root + node]

    log_odds = np.array(
        [
            forest.bias + sum(traverse_tree(row, root) for root in range(0, 450, 15))
            for row in rows[1000:]
        ]
    )
    assert forest.probabilities(rows[1000:]) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )
    assert np.mean((log_odds > 0) == labels[1000:]) > 0.96


def test_text_features_are_independent_of_other_rows_in_batch():
    single_features = compute_text_features(pa.array(["Go go go!\nGo go go!"]))
    batch_features = compute_text_features(pa.array(["Go", "Go go go!\nGo go go!", ""]))
    assert {name: values[0] for name, values in single_features.items()} == {
        name: values[1] for name, values in batch_features.items()
    }
    assert [
        single_features[name][0]
        for name in ("words", "repeated_lines", "distinct_words")
    ] == [6, 0.5, 0.5]
    assert not any(values[2] for values in batch_features.values())


def test_rejects_held_out_low_quality_texts_regardless_of_partitioning(spark):
    rng = random.Random(6)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text.split()[0].center(9) * 40,
    ]
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(500)]
    texts[::5] = [rng.choice(corruptions)(text) for text in texts[::5]]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 5 > 0), None) for doc_id in range(350)], LABEL_SCHEMA
    )
    docs = create_documents_df(spark, [*texts, *EDGE_CASE_TEXTS, LONG_TEXT]).withColumn(
        "score", F.lit("old")
    )

    forest = fit_quality_model(docs, labels)
    results = collect_by_doc_id(score_quality(docs, forest))
    assert [results[doc_id].predicted for doc_id in range(350, 500)] == [
        doc_id % 5 > 0 for doc_id in range(350, 500)
    ]
    assert (
        all(0 <= row.score <= 1 for row in results.values())
        and results[500].score == results[501].score
    )
    retained_docs = collect_by_doc_id(drop_low_quality(docs, forest))
    assert (
        set(retained_docs)
        == {doc_id for doc_id, row in results.items() if row.predicted}
        and retained_docs[1].score == "old"
    )
    assert np.array_equal(
        fit_quality_model(docs.repartition(5), labels).values, forest.values
    )


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")],
        DOCUMENT_SCHEMA,
    )
    rows = [
        (1, 0, 0),
        (1, 1, 0),
        (2, 0, 0),
        (3, None, 0),
        (4, 7, 0),
        (9, 1, 0),
        (None, 1, 0),
    ]
    labels = spark.createDataFrame(rows, LABEL_SCHEMA)
    sample = sample_labelled_docs(docs, labels, "quality", 10).select(
        "doc_id", "label", "text"
    )
    assert sorted(sample.collect()) == [(1, 1, "a"), (2, 0, "")]
    assert sample_labelled_docs(docs, labels, "toxic", 3).count() == 3


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)],
)
def test_handles_single_class_labels_and_empty_input(spark, fit, score):
    single_class_labels = spark.createDataFrame([(0, 0, 0), (1, 0, 0)], LABEL_SCHEMA)
    empty_docs = create_documents_df(spark, [])
    docs = create_documents_df(spark, ["a b", None, "a c"])
    assert all(
        row.score < 0.5 for row in score(docs, fit(docs, single_class_labels)).collect()
    )
    untrained_model = fit(empty_docs, single_class_labels)
    assert len({row.score for row in score(docs, untrained_model).collect()}) == 1
    assert score(empty_docs, untrained_model).collect() == []
