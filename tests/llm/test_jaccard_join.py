import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import jaccard_join
from spendlens.llm.jaccard_join import drop_near_duplicates, similarity_classes
from spendlens.llm.prefix_filter import choose_match_count, link_tile
from spendlens.llm.shingles import count_unique_shingles
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_clusters(texts):
    shingle_sets, components, link_counts = (
        list(map(shingles, texts)),
        list(range(len(texts))),
        [0] * len(texts),
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted([components[a], components[b]])
            components = [
                min_id if component == max_id else component for component in components
            ]
    return list(zip(range(len(texts)), map(len, shingle_sets), components, link_counts))


@pytest.fixture(scope="module")
def texts():
    """Build edge cases, near-duplicates on both sides of the threshold, a transitive chain, and shared passages."""
    rng = random.Random(5)
    original = generate_text(rng, 90)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 60)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    words = [f"n{i}" for i in range(12)]
    at_threshold = [" ".join(words), " ".join(words[:10]), " ".join(words[3:])]
    near_duplicates = [
        replace_random_words(rng, original, rng.randint(0, 4)) for _ in range(150)
    ]
    overlapping_texts = [
        f"{generate_text(rng, rng.choice([1, 6, 12, 80]))}\n{passage}"
        for _ in range(60)
    ]
    corpus = (
        EDGE_CASE_TEXTS * 2
        + chain
        + at_threshold
        + near_duplicates
        + overlapping_texts
        + [LONG_TEXT, LONG_TEXT[200:]]
    )
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("block_tokens", [400_000, 9_000])
def test_clusters_and_link_counts_match_brute_force(spark, texts, block_tokens):
    clusters = similarity_classes(
        create_documents_df(spark, texts), block_tokens=block_tokens
    )
    assert sorted(clusters.collect()) == brute_force_clusters(texts)


def make_near_duplicates(original, count, replacement_counts, rng):
    return [
        replace_random_words(rng, original, rng.choice(replacement_counts))
        for _ in range(count)
    ]


@pytest.fixture
def tile_rows(spark, monkeypatch):
    """Return an accumulator that counts the shingle sets passed to ``link_tile``."""
    counter = spark.sparkContext.accumulator(0)

    def link_tile_spy(tile, percent):
        counter.add(len(tile))
        return link_tile(tile, percent)

    monkeypatch.setattr(jaccard_join, "link_tile", link_tile_spy)
    return counter


def test_counts_near_duplicate_links_without_pairwise_comparison(spark, tile_rows):
    rng = random.Random(7)
    texts = make_near_duplicates(generate_text(rng, 160), 900, [1, 2], rng)
    results = similarity_classes(
        create_documents_df(spark, texts), block_tokens=9_000
    ).collect()
    assert [(row.component_id, row.n_links) for row in results] == [(0, 899)] * 900
    assert tile_rows.value == 0


def test_drops_near_duplicates_linked_only_to_original_without_pairwise_comparison(
    spark, tile_rows
):
    rng = random.Random(8)
    original = generate_text(rng, 160)
    texts = [*make_near_duplicates(original, 900, [4], rng), original]
    assert drop_near_duplicates(
        create_documents_df(spark, texts), block_tokens=9_000
    ).collect() == [(0, texts[0])]
    assert tile_rows.value == 0


@pytest.mark.parametrize("count_links", [True, False])
def test_adjacent_clusters_with_outliers_match_brute_force(
    spark, many_partitions, tile_rows, count_links
):
    rng = random.Random(9)
    original = generate_text(rng, 144)
    variants = [
        original,
        replace_random_words(rng, original, 3),
        replace_random_words(rng, original, 9),
        generate_text(rng, 144),
    ]
    texts = [
        text
        for variant in variants
        for text in make_near_duplicates(variant, 110, [0, 1, 1, 2, 2, 3, 4, 5], rng)
    ]
    rng.shuffle(texts)
    clusters = similarity_classes(
        create_documents_df(spark, texts), block_tokens=9_000, count_links=count_links
    )
    assert sorted(clusters.collect()) == [
        row[: 3 + count_links] for row in brute_force_clusters(texts)
    ]
    assert tile_rows.value > 0


def test_counts_unique_shingles_across_buckets_and_chunks(spark, texts):
    texts = [text or "" for text in texts if len(text or "") < 9_000]
    shingle_sets = list(map(shingles, texts))
    expected = [
        (
            i,
            len(doc_shingles),
            len(doc_shingles.difference(*shingle_sets[:i], *shingle_sets[i + 1 :])),
        )
        for i, doc_shingles in enumerate(shingle_sets)
    ]
    assert (
        sorted(
            count_unique_shingles(
                create_documents_df(spark, texts), 5, bucket_bytes=9_000
            ).collect()
        )
        == expected
    )


def test_prefix_is_extended_while_posting_lists_are_short():
    assert choose_match_count(np.full(100, 3), 100, 75)[0] > 1
    assert choose_match_count(
        np.append(np.full(28, 3), np.full(72, 10**6)), 100, 75
    ) == (3, 28)
    assert choose_match_count(np.full(1, 2), 1, 75) == (1, 1)


def test_keeps_one_document_per_cluster(spark, texts):
    deduplicated_docs = drop_near_duplicates(
        create_documents_df(spark, texts), block_tokens=9_000
    )
    expected = [
        doc_id
        for doc_id, _, component, _ in brute_force_clusters(texts)
        if doc_id == component
    ]
    assert sorted(row.doc_id for row in deduplicated_docs.collect()) == expected


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "c"),
        (3, "d e"),
        (4, "d e"),
        (5, None),
        (6, "c"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"component_id": F.lit(9), "size": F.lit("big")}
    )
    deduplicated_rows = drop_near_duplicates(docs).orderBy("doc_id").collect()
    assert deduplicated_rows == [
        (*row, 9, "big")
        for row in [(None, "a b"), (1, "a b"), (3, "d e"), (5, None), (6, "c")]
    ]


def test_empty_input_returns_no_clusters(spark):
    assert similarity_classes(create_documents_df(spark, [])).collect() == []
