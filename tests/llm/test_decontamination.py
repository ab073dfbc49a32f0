import random
import re

import pytest
from pyspark.sql import functions as F

from spendlens.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of these thirteen made-up words about the año would you pick?"


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text, items):
    """Return the overlapping words and matched item IDs by checking every n-gram at every position."""
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        ngram_size = min(len(item), 13)
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        }
        for i in range(len(words) if item else 0):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return [words[i] for i in sorted(matched_positions)], sorted(
        map(str, matched_ids - {None})
    )


@pytest.mark.parametrize("options", [{}, {"block_bytes": 700}])
def test_ngram_overlap_matches_brute_force(spark, options):
    rng = random.Random(3)
    items = [(item_id, generate_text(rng, rng.randint(5, 30))) for item_id in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "two words"),
        (None, "école\u00a0mañana"),
        (23, "la " * 20),
        items[2],
    ]
    items += [(100, items[3][1]), (24, LONG_TEXT[-200:])]
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, items[0][1], items[1][1]]
    for _ in range(60):
        excerpts = [
            rng.choice(items[:12])[1].split()[rng.randrange(6) :] for _ in range(2)
        ]
        padding = [generate_text(rng, rng.choice([0, 5, 400])) for _ in range(2)]
        texts.append(
            f"é {padding[0]} {', '.join(excerpts[0]).upper()} {padding[1]}\n{' '.join(excerpts[1])}"
        )

    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    results = collect_by_doc_id(
        find_contamination(create_documents_df(spark, texts), benchmark, **options)
    )
    for doc_id, text in enumerate(texts):
        row, (matched_words, item_ids) = results[doc_id], brute_force_overlap(
            text, items
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(split_words(text)),
            len(matched_words),
            item_ids,
        )
        assert [
            word
            for span in row.removal_spans
            for word in split_words(text[span.start : span.end])
        ] == matched_words
        assert row.contaminated == (
            0 < len(matched_words) and 20 * len(matched_words) >= row.n_words
        )
    assert {(row.n_hit > 0, row.contaminated) for row in results.values()} == {
        (0, 0),
        (1, 0),
        (1, 1),
    }


def test_drops_contaminated_documents_and_removes_spans_below_threshold(spark):
    rows = [
        (1, "ñ " * 247 + QUESTION),
        (2, "ñ " * 248 + QUESTION),
        (3, None),
        (None, "clean"),
        (None, "clean"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"contaminated": F.lit("mine"), "row": F.lit(1)}
    )
    clean_docs = decontaminate(
        docs, spark.createDataFrame([(1, QUESTION)], ITEM_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert clean_docs.collect() == [
        (*row, "mine", 1) for row in [(2, "ñ " * 248 + "?"), *rows[2:]]
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    row = find_contamination(
        create_documents_df(spark, [QUESTION]), spark.createDataFrame([], ITEM_SCHEMA)
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
        13,
        0,
        [],
        False,
    )
    assert (
        find_contamination(
            create_documents_df(spark, []),
            spark.createDataFrame([(1, QUESTION)], ITEM_SCHEMA),
        ).collect()
        == []
    )
