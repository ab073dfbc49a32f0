import re
from collections import Counter

from pyspark.sql import functions as F

from spendlens.llm.repetition import apply_repetition_rules
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    random_texts,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_ngram_positions(words, length):
    """Return the word positions covered by n-grams of the given length that occur more than once."""
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(length)
    }


def test_metrics_match_brute_force_ngram_counts(spark):
    texts = (
        EDGE_CASE_TEXTS
        + random_texts(40, (1, 120), vocabulary=4)
        + random_texts(20, (40, 90))
        + ["# a|b <c> 5% $&*"]
    )
    results = collect_by_doc_id(
        apply_repetition_rules(create_documents_df(spark, texts + texts[-5:]))
    )
    for row in results.values():
        text = row.text or ""
        words, lines = WORD_PATTERN.findall(text), [
            line for line in text.split("\n") if WORD_PATTERN.search(line)
        ]
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert (row.n_symbols, row.n_dup_lines) == (
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
        )
        assert (row.n_repeat_words, row.n_passage_words) == (
            len(repeated_ngram_positions(words, 3)),
            len(repeated_ngram_positions(words, 8)),
        )
        assert not repeated_ngram_positions(words, row.longest_repeat + 1)
        assert row.longest_repeat == 0 or repeated_ngram_positions(
            words, row.longest_repeat
        )
        span_words = [
            word
            for span in row.repeated_passages
            for word in WORD_PATTERN.findall(text[span.start : span.end])
        ]
        assert span_words == [
            words[i] for i in sorted(repeated_ngram_positions(words, 8))
        ]
        assert row.base_failed == (
            len(words) < 50 or 2 * row.n_repeat_words > len(words)
        )
        assert not (row.base_failed and row.kept)


def test_rejects_text_exceeding_repeat_coverage_or_length_threshold(spark):
    def make_text_with_repeat(length, num_filler_words):
        passage = [f"p{i}" for i in range(length)]
        return " ".join(
            [*passage, *(f"o{i}" for i in range(num_filler_words)), *passage]
        )

    texts = [
        make_text_with_repeat(20, 60),
        make_text_with_repeat(21, 58),
        make_text_with_repeat(200, 2000),
        make_text_with_repeat(201, 2000),
    ]
    results = collect_by_doc_id(
        apply_repetition_rules(create_documents_df(spark, texts))
    )
    assert [results[doc_id].kept for doc_id in range(4)] == [True, False, True, False]
    assert not any(row.base_failed for row in results.values())


def test_long_texts_are_not_truncated(spark):
    results = collect_by_doc_id(
        apply_repetition_rules(
            create_documents_df(spark, ["ha " * 800_000, LONG_TEXT])
        ).drop("text")
    )
    assert (results[0].longest_repeat, results[1].longest_repeat) == (
        799_999,
        30_000 - 9973,
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = spark.createDataFrame(
        [(None, "a b"), (1, "a b"), (1, "a b")], DOCUMENT_SCHEMA
    )
    docs_df = docs_df.withColumns({"kept": F.lit("old"), "start": F.lit(7)})
    assert [
        (row.n_words, row.kept, row.start)
        for row in apply_repetition_rules(docs_df).collect()
    ] == [(2, False, 7)] * 3
    assert apply_repetition_rules(create_documents_df(spark, [])).collect() == []
