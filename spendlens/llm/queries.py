"""Named queries that each apply one operator to a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html), ``labels``
(doc_id, quality, toxic) and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.decontamination import find_contamination
from spendlens.llm.jaccard_join import similarity_classes
from spendlens.llm.labels import in_fold
from spendlens.llm.language_model import train_and_score
from spendlens.llm.main_text import extract_main_text
from spendlens.llm.packing import tokenize_and_split, pack
from spendlens.llm.quality import fit_quality_model, score_quality
from spendlens.llm.repetition import apply_repetition_rules
from spendlens.llm.secret_scan import DETECTORS, find_secrets
from spendlens.llm.tokens import tokenizer_path
from spendlens.llm.toxicity import fit_toxicity_model, score_toxicity
from spendlens.llm.training_order import write_training_shards
from spendlens.storage import new_scratch_path

log = logging.getLogger(__name__)

# Tokenizer files and their end-of-document token ids.
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
SHARD_TOKENIZER = "byte_bpe_50k.json"
SHARD_END_ID = 50256


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the 80% training split of the labels."""
    return read_corpus_table(spark, corpus_dir, "labels").filter(~_is_holdout())


def page_main_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping boilerplate such as menus, ads and comments."""
    return extract_main_text(read_corpus_table(spark, corpus_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity, with the supporting labelled examples as evidence."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, training_labels(spark, corpus_dir))
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted", "evidence"
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates and its number of similar documents."""
    return similarity_classes(read_corpus_table(spark, corpus_dir, "documents"))


def training_shards(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as binary token shards in training order, and return each sequence's location."""
    output_dir = new_scratch_path(spark, "training-shards")
    log.info("Writing the training shards to %s", output_dir)
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return write_training_shards(
        docs, output_dir, tokenizer_path(SHARD_TOKENIZER, tokenizer_dir), SHARD_END_ID
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of likely live secrets and widely copied examples.

    ``base_sha256`` is a digest of the spans that do not depend on the rest of the corpus.
    """
    secrets = F.col("secrets")
    base_kinds = [detector.kind for detector in DETECTORS if not detector.tentative]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter(secrets, lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    docs = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return find_secrets(docs).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(secrets).alias("spans"),
        *(
            F.size(filter_findings("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum of its token ids."""
    return packing_plan(
        read_corpus_table(spark, corpus_dir, "documents"), tokenizer_dir
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repetition_results(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    docs = read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return apply_repetition_rules(docs).drop("text")


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a language model trained on 6/7 of the corpus and with a unigram baseline."""
    _, scores = train_and_score(
        read_corpus_table(spark, corpus_dir, "documents"), ~in_fold(2, folds=7)
    )
    held_out = (~F.col("is_training")).alias("held_out")
    baseline = F.col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        baseline,
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a digest of the matched items, and the spans to remove."""
    docs, benchmark = (
        read_corpus_table(spark, corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        *("contaminated", "removal_spans"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, training_labels(spark, corpus_dir))
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def _is_holdout() -> Column:
    return in_fold(0, folds=5)
