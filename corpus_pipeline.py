"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, corpus_dir)``. Its output is written to Parquet and read back as the
next stage's input, so losing an executor only requires recomputing the current stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.batches import CHUNK_BYTES
from spendlens.llm.decontamination import decontaminate
from spendlens.llm.jaccard_join import drop_near_duplicates
from spendlens.llm.quality import drop_low_quality, fit_quality_model
from spendlens.llm.queries import packing_plan, read_corpus_table, training_labels
from spendlens.llm.secret_scan import redact_secrets
from spendlens.session import default_settings
from spendlens.storage import save_table, temporary_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Executors allocate Arrow batches for Python off-heap and retain that memory across stages.
# The operators process one chunk at a time, so larger batches have no benefit.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that exceeds this limit, so leave headroom in the chunk for that row.
MAX_BATCH_BYTES = CHUNK_BYTES * 7 // 8


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Wrap a stage to cap Arrow batches at one chunk, unless the session already sets a limit.

    The setting is not restored, because the stage is evaluated lazily when the caller writes its output.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
        if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
            spark.conf.set(ARROW_BATCH_BYTES_KEY, str(MAX_BATCH_BYTES))
        return stage(spark, docs, corpus_dir)

    return wrapper


@_with_arrow_batch_limit
def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``corpus_dir``."""
    return drop_low_quality(
        docs, fit_quality_model(docs, training_labels(spark, corpus_dir))
    )


@_with_arrow_batch_limit
def deduplicate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


@_with_arrow_batch_limit
def remove_benchmark(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents contaminated by the corpus benchmark and remove isolated matching passages from the rest."""
    return _refresh_char_count(
        decontaminate(docs, read_corpus_table(spark, corpus_dir, "benchmark"))
    )


@_with_arrow_batch_limit
def remove_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped."""
    return _refresh_char_count(redact_secrets(docs))


@_with_arrow_batch_limit
def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Assign each document segment a position in a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_benchmark),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the documents in ``corpus_dir`` and return the packing plan for those that remain.

    The cleaned documents are saved in the shared directory alongside the plan, which references their tokens.
    The session configuration is left unchanged.
    """
    docs = read_corpus_table(spark, corpus_dir, "documents")
    with default_settings(
        spark, {ARROW_BATCH_BYTES_KEY: str(MAX_BATCH_BYTES)}
    ), temporary_tables(spark, "corpus") as save:
        for _, stage in STAGES[:-2]:
            docs = save(stage(spark, docs, corpus_dir))
        for name, stage in STAGES[-2:]:
            docs = save_table(stage(spark, docs, corpus_dir), name)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, after a stage has modified the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
