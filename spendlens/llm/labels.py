"""Fold assignment and size-limited sampling of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.batches import deduplicate_by_id, text_of


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a row's ``doc_id`` belongs to ``fold``. The split is reproducible in any system with CRC-32."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id, label, text`` for at most ``max_examples`` labelled documents, sampled by a hash of the id.

    Labels other than 0 and 1, and labels for unknown documents, are ignored. An id labelled both 0 and 1 gets 1.
    Only the sampled ids are broadcast, so the label join does not shuffle the corpus text.
    """
    label = F.col(label_col).try_cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return deduplicate_by_id(
        docs.select("doc_id", text_of().alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
    )
