"""Build word shingle sets and count the shingles unique to each document."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from spendlens.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    to_binary,
    to_lists,
)
from spendlens.llm.batches import (
    iter_batch_chunks,
    make_chunked_udf,
    map_batches,
    total_text_bytes,
)
from spendlens.llm.words import Words

# Bytes of input text per shingle hash bucket, which bounds a task's memory.
BUCKET_TEXT_BYTES = 8 << 20

_SHARED_SENTINEL = 0xFFFF
_POSTINGS_SCHEMA = (
    "bucket int, chunk binary, keys binary, holders binary, roster binary"
)
_UNIQUE_POSTINGS_SCHEMA = "chunk binary, holders binary, roster binary"


def shingle_set(text: Column, width: int) -> Column:
    """Return the distinct 64-bit hashes of a non-null text's ``width``-word shingles, in deterministic order.

    Words are split on ASCII whitespace, with A to Z lowercased. A text under ``width`` words yields one shingle.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = Words.split(texts, lower=True).shingle_sets(width)
        return to_lists(hashes.view(np.int64), offsets)

    return make_chunked_udf(hash_shingles, "array<bigint>")(text)


def count_unique_shingles(
    docs: DataFrame, width: int, bucket_bytes: int = BUCKET_TEXT_BYTES
) -> DataFrame:
    """For each non-null ``doc_id, text`` row, return ``n_shingles`` and ``n_own``, a lower bound on those unique to it.

    Each chunk of documents emits one six-byte posting per distinct shingle, so even a shingle found in
    a third of the corpus costs one posting per chunk. A shingle is unique if it has a single posting from
    a single document. Postings use truncated hashes, whose rare collisions can only lower ``n_own``.
    """
    buckets = max(math.ceil(total_text_bytes(docs) / bucket_bytes), 1)
    postings = map_batches(
        docs, partial(_emit_postings, width=width, buckets=buckets), _POSTINGS_SCHEMA
    )
    # Assign the equal-sized buckets round-robin; hash partitioning would give some tasks several and others none.
    n_partitions = min(
        buckets, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    unique_postings = (
        postings.repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_filter_unique_postings, _UNIQUE_POSTINGS_SCHEMA)
    )
    return unique_postings.groupBy("chunk").applyInArrow(
        _count_unique_per_doc, "doc_id bigint, n_shingles bigint, n_own bigint"
    )


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk and bucket, plus a metadata row with the chunk's document ids and shingle counts."""
    for chunk in iter_batch_chunks(batches):
        hashes, offsets = Words.split(chunk["text"], lower=True).shingle_sets(width)
        entries = np.sort(
            hashes >> 16 << 16 | offsets_to_row_indices(offsets, np.uint64)
        )
        is_run_start = run_start_mask(entries >> 16)
        doc_indices = np.where(
            np.roll(is_run_start, -1), entries.astype(np.uint16), _SHARED_SENTINEL
        )[is_run_start]
        entries = entries[is_run_start]
        bucket_ids = ((entries >> 32) * buckets >> 32).astype(np.int32)
        bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
        bucket_offsets = np.append(bucket_starts, [len(entries), len(entries)])

        doc_metadata = np.append(chunk["doc_id"].to_numpy(), np.diff(offsets)).tobytes()
        # Derive the chunk id from its content so that a recomputed chunk is not confused with another.
        chunk_id = hashlib.blake2b(
            doc_metadata + entries.sum().tobytes(), digest_size=12
        ).digest()
        yield pa.record_batch(
            {
                "bucket": np.append(
                    bucket_ids[bucket_starts],
                    np.int32(int.from_bytes(chunk_id) % buckets),
                ),
                "chunk": pa.repeat(chunk_id, len(bucket_starts) + 1),
                "keys": to_binary((entries >> 16).astype(np.uint32), bucket_offsets),
                "holders": to_binary(doc_indices, bucket_offsets),
                "roster": pa.array(
                    [None] * len(bucket_starts) + [doc_metadata], pa.binary()
                ),
            }
        )


def _filter_unique_postings(postings: pa.Table) -> pa.Table:
    """Filter each row's postings to those whose shingle occurs in exactly one document."""
    (keys, offsets), (doc_indices, _) = from_binary(
        postings["keys"], np.uint32
    ), from_binary(postings["holders"], np.uint16)
    entries = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    is_run_start = run_start_mask(entries >> 32)
    is_unique = doc_indices != _SHARED_SENTINEL
    is_unique[
        entries[~(is_run_start & np.roll(is_run_start, -1))].astype(np.uint32)
    ] = False
    unique_postings = to_binary(
        doc_indices[is_unique], lengths_to_offsets(row_sums(is_unique, offsets))
    )
    return pa.table(
        {
            "chunk": postings["chunk"],
            "holders": unique_postings,
            "roster": postings["roster"],
        }
    )


def _count_unique_per_doc(unique_postings: pa.Table) -> pa.Table:
    doc_ids, shingle_counts = np.split(
        from_binary(unique_postings["roster"].drop_null()[:1], np.int64)[0], 2
    )
    unique_counts = np.bincount(
        from_binary(unique_postings["holders"], np.uint16)[0], minlength=len(doc_ids)
    )[: len(doc_ids)]
    return pa.table(
        {"doc_id": doc_ids, "n_shingles": shingle_counts, "n_own": unique_counts}
    )
