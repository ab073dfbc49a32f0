"""Write a corpus as binary token shards, pre-shuffled for training.

Documents are partitioned by a keyed hash into streams of roughly equal size. Each task tokenises one
stream and packs it into sequences. Per-stream counts give every sequence a global id, which a keyed
permutation maps to its output slot. Each range of slots is one partition and one shard, so no
sampling or global sort is needed. The same documents and key always produce byte-identical output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from spendlens.llm.batches import (
    iter_batch_chunks,
    map_batches,
    total_text_bytes,
    text_of,
)
from spendlens.llm.permutation import FeistelPermutation
from spendlens.llm.shard_files import (
    INDEX_FOLDER,
    ShardLayout,
    new_file,
    shard_name,
    write_layout,
)
from spendlens.llm.tokens import encode_texts, vocabulary_size
from spendlens.operators.joins import broadcast_if_small
from spendlens.storage import exists, is_empty_folder, qualify_path, temporary_tables

_SEQUENCE_SCHEMA = "number bigint, n_tokens bigint, doc_ids array<bigint>, ids binary"
_INDEX_SCHEMA = """slot bigint, sequence_id bigint, shard bigint, byte_offset bigint, n_tokens bigint, doc_ids array<bigint>,
    ids_crc32 bigint"""


@dataclass(frozen=True)
class ShardingConfig:
    """Size settings for a tokenised corpus. Increase the last three for very large corpora."""

    sequence_length: int = 2048
    sequences_per_shard: int = 4096
    stream_bytes: int = 16 << 20  # target bytes of text tokenised per task
    waves: int = (
        4  # number of write rounds; each shuffles only the tokens of its own shards
    )


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    key: str = "0",
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Write the shards and their index to ``folder``, which must be new or empty, and return the index.

    ``tokenizer`` is the path of a ``tokenizers`` file. Every document is terminated by ``end_id`` and may
    span sequence boundaries. Only the last sequence of each stream is padded, with ``end_id``.
    The index has one row per sequence: ``slot``, ``sequence_id`` (its position before the permutation),
    ``shard``, ``byte_offset``, ``n_tokens`` (excluding padding), ``doc_ids`` (its source documents) and
    ``ids_crc32`` (the checksum of its bytes).

    A null or empty text is encoded as just ``end_id``. Every row is treated as a document, even if its
    id is null or duplicated. Empty input produces a layout with no shards.
    """
    spark = docs.sparkSession
    if exists(spark, folder) and not is_empty_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    qualified_path = qualify_path(spark, folder)
    index_path = f"{folder}/{INDEX_FOLDER}"
    dtype = "<u2" if max(vocabulary_size(tokenizer) - 1, end_id) < 2**16 else "<u4"
    pack = partial(
        _split_stream_into_sequences,
        tokenizer=tokenizer,
        end_id=end_id,
        length=sharding.sequence_length,
        dtype=dtype,
    )

    with temporary_tables(spark, "training-order") as materialize:
        streams = _partition_into_streams(docs, key, sharding.stream_bytes)
        sequences, n_sequences = _assign_sequence_ids(
            materialize(
                map_batches(streams, pack, _SEQUENCE_SCHEMA).withColumn(
                    "stream", F.spark_partition_id()
                )
            )
        )
        layout = ShardLayout(
            n_sequences,
            sharding.sequence_length,
            sharding.sequences_per_shard,
            dtype,
            end_id,
            key,
        )
        slotted = _with_slots(sequences, layout)
        shards_per_wave = max(math.ceil(layout.shards / sharding.waves), 1)
        waves = [
            range(layout.shards)[start : start + shards_per_wave]
            for start in range(0, layout.shards, shards_per_wave)
        ]
        index_parts = [
            materialize(_write_shards(slotted, qualified_path, shards))
            for shards in waves
        ]
        reduce(
            DataFrame.union, index_parts or [spark.createDataFrame([], _INDEX_SCHEMA)]
        ).write.parquet(index_path)
    write_layout(qualified_path, layout)
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_path)


def _partition_into_streams(docs: DataFrame, key: str, stream_bytes: int) -> DataFrame:
    """Repartition into one partition per stream, in an order that depends only on the documents and the key."""
    n_streams = max(math.ceil(total_text_bytes(docs) / stream_bytes), 1)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text"))
    hashed = texts.withColumn("draw", F.xxhash64(F.lit(key), "doc_id", "text"))
    streams = hashed.repartitionById(
        n_streams, F.pmod("draw", F.lit(n_streams)).cast("int")
    )
    return streams.sortWithinPartitions("draw", "doc_id").drop("draw")


def _split_stream_into_sequences(
    batches: Iterator[pa.RecordBatch],
    tokenizer: str,
    end_id: int,
    length: int,
    dtype: str,
) -> Iterator[pa.RecordBatch]:
    """Tokenise one stream into fixed-length sequences, buffering less than one sequence between chunks."""
    tokens = np.empty(0, dtype)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.empty(0, np.int64)
    n_emitted = 0
    for chunk in chain(iter_batch_chunks(batches), [None]):
        if chunk is None:
            tokens = np.append(tokens, np.full(-len(tokens) % length, end_id, dtype))
        else:
            new_tokens, offsets = encode_texts(chunk["text"], tokenizer, end_id)
            doc_ends = np.append(doc_ends, len(tokens) + offsets[1:])
            doc_ids = pa.concat_arrays([doc_ids, chunk["doc_id"]])
            tokens = np.append(tokens, new_tokens.astype(dtype))
        if n_sequences := len(tokens) // length:
            bounds = np.arange(n_sequences + 1) * length
            ends = np.minimum(bounds[1:], doc_ends[-1])
            first_docs = np.searchsorted(doc_ends, bounds, "right")
            doc_counts = np.searchsorted(doc_ends, ends) - first_docs[:-1] + 1
            yield pa.record_batch(
                {
                    "number": n_emitted + np.arange(n_sequences),
                    "n_tokens": ends - bounds[:-1],
                    "doc_ids": to_lists(
                        doc_ids.take(concat_ranges(first_docs[:-1], doc_counts)),
                        lengths_to_offsets(doc_counts),
                    ),
                    "ids": to_binary(tokens, bounds),
                }
            )
            tokens = tokens[bounds[-1] :]
            doc_ids = doc_ids[first_docs[-1] :]
            doc_ends = doc_ends[first_docs[-1] :] - bounds[-1]
            n_emitted += n_sequences


def _assign_sequence_ids(sequences: DataFrame) -> tuple[DataFrame, int]:
    """Add a global ``sequence_id`` from per-stream counts; return the result and the total sequence count."""
    sizes = sequences.groupBy("stream").count().toArrow().sort_by("stream")
    offsets = lengths_to_offsets(sizes["count"].to_numpy())
    stream_offsets = sequences.sparkSession.createDataFrame(
        pa.table({"stream": sizes["stream"], "first": offsets[:-1]})
    )
    joined = sequences.join(broadcast_if_small(stream_offsets, len(sizes)), "stream")
    return joined.withColumn("sequence_id", F.col("first") + F.col("number")), int(
        offsets[-1]
    )


def _with_slots(sequences: DataFrame, layout: ShardLayout) -> DataFrame:
    permutation = FeistelPermutation(layout.sequences, layout.key)

    def permute(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequence_ids.to_numpy()))

    slot = F.col("slot")
    return sequences.withColumn(
        "slot", F.arrow_udf(permute, "bigint").asNondeterministic()("sequence_id")
    ).select(
        slot,
        "sequence_id",
        F.floor(slot / layout.sequences_per_shard).alias("shard"),
        (slot % layout.sequences_per_shard * layout.stride).alias("byte_offset"),
        "n_tokens",
        "doc_ids",
        "ids",
    )


def _write_shards(slotted: DataFrame, folder: str, shards: range) -> DataFrame:
    """Return the index rows for a range of shards. Evaluating them writes the shard files, one per task."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        with new_file(
            folder, shard_name(first_batch["shard"][0].as_py())
        ) as shard_file:
            for batch in chain([first_batch], batches):
                shard_file.write(from_binary(batch["ids"])[0])
                yield batch.drop_columns("ids")

    wave_sequences = slotted.filter(
        F.col("shard").between(shards[0], shards[-1])
    ).withColumn("ids_crc32", F.crc32("ids"))
    partitioned = wave_sequences.repartitionById(
        len(shards), (F.col("shard") - shards[0]).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("slot"), write_partition, _INDEX_SCHEMA
    )
