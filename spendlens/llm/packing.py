"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity.

The packing plan is computed once for the whole corpus from a histogram of piece lengths, and maps rank
ranges of each length to sequences. Pieces are ranked by a distributed sort, which handles skew even when
a third of them have the same length, and are then joined to the plan to get their positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
    to_struct,
)
from spendlens.llm.batches import make_chunked_udf, text_of, temp_column_name
from spendlens.llm.bin_packing import best_fit_decreasing, fix_dominant_bins
from spendlens.llm.tokens import encode_texts
from spendlens.operators.ordered import add_global_row_number
from spendlens.storage import temporary_tables

MAX_SEQUENCE_LENGTH = 2048

_PIECES_TYPE = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
_RUN_FIELDS = [
    "run_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
    "proven",
]


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result every ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian unsigned 32-bit
    integers. ``tokenizer`` is the path to a ``tokenizers`` file. A null or empty text yields one piece
    containing only ``end_id``. Every row is a separate document, even if its id is null or duplicated.
    """
    split_udf = make_chunked_udf(
        partial(_pieces, tokenizer=tokenizer, end_id=end_id, capacity=capacity),
        _PIECES_TYPE,
    )
    return docs.select("doc_id", split_udf(text_of()).alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack(
    pieces_df: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, given a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. ``dominant`` marks those fixed by the dominance
    reduction rather than by best fit. Rows of equal length are sorted by ``order_by``, so the result
    does not depend on the partitioning. A null or out-of-range length raises ``ValueError``.
    """
    spark = pieces_df.sparkSession
    with temporary_tables(spark, "packing") as save:
        staged_df = save(pieces_df.select(F.struct("*").alias("row")))
        histogram = _length_histogram(staged_df, capacity)
        ranked_df = add_global_row_number(
            staged_df, [F.col("row")[name] for name in ("length", *order_by)], "rank"
        )

    # The plan is safe to broadcast: its size is bounded by the capacity, not by the corpus size.
    plan_df = F.broadcast(spark.createDataFrame(_build_packing_plan(histogram)))
    length = F.col("row.length")
    rank = F.col("rank") - 1
    join_condition = (
        (length == F.col("run_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    rank_in_run = rank - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    placement_cols = {
        "sequence_id": F.col("first_sequence") + F.floor(rank_in_run / per_sequence),
        "offset": F.col("first_offset") + rank_in_run % per_sequence * length,
        "dominant": F.col("proven") == 1,
    }
    temp_col = temp_column_name()
    joined_df = ranked_df.join(plan_df, join_condition).select(
        "row.*",
        F.struct(*(placement_cols[name].alias(name) for name in placement_cols)).alias(
            temp_col
        ),
    )
    return joined_df.withColumns(
        {name: F.col(temp_col)[name] for name in placement_cols}
    ).drop(temp_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ordered ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    ).alias("ids")
    metadata_cols = [
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    ]
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", *metadata_cols, token_ids)
    )


def _pieces(texts: pa.Array, tokenizer: str, end_id: int, capacity: int) -> pa.Array:
    token_ids, offsets = encode_texts(texts, tokenizer, end_id)
    piece_counts = -(-np.diff(offsets) // capacity)
    piece_indices = concat_ranges(0, piece_counts)
    piece_offsets = np.append(
        np.repeat(offsets[:-1], piece_counts) + piece_indices * capacity, len(token_ids)
    )
    serialized_ids = to_binary(token_ids.astype("<u4", copy=False), piece_offsets)
    pieces = to_struct(
        piece=piece_indices.astype(np.int32),
        start=piece_indices * capacity,
        length=np.diff(piece_offsets),
        ids=serialized_ids,
    )
    return to_lists(pieces, lengths_to_offsets(piece_counts))


def _length_histogram(staged_df: DataFrame, capacity: int) -> np.ndarray:
    length = F.col("row.length")
    histogram = np.zeros(capacity + 1, np.int64)
    for piece_length, count in (
        staged_df.groupBy(F.when(length.between(1, capacity), length).otherwise(0))
        .count()
        .collect()
    ):
        histogram[piece_length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )
    return histogram


def _build_packing_plan(histogram: np.ndarray) -> pa.Table:
    """Map each rank range of the length-sorted pieces to its position in a group of sequences with the same layout."""
    dominant_bins, remaining_histogram = fix_dominant_bins(histogram)
    next_rank = lengths_to_offsets(histogram).tolist()
    sequence_id = 0
    runs = []
    for group_index, bins in enumerate(
        dominant_bins + best_fit_decreasing(remaining_histogram)
    ):
        offset = 0
        for length, per_sequence in bins.runs:
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * bins.count
            runs.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                    group_index < len(dominant_bins),
                )
            )
            offset += per_sequence * length
        sequence_id += bins.count
    return pa.table(
        dict(zip(_RUN_FIELDS, np.array(runs, np.int64).reshape(-1, len(_RUN_FIELDS)).T))
    )
