"""Helpers for applying vectorized functions to a text column in size-limited chunks."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.arrays import from_binary, iter_row_slices

# Intermediate arrays use tens of times a chunk's size in memory. Row indices within a chunk fit in 16 bits.
CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 10_000

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def text_of(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to decide how to partition their work."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the lexicographically greatest text and dropping null IDs."""
    row_number_col = temp_column_name()
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    ranked_df = docs.filter(F.col("doc_id").isNotNull()).withColumn(
        row_number_col, F.row_number().over(window)
    )
    return ranked_df.filter(F.col(row_number_col) == 1).drop(row_number_col)


def iter_chunk_slices(array: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of a string or binary array of up to about ``max_bytes``. Values are never split."""
    return iter_row_slices(from_binary(array)[1], max_bytes, CHUNK_ROWS)


def make_chunked_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks, sized by the first input column."""
    _add_package_to_worker_path(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_chunk_slices(columns[0])
        ]
        release_memory()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package importable on local workers."""
    _add_package_to_worker_path(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply, schema)


def sum_over_partitions(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``func`` to each batch and return the element-wise sum of the resulting arrays.

    Partial sums are combined in a shuffle, so the driver collects one array regardless of the task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(func, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    sums = (
        map_batches(df, sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def iter_batch_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a partition's record batches into chunks, sized by the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"], max_bytes)
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, overwriting any of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. Clusters use ``--py-files``."""
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
