"""Ranks, running totals and exact quantiles that never put a whole table or group in one task.

A window function sends all rows of its partition to one task. These operators instead split the
sorted rows into evenly sized blocks, compute within each block, and combine the results using one
summary row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.literals import collection_literal
from spendlens.storage import checkpoint

BLOCK_COLUMN = "_block"
TRAILING_BLOCK_ROWS = 100_000

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def assign_sorted_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows evenly by ``order_by`` and add the partition id as ``_block``.

    Range boundaries are sampled, so the result is checkpointed to ensure that all readers and any
    retried task see the same blocks.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order_by``, as the bigint column ``output_column``."""
    local_row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK) + 1
    blocks = checkpoint(
        df.orderBy(*order_by).withColumns(
            {BLOCK_COLUMN: F.spark_partition_id(), output_column: local_row_number}
        )
    )
    # Safe to collect: one count per shuffle partition, regardless of table size.
    block_sizes = dict(blocks.groupBy(BLOCK_COLUMN).count().collect())
    block_offsets = [0]
    for block in range(max(block_sizes, default=0)):
        block_offsets.append(block_offsets[-1] + block_sizes.get(block, 0))
    offset_array = collection_literal(block_offsets, "array<bigint>")
    return blocks.withColumn(
        output_column, F.col(output_column) + offset_array[F.col(BLOCK_COLUMN)]
    ).drop(BLOCK_COLUMN)


def add_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, value_column: str
) -> DataFrame:
    """Add ``running_total`` (ordered by ``order_by``) and ``group_total`` of ``value_column`` per non-null key."""
    blocks = assign_sorted_blocks(df, [*keys, order_by])
    running_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(F.sum(value_column).alias("_in_block"))
        .select(
            *keys,
            BLOCK_COLUMN,
            (F.sum("_in_block").over(running_window) - F.col("_in_block")).alias(
                "_carried"
            ),
            F.sum("_in_block").over(group_window).alias("group_total"),
        )
    )
    block_running_total = F.sum(value_column).over(
        Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(order_by)
    )
    return (
        blocks.join(block_offsets, [*keys, BLOCK_COLUMN])
        .withColumn("running_total", F.col("_carried") + block_running_total)
        .drop(BLOCK_COLUMN, "_carried")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``value_count`` and the named quantiles of the non-null values, per non-null key.

    Quantile ``q`` of ``n`` values lies at position ``q * (n - 1)``, interpolated linearly. Unlike
    Spark's ``percentile``, this does not hold the values of a group in one task's memory.
    """
    counts = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("_copies"))
    )
    running_count = F.col("running_total")

    def get_value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (running_count - F.col("_copies") <= position)
                & (position < running_count),
                F.col(value_column),
            )
        )

    def interpolate_quantile(fraction: float) -> Column:
        position = (F.col("group_total") - 1) * F.lit(Decimal(str(fraction)))
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    return (
        add_running_total(counts, keys, value_column, "_copies")
        .groupBy(*keys)
        .agg(
            F.max("group_total").alias("value_count"),
            *(
                interpolate_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            ),
        )
    )


def add_trailing_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column | str],
    length: int,
    block_size: int = TRAILING_BLOCK_ROWS,
) -> DataFrame:
    """Add the named ``sums`` over a trailing window of up to ``length`` preceding rows; null for the first row.

    The last ``length`` rows of each block are copied into the next, so blocks are independent.
    """
    block_size = max(block_size, length)
    source_block = F.floor(F.col("_number") / block_size)
    last_target_block = F.floor((F.col("_number") + length) / block_size)
    trailing_window = (
        Window.partitionBy(BLOCK_COLUMN).orderBy("_number").rowsBetween(-length, -1)
    )
    return (
        add_global_row_number(df, order_by, "_number")
        .withColumn(
            BLOCK_COLUMN, F.explode(F.sequence(source_block, last_target_block))
        )
        .withColumns(
            {name: F.sum(column).over(trailing_window) for name, column in sums.items()}
        )
        .filter(F.col(BLOCK_COLUMN) == source_block)
        .drop(BLOCK_COLUMN, "_number")
    )
