"""Build validity periods (SCD Type 2) from timestamped observations of a value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.ordered import BLOCK_COLUMN, assign_sorted_blocks


def build_validity_periods(
    observations: DataFrame, key: str, time_column: str, value_column: str
) -> DataFrame:
    """Return one row per run of consecutive equal values for each key.

    The output has the key, ``version``, the value, ``valid_from``, ``valid_to`` and ``is_current``.

    ``observations`` must have no nulls and one row per key and timestamp. Runs are detected within sorted
    blocks and then merged across block boundaries, so a skewed key is spread over multiple tasks.
    """
    block_window = Window.partitionBy(key, BLOCK_COLUMN).orderBy(time_column)
    runs = (
        assign_sorted_blocks(
            observations.select(key, time_column, value_column), [key, time_column]
        )
        .withColumn(
            "_repeats",
            F.lag(value_column).over(block_window).eqNullSafe(F.col(value_column)),
        )
        .filter(~F.col("_repeats"))
        .withColumns(
            {
                "_run": F.row_number().over(block_window),
                "_until": F.lead(time_column).over(block_window),
            }
        )
    )

    is_first_run = F.col("_run") == 1
    is_last_run = F.col("_until").isNull()
    key_window = Window.partitionBy(key).orderBy(BLOCK_COLUMN)
    later_blocks_window = (
        Window.partitionBy(key)
        .orderBy(F.desc(BLOCK_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("_continued")
    first_change = F.when(is_continuation, F.col("_first_until")).otherwise(
        F.col("_first_time")
    )
    block_boundaries = (
        runs.groupBy(key, BLOCK_COLUMN)
        .agg(
            F.count("*").alias("_runs"),
            F.min(time_column).alias("_first_time"),
            F.min("_until").alias("_first_until"),
            F.max(F.when(is_first_run, F.col(value_column))).alias("_first_value"),
            F.max(F.when(is_last_run, F.col(value_column))).alias("_last_value"),
        )
        .withColumn(
            "_continued",
            F.lag("_last_value").over(key_window).eqNullSafe(F.col("_first_value")),
        )
        .select(
            key,
            BLOCK_COLUMN,
            is_continuation,
            (
                F.sum(F.col("_runs") - is_continuation.cast("int")).over(key_window)
                - F.col("_runs")
            ).alias("_offset"),
            F.min(first_change).over(later_blocks_window).alias("_next_change"),
        )
    )

    valid_to = F.coalesce("_until", "_next_change")
    return (
        runs.join(block_boundaries, [key, BLOCK_COLUMN])
        .filter(~(is_continuation & is_first_run))
        .select(
            key,
            (F.col("_offset") + F.col("_run")).cast("int").alias("version"),
            value_column,
            F.col(time_column).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
