"""Deduplication operators that select one row per order.

Batches are ordered by extraction time, then by when the file landed (if known), then by file name;
rows within a batch by their position in the file. Each input partition is deduplicated before the
shuffle, so even a skewed id shared by a third of all rows sends one row per partition to its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.schema import LANDED_AT
from spendlens.storage import parquet_bytes

# Columns that may hold a row's position in its source file, depending on the pipeline stage.
POSITION_COLUMNS = ("line_id", "line_no", "staged_id")

# Lines are over ten times larger in memory than in Parquet, so the target is far below the scan split size.
PARQUET_BYTES_PER_TASK = 8 * 1024 * 1024

# Up to this many columns, sorting lines in the scan task is cheaper than scanning them twice.
_MAX_NARROW_COLUMNS = 16


def get_position_column(df: DataFrame) -> str:
    """Return the name of the column that gives the file order within a batch."""
    for name in POSITION_COLUMNS:
        if name in df.columns:
            return name
    raise ValueError(
        f"Rows need one of the columns {', '.join(POSITION_COLUMNS)} to tell their file order"
    )


def get_batch_order_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that order its batches, most significant first."""
    return [
        name
        for name in ("_extracted_at", LANDED_AT, "_source_file")
        if name in df.columns
    ]


def with_position(df: DataFrame) -> DataFrame:
    """Add a position column that is stable across task retries, unless one already exists.

    It is based on the export's row number. Duplicate or missing numbers are ordered by a hash of the row.
    """
    if set(POSITION_COLUMNS) & set(df.columns):
        return df
    row_number = (
        F.col("row_number").try_cast("int")
        if "row_number" in df.columns
        else F.lit(None)
    )
    return df.withColumn(
        "line_no",
        F.coalesce(row_number, F.lit(0)).cast("bigint") * 2**31
        + F.pmod(F.hash("*"), 2**31),
    )


def get_arrival_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that sort ``df`` in arrival order, most significant first."""
    return [*get_batch_order_columns(df), get_position_column(df)]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int = 1,
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked by ``order_by``. Null is treated as a regular key value.

    Spark applies a limit of up to 1,000 rows on both sides of the shuffle (``WindowGroupLimit``).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def keep_first_versions(
    df: DataFrame, key: str | Sequence[str] = "order_id"
) -> DataFrame:
    """Return the earliest row per order by arrival. ``key`` may be a single column or a composite key."""
    return top_n_per_key(
        df, [key] if isinstance(key, str) else key, get_arrival_order_columns(df)
    )


def keep_latest_versions(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Return the latest row per order by arrival."""
    return top_n_per_key(
        df, [key], [F.desc(name) for name in get_arrival_order_columns(df)]
    )


def deduplicate_lines(
    lines: DataFrame, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Keep one line per key: its last line in the earliest batch that contains it. Lines are never summed.

    Large, wide tables are ranked on keys and positions alone, so that no scan task sorts full rows.
    Full rows are shuffled once, by key and position, which also spreads a hot key over all tasks.
    """
    order_by = [*get_batch_order_columns(lines), F.desc(get_position_column(lines))]
    if len(lines.columns) <= _MAX_NARROW_COLUMNS or not _is_large(lines):
        return top_n_per_key(lines, keys, order_by)
    # Wrapping the join key in a struct makes the comparison null-safe.
    join_key = F.struct(*dict.fromkeys([*keys, *get_arrival_order_columns(lines)]))
    selected_keys = top_n_per_key(lines, keys, order_by).select(join_key.alias("_line"))
    partitioned = _repartition_by_size(lines.withColumn("_line", join_key), ["_line"])
    # Deduplicate so that a line stored twice matches only once. A sort-merge join reuses that step's sort.
    return (
        top_n_per_key(partitioned, ["_line"], order_by)
        .join(selected_keys.hint("merge"), "_line")
        .drop("_line")
    )


def deduplicate_lines_with_counts(lines: DataFrame, key: str = "order_id") -> DataFrame:
    """Deduplicate like :func:`deduplicate_lines` and add ``lines_dropped``, the number removed per order."""
    precedence = F.struct(
        *get_batch_order_columns(lines), F.bitwise_not(get_position_column(lines))
    )
    values = F.struct(*(name for name in lines.columns if name != key))
    return (
        lines.groupBy(key)
        .agg(
            F.min_by(values, precedence).alias("kept"),
            (F.count("*") - 1).alias("lines_dropped"),
        )
        .select(key, "kept.*", "lines_dropped")
    )


def drop_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Deduplicate lines that differ only in position, keeping the last.

    Large tables are repartitioned before grouping: duplicates are rare, so partial aggregation in a scan task
    would hold nearly all of its input. Duplicates of a line go to one task, which holds one row for them.
    """
    position_column = get_position_column(lines)
    dedup_columns = [name for name in lines.columns if name != position_column]
    partitioned = (
        _repartition_by_size(lines, dedup_columns) if _is_large(lines) else lines
    )
    return (
        partitioned.groupBy(*dedup_columns)
        .agg(F.max(position_column).alias(position_column))
        .select(*lines.columns)
    )


def deduplicate(lines: DataFrame) -> DataFrame:
    """Keep one line per order, or drop exact duplicates if there is no ``order_id`` column."""
    return (
        deduplicate_lines(lines)
        if "order_id" in lines.columns
        else drop_exact_duplicates(lines)
    )


def _is_large(df: DataFrame) -> bool:
    return parquet_bytes(df) > PARQUET_BYTES_PER_TASK


def _repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with table size so each partition fits in a task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parquet_bytes(df) // PARQUET_BYTES_PER_TASK + 1, parallelism), *keys
    )
