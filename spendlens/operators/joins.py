"""Join and repartitioning helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tens of megabytes for narrow rows (an id and one or two numbers).
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(
    narrow_df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``max_rows``; otherwise fall back to a shuffle join."""
    return F.broadcast(narrow_df) if row_count <= max_rows else narrow_df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    never_null: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides come directly from
    a shuffle, which an aggregate already partitioned on the join keys does not. Null-safe keys are
    hashed differently, which forces another shuffle of that aggregate and enables the split.

    With ``never_null``, keys use plain equality, so data already partitioned on them is not reshuffled.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in key_aliases.items()]
    conditions = [
        left == right if never_null else left.eqNullSafe(right)
        for left, right in key_pairs
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step that multiplies the row count.

    An explicit partition count stops AQE from coalescing the partitions while they are still small.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
