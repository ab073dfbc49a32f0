"""Column profiling for any DataFrame with a flat schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import utc_clock
from spendlens.functions.money import sum_or_zero

# 2**15 buckets give a 0.6% standard error at 32 KB per sketch.
SKETCH_BITS = 15

_TIMESTAMP_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values, hashing first so empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )


def column_profile(
    df: DataFrame, sample_order: Column | str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute each column's data type, null count, exact distinct count and sample value in a single scan.

    The sample is the first non-null value by ``sample_order``. Aggregation runs in two stages, by
    column and value and then by column, so no single task processes an entire column.
    """
    dtypes = dict(df.select(*(columns or df.columns)).dtypes)
    column_names = list(dtypes)

    def cast_to_string(name: str) -> Column:
        return (
            utc_clock(F.col(name)) if dtypes[name] == "timestamp" else F.col(name)
        ).cast("string")

    unpivoted = df.withColumns({"_order": sample_order}).select(
        "_order",
        F.posexplode(F.array(*map(cast_to_string, column_names))).alias(
            "index", "value"
        ),
    )
    value_counts = unpivoted.groupBy("index", "value").agg(
        F.count("*").alias("copies"), F.min("_order").alias("first_seen")
    )
    column_indices = df.sparkSession.range(len(column_names), numPartitions=1).select(
        F.col("id").cast("int").alias("index")
    )

    value = F.col("value")
    dtype = F.lit(list(dtypes.values()))[F.col("index")]
    null_pct = F.try_divide(
        F.col("null_count").cast("decimal(18,0)") * 100,
        F.col("row_count").cast("decimal(18,0)"),
    )
    sample = F.when(
        dtype.startswith("timestamp"),
        F.substring("sample", 1, _TIMESTAMP_SECONDS_LENGTH),
    ).otherwise(F.col("sample"))
    return (
        value_counts.unionByName(column_indices, allowMissingColumns=True)
        .groupBy("index")
        .agg(
            sum_or_zero("copies").alias("row_count"),
            sum_or_zero(F.when(value.isNull(), F.col("copies"))).alias("null_count"),
            F.count(value).alias("unique_count"),
            F.min(F.when(value.isNotNull(), F.struct("first_seen", value)))[
                "value"
            ].alias("sample"),
        )
        .select(
            F.lit(column_names)[F.col("index")].alias("column"),
            dtype.alias("dtype"),
            "null_count",
            F.bround(null_pct, 2).cast("decimal(5,2)").alias("null_pct"),
            "unique_count",
            sample.alias("sample_value"),
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null counts and approximate distinct counts. Only fixed-size sketches are shuffled."""
    profiles = [
        F.struct(
            F.lit(name).alias("column"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("approx_unique"),
        )
        for name in columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
