"""Analytics on the data that warehouse deduplication drops: later order versions and additional deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import utc_clock, year_month
from spendlens.functions.money import total
from spendlens.functions.orders import is_cancelled
from spendlens.operators.dedup import (
    get_batch_order_columns,
    top_n_per_key,
    deduplicate_lines,
    keep_latest_versions,
    get_position_column,
)
from spendlens.operators.filters import filter_active_orders, having
from spendlens.operators.periods import build_validity_periods
from spendlens.schema import AMOUNT_TYPE, TOTAL_TYPE


def status_history(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Build validity periods for each order's statuses, each starting when the status was first extracted.

    If versions share an extraction time, the last staged one is used; staged versions override the stored one.
    """
    columns = ["order_id", "_extracted_at", "order_status"]
    versions = staged.select(
        *columns, F.col(get_position_column(staged)).alias("position")
    ).unionByName(stored.select(*columns), allowMissingColumns=True)
    deduplicated = top_n_per_key(
        having(versions, *columns),
        ["order_id", "_extracted_at"],
        [F.desc_nulls_last("position")],
    )
    return build_validity_periods(deduplicated, *columns)


def missed_cancellations(orders: DataFrame, staged: DataFrame) -> DataFrame:
    """Find active stored orders whose latest staged version is cancelled and newer than the stored one."""
    cancellations = (
        keep_latest_versions(having(staged, "order_id"))
        .filter(is_cancelled(F.col("order_status")))
        .select(
            "order_id",
            F.col("order_status").alias("new_status"),
            F.col("_extracted_at").alias("seen_at"),
        )
    )
    return (
        filter_active_orders(orders)
        .join(cancellations, "order_id")
        .filter(
            F.col("_extracted_at").isNull()
            | (F.col("seen_at") > F.col("_extracted_at"))
        )
        .withColumnRenamed("order_status", "stored_status")
        .select(
            "order_id",
            "stored_status",
            "new_status",
            "seen_at",
            "supplier_name",
            "entity_name",
            "subtotal_pen",
        )
    )


def spend_restatements(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each month's active order count and spend, with deltas, as of every UTC month end where either changed.

    Each month end uses an order's latest version to date, preferring the stored one on ties.
    Each such version adds its values and reverses the previous version's, which avoids building monthly
    snapshots. Both windows hold at most one row per calendar month, regardless of the number of versions.
    """
    columns = [
        "order_id",
        "order_status",
        "published_date",
        "subtotal_pen",
        "_extracted_at",
        "_source_file",
    ]
    staged_versions = staged.select(
        *columns, F.col(get_position_column(staged)).alias("position")
    )
    versions = stored.select(*columns, F.lit(True).alias("is_stored")).unionByName(
        staged_versions, allowMissingColumns=True
    )
    dated_versions = having(versions, "order_id", "_extracted_at").withColumn(
        "as_of_month", year_month(utc_clock(F.col("_extracted_at")))
    )
    precedence = [
        F.desc(name)
        for name in ("_extracted_at", "is_stored", "_source_file", "position")
    ]
    superseded_in = F.lead("as_of_month").over(
        Window.partitionBy("order_id").orderBy("as_of_month")
    )
    deltas = F.stack(
        F.lit(2), "as_of_month", F.lit(1), "superseded_in", F.lit(-1)
    ).alias("as_of_month", "sign")
    spend = F.col("subtotal_pen")
    cumulative_window = Window.partitionBy("month").orderBy("as_of_month")
    return (
        top_n_per_key(dated_versions, ["order_id", "as_of_month"], precedence)
        .withColumn("superseded_in", superseded_in)
        .filter(
            F.col("published_date").isNotNull()
            & (spend != 0)
            & ~is_cancelled(F.col("order_status"))
        )
        .select(year_month(F.col("published_date")).alias("month"), spend, deltas)
        .transform(having, "as_of_month")
        .groupBy("month", "as_of_month")
        .agg(
            F.sum("sign").alias("count_change"),
            total(spend * F.col("sign")).alias("spend_change"),
        )
        .filter((F.col("count_change") != 0) | (F.col("spend_change") != 0))
        .select(
            *("month", "as_of_month"),
            F.sum("count_change").over(cumulative_window).alias("order_count"),
            F.sum("spend_change")
            .over(cumulative_window)
            .cast(TOTAL_TYPE)
            .alias("total_spend"),
            *("count_change", "spend_change"),
        )
    )


def multi_delivery_totals(lines: DataFrame) -> DataFrame:
    """Return orders with multiple deliveries in their first batch, and the spend lost by keeping only the last line.

    ``lines`` must be cleaned and filtered. Repeated deliveries are deduplicated, keeping the last line.
    """
    position_column = get_position_column(lines)
    batch_columns = get_batch_order_columns(lines)
    deliveries = deduplicate_lines(
        having(lines, "order_id"), ["order_id", *batch_columns, "delivery_number"]
    )
    batch_totals = (
        deliveries.fillna(0, ["delivery_quantity", "subtotal_pen"])
        .groupBy("order_id", *batch_columns)
        .agg(
            F.count("*").alias("delivery_count"),
            F.sum("delivery_quantity").alias("total_quantity"),
            total().alias("total_subtotal"),
            F.max_by("subtotal_pen", position_column)
            .cast(AMOUNT_TYPE)
            .alias("kept_subtotal"),
        )
    )
    return (
        top_n_per_key(batch_totals, ["order_id"], batch_columns)
        .filter(F.col("delivery_count") >= 2)
        .withColumn(
            "omitted_subtotal",
            (F.col("total_subtotal") - F.col("kept_subtotal")).cast(TOTAL_TYPE),
        )
        .drop(*batch_columns)
    )
