"""Detect purchasing patterns for audit review. Results are leads, not confirmed findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import VALUE_TIERS
from spendlens.functions.money import percent, total
from spendlens.operators.filters import aggregate_non_null_groups, filter_purchases
from spendlens.schema import TOTAL_TYPE

MEDIUM_ORDER_THRESHOLD = dict(VALUE_TIERS)["medium"]


def find_split_purchases(
    orders: DataFrame, threshold: int = MEDIUM_ORDER_THRESHOLD, window_days: int = 7
) -> DataFrame:
    """Find groups of orders that are each below ``threshold`` but whose rolling total reaches it.

    Orders are summed per buyer, supplier and category over the ``window_days`` ending on ``last_day``.
    Returns one row per group and order date on which the rolling total meets the threshold.
    """
    keys = ["entity_ruc", "supplier_ruc", "category"]
    # Orders are pre-aggregated by day, so even the largest window partition has at most one row per day.
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("last_day"))
        .rangeBetween(1 - window_days, 0)
    )
    small_orders = filter_purchases(orders).filter(F.col("subtotal_pen") < threshold)
    dated_orders = small_orders.withColumn(
        "last_day", F.col("published_date").cast("date")
    )
    return (
        aggregate_non_null_groups(
            dated_orders,
            [*keys, "last_day"],
            F.count("*").alias("orders"),
            total().alias("spend"),
        )
        .select(
            *keys,
            F.min("last_day").over(window).alias("first_day"),
            "last_day",
            F.sum("orders").over(window).alias("order_count"),
            F.sum("spend").over(window).cast(TOTAL_TYPE).alias("total_spend"),
        )
        .filter(F.col("total_spend") >= threshold)
    )


def supplier_dependence(orders: DataFrame) -> DataFrame:
    """Return each buyer's top supplier, identified by tax ID, and that supplier's share of the buyer's spend."""
    pair_spend = aggregate_non_null_groups(
        filter_purchases(orders), ["entity_ruc", "supplier_ruc"], total().alias("spend")
    )
    return pair_spend.groupBy("entity_ruc").agg(
        F.count("*").alias("supplier_count"),
        total("spend").alias("total_spend"),
        F.min_by("supplier_ruc", F.struct(-F.col("spend"), "supplier_ruc")).alias(
            "main_supplier_ruc"
        ),
        percent(F.max("spend"), total("spend")).alias("main_supplier_pct"),
    )
