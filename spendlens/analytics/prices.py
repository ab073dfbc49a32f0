"""Unit price analytics: distributions per category, outliers per product, and trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import month_index, format_month_index
from spendlens.functions.money import mean, ratio
from spendlens.operators.filters import filter_active_orders, having
from spendlens.operators.joins import join_lookup
from spendlens.operators.ordered import exact_quantiles
from spendlens.schema import AMOUNT_TYPE

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Maximum rank error of an approximate quantile, as a fraction of its group's order count.
QUANTILE_RANK_ERROR = 0.0005


def _filter_priced_orders(orders: DataFrame) -> DataFrame:
    return filter_active_orders(orders).filter(F.col("unit_price_pen") > 0)


def estimated_price_range(orders: DataFrame) -> DataFrame:
    """Return the exact min and max and approximate quantiles of active orders' unit prices per category and year.

    Each quantile is an observed price, up to the sketch's 15 digits of precision.
    """
    price = F.col("unit_price_pen")
    min_price, max_price = F.min(price), F.max(price)
    approx_quantiles = F.percentile_approx(
        price.cast("double"),
        list(PRICE_QUANTILES.values()),
        round(1 / QUANTILE_RANK_ERROR),
    )
    quantiles = [
        F.greatest(
            F.least(approx_quantiles[index].try_cast(AMOUNT_TYPE), max_price), min_price
        ).alias(name)
        for index, name in enumerate(PRICE_QUANTILES)
    ]
    return (
        having(_filter_priced_orders(orders), "category", "published_date")
        .groupBy("category", "order_year")
        .agg(
            F.count("*").alias("order_count"),
            min_price.alias("min_price"),
            *quantiles,
            max_price.alias("max_price"),
        )
    )


def price_outliers(orders: DataFrame, min_peers: int = 5, factor: int = 2) -> DataFrame:
    """Return active orders priced more than ``factor`` times above or below the median for their part number."""
    priced_orders = having(_filter_priced_orders(orders), "part_number").select(
        "order_id", "part_number", "supplier_ruc", "entity_ruc", "unit_price_pen"
    )
    medians = exact_quantiles(
        priced_orders, ["part_number"], "unit_price_pen", {"median": 0.5}
    )
    price = F.col("unit_price_pen")
    median = F.col("median")
    return (
        join_lookup(
            priced_orders,
            medians.filter(F.col("value_count") >= min_peers),
            ["part_number"],
        )
        .filter((price > median * factor) | (price * factor < median))
        .select(
            *priced_orders.columns,
            F.col("value_count").alias("peer_count"),
            median.cast("double").alias("median_price"),
            ratio(price, median).alias("price_ratio"),
        )
    )


def price_index(orders: DataFrame) -> DataFrame:
    """Compute a chained monthly price index from products purchased in two consecutive months.

    A product's monthly price is its exact median, and ``price_change`` is the geometric mean of the
    products' price ratios. The index starts at 100 and is carried forward through months with no matches.
    ``mix_change`` is the residual change in the mean price, attributable to shifts in the product mix.
    """
    priced_orders = having(
        _filter_priced_orders(orders), "part_number", "published_date"
    ).select(
        "part_number",
        month_index(F.col("published_date")).alias("index"),
        "unit_price_pen",
    )
    # Window partitions stay small: one row per calendar month, either per product or overall.
    prev_month_window = (
        Window.partitionBy("part_number").orderBy("index").rangeBetween(-1, -1)
    )
    month_window = Window.orderBy("index")
    median = F.col("median")
    log_change = F.col("log_change")
    avg_price = F.col("avg_unit_price")
    monthly_changes = (
        exact_quantiles(
            priced_orders, ["part_number", "index"], "unit_price_pen", {"median": 0.5}
        )
        .withColumn(
            "log_change", F.log(ratio(median, F.max(median).over(prev_month_window)))
        )
        .groupBy("index")
        .agg(F.count("*"), F.count(log_change), F.avg(log_change))
        .toDF("index", "article_count", "matched_count", "log_change")
    )
    monthly_averages = priced_orders.groupBy("index").agg(
        mean("unit_price_pen").alias("avg_unit_price")
    )
    return monthly_changes.join(monthly_averages, "index").select(
        format_month_index(F.col("index")).alias("month"),
        *("article_count", "matched_count"),
        F.exp(log_change).alias("price_change"),
        (
            100 * F.exp(F.coalesce(F.sum(log_change).over(month_window), F.lit(0.0)))
        ).alias("price_index"),
        avg_price,
        (avg_price / F.lag(avg_price).over(month_window) / F.exp(log_change)).alias(
            "mix_change"
        ),
    )
