"""Trends in spend, supplier and buyer counts, and purchased hardware. All cover active orders only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.analytics.profiles import distinct_sketch
from spendlens.functions.dates import month_index, format_month_index
from spendlens.functions.money import percent, ratio, sum_or_zero, total
from spendlens.functions.sheets import gigabytes
from spendlens.operators.filters import (
    filter_active_orders,
    having,
    aggregate_non_null_groups,
)
from spendlens.schema import TOTAL_TYPE


def monthly_department_spend(orders: DataFrame) -> DataFrame:
    """Compute ``total_spend`` per delivery department and ``month_index``, omitting months without orders."""
    return (
        having(filter_active_orders(orders), "delivery_department", "published_date")
        .groupBy(
            "delivery_department",
            month_index(F.col("published_date")).alias("month_index"),
        )
        .agg(total().alias("total_spend"))
    )


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each department's monthly spend."""
    # Window partitions stay small: one row per calendar month, regardless of order volume.
    department_window = Window.partitionBy("delivery_department").orderBy("month_index")

    def sum_spend_between(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("total_spend").over(department_window.rangeBetween(start, end)),
            F.lit(0),
        ).cast(TOTAL_TYPE)

    def compute_growth_pct(baseline: Column) -> Column:
        return F.when(baseline > 0, percent(F.col("total_spend") - baseline, baseline))

    previous_month = sum_spend_between(-1, -1)
    previous_year = sum_spend_between(-12, -12)
    return monthly_department_spend(orders).select(
        "delivery_department",
        format_month_index(F.col("month_index")).alias("month"),
        "total_spend",
        previous_month.alias("previous_month_spend"),
        previous_year.alias("previous_year_spend"),
        compute_growth_pct(previous_month).alias("month_growth_pct"),
        compute_growth_pct(previous_year).alias("year_growth_pct"),
        sum_spend_between(-11, 0).alias("trailing_year_spend"),
    )


def _filter_delivered_orders(orders: DataFrame) -> DataFrame:
    return having(filter_active_orders(orders), "category", "published_date").filter(
        F.col("delivery_quantity") > 0
    )


def processor_share_trend(orders: DataFrame) -> DataFrame:
    """Compute each brand's share of units per category and quarter, and its quarter-over-quarter change."""
    # Window partitions stay small: a category has one row per quarter and configured brand.
    quarter_index = F.col("order_year") * 4 + F.col("order_quarter")

    def compute_share(quarters_back: int) -> Column:
        def sum_units(*keys: str) -> Column:
            quarter_window = (
                Window.partitionBy(*keys)
                .orderBy(quarter_index)
                .rangeBetween(-quarters_back, -quarters_back)
            )
            return F.sum("unit_count").over(quarter_window)

        category_units = sum_units("category")
        return percent(
            F.coalesce(sum_units("category", "brand"), F.lit(0)), category_units
        )

    return aggregate_non_null_groups(
        _filter_delivered_orders(orders).withColumnRenamed(
            "spec_processor_brand", "brand"
        ),
        ["category", "order_year", "order_quarter", "brand"],
        F.sum("delivery_quantity").alias("unit_count"),
        total().alias("total_spend"),
    ).withColumns(
        {
            "unit_share_pct": compute_share(0),
            "share_change": compute_share(0) - compute_share(1),
        }
    )


def capacity_trend(orders: DataFrame) -> DataFrame:
    """Compute units purchased per category and year, with their mean RAM and storage in gigabytes."""
    quantity = F.col("delivery_quantity")
    specs = ("ram", "storage")
    unit_counts = {
        spec: sum_or_zero(F.when(F.col(f"{spec}_gb").isNotNull(), quantity))
        for spec in specs
    }
    return (
        _filter_delivered_orders(orders)
        .groupBy("category", "order_year", "spec_ram", "spec_storage")
        .agg(F.sum(quantity).alias("delivery_quantity"))
        .withColumns({f"{spec}_gb": gigabytes(F.col(f"spec_{spec}")) for spec in specs})
        .groupBy("category", "order_year")
        .agg(
            F.sum(quantity).alias("unit_count"),
            *(unit_counts[spec].alias(f"{spec}_units") for spec in specs),
            *(
                ratio(F.sum(F.col(f"{spec}_gb") * quantity), unit_counts[spec]).alias(
                    f"avg_{spec}_gb"
                )
                for spec in specs
            ),
        )
    )


def estimated_party_counts(orders: DataFrame) -> DataFrame:
    """Estimate distinct supplier and buyer counts per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    """
    year, month = F.col("year"), F.col("order_ym")
    return (
        having(filter_active_orders(orders), "published_date")
        .groupBy(month)
        .agg(
            F.count("*").alias("orders"),
            distinct_sketch("supplier_name").alias("suppliers"),
            distinct_sketch("entity_name").alias("entities"),
        )
        .withColumn("year", F.substring(month, 1, 4))
        .rollup(year, month)
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("suppliers")).alias(
                "approx_suppliers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("entities")).alias("approx_entities"),
        )
        .select(
            F.when(month.isNotNull(), "month")
            .when(year.isNotNull(), "year")
            .otherwise("all")
            .alias("level"),
            F.coalesce(month, year, F.lit("all")).alias("period"),
            "order_count",
            "approx_suppliers",
            "approx_entities",
        )
    )
