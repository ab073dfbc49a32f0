"""The seven standard spend reports. All cover active orders and round amounts to two decimal places."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import round_to_cents, rounded_mean, rounded_quotient
from spendlens.operators.filters import filter_active_orders, aggregate_non_null_groups


def _spend_by(orders: DataFrame, keys: list[str], *measures: Column) -> DataFrame:
    """Aggregate order count and spend by ``keys``, dropping groups whose last key (the label) is null."""
    totals = [
        F.count("*").alias("order_count"),
        round_to_cents(F.sum("subtotal_pen")).alias("total_spend_pen"),
    ]
    return aggregate_non_null_groups(
        filter_active_orders(orders), keys, *totals, *measures, required=keys[-1:]
    )


def _mean_order_value() -> Column:
    return rounded_mean("subtotal_pen").alias("avg_order_value_pen")


def _with_share_of_orders(groups: DataFrame) -> DataFrame:
    # An unpartitioned window is safe here: there is one row per configured tier or processor brand.
    total_orders = F.sum("order_count").over(Window.partitionBy())
    share = rounded_quotient(F.col("order_count") * 100, total_orders, 1)
    return groups.withColumn("pct_of_orders", share.cast("decimal(4,1)"))


def spend_per_month(orders: DataFrame) -> DataFrame:
    """Aggregate spend by month."""
    return _spend_by(
        orders.withColumnRenamed("order_ym", "month"), ["month"], _mean_order_value()
    )


def spend_per_supplier(orders: DataFrame) -> DataFrame:
    """Aggregate order value by supplier. The same name under two tax ids counts as two suppliers."""
    suppliers = _spend_by(
        orders, ["supplier_ruc", "supplier_name"], _mean_order_value()
    )
    return suppliers.withColumnRenamed("total_spend_pen", "total_value_pen")


def spend_per_entity(orders: DataFrame) -> DataFrame:
    """Aggregate spend by public buyer."""
    return _spend_by(orders, ["entity_ruc", "entity_name"], _mean_order_value())


def spend_per_tier(orders: DataFrame) -> DataFrame:
    """Aggregate spend and share of orders by value tier."""
    return _with_share_of_orders(_spend_by(orders, ["value_tier"]))


def spend_per_department(orders: DataFrame) -> DataFrame:
    """Aggregate spend and distinct buyer count by delivery department."""
    return _spend_by(
        orders,
        ["delivery_department"],
        F.count_distinct("entity_name").alias("unique_entities"),
    )


def spend_per_model(orders: DataFrame) -> DataFrame:
    """Aggregate spend by category and model. The mean unit price is per order, not weighted by quantity."""
    mean_price = rounded_mean("unit_price_pen").alias("avg_unit_price_pen")
    return _spend_by(orders, ["product_category", "spec_model"], mean_price)


def spend_per_processor_brand(orders: DataFrame) -> DataFrame:
    """Aggregate spend and share of orders by processor brand."""
    return _with_share_of_orders(
        _spend_by(orders.withColumnRenamed("spec_processor_brand", "brand"), ["brand"])
    )


@dataclass(frozen=True)
class Report:
    """An aggregation with a sort order and optional row limit. Call it with the orders to run it.

    ``groups`` must return its key columns, then ``order_count``, the spend and one additional measure.
    Rows are sorted by ``ranked_by`` descending, if set, and then by the key columns.
    """

    groups: Callable[[DataFrame], DataFrame]
    ranked_by: str | None = "total_spend_pen"
    limit: int | None = None

    def __call__(self, orders: DataFrame) -> DataFrame:
        df = self.groups(orders)
        df = df.orderBy(*self.order(df))
        return df.limit(self.limit) if self.limit else df

    def order(self, df: DataFrame) -> list[Column]:
        ranking = [F.desc(self.ranked_by)] if self.ranked_by else []
        return [
            *ranking,
            *map(F.asc_nulls_last, df.columns[: df.columns.index("order_count")]),
        ]


REPORTS = {
    "monthly_spend_trend": Report(spend_per_month, ranked_by=None),
    "top_suppliers": Report(spend_per_supplier, ranked_by="total_value_pen", limit=10),
    "top_entities": Report(spend_per_entity, limit=10),
    "spend_by_value_tier": Report(spend_per_tier),
    "spend_by_department": Report(spend_per_department, limit=15),
    "top_products_by_spend": Report(spend_per_model, limit=10),
    "processor_brand_share": Report(spend_per_processor_brand, ranked_by="order_count"),
}


def combine_reports(
    results: Mapping[str, DataFrame], reports: Mapping[str, Report] = REPORTS
) -> DataFrame:
    """Union report results under a common schema, with each row's ``position`` within its report."""

    def to_common_schema(name: str, df: DataFrame) -> DataFrame:
        *details, label, order_count, spend, measure = df.columns
        # An unpartitioned window is safe here: a report is a top-N list or has one row per month, tier or brand.
        position = F.row_number().over(Window.orderBy(*reports[name].order(df)))
        return df.select(
            F.lit(name).alias("report"),
            position.alias("position"),
            F.col(label).alias("label"),
            (F.col(details[0]) if details else F.lit(None))
            .cast("string")
            .alias("detail"),
            order_count,
            F.col(spend).alias("total_spend_pen"),
            round_to_cents(F.col(measure)).alias("measure"),
        )

    return reduce(
        DataFrame.union, (to_common_schema(name, df) for name, df in results.items())
    )
