"""Spend report queries. They cover active orders only: those that have a value and are not cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.analytics.reports import REPORTS, combine_reports
from spendlens.jobs.reports import run_reports
from spendlens.jobs.transform import DECIDING_COLUMNS, to_orders
from spendlens.operators.enrichment import enrich
from spendlens.plans.data_folder import AS_OF, create_workspace, read_orders, read_table


def monthly_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, spend and mean order value per month."""
    return REPORTS["monthly_spend_trend"](read_orders(spark, data_dir))


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 suppliers by total order value, grouped by tax ID and name."""
    return REPORTS["top_suppliers"](read_orders(spark, data_dir))


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 public buyers by spend, grouped by tax ID and name."""
    return REPORTS["top_entities"](read_orders(spark, data_dir))


def spend_by_value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders and spend across the five value tiers."""
    return REPORTS["spend_by_value_tier"](read_orders(spark, data_dir))


def spend_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 delivery departments by spend, with their buyer counts."""
    return REPORTS["spend_by_department"](read_orders(spark, data_dir))


def top_products_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 computer models by spend, with their mean unit price."""
    return REPORTS["top_products_by_spend"](read_orders(spark, data_dir, specs=True))


def processor_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of orders and spend across processor brands."""
    return REPORTS["processor_brand_share"](read_orders(spark, data_dir, specs=True))


def run_spend_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job, and return the rows of all seven saved reports in a common schema."""
    orders = enrich(read_table(spark, data_dir, "stored_orders"), AS_OF)
    return combine_reports(run_reports(create_workspace(spark), orders))


def raw_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly spend report directly from raw lines, to preview it before loading."""
    report_columns = ("order_status", "published_date", "subtotal_pen")
    lines = read_table(spark, data_dir, "export_lines").select(
        "line_id", *DECIDING_COLUMNS, *report_columns
    )
    return REPORTS["monthly_spend_trend"](to_orders(lines, AS_OF))
