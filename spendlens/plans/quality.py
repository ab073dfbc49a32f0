"""Queries on data quality at each pipeline stage, and on the audit trail."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens.analytics import facets, profiles, quality, summaries, terms
from spendlens.jobs.transform import DECIDING_COLUMNS, to_orders
from spendlens.plans.data_folder import (
    AS_OF,
    read_lines,
    read_orders,
    read_table,
    save_result,
)
from spendlens.schema import FLAG_INPUTS, LINEAGE_COLUMNS, SOURCE_COLUMNS
from spendlens.storage import checkpoint


def _read_quality_view(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    return facets.select_orders(
        read_orders(spark, data_dir, today),
        facets.DEFAULT_SELECTION.without_exclusions(),
    )


def flag_rates(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Return the count and rate of each quality flag for each saved dashboard filter set."""
    orders = read_orders(spark, data_dir, today)
    return quality.flag_rates(
        orders,
        read_table(spark, data_dir, "filter_sets"),
        facets.find_all_null_facets(orders),
    )


def flag_trend(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Return the monthly count of each quality flag."""
    return quality.flag_trend(_read_quality_view(spark, data_dir, today))


def anomaly_rows(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Return the first 100 flagged orders per quality flag for the anomaly explorer."""
    return quality.anomaly_rows(_read_quality_view(spark, data_dir, today))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent load attempts."""
    return quality.recent_runs(read_table(spark, data_dir, "load_log"))


def reconcile_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the load log with the order table to find rows that were stored but not logged."""
    load_log = read_table(spark, data_dir, "load_log")
    return quality.reconcile_load_log(
        load_log, read_table(spark, data_dir, "stored_orders")
    )


def flag_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's flag rates with those of the previous 20 loads to detect low-quality exports."""
    return quality.flag_rate_drift(read_table(spark, data_dir, "quality_flags"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column (type, nulls, distinct values, sample value) and also save the result as CSV."""
    staged_orders = read_table(spark, data_dir, "staged_orders")
    profile = checkpoint(
        profiles.column_profile(
            staged_orders, "staged_id", SOURCE_COLUMNS + LINEAGE_COLUMNS
        )
    )
    save_result(profile, "column_profile", "csv")
    return profile


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lightweight profile of the raw lines: exact null counts and approximate distinct counts."""
    return profiles.profile_columns(
        read_table(spark, data_dir, "export_lines"), SOURCE_COLUMNS
    )


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each extraction's records, parties, date range, spend and status counts."""
    return summaries.extract_summary(read_lines(spark, data_dir))


def transform_summary(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Summarise the transformed orders: count, spend, years, top departments, value tiers and flags."""
    summary_columns = ("delivery_department", *FLAG_INPUTS)
    lines = read_table(spark, data_dir, "export_lines").select(
        "line_id", *DECIDING_COLUMNS, *summary_columns
    )
    return summaries.transform_summary(to_orders(lines, today))


def parse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date and number parse failures, and how often each spec is extracted."""
    return summaries.parse_metrics(read_lines(spark, data_dir))


def row_funnel(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Count each export's lines by outcome: flagged, filtered out, duplicate or retained."""
    return summaries.row_funnel(read_lines(spark, data_dir), today)


def unlisted_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming categories, processor brands and description labels missing from the reference lists."""
    return terms.find_unknown_terms(read_table(spark, data_dir, "export_lines"))
