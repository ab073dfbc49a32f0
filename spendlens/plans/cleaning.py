"""Queries that clean extracted lines: the full transform job and its individual steps."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens import schema
from spendlens.analytics import versions
from spendlens.jobs.transform import run_transform
from spendlens.operators import cleaning, dedup, enrichment, filters
from spendlens.plans.data_folder import (
    AS_OF,
    create_workspace,
    read_lines,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)


def transform_orders(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Run the transform job and return one cleaned, enriched 48-column row per computer order."""
    return run_transform(
        create_workspace(spark), table_path(data_dir, "export_lines"), today=today
    ).orders


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's two day-first dates and derive calendar columns from the publication date."""
    parsed_lines = enrichment.add_calendar(
        cleaning.clean(read_lines(spark, data_dir), schema.DATE_COLUMNS)
    )
    return parsed_lines.select(
        "line_id", *schema.DATE_COLUMNS, *schema.CALENDAR_COLUMNS
    )


def parse_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's amounts, quantity, sequence numbers and tax ids into exact numeric types."""
    raw_numbers = read_lines(spark, data_dir).select(
        "line_id", *schema.WHOLE_NUMBER_COLUMNS, *schema.AMOUNT_COLUMNS
    )
    return cleaning.clean(raw_numbers)


def normalize_order_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and upper-case each line's free text so that variants of a value group together."""
    return cleaning.clean(
        read_lines(spark, data_dir).select("line_id", *schema.FREE_TEXT_COLUMNS)
    )


def flag_order_lines(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return each line's value tier, cancellation flag and five data quality flags."""
    cleaned = cleaning.clean(
        read_lines(spark, data_dir), ["order_status", *schema.FLAG_INPUTS]
    )
    enriched = enrichment.add_order_facts(cleaned, today)
    return enriched.select(
        "line_id", "value_tier", "is_cancelled", *schema.FLAG_COLUMNS
    )


def parse_product_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product category, processor, memory, storage and model from each line's description."""
    specs = enrichment.add_specs(read_lines(spark, data_dir))
    return specs.select(
        "line_id",
        "product_category",
        "spec_processor",
        "spec_ram",
        "spec_storage",
        "spec_model",
    )


def split_processor_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's processor, with its brand and SKU if the brand is recognized."""
    specs = enrichment.add_specs(read_lines(spark, data_dir))
    return specs.select(
        "line_id", "spec_processor", "spec_processor_brand", "spec_processor_sku"
    )


def filter_computing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines with a unit price and a computer category, and log how many each rule drops."""
    lines = read_table(spark, data_dir, "export_lines").select(
        "line_id", "order_id", "category", "unit_price_pen"
    )
    log.info(
        "Dropped %(price)d lines for their price and %(category)d for their category",
        filters.count_filter_outcomes(lines),
    )
    return cleaning.clean(filters.filter_priced_computer_lines(lines))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's last raw line from the earliest export containing it, with a count of dropped lines."""
    lines = read_table(spark, data_dir, "export_lines").select(
        "order_id",
        "line_id",
        "order_status",
        "delivery_number",
        "subtotal_pen",
        "_source_file",
        "_extracted_at",
    )
    return dedup.deduplicate_lines_with_counts(lines)


def multi_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with multiple deliveries and the spend excluded by keeping only their last line."""
    lines = filters.filter_priced_computer_lines(
        read_table(spark, data_dir, "export_lines")
    )
    return versions.multi_delivery_totals(cleaning.clean(lines, schema.TYPED_COLUMNS))
