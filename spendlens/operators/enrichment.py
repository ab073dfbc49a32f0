"""The 18 derived columns of an order: calendar, value tier, cancellation, quality flags and specs.

A rule whose input column is absent is skipped. All are plain projections, so Spark prunes the
derived columns that a query does not use.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_RULES, BusinessRules
from spendlens.functions import sheets
from spendlens.functions.dates import start_of_day, year_month
from spendlens.functions.orders import null_as_false, is_cancelled, value_tier
from spendlens.functions.text import upper_case


def enrich(
    orders: DataFrame, today: date, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add all derived columns to cleaned orders."""
    return add_specs(add_order_facts(orders, today, rules), rules)


def add_order_facts(
    orders: DataFrame, today: date, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Add the derived columns that do not depend on the description: calendar, tier, cancellation and flags."""
    input_columns = orders.columns
    derived_columns = _calendar_expressions(input_columns)
    if "subtotal_pen" in input_columns:
        derived_columns["value_tier"] = value_tier(F.col("subtotal_pen"), rules)
    if "order_status" in input_columns:
        derived_columns["is_cancelled"] = is_cancelled(F.col("order_status"))
    return orders.withColumns(
        derived_columns | _quality_flag_expressions(input_columns, today)
    )


def add_calendar(orders: DataFrame) -> DataFrame:
    """Add the year, month, quarter and ``yyyy-MM`` of publication. All are null if the date is null."""
    return orders.withColumns(_calendar_expressions(orders.columns))


def add_quality_flags(orders: DataFrame, today: date) -> DataFrame:
    """Add data quality flags without dropping any rows. Flags are never null.

    Any time after the start of ``today`` counts as a future date. A party is missing only if it has
    neither a name nor a tax id.
    """
    return orders.withColumns(_quality_flag_expressions(orders.columns, today))


def add_specs(orders: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Parse product category, processor, memory, storage and model from the description, ignoring case."""
    if "product_description" not in orders.columns:
        return orders
    spec_sheet = F.col("_sheet")
    specs = {
        name: sheets.extract_labelled_value(spec_sheet, label, rules.labels)
        for name, label in rules.spec_labels.items()
    }
    brand, sku = sheets.extract_brand_and_sku(
        F.col("spec_processor"), rules.processor_brands
    )
    return (
        add_product_kind(orders)
        .withColumn("_sheet", upper_case("product_description"))
        .withColumns({**specs, "spec_model": sheets.extract_model_name(spec_sheet)})
        .withColumns({"spec_processor_brand": brand, "spec_processor_sku": sku})
        .drop("_sheet")
    )


def add_product_kind(orders: DataFrame) -> DataFrame:
    """Add only ``product_category``, parsed from the start of the description. Every dashboard view needs it."""
    return orders.withColumn(
        "product_category",
        upper_case(sheets.extract_product_kind(F.col("product_description"))),
    )


def _calendar_expressions(input_columns: Collection[str]) -> dict[str, Column]:
    if "published_date" not in input_columns:
        return {}
    published_date = F.col("published_date")
    return {
        "order_year": F.year(published_date),
        "order_month": F.month(published_date),
        "order_quarter": F.quarter(published_date),
        "order_ym": year_month(published_date),
    }


def _quality_flag_expressions(
    input_columns: Collection[str], today: date
) -> dict[str, Column]:
    flags = {}
    if "subtotal_pen" in input_columns:
        subtotal = F.col("subtotal_pen")
        flags["flag_zero_value"] = subtotal.isNull() | (subtotal == 0)
        flags["flag_negative_value"] = null_as_false(subtotal < 0)
    if "published_date" in input_columns:
        flags["flag_future_date"] = null_as_false(
            F.col("published_date") > start_of_day(today)
        )
    for party in ("supplier", "entity"):
        if identifiers := [
            name for name in (f"{party}_name", f"{party}_ruc") if name in input_columns
        ]:
            flags[f"flag_missing_{party}"] = reduce(and_, map(F.isnull, identifiers))
    return flags
