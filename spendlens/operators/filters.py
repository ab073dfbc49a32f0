"""Filters that determine which lines become orders and which orders count as spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_RULES, BusinessRules
from spendlens.functions.numbers import parse_amount
from spendlens.functions.orders import null_as_false, is_active
from spendlens.functions.text import standard_form
from spendlens.schema import ABSENT_COLUMNS


def _skip_rule_if_column_absent(
    lines: DataFrame, column: str, condition: Column
) -> Column:
    """Return ``condition``, or true for rows whose source export lacked ``column``."""
    if column not in lines.columns:
        return F.lit(True)
    if ABSENT_COLUMNS in lines.columns:
        condition = condition | F.array_contains(ABSENT_COLUMNS, column)
    return null_as_false(condition)


def is_priced(lines: DataFrame) -> Column:
    """Check the price rule: the unit price is a non-zero number. Negative prices pass."""
    price = F.col("unit_price_pen")
    is_string = ("unit_price_pen", "string") in lines.dtypes
    return _skip_rule_if_column_absent(
        lines, "unit_price_pen", (parse_amount(price) if is_string else price) != 0
    )


def is_computer(lines: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Check the category rule: an exact match to a computer category, ignoring case and surrounding whitespace."""
    return _skip_rule_if_column_absent(
        lines, "category", standard_form(F.col("category")).isin(*rules.categories)
    )


def filter_outcome(lines: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Label each line with the first rule it fails (``price`` or ``category``), or ``kept`` if it passes both."""
    return (
        F.when(~is_priced(lines), "price")
        .when(~is_computer(lines, rules), "category")
        .otherwise("kept")
    )


def count_filter_outcomes(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> dict[str, int]:
    """Count the lines dropped by each rule and the lines kept."""
    return dict.fromkeys(("price", "category", "kept"), 0) | dict(
        lines.groupBy(filter_outcome(lines, rules)).count().collect()
    )


def filter_priced_computer_lines(
    lines: DataFrame, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return the lines that pass the price and category rules. Accepts raw or cleaned lines."""
    return lines.filter(is_computer(lines, rules) & is_priced(lines))


def filter_active_orders(orders: DataFrame) -> DataFrame:
    """Return the enriched orders that count as spend: those that have a value and are not cancelled."""
    return orders.filter(is_active())


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return active orders with a positive subtotal, for measures that negative values would distort."""
    return filter_active_orders(orders).filter(F.col("subtotal_pen") > 0)


def having(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    condition = F.lit(True)
    for name in columns:
        condition &= F.col(name).isNotNull()
    return df.filter(condition)


def aggregate_non_null_groups(
    df: DataFrame, keys: Sequence[str], *measures: Column, required: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by ``keys``, excluding groups where a ``required`` key (by default, any key) is null.

    These groups are dropped after aggregation. Filtering first would make Spark parse each description
    twice when the key is a spec column that is not materialized.
    """
    non_null_count = F.call_function("count", *map(F.col, required or keys)).alias(
        "_filled"
    )
    return (
        df.groupBy(*keys)
        .agg(*measures, non_null_count)
        .filter(F.col("_filled") > 0)
        .drop("_filled")
    )
