"""Totals, means and percentages of monetary amounts. "Spend" is always the sum of ``subtotal_pen``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.schema import REPORTED_AMOUNT_TYPE, TOTAL_TYPE


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def total(amount: Column | str = "subtotal_pen") -> Column:
    """Return the exact sum of an amount column, or 0 if it has no non-null values."""
    return sum_or_zero(amount).cast(TOTAL_TYPE)


def mean(amount: Column | str = "subtotal_pen") -> Column:
    """Return the unrounded mean of an amount column, computed from its exact sum."""
    return ratio(F.sum(amount), F.count(amount))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded percentage, or null if ``denominator`` is 0."""
    return ratio(numerator.cast("double") * 100, denominator)


def round_to_cents(amount: Column) -> Column:
    """Round an amount half away from zero to two decimal places for reporting."""
    return amount.cast(REPORTED_AMOUNT_TYPE)


def rounded_quotient(amount: Column, count: Column, scale: int) -> Column:
    """Return ``amount / count`` rounded half away from zero, or null if ``count`` is 0.

    Decimal division rounds implicitly, and double rounding can change the last digit. To avoid this,
    the quotient is truncated to ``scale + 1`` places with exact integer division, then rounded once.
    """
    truncated = F.call_function(
        "div", amount * 10 ** (scale + 1), F.nullif(count, F.lit(0))
    )
    return F.round(truncated * F.lit(Decimal(1).scaleb(-scale - 1)), scale)


def rounded_mean(amount: Column | str = "subtotal_pen") -> Column:
    """Return the mean of an amount column, rounded to two decimal places for reporting."""
    return round_to_cents(rounded_quotient(F.sum(amount), F.count(amount), 2))


def format_soles(amount: Column) -> Column:
    """Format an amount as whole soles for display, e.g. ``S/. 1,234``."""
    return F.concat(F.lit("S/. "), F.format_number(amount, 0))
