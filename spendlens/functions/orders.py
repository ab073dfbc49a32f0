"""Row-level order expressions: value tier, cancellation, quality flags and active status."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.config import CANCELLATION_MARKER, DEFAULT_RULES, BusinessRules
from spendlens.functions.text import upper_case
from spendlens.schema import get_flag_columns


def null_as_false(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false."""
    return F.coalesce(condition, F.lit(False))


def value_tier(subtotal: Column, rules: BusinessRules = DEFAULT_RULES) -> Column:
    """Return the highest tier whose lower bound the subtotal meets, or null for a null subtotal."""
    tier = F.when(subtotal.isNull(), F.lit(None))
    for name, lower_bound in reversed(rules.tiers):
        tier = tier.when(subtotal >= lower_bound, name)
    return tier.otherwise(rules.fallback_tier)


def is_cancelled(status: Column) -> Column:
    """Check whether a status indicates a cancellation, ignoring case. False for a null status."""
    return null_as_false(upper_case(status).contains(CANCELLATION_MARKER))


def has_any_flag(columns: Iterable[str]) -> Column:
    """Check whether any quality flag in ``columns`` is set."""
    return reduce(or_, map(F.col, get_flag_columns(columns)), F.lit(False))


def not_cancelled() -> Column:
    """Check that an enriched order is not cancelled. True if its export had no status column."""
    return ~F.col("is_cancelled").eqNullSafe(True)


def is_active() -> Column:
    """Check whether an enriched order counts as spend. Negative and future-dated orders are included."""
    return not_cancelled() & ~F.col("flag_zero_value")
