"""Parsers for numeric strings."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import regexp_extract_or_null, strip
from spendlens.schema import AMOUNT_TYPE


class NumberFormat(Enum):
    """A source's number format. Never inferred from values, because ``1.234`` is ambiguous."""

    DECIMAL_COMMA = "S/. 1.234,56"
    DECIMAL_POINT = "1234.56"


def _strip_thousands_separators(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)[.\s]", "")


def parse_amount(
    text: Column, notation: NumberFormat = NumberFormat.DECIMAL_COMMA
) -> Column:
    """Parse an amount, rounding half away from zero to four places; null if malformed or on overflow."""
    if notation is NumberFormat.DECIMAL_POINT:
        return regexp_extract_or_null(
            strip(text), r"\A([+-]?\d++(?:\.\d++)?)\z"
        ).try_cast(AMOUNT_TYPE)
    number = regexp_extract_or_null(
        _strip_thousands_separators(text), r"\A(?:S/)?([+-]?\d++(?:,\d++)?)\z"
    )
    return F.replace(number, F.lit(","), F.lit(".")).try_cast(AMOUNT_TYPE)


def parse_whole_number(
    text: Column, notation: NumberFormat = NumberFormat.DECIMAL_COMMA
) -> Column:
    """Parse an integer, allowing all-zero decimals; null if malformed, fractional or on overflow."""
    if notation is NumberFormat.DECIMAL_POINT:
        digits = regexp_extract_or_null(strip(text), r"\A([+-]?\d++)(?:\.0++)?\z")
    else:
        digits = regexp_extract_or_null(
            _strip_thousands_separators(text), r"\A([+-]?\d++)(?:,0++)?\z"
        )
    # Fast path: nearly all values are plain digits and need no cleaning.
    return F.when(text.rlike(r"\A\d++\z"), text).otherwise(digits).try_cast("bigint")
