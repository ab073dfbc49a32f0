"""Date parsing and calendar helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_TIME = r"\d\d?:\d\d(?::\d\d)?"
_DAY_FIRST = rf"(\d\d?)/(\d\d?)/({_YEAR})( {_TIME})?"
_ISO = rf"({_YEAR})-(\d\d)-(\d\d)([ T]{_TIME})?"
_DATE_OR_FALLBACK_PATTERN = rf"\A(?U:\s)*+(?:{_DAY_FIRST}|{_ISO})(?U:\s)*+\z|(?s:.)++"


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def parse_local_time(text: Column) -> Column:
    """Parse a day-first or ISO date, with an optional time, to ``timestamp_ntz``; null if invalid.

    The format is detected per value, and ``03/04/2024`` is parsed as 3 April.
    """
    # Normalize both formats to year-month-day plus time. Any other text becomes "--", which casts to null.
    return F.regexp_replace(
        text, _DATE_OR_FALLBACK_PATTERN, "$3$5-$2$6-$1$7$4$8"
    ).try_cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(f"{day:%Y-%m-%d}").cast("timestamp_ntz")


def year_month(timestamp: Column) -> Column:
    """Format a local timestamp as ``yyyy-MM``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def month_index(timestamp: Column) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def format_month_index(index: Column) -> Column:
    """Format a :func:`month_index` as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two local timestamps in fractional seconds."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def utc_clock(timestamp: Column) -> Column:
    """Convert ``timestamp`` to its UTC wall-clock time as ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), start_of_day(date(1970, 1, 1))
    )


def quarter_label(quarter: Column) -> Column:
    """Format a quarter number as ``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), quarter.cast("string"))
