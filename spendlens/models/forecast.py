"""Forecast monthly spend per department."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.analytics.trends import monthly_department_spend
from spendlens.functions.dates import format_month_index
from spendlens.functions.money import total
from spendlens.schema import TOTAL_TYPE
from spendlens.storage import checkpoint

# Weight of each year in a department's spend share, relative to the following year.
YEARLY_DECAY = 0.7


def forecast_national_spend(monthly_spend: Sequence[float], months: int) -> list[float]:
    """Forecast from whole years of monthly totals, using a linear annual trend and multiplicative seasonality."""
    history = np.clip(np.reshape(monthly_spend, (-1, 12)), 0, None)
    if not history.any():
        return [0.0] * months
    # Years before the first order are missing data, not zero spend.
    history = history[np.argmax(history.any(axis=1)) :]
    seasonality = history.sum(axis=0) / history.sum()
    trend = np.polyfit(
        range(len(history)), history.sum(axis=1), deg=min(1, len(history) - 1)
    )
    month_offsets = np.arange(months)
    return np.clip(
        np.polyval(trend, len(history) + month_offsets // 12)
        * seasonality[month_offsets % 12],
        0,
        None,
    ).tolist()


def forecast_spend(
    orders: DataFrame, start: date, months: int = 6, history_years: int = 3
) -> DataFrame:
    """Return monthly forecast and actual spend on active orders per department, beginning at ``start``.

    Department-level data is too noisy to estimate seasonality, so trend and seasonality are fitted on
    national totals, and the national forecast is allocated by each department's recent share of spend.
    """
    first_month = start.year * 12 + start.month - 1
    history_offsets = range(-12 * history_years, 0)
    month_offset = F.col("ahead")
    spend = F.col("total_spend")
    in_year_range = F.col("order_year").between(
        start.year - history_years, (first_month + months - 1) // 12
    )
    monthly_spend = checkpoint(
        monthly_department_spend(orders.filter(in_year_range))
        .withColumn("ahead", F.col("month_index") - first_month)
        .filter(month_offset.between(history_offsets.start, months - 1))
    )
    years_back = F.floor((-month_offset - 1) / 12)
    weight = total(
        F.when(
            (month_offset < 0) & (spend > 0), spend * F.pow(YEARLY_DECAY, years_back)
        ).cast(TOTAL_TYPE)
    )

    # Safe to collect: one row per month of the history and the forecast horizon.
    national_totals = (
        monthly_spend.groupBy(month_offset)
        .agg(total(spend).alias("spend"), weight.alias("weight"))
        .collect()
    )
    spend_by_offset = {row.ahead: float(row.spend) for row in national_totals}
    forecast = forecast_national_spend(
        [spend_by_offset.get(offset, 0.0) for offset in history_offsets], months
    )
    share = weight.cast("double") / float(
        sum(row.weight for row in national_totals) or 1
    )

    forecast_structs = [
        F.struct(
            format_month_index(F.lit(first_month + offset)).alias("month"),
            total(F.when(month_offset == offset, spend)).alias("actual_spend"),
            (share * national_spend).alias("forecast_spend"),
        )
        for offset, national_spend in enumerate(forecast)
    ]
    return (
        monthly_spend.groupBy("delivery_department")
        .agg(
            F.array(*forecast_structs).alias("outlook"),
            F.bool_or(month_offset < 0).alias("has_history"),
        )
        .filter("has_history")
        .select("delivery_department", F.inline("outlook"))
    )
