"""Report job: build the seven spend reports and publish them together."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from spendlens.analytics.reports import REPORTS, Report
from spendlens.jobs.workspace import Workspace


def run_reports(
    workspace: Workspace,
    orders: DataFrame | None = None,
    reports: Mapping[str, Report] = REPORTS,
) -> dict[str, DataFrame]:
    """Build all reports from the same version of the order table, save them by name and read them back sorted."""
    orders = workspace.warehouse.read_orders() if orders is None else orders
    saved_reports = workspace.reports.replace(
        {name: partial(report, orders) for name, report in reports.items()}
    )
    # Reports have only a few rows, so sort each in a single partition to avoid a shuffle.
    return {
        name: df.coalesce(1).sortWithinPartitions(*reports[name].order(df))
        for name, df in saved_reports.items()
    }
