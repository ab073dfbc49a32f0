"""End-to-end ETL run, from landing files to the audited order table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from spendlens.config import DEFAULT_RULES, BusinessRules
from spendlens.jobs.extract import Extraction, run_extract
from spendlens.jobs.load import Load, run_load
from spendlens.jobs.transform import Scope, Transformation, run_transform
from spendlens.jobs.workspace import Workspace


@dataclass(frozen=True)
class FullRunResult:
    """Results of the three ETL jobs, plus the newly ``inserted`` orders read back from the order table."""

    extraction: Extraction
    transformation: Transformation
    load: Load
    inserted: DataFrame


def run_all(
    workspace: Workspace,
    source: str | DataFrame,
    *,
    today: date,
    snapshot: bool = True,
    reports: bool = False,
    rules: BusinessRules = DEFAULT_RULES,
) -> FullRunResult:
    """Extract, transform and load ``source``, stopping at the first failed job.

    The stored orders and audit counts are the same as if the exports were loaded one at a time,
    in arrival order.
    """
    extraction = run_extract(workspace, source, snapshot=snapshot, rules=rules)
    transformation = run_transform(
        workspace, extraction.lines, today=today, rules=rules, scope=Scope.FOR_LOADING
    )
    exports = extraction.exports
    orders_table = workspace.warehouse.orders
    previous_writes = orders_table.writes()
    load_result = run_load(
        workspace,
        transformation.orders,
        today=today,
        reports=reports,
        rules=rules,
        exports=exports,
    )
    return FullRunResult(
        extraction,
        transformation,
        load_result,
        orders_table.read_since(previous_writes),
    )
