"""Load job: insert transformed orders into the audited order table."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from spendlens.analytics.summaries import load_summary
from spendlens.config import DEFAULT_RULES, BusinessRules
from spendlens.jobs.reports import run_reports
from spendlens.jobs.workspace import Workspace
from spendlens.sources.stages import read_stage
from spendlens.warehouse.loading import load_batches, prepare


@dataclass(frozen=True)
class Load:
    """Load output: the audited ``batches`` (one row each), the updated order ``table`` and any reports."""

    batches: DataFrame
    table: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)

    def summary(self) -> DataFrame:
        """Return loaded and skipped row counts, plus the table's size and active spend."""
        return load_summary(self.batches, self.table)


def run_load(
    workspace: Workspace,
    stage: DataFrame | str | None = None,
    *,
    today: date,
    reset: bool = False,
    reports: bool = False,
    rules: BusinessRules = DEFAULT_RULES,
    exports: DataFrame | None = None,
) -> Load:
    """Load ``stage``, which defaults to the workspace's transformed stage. Reruns insert no new orders.

    ``reset`` truncates the order table and both audit tables first; ``reports`` runs the seven spend
    reports afterwards. ``today`` and ``rules`` are used to compute derived columns if the stage lacks them.
    ``exports`` lists batches to audit even if they have no rows.
    """
    staged_df = read_stage(workspace.transformed, stage, made_by="transform")
    warehouse = workspace.warehouse
    if reset:
        warehouse.reset()
    batches = load_batches(
        warehouse, prepare(staged_df, today, rules), exports, rules=rules
    )
    return Load(
        batches, warehouse.read_orders(), run_reports(workspace) if reports else {}
    )
