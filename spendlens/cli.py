"""Run the jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from spendlens.analytics.facets import FACETS, Selection
from spendlens.functions.dates import utc_now
from spendlens.jobs.dashboard import refresh_dashboard, refresh_selection_pages
from spendlens.jobs.extract import run_extract
from spendlens.jobs.full_run import run_all
from spendlens.jobs.load import Load, run_load
from spendlens.jobs.reports import run_reports
from spendlens.jobs.transform import Scope, run_transform
from spendlens.jobs.workspace import Workspace
from spendlens.schema import FILTER_SETS
from spendlens.session import create_session
from spendlens.sources.landing import NoReadableExport
from spendlens.sources.stages import read_stage
from spendlens.streaming.incremental_load import IncrementalLoader
from spendlens.warehouse.rollback import roll_back

log = logging.getLogger("spendlens")

MAX_PRINTED_ROWS = 200


def _show(tables: Mapping[str, DataFrame]) -> None:
    for title, df in tables.items():
        print(title)
        df.show(MAX_PRINTED_ROWS, truncate=False)


def _show_load(result: Load) -> None:
    _show({"load_summary": result.summary(), **result.reports})


def extract(workspace: Workspace, options: argparse.Namespace) -> None:
    """Read landed exports into the extracted stage."""
    run_extract(
        workspace, options.source, latest_only=options.latest, snapshot=options.snapshot
    )
    _show(
        {
            "extract_summary": workspace.extract_summary.read().orderBy(
                "source_file", "order_status"
            )
        }
    )


def transform(workspace: Workspace, options: argparse.Namespace) -> None:
    """Clean the extracted stage, or a snapshot, into the transformed stage."""
    stage = (
        workspace.snapshots.replay(utc_now(), options.replay)
        if options.replay
        else options.stage
    )
    scope = Scope.EACH_EXPORT if options.each_export else Scope.ALL_EXPORTS
    result = run_transform(
        workspace, stage, today=options.today, report=options.profile, scope=scope
    )
    _show({"transform_summary": result.summary().orderBy("section", "item")})


def load(workspace: Workspace, options: argparse.Namespace) -> None:
    """Add the new orders of the transformed stage to the warehouse."""
    _show_load(
        run_load(
            workspace,
            options.stage,
            today=options.today,
            reset=options.reset,
            reports=options.reports,
        )
    )


def run(workspace: Workspace, options: argparse.Namespace) -> None:
    """Extract, transform and load."""
    result = run_all(
        workspace,
        options.source,
        today=options.today,
        snapshot=options.snapshot,
        reports=options.reports,
    )
    _show_load(result.load)


def watch(workspace: Workspace, options: argparse.Namespace) -> None:
    """Load the exports that have landed since the last time."""
    IncrementalLoader(workspace).watch(options.source, options.every).awaitTermination()


def rebuild(workspace: Workspace, options: argparse.Namespace) -> None:
    """Compact the warehouse and derive the orders' columns anew."""
    workspace.warehouse.compact(options.today)


def rollback(workspace: Workspace, options: argparse.Namespace) -> None:
    """Quarantine the orders of poor exports, and store their versions from the transformed stage instead."""
    staged = read_stage(workspace.transformed, options.stage, made_by="transform")
    _show(
        {
            "rollback": roll_back(workspace.warehouse, staged, options.today)
            .groupBy("action")
            .count()
        }
    )


def reports(workspace: Workspace, options: argparse.Namespace) -> None:
    """Save and print the seven spend reports."""
    _show(run_reports(workspace))


def dashboard(workspace: Workspace, options: argparse.Namespace) -> None:
    """Refresh the tables behind the dashboard."""
    current_selection = Selection(
        **{facet: getattr(options, facet) for facet in FACETS},
        exclude_cancelled=not options.include_cancelled,
        exclude_zero=not options.include_zero,
    )
    saved_selections = (
        workspace.spark.read.schema(FILTER_SETS).parquet(options.selections)
        if options.selections
        else None
    )
    _show(
        {
            "dashboard": refresh_dashboard(
                workspace, saved_selections, shown=current_selection
            )
        }
    )


def pages(workspace: Workspace, options: argparse.Namespace) -> None:
    """Refresh the dashboard's pages for every saved selection."""
    refresh_selection_pages(
        workspace, workspace.spark.read.schema(FILTER_SETS).parquet(options.selections)
    )
    log.info("Wrote the pages to %s", workspace.selection_pages.folder)


_OPTIONS = {
    "source": {"help": "the landing folder, or one export"},
    "selections": {"help": "a Parquet table of saved selections"},
    "--csv-stages": {
        "action": "store_true",
        "help": "keep the stages as CSV instead of Parquet",
    },
    "--each-export": {
        "action": "store_true",
        "help": "deduplicate within each export, not across them",
    },
    "--latest": {"action": "store_true", "help": "take only the newest export"},
    "--no-snapshot": {
        "action": "store_false",
        "dest": "snapshot",
        "help": "do not keep a snapshot",
    },
    "--stage": {"help": "read this stage instead of the workspace's"},
    "--replay": {
        "metavar": "SNAPSHOT",
        "help": "read this snapshot instead of a stage",
    },
    "--today": {
        "type": date.fromisoformat,
        "help": "the day after which dates are in the future (default: today, UTC)",
    },
    "--profile": {"action": "store_true", "help": "also write a column profile as CSV"},
    "--reset": {
        "action": "store_true",
        "help": "first empty the order table and its audit trail",
    },
    "--reports": {"action": "store_true", "help": "run the spend reports afterwards"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep watching, such as every '5 minutes'",
    },
    "--selections": {"help": "a Parquet table of saved selections"},
    "--include-cancelled": {
        "action": "store_true",
        "help": "show cancelled orders too",
    },
    "--include-zero": {
        "action": "store_true",
        "help": "show orders without a value too",
    },
    **{
        f"--{facet}": {
            "nargs": "+",
            "default": (),
            "type": int if facet in ("years", "quarters") else str,
        }
        for facet in FACETS
    },
}

_COMMANDS: dict[Callable[[Workspace, argparse.Namespace], None], Sequence[str]] = {
    extract: ("source", "--latest", "--no-snapshot", "--csv-stages"),
    transform: (
        "--stage",
        "--replay",
        "--today",
        "--profile",
        "--each-export",
        "--csv-stages",
    ),
    load: ("--stage", "--today", "--reset", "--reports", "--csv-stages"),
    run: ("source", "--today", "--no-snapshot", "--reports", "--csv-stages"),
    watch: ("source", "--every"),
    rebuild: ("--today",),
    rollback: ("--stage", "--today", "--csv-stages"),
    reports: (),
    pages: ("selections",),
    dashboard: (
        "--selections",
        *(f"--{facet}" for facet in FACETS),
        "--include-cancelled",
        "--include-zero",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spendlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job, option_names in _COMMANDS.items():
        command = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument(
            "workspace",
            help="the folder for stages, snapshots, the warehouse and outputs",
        )
        for name in option_names:
            command.add_argument(name, **_OPTIONS[name])
        command.set_defaults(job=job, today=utc_now().date(), csv_stages=False)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. Missing input is logged as a one-line error, without a traceback."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.job(
            Workspace(create_session(), options.workspace, options.csv_stages), options
        )
    except (FileNotFoundError, NoReadableExport) as error:
        log.error("%s", error)
        return 1
    return 0
