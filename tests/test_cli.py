"""End-to-end tests for the CLI jobs."""

from spendlens.analytics.facets import DEFAULT_SELECTION
from spendlens.cli import main
from tests.support import (
    build_csv_export,
    write_landing_files,
    make_record,
    collect_tuples,
)


def test_jobs_read_upstream_output_from_workspace(workspace, tmp_path, capsys):
    records = [
        make_record("A"),
        make_record("B", published_date="01/02/2023"),
        make_record("C", order_status="Anulado"),
    ]
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {
            "old.csv": build_csv_export([make_record("Z")]),
            "new.csv": build_csv_export(records),
        },
    )

    assert main(["extract", workspace.folder, landing_dir, "--latest"]) == 0
    [(snapshot,)] = collect_tuples(workspace.snapshots.names())
    assert (
        main(
            [
                "transform",
                workspace.folder,
                "--replay",
                snapshot,
                "--today",
                "2024-01-01",
            ]
        )
        == 0
    )
    assert main(["load", workspace.folder, "--reports"]) == 0
    assert "top_suppliers" in capsys.readouterr().out
    assert workspace.warehouse.read_orders().filter("flag_future_date").count() == 2

    assert main(["rebuild", workspace.folder, "--today", "2024-07-01"]) == 0
    assert workspace.warehouse.read_orders().filter("flag_future_date").count() == 0

    assert (
        main(["dashboard", workspace.folder, "--years", "2024", "--include-cancelled"])
        == 0
    )
    assert collect_tuples(workspace.dashboard.read("monthly_spend")) == [
        ("2024-01", 6000)
    ]
    assert collect_tuples(workspace.dashboard.read("overview_kpis"), "order_count") == [
        (2,)
    ]


def test_missing_input_logs_message_and_returns_exit_code_1(workspace, caplog):
    assert main(["reports", workspace.folder]) == 1
    assert "run the load job first" in caplog.text


def test_csv_staging_rollback_and_saved_selection_pages(
    spark, workspace, tmp_path, capsys
):
    files = {
        "poor.csv": build_csv_export([make_record("A")]),
        "sound.csv": build_csv_export([make_record("A", entity_name="Norte")]),
    }
    selections_path = str(tmp_path / "selections")
    DEFAULT_SELECTION.as_table(spark, filter_id=7).write.parquet(selections_path)
    assert (
        main(
            [
                "run",
                workspace.folder,
                write_landing_files(tmp_path / "landing", files),
                "--no-snapshot",
                "--csv-stages",
            ]
        )
        == 0
    )
    assert main(["rollback", workspace.folder, "--csv-stages"]) == 0
    assert "replaced" in capsys.readouterr().out
    assert main(["pages", workspace.folder, selections_path]) == 0
    assert collect_tuples(
        workspace.selection_pages.read("entity_ranking"), "filter_id", "entity_name"
    ) == [(7, "NORTE")]
