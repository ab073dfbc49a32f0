"""End-to-end tests for the batch jobs. All exports, including the corrupt ones, are synthetic."""

import logging
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest

from spendlens import schema
from spendlens.config import SPEC_LABELS
from spendlens.jobs.dashboard import refresh_dashboard
from spendlens.jobs.full_run import run_all
from spendlens.jobs.load import run_load
from spendlens.jobs.workspace import Workspace
from spendlens.plans import ingestion, loading, sql
from spendlens.plans.data_folder import read_table, restore_workspace
from spendlens.sources.landing import NoReadableExport
from spendlens.sources.tables import Table
from spendlens.warehouse.rollback import roll_back
from tests import brute_force, odd_data
from tests.support import (
    DESKTOP,
    LAPTOP,
    PREAMBLE,
    TODAY,
    WORKSTATION,
    assert_matches_sql,
    assert_same_rows,
    at,
    build_csv_export,
    failing_appends,
    make_df,
    write_landing_files,
    order,
    make_record,
    make_staged_df,
    read_table_rows,
    collect_tuples,
    build_workbook_export,
)

# Example export with manually calculated expected results.
EXAMPLE_COLUMNS = (
    "order_id supplier_name entity_name order_status published_date delivery_department product_description "
    "unit_price_pen subtotal_pen"
).split()
EXAMPLE_EXPORT = [
    (
        "OC-1",
        "Alfa",
        "Norte",
        "Formalizado",
        "15/01/2024",
        "Lima",
        DESKTOP,
        "3.000,00",
        "3.000,00",
    ),
    (
        "OC-1",
        "Alfa",
        "Norte",
        "Formalizado",
        "15/01/2024",
        "Lima",
        DESKTOP,
        "3.000,00",
        "6.000,00",
    ),
    (
        "OC-2",
        "Beta",
        "Sur",
        "Formalizado",
        "03/02/2024",
        "Cusco",
        LAPTOP,
        "2.500,00",
        "10.000,00",
    ),
    (
        "OC-3",
        "Alfa",
        "Sur",
        "Formalizado",
        "20/02/2024",
        "Lima",
        WORKSTATION,
        "20.000,00",
        "100.000,00",
    ),
    (
        "OC-4",
        "Beta",
        "Norte",
        "Anulado",
        "10/03/2024",
        "Lima",
        LAPTOP,
        "2.500,00",
        "500.000,00",
    ),
    (
        "OC-5",
        "Alfa",
        "Norte",
        "Formalizado",
        "11/03/2024",
        "Lima",
        DESKTOP,
        "3.000,00",
        "0,00",
    ),
    (
        "OC-6",
        "Beta",
        "Norte",
        "Formalizado",
        "05/04/2024",
        "Cusco",
        LAPTOP,
        "2.500,00",
        "-2.500,00",
    ),
    (
        "OC-7",
        None,
        None,
        "Formalizado",
        "01/07/2024 09:00:00",
        None,
        DESKTOP,
        "3.500,00",
        "3.500,00",
    ),
    (
        "OC-2",
        "Beta",
        "Sur",
        "Formalizado",
        "03/02/2024",
        "Cusco",
        LAPTOP,
        "0,00",
        "0,00",
    ),
    (
        "OC-8",
        "Alfa",
        "Norte",
        "Formalizado",
        "06/05/2024",
        "Lima",
        "IMPRESORA",
        "900,00",
        "900,00",
    ),
]


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")
    records = [
        dict(zip(EXAMPLE_COLUMNS, values), category=values[6].partition(" :")[0])
        for values in EXAMPLE_EXPORT
    ]
    workspace = Workspace(spark, str(base_dir / "workspace"))
    return workspace, run_all(
        workspace,
        write_landing_files(base_dir / "landing", {"a.csv": build_csv_export(records)}),
        today=TODAY,
        reports=True,
    )


def read_load_log(warehouse):
    return collect_tuples(
        warehouse.load_log.read().orderBy("id"),
        "id",
        "source_file",
        "records_loaded",
        "records_skipped",
        "status",
    )


def test_example_export_reports(worked):
    assert {
        name: collect_tuples(df) for name, df in worked[1].load.reports.items()
    } == {
        "monthly_spend_trend": [
            ("2024-01", 1, 6000, 6000),
            ("2024-02", 2, 110000, 55000),
            ("2024-04", 1, -2500, -2500),
            ("2024-07", 1, 3500, 3500),
        ],
        "top_suppliers": [
            (None, "ALFA", 2, 106000, 53000),
            (None, "BETA", 2, 7500, 3750),
        ],
        "top_entities": [
            (None, "SUR", 2, 110000, 55000),
            (None, "NORTE", 2, 3500, 1750),
        ],
        "spend_by_value_tier": [
            ("medium", 1, 100000, 20),
            ("small", 1, 10000, 20),
            ("micro", 2, 9500, 40),
            ("mega", 1, -2500, 20),
        ],
        "spend_by_department": [("LIMA", 2, 106000, 2), ("CUSCO", 2, 7500, 2)],
        "top_products_by_spend": [
            ("COMPUTADORA DE ESCRITORIO", "ACME TORRE 500", 2, 9500, 3250),
            ("COMPUTADORA PORTATIL", "ORBIT AIR 14", 2, 7500, 2500),
        ],
        "processor_brand_share": [("INTEL", 3, 109500, 60), ("AMD", 2, 7500, 40)],
    }


def test_example_export_counts_and_audit_tables(worked):
    workspace, run = worked
    count_names = (
        "rows_in",
        "dropped_price",
        "dropped_category",
        "dropped_duplicate",
        "rows_out",
        "flag_zero_value",
    )
    assert [run.transformation.counts[name] for name in count_names] == [
        10,
        1,
        1,
        1,
        7,
        2,
    ]
    totals = dict(
        collect_tuples(
            run.transformation.summary().filter("section = 'totals'"), "item", "value"
        )
    )
    assert totals == {
        "records": 7,
        "total_spend": 617000,
        "avg_order_value": Decimal("102833.33"),
    }
    assert collect_tuples(run.load.summary()) == [(7, 0, 7, 117000)]
    assert collect_tuples(
        workspace.warehouse.quality_flags.read().drop("id", "run_id", "loaded_at")
    ) == [(7, 1, 1, 1, 1, 1, 0)]
    assert sorted(
        collect_tuples(
            workspace.extract_summary.read(),
            "order_status",
            "status_count",
            "record_count",
        )
    ) == [
        ("Anulado", 1, 10),
        ("Formalizado", 9, 10),
    ]


def test_run_all_prefers_earliest_file_audits_each_export_and_inserts_nothing_on_rerun(
    workspace, tmp_path, caplog
):
    files = {
        "z_first.csv": build_csv_export(
            [
                make_record("A", subtotal_pen="1"),
                make_record("A", subtotal_pen="2", Moneda="PEN"),
                make_record(None),
            ]
        ),
        "b_second.xlsx": build_workbook_export(
            [
                make_record("A", order_status="Anulado"),
                make_record("B", subtotal_pen="3"),
                make_record(None),
            ]
        ),
        "no_filters.csv": build_csv_export([{"order_id": "C", "subtotal_pen": "4"}]),
        "no_records.csv": (PREAMBLE + "Nro\n").encode(),
        "cut.xlsx": b"PK\x03\x04",
        "empty.csv": b"",
        "notes.txt": b"hola",
        "snapshot_1.csv": b"order_id\nD\n",
    }
    landing_dir = write_landing_files(tmp_path / "landing", files)
    with caplog.at_level(logging.INFO, "spendlens"):
        run = run_all(workspace, landing_dir, today=TODAY, snapshot=False)
    assert_same_rows(
        collect_tuples(run.inserted, "order_id", "subtotal_pen", "_source_file"),
        [
            ("A", 2, "z_first.csv"),
            (None, 3000, "z_first.csv"),
            ("B", 3, "b_second.xlsx"),
            ("C", 4, "no_filters.csv"),
        ],
    )
    skip_reasons = {
        "cut.xlsx": "unreadable",
        "empty.csv": "no_header",
        "notes.txt": "unsupported",
        "snapshot_1.csv": "snapshot",
    }
    assert (
        dict(collect_tuples(run.extraction.skipped, "file_name", "status"))
        == skip_reasons
    )
    assert (
        "cut.xlsx: skipped as unreadable" in caplog.text
        and "dropped unknown columns Moneda" in caplog.text
    )
    assert not workspace.snapshots.table.exists()

    assert run_all(
        workspace, landing_dir, today=TODAY, snapshot=False
    ).inserted.isEmpty()
    counts = [(2, 0), (1, 2), (1, 0), (0, 0), (0, 2), (0, 3), (0, 1), (0, 0)]
    assert read_load_log(workspace.warehouse) == [
        (n + 1, list(files)[n % 4], *counts[n], "success") for n in range(8)
    ]
    assert (
        workspace.warehouse.quality_flags.read().select("run_id").distinct().count()
        == 8
    )


def test_empty_load_succeeds_and_reset_is_opt_in(spark, workspace):
    run_load(workspace, make_staged_df(spark, [order("A")]), today=TODAY, reset=True)
    run_load(workspace, make_staged_df(spark, []), today=TODAY)
    assert read_load_log(workspace.warehouse) == [
        (1, "a.csv", 1, 0, "success"),
        (2, "unknown", 0, 0, "success"),
    ]

    result = run_load(
        workspace, make_staged_df(spark, [order("B")]), today=TODAY, reset=True
    )
    assert collect_tuples(result.table, "order_id") == [("B",)]
    assert read_load_log(workspace.warehouse) == [(1, "a.csv", 1, 0, "success")]


@pytest.mark.parametrize(
    "table, stored_first", [("quality_flags", 1), ("stored_orders", 0)]
)
def test_failed_load_is_logged_and_completes_on_restart(
    spark, workspace, table, stored_first
):
    records = [
        order("A"),
        order("A", _source_file="b.csv", subtotal_pen=5),
        order("B", _source_file="b.csv"),
    ]
    with failing_appends(table), pytest.raises(OSError, match="made-up failure"):
        run_load(workspace, make_staged_df(spark, records[:1]), today=TODAY)
    result = run_load(
        Workspace(spark, workspace.folder), make_staged_df(spark, records), today=TODAY
    )
    assert sorted(collect_tuples(result.table, "order_id", "subtotal_pen")) == [
        ("A", 100),
        ("B", 100),
    ]
    assert read_load_log(workspace.warehouse) == [
        (1, "a.csv", 0, 0, "error"),
        (2, "a.csv", 1 - stored_first, stored_first, "success"),
        (3, "b.csv", 1, 1, "success"),
    ]


def test_failed_rollback_can_be_retried_without_losing_or_duplicating_rows(
    spark, workspace
):
    bad_batch = [
        order("A", subtotal_pen=0, _source_file="poor.csv"),
        order("B", _source_file="poor.csv"),
    ]
    run_load(workspace, make_staged_df(spark, [*bad_batch, order("C")]), today=TODAY)
    staged_df = make_staged_df(
        spark,
        [*bad_batch, order("A", subtotal_pen=7, _source_file="z.csv"), order("D")],
    )
    warehouse = workspace.warehouse
    original_rows = collect_tuples(workspace.warehouse.read_orders())
    with mock.patch.object(
        Table, "replace", side_effect=OSError("made-up failure")
    ), pytest.raises(OSError):
        roll_back(warehouse, staged_df, TODAY)
    assert_same_rows(collect_tuples(warehouse.read_orders()), original_rows)

    result_df = roll_back(warehouse, staged_df, TODAY)
    assert sorted(
        collect_tuples(
            result_df,
            "order_id",
            "action",
            "previous_source_file",
            "subtotal_pen",
            "spec_ram",
        )
    ) == [
        ("A", "replaced", "poor.csv", 7, "16 GB DDR5"),
        ("B", "withdrawn", "poor.csv", None, None),
        ("C", "kept", "a.csv", 100, "16 GB DDR5"),
    ]
    assert sorted(
        collect_tuples(roll_back(warehouse, staged_df, TODAY), "order_id", "action")
    ) == [("A", "kept"), ("C", "kept")]
    assert_same_rows(
        collect_tuples(warehouse.quarantine.read()),
        [row for row in original_rows if "poor.csv" in row],
    )
    assert len(read_load_log(warehouse)) == 2


def test_csv_stages_match_per_file_reference_transform(spark, data_root):
    expected = [
        line
        for file in read_table_rows(f"{data_root}/sf0.01", "export_files")
        if brute_force.is_export(file["file_name"])
        for line in brute_force.transform_file(file["file_name"], file["content"])
    ]
    actual_df = ingestion.exports_to_csv_stages(spark, f"{data_root}/sf0.01")
    assert_same_rows(
        collect_tuples(actual_df, *expected[0]),
        [tuple(line.values()) for line in expected],
    )


def test_full_run_matches_sequential_reference_load(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    stored_ids = [row["order_id"] for row in read_table_rows(data_dir, "stored_orders")]
    expected, _ = brute_force.load_sequentially(
        read_table_rows(data_dir, "export_files"), stored_ids
    )
    inserted_df = loading.exports_to_warehouse(spark, data_dir)
    assert inserted_df.columns == schema.ORDERS.names
    assert_same_rows(
        collect_tuples(inserted_df, *expected[0]),
        [tuple(row.values()) for row in expected],
    )


def test_load_log_records_counts_for_each_edge_case_batch(spark, tmp_path):
    tables = odd_data.build_edge_case_tables()
    seen_ids = {row["order_id"] for row in tables["stored_orders"]}
    expected = {}
    for row in sorted(
        tables["staged_orders"],
        key=lambda row: (row["_extracted_at"], row["_source_file"], row["staged_id"]),
    ):
        expected.setdefault((row["_extracted_at"], row["_source_file"]), [0, 0])[
            row["order_id"] in seen_ids
        ] += 1
        seen_ids.add(row["order_id"])
    load_log_df = loading.load_orders(spark, odd_data.write_edge_case_folder(tmp_path))
    assert load_log_df.select("run_id").distinct().count() == len(expected)
    assert_same_rows(
        collect_tuples(load_log_df.drop("run_id")),
        [
            (*batch_key, *counts, sum(counts), "1.0.0", "success")
            for batch_key, counts in expected.items()
        ],
    )


def test_dashboard_job_writes_all_tables_and_overwrites_on_refresh(spark, tmp_path):
    data_dir = odd_data.write_edge_case_folder(tmp_path)
    workspace = restore_workspace(spark, data_dir)
    selections_df = read_table(spark, data_dir, "filter_sets")
    row_counts = collect_tuples(
        refresh_dashboard(workspace, selections_df), "table_name", "row_count"
    )
    assert len(row_counts) == 19
    for name, row_count in row_counts:
        assert workspace.dashboard.read(name).count() == row_count
        assert_matches_sql(
            workspace.dashboard.read(name), sql.load_statement(name), data_dir
        )

    workspace.warehouse.orders.clear()
    workspace.warehouse.load_log = replace(
        workspace.warehouse.load_log, folder=str(tmp_path / "no_log")
    )
    non_empty_df = refresh_dashboard(workspace, selections_df).filter("row_count > 0")
    assert sorted(collect_tuples(non_empty_df, "table_name")) == [
        ("flag_rates",),
        ("overview_kpis",),
        ("supplier_concentration",),
    ]
    assert (
        workspace.dashboard.read("recent_runs").dtypes
        == make_df(spark, schema.LOAD_LOG, []).dtypes
    )
