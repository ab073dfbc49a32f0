"""Tests for building the dashboard pages for all saved selections in one batch."""

from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from spendlens import schema
from spendlens.analytics import display, facets
from spendlens.jobs.dashboard import refresh_selection_pages, build_view_pages
from spendlens.plans.data_folder import read_table, restore_workspace
from spendlens.session import run_concurrently
from tests import odd_data
from tests.support import (
    LAPTOP,
    assert_same_rows,
    make_df,
    numbered,
    order,
    make_orders_df,
    collect_tuples,
)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    data_dir = odd_data.write_edge_case_folder(tmp_path_factory.mktemp("odd"))
    workspace = restore_workspace(spark, data_dir)
    selections_df = read_table(spark, data_dir, "filter_sets")
    return workspace.warehouse.read_orders(), refresh_selection_pages(
        workspace, selections_df
    )


@pytest.mark.parametrize("filter_id", [1, 2, 5])
def test_batched_tables_match_single_selection_results(spark, refreshed, filter_id):
    orders_df, saved_tables = refreshed
    filtered_df = facets.select_orders(
        orders_df, facets.Selection(**odd_data.FILTER_SETS[filter_id - 1])
    )

    def assert_table_matches(name, build_table):
        actual_df = (
            saved_tables[name].filter(F.col("filter_id") == filter_id).drop("filter_id")
        )
        expected_df = build_table()
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))

    tables = [
        table
        for page in build_view_pages(filtered_df, filtered_df).values()
        for table in page.items()
    ]
    assert (
        [name for name, _ in tables] == list(saved_tables) == list(display.TABLE_KEYS)
    )
    run_concurrently(
        spark, *(partial(assert_table_matches, *table) for table in tables)
    )


def test_unpivot_returns_one_row_per_metric_and_omits_empty_selections(refreshed):
    _, saved_tables = refreshed
    metrics = {
        row[:5]: row[5] for row in collect_tuples(display.unpivot_metrics(saved_tables))
    }
    assert {key[0] for key in metrics} == {1, 2, 3, 4, 5}
    measures = {key[4] for key in metrics if key[1] == "supplier_ranking"}
    assert measures == {"order_count", "total_value", "avg_value", "rank"}
    for filter_id, flag, order_id, _, _, amount, _ in collect_tuples(
        saved_tables["anomaly_rows"]
    ):
        assert metrics[filter_id, "anomaly_rows", flag, order_id, "subtotal_pen"] == (
            amount and float(amount)
        )
    assert (1, "supplier_concentration", None, None, "top5_pct") in metrics


def test_refresh_raises_when_order_table_is_missing(spark, workspace):
    with pytest.raises(FileNotFoundError, match="run the load job first"):
        refresh_selection_pages(workspace, make_df(spark, schema.FILTER_SETS, []))


def test_display_rows_round_half_to_even_and_place_top_rank_last_in_charts(spark):
    records = [
        order("A", subtotal_pen="1234567.5"),
        order("B", subtotal_pen="1.5", published_date=datetime(2023, 8, 1)),
        order(
            "C",
            supplier_name="BETA",
            entity_name="SUR",
            subtotal_pen="-0.3",
            product_description=LAPTOP,
        ),
        order(
            "D",
            supplier_name="GAMA",
            entity_name="ESTE",
            subtotal_pen=None,
            product_description=LAPTOP,
        ),
    ]
    selections_df = make_df(
        spark,
        schema.FILTER_SETS,
        numbered([odd_data.FILTER_SETS[i] for i in (1, 6)], "filter_id"),
    )
    display_df = display.build_display_rows(
        facets.SavedViews(make_orders_df(spark, records), selections_df, frozenset())
    )
    assert [
        tuple(value for value in row if value is not None)
        for row in sorted(collect_tuples(display_df))
    ] == [
        (1, "entity_chart", 1, "SUR", Decimal("-0.3")),
        (1, "entity_chart", 2, "ESTE", 0),
        (1, "entity_chart", 3, "NORTE", 1_234_569),
        (1, "entity_table", 1, "NORTE", 2, 1, "S/. 1,234,569", "S/. 617,284"),
        (1, "entity_table", 2, "ESTE", 1, 1, "S/. 0"),
        (1, "entity_table", 3, "SUR", 1, 1, "S/. -0", "S/. -0"),
        (1, "model_chart", 1, "ORBIT AIR 14", "COMPUTADORA PORTATIL", Decimal("-0.3")),
        (1, "model_chart", 2, "ACME TORRE 500", "COMPUTADORA DE ESCRITORIO", 1_234_569),
        (1, "quarter_choices", 1, "Q1"),
        (1, "quarter_choices", 2, "Q3"),
        (1, "sku_chart", 1, "INTEL CORE I5-13400", "INTEL", 2),
        (1, "sku_chart", 2, "AMD RYZEN 5 7530U", "AMD", 2),
        (1, "supplier_table", 1, "ALFA", 2, "S/. 1,234,569", "S/. 617,284"),
        (1, "supplier_table", 2, "GAMA", 1, "S/. 0"),
        (1, "supplier_table", 3, "BETA", 1, "S/. -0", "S/. -0"),
        (2, "quarter_choices", 1, "Q1"),
        (2, "quarter_choices", 2, "Q3"),
    ]
