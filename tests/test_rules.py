"""Tests for business rules that are easy to get wrong, with one small case per rule."""

from datetime import datetime

from pyspark.sql import functions as F

from spendlens import schema
from spendlens.analytics import dashboard, facets, quality, summaries
from spendlens.analytics.reports import REPORTS
from spendlens.config import EXPORT_HEADERS, SHEET_LABELS
from spendlens.sources.tables import Table
from tests.support import (
    at,
    make_df,
    numbered,
    order,
    make_orders_df,
    make_record,
    collect_tuples,
)


def make_export_lines_df(spark, records):
    lineage = {"_source_file": "a.csv", "_extracted_at": at(1)}
    return make_df(
        spark,
        schema.EXPORT_LINES,
        numbered([lineage | record for record in records], "line_id"),
    )


def test_party_is_flagged_missing_only_when_name_and_tax_id_are_null(spark):
    records = [
        order("A", supplier_ruc=None),
        order("B", supplier_name=None),
        {"order_id": "C", "entity_ruc": 1},
    ]
    flags = collect_tuples(
        make_orders_df(spark, records), "flag_missing_supplier", "flag_missing_entity"
    )
    assert flags == [(False, False), (False, False), (True, False)]


def test_value_flags_use_subtotal_not_unit_price(spark):
    records = [order("A", subtotal_pen=value) for value in (None, 0, -1)] + [
        order("B", unit_price_pen=0)
    ]
    flags = collect_tuples(
        make_orders_df(spark, records), "flag_zero_value", "flag_negative_value"
    )
    assert flags == [(True, False), (True, False), (False, True), (False, False)]


def test_future_date_flag_is_set_after_midnight_and_null_date_yields_null_month(spark):
    timestamps = (datetime(2024, 7, 1), datetime(2024, 7, 1, 0, 0, 1), None)
    orders_df = make_orders_df(
        spark, [order("A", published_date=timestamp) for timestamp in timestamps]
    )
    assert collect_tuples(orders_df, "flag_future_date", "order_ym") == [
        (False, "2024-07"),
        (True, "2024-07"),
        (False, None),
    ]


def test_select_orders_excludes_null_facets_by_default_and_handles_apostrophes(spark):
    orders_df = make_orders_df(
        spark,
        [
            order("A", delivery_department="O'HIGGINS"),
            order("B", delivery_department=None),
        ],
    )
    for selection in (facets.Selection(), facets.Selection(departments=["O'HIGGINS"])):
        assert collect_tuples(
            facets.select_orders(orders_df, selection), "order_id"
        ) == [("A",)]


def test_supplier_report_groups_and_breaks_ties_by_tax_id_while_dashboard_groups_by_name(
    spark,
):
    orders_df = make_orders_df(
        spark,
        [
            order("A", supplier_ruc=None),
            order("B", supplier_ruc=2),
            order("C", supplier_ruc=1),
        ],
    )
    assert collect_tuples(REPORTS["top_suppliers"](orders_df), "supplier_ruc") == [
        (1,),
        (2,),
        (None,),
    ]
    assert collect_tuples(
        dashboard.supplier_ranking(orders_df), "supplier_name", "order_count"
    ) == [("ALFA", 3)]


def test_extract_summary_parses_dates_and_amounts(spark):
    lines_df = make_export_lines_df(
        spark,
        [
            make_record("A", published_date="02/12/2023"),
            make_record("B", subtotal_pen="S/. 0,50"),
        ],
    )
    summary = collect_tuples(
        summaries.extract_summary(lines_df),
        "first_published",
        "last_published",
        "total_spend",
    )
    assert summary == [(datetime(2023, 12, 2), datetime(2024, 1, 15, 9), 3000.5)]


def test_custom_flag_is_detected_by_column_name(spark):
    orders_df = make_orders_df(spark, [order("A")]).withColumn(
        "flag_no_area_code", F.isnull("supplier_ubigeo")
    )
    rates_df = quality.flag_rates(
        orders_df, facets.Selection().as_table(spark), frozenset()
    )
    assert collect_tuples(
        rates_df.filter("any_flagged"), "label", "pct_of_records"
    ) == [("No Area Code", 100)]
