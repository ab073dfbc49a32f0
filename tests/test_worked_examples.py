"""Tests for named queries on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from spendlens.plans import cleaning, dashboard, loading, market, quality
from tests.odd_data import FILTER_SETS
from tests.support import (
    DESKTOP,
    LAPTOP,
    WORKSTATION,
    assert_same_rows,
    at,
    numbered,
    order,
    make_record,
    collect_tuples,
    write_data_folder,
)

ROW_ID_COLUMNS = {
    "export_lines": "line_id",
    "staged_orders": "staged_id",
    "load_log": "id",
    "quality_flags": "id",
}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a query on stored orders built from defaults plus per-order overrides, and return rows in query order."""

    def run_query(query, order_overrides=(), columns=(), **tables):
        tables = {
            name: numbered(rows, ROW_ID_COLUMNS.get(name, "filter_id"))
            for name, rows in tables.items()
        }
        stored_orders = [
            {**order(f"O{index:03d}"), **overrides}
            for index, overrides in enumerate(order_overrides)
        ]
        folder = write_data_folder(
            tmp_path_factory.mktemp("worked"), stored_orders=stored_orders, **tables
        )
        return collect_tuples(query(spark, folder), *columns)

    return run_query


def make_export_line(order_id, day=0, source_file="a.csv", **overrides):
    return make_record(
        order_id, _extracted_at=at(day), _source_file=source_file, **overrides
    )


def make_dated_order(year, month, day=1, **overrides):
    return {"published_date": datetime(year, month, day), **overrides}


def make_spec_sheet_order(number, **overrides):
    description = (
        f"PC : PROCESADOR: AMD Z{number} RAM: {number}GB ALMACENAMIENTO: {number}TB"
    )
    return {
        "product_description": f"{description} UNIDAD M{number} SIST. MANEJO RAEE",
        **overrides,
    }


def test_monthly_spend_is_chronological_and_omits_empty_months(run):
    orders = [
        make_dated_order(2024, 3),
        make_dated_order(2023, 12, subtotal_pen=-5),
        make_dated_order(2024, 3),
        make_dated_order(2024, 1, order_status="ANULADO"),
    ]
    assert run(dashboard.monthly_spend, orders) == [("2023-12", -5), ("2024-03", 200)]


def test_status_counts_sort_by_count_then_name_and_exclude_nulls(run):
    orders = [
        {"order_status": status}
        for status in ("b", "Z", "C", "C", None, None, None, "anulado")
    ]
    assert run(dashboard.status_counts, orders) == [("C", 2), ("Z", 1), ("b", 1)]


def test_tiers_include_lower_bound_and_classify_negative_amounts_as_mega(run):
    orders = [
        {"subtotal_pen": amount}
        for amount in (-1, 1_000_000, 10_000, "9999.9999", 0, None)
    ]
    assert run(dashboard.tier_counts, orders) == [
        ("micro", 1, 1),
        ("small", 2, 1),
        ("mega", 5, 2),
    ]


def test_supplier_concentration_limits_ties_to_top_five_and_excludes_null_names(run):
    orders = [
        {"supplier_name": name}
        for name in ("A", "A", "A", "B", "C", "D", "E", "F", None, None)
    ]
    assert run(dashboard.supplier_concentration, orders) == [(700, 100, 800, 87.5)]


def test_entity_ranking_breaks_ties_by_name_and_does_not_count_null_order_ids(run):
    orders = [
        {"order_id": None},
        {"supplier_name": None},
        {"entity_name": "ESTE", "subtotal_pen": 200},
    ]
    orders.append({"entity_name": None})
    expected = [("ESTE", 1, 200, 200, 1, 1, True), ("NORTE", 1, 200, 100, 1, 2, True)]
    assert run(dashboard.entity_ranking, orders) == expected


def test_top_departments_break_ties_at_limit_by_name(run):
    orders = [{"delivery_department": name} for name in "KJIHGFEDCBAZZ"]
    assert run(dashboard.top_departments, orders) == [
        ("Z", 200),
        *((name, 100) for name in "ABCDEFGHI"),
    ]


def test_cpu_brand_mix_sorts_by_count_then_name_and_excludes_unbranded_orders(run):
    orders = [
        {},
        {},
        {"product_description": WORKSTATION},
        make_spec_sheet_order(1),
        {"product_description": "PC : RAM: 1"},
    ]
    assert run(dashboard.cpu_brand_mix, orders) == [
        ("INTEL", 3, 300, 75),
        ("AMD", 1, 100, 25),
    ]
    assert run(dashboard.cpu_brand_mix, orders[2:]) == [
        ("AMD", 1, 100, 50),
        ("INTEL", 1, 100, 50),
    ]


def test_product_rankings_break_ties_at_limit_by_grouping_key(run):
    orders = [
        *(make_spec_sheet_order(number) for number in range(29, 9, -1)),
        make_spec_sheet_order(29, delivery_quantity=None),
    ]
    orders.append(make_spec_sheet_order(28, delivery_quantity=4, subtotal_pen=1))
    processors = run(dashboard.top_cpu_skus, orders, ["label", "unit_count"])
    assert processors == [
        ("AMD Z28", 5),
        *((f"AMD Z{number}", 1) for number in range(10, 24)),
    ]
    models = run(dashboard.top_models, orders, ["spec_model", "total_spend"])
    assert models == [
        ("M29", 200),
        ("M28", 101),
        *((f"M{number}", 100) for number in range(10, 23)),
    ]
    size_counts = [(28, 2), (29, 2), *((number, 1) for number in range(10, 18))]
    assert run(dashboard.ram_distribution, orders) == [
        (f"{size}GB", count) for size, count in size_counts
    ]
    assert run(dashboard.storage_distribution, orders) == [
        (f"{size}TB", count) for size, count in size_counts
    ]


def test_year_filter_restricts_only_quarter_facet(run):
    orders = [
        make_dated_order(2023, 5, order_status="ANULADO", delivery_department=None),
        make_dated_order(2024, 1, product_description=None),
    ]
    unfiltered_facets = [
        ("category", "COMPUTADORA DE ESCRITORIO"),
        ("department", "LIMA"),
        ("framework", "AM-1"),
    ]
    facet_values = run(
        dashboard.facet_values,
        orders,
        ["facet", "value"],
        filter_sets=[{**FILTER_SETS[0], "years": [2023]}],
    )
    assert sorted(facet_values) == [
        *unfiltered_facets,
        ("quarter", "2"),
        ("year", "2023"),
        ("year", "2024"),
    ]


def test_spend_cube_counts_distinct_suppliers_per_subtotal(run):
    cube = run(
        dashboard.facet_spend_cube,
        [
            make_dated_order(2023, 1),
            make_dated_order(2024, 1),
            make_dated_order(2024, 1, supplier_name=None),
        ],
    )
    assert len(cube) == 16 * 2 + 16
    null_dimensions = [None] * 4
    expected = [
        (15, 2023, *null_dimensions, 1, 100, 1),
        (15, 2024, *null_dimensions, 2, 200, 1),
        (31, None, *null_dimensions, 3, 300, 1),
    ]
    assert_same_rows([row for row in cube if row[0] in (15, 31)], expected)


def test_flag_trend_includes_zero_counts_and_cancelled_orders(run):
    trend = run(
        quality.flag_trend,
        [
            make_dated_order(2024, 1, subtotal_pen=0, order_status="ANULADO"),
            make_dated_order(2024, 8),
            make_dated_order(2024, 8),
        ],
    )
    assert len(trend) == 10
    nonzero_rows = sorted(row for row in trend if row[2])
    assert nonzero_rows == [
        ("2024-01", "flag_zero_value", 1),
        ("2024-08", "flag_future_date", 2),
    ]


def test_anomaly_rows_keep_first_100_ids_per_flag_with_nulls_last(run):
    orders = [
        make_dated_order(2025, 1, order_id=None, subtotal_pen=0),
        *[{"subtotal_pen": None}] * 101,
    ]
    expected = [
        ("flag_future_date", None),
        *(("flag_zero_value", f"O{index:03d}") for index in range(1, 101)),
    ]
    assert_same_rows(run(quality.anomaly_rows, orders, ["flag", "order_id"]), expected)


def test_recent_runs_sort_by_load_time_then_id(run):
    log = [{"run_id": "run", "loaded_at": at(day)} for day in [0] * 21 + [2, 1]]
    assert [row[0] for row in run(quality.recent_runs, load_log=log)] == [
        22,
        23,
        *range(1, 19),
    ]


def test_load_log_reconciles_per_file_and_maps_null_names_to_unknown(run):
    attempts = [("a.csv", 1, "success"), ("a.csv", None, "error"), (None, 4, "success")]
    log = [
        dict(zip(("source_file", "records_loaded", "status"), attempt), loaded_at=at(0))
        for attempt in attempts
    ]
    assert sorted(
        run(
            quality.reconcile_load_log,
            [{}, {}, {"_source_file": "b.csv"}],
            load_log=log,
        )
    ) == [
        ("a.csv", 2, 1, 1, 2, 1, "error"),
        ("b.csv", 0, 0, 0, 1, 1, None),
        ("unknown", 1, 0, 4, 0, -4, "success"),
    ]


def test_drift_baseline_uses_previous_20_non_empty_loads(run):
    counts = [(10, 5), (0, 0), (30, 3), *[(10, None)] * 20]
    loads = [
        {"loaded_at": at(0), "total_records": total, "flag_zero_value": zero_count}
        for total, zero_count in counts
    ]
    rows = run(quality.flag_rate_drift, quality_flags=loads)
    drift = {row[0]: row[3:] for row in rows if row[1] == "flag_zero_value"}
    assert 2 not in drift
    assert [drift[1], drift[3]] == [(0.5, None, None), (0.1, 0.5, 0.2)]
    assert [drift[22], drift[23]] == [(0, 8 / 220, 0), (0, 3 / 220, 0)]


def test_column_profile_treats_empty_strings_as_non_null_and_samples_first_value(run):
    staged_orders = [
        order(None, subtotal_pen=None),
        order("", subtotal_pen="1.5"),
        order("a", subtotal_pen="1.5"),
    ]
    profile = {
        row[0]: row[1:]
        for row in run(quality.column_profile, staged_orders=staged_orders)
    }
    assert profile["order_id"] == ("string", 1, Decimal("33.33"), 2, "")
    assert profile["subtotal_pen"] == (
        "decimal(18,4)",
        1,
        Decimal("33.33"),
        1,
        "1.5000",
    )
    assert profile["accepted_date"] == ("timestamp_ntz", 3, 100, 0, None)
    assert profile["_extracted_at"] == ("timestamp", 0, 0, 1, "2024-01-21 00:00:00")


def test_parse_metrics_count_failures_only_for_non_null_inputs(run):
    lines = [
        make_export_line("A", published_date="", product_description=WORKSTATION),
        make_export_line("B", published_date=None),
    ]
    lines += [
        make_export_line("C", product_description=DESKTOP),
        make_export_line("D", product_description=DESKTOP, unit_price_pen="?"),
    ]
    metrics = {
        row[0]: row[1:] for row in run(quality.parse_metrics, export_lines=lines)
    }
    assert (metrics["published_date"], metrics["unit_price_pen"]) == (
        (4, 2, 2, 1),
        (4, 3, 1, 1),
    )
    assert (metrics["spec_model"], metrics["spec_ram"]) == ((3, 1, 2, 1), (3, 2, 1, 0))


def test_row_funnel_attributes_drops_to_price_first_and_deduplicates_null_ids(run):
    lines = [make_export_line(None), make_export_line(None, subtotal_pen="-1")]
    lines += [
        make_export_line("A", unit_price_pen="0", category="X"),
        make_export_line("B", category="X"),
    ]
    assert sorted(
        run(quality.row_funnel, export_lines=[*lines, make_export_line(None, day=1)])
    ) == [
        (at(0), "a.csv", 4, 0, 1, 0, 0, 4, 1, 1, 1, 1),
        (at(1), "a.csv", 1, 0, 0, 0, 0, 1, 0, 0, 0, 1),
    ]


def test_dedup_keeps_last_line_of_first_batch(run):
    lines = [
        make_export_line("A", 1),
        make_export_line("A", 0, "b.csv"),
        make_export_line("A", 0, "B.csv"),
        make_export_line("A", 0, "B.csv"),
    ]
    lines += [make_export_line("a"), make_export_line(None), make_export_line(None)]
    deduplicated_rows = run(
        cleaning.dedup_keep_last,
        columns=["order_id", "line_id", "lines_dropped"],
        export_lines=lines,
    )
    assert_same_rows(deduplicated_rows, [("A", 4, 3), ("a", 5, 0), (None, 7, 1)])


def test_multi_delivery_totals_deduplicate_deliveries_and_use_first_batch_only(run):
    deliveries = [("1", "5"), ("2", "20"), ("1,0", "300"), (None, None)]
    lines = [
        make_export_line(
            "A", delivery_number=number, subtotal_pen=amount, delivery_quantity="2"
        )
        for number, amount in deliveries
    ]
    lines += [
        make_export_line("A", 1, delivery_number="3"),
        make_export_line("B"),
        make_export_line("B"),
    ]
    assert run(cleaning.multi_delivery_totals, export_lines=lines) == [
        ("A", 3, 6, 320, 0, 320)
    ]


def test_missed_cancellation_must_be_latest_version_and_newer_than_stored_order(run):
    versions = [
        ("O000", 21, "anulada"),
        ("O001", 20, "ANULADO"),
        ("O002", 21, "ANULADO"),
        ("O002", 22, "PAGADA"),
    ]
    versions.append(("O003", 0, "ANUL"))
    staged_orders = [
        order(order_id, _extracted_at=at(day), order_status=status)
        for order_id, day, status in versions
    ]
    stored_orders = [{}, {}, {}, {"_extracted_at": None}]
    missed_cancellations = run(
        loading.missed_cancellations,
        stored_orders,
        ["order_id", "seen_at"],
        staged_orders=staged_orders,
    )
    assert sorted(missed_cancellations) == [("O000", at(21)), ("O003", at(0))]


def test_spend_growth_lags_by_calendar_month(run):
    orders = [make_dated_order(2023, 1), make_dated_order(2023, 11, subtotal_pen=-50)]
    orders += [
        make_dated_order(2023, 12, subtotal_pen=200),
        make_dated_order(2024, 1, subtotal_pen=150),
    ]
    assert sorted(row[1:] for row in run(market.monthly_spend_growth, orders)) == [
        ("2023-01", 100, 0, 0, None, None, 100),
        ("2023-11", -50, 0, 0, None, None, 50),
        ("2023-12", 200, -50, 0, None, None, 250),
        ("2024-01", 150, 200, 100, -25, 50, 300),
    ]


def test_share_change_starts_from_zero_for_new_brand_and_is_null_after_empty_quarter(
    run,
):
    orders = [
        make_dated_order(2023, 12),
        make_dated_order(2024, 1),
        make_dated_order(2024, 1, product_description=LAPTOP, delivery_quantity=3),
        make_dated_order(2024, 7),
    ]
    assert sorted(row[1:] for row in run(market.processor_share_trend, orders)) == [
        (2023, 4, "INTEL", 1, 100, 100, None),
        (2024, 1, "AMD", 3, 100, 75, 75),
        (2024, 1, "INTEL", 1, 100, 25, -75),
        (2024, 3, "INTEL", 1, 100, 100, None),
    ]


def test_capacity_averages_are_weighted_by_units_with_known_capacity(run):
    orders = [
        {},
        {"product_description": LAPTOP, "delivery_quantity": 3},
        {"product_description": WORKSTATION},
    ]
    assert run(market.hardware_capacity_trend, orders) == [
        ("COMPUTADORA DE ESCRITORIO", 2024, 5, 5, 4, 20.8, 634)
    ]


def test_price_outliers_require_five_peers_and_lie_strictly_outside_half_to_twice_median(
    run,
):
    orders = [{"unit_price_pen": price} for price in (49, 50, 90, 110, 200, 201)]
    orders += [
        {"unit_price_pen": price, "part_number": "few"} for price in (1, 100, 100, 900)
    ]
    outliers = run(
        market.unit_price_outliers,
        orders,
        ["order_id", "peer_count", "median_price", "price_ratio"],
    )
    assert sorted(outliers) == [("O000", 6, 100, 0.49), ("O005", 6, 100, 2.01)]


def test_market_concentration_with_tied_top_suppliers(run):
    orders = [
        *({"supplier_name": name} for name in "ZZZYYYABCD"),
        {"supplier_name": "A", "subtotal_pen": -9},
    ]
    assert_same_rows(
        run(market.market_concentration, orders),
        [("LIMA", 2024, 6, 1_000, "Y", 90, 2_200)],
    )


def test_lead_times_interpolate_percentiles_and_count_negative_durations_separately(
    run,
):
    lead_time_hours = (0, 1.5, 2.5, 12.5, -1)
    orders = [
        make_dated_order(
            2024, 1, accepted_date=datetime(2024, 1, 1) + timedelta(hours=hours)
        )
        for hours in lead_time_hours
    ]
    actual = run(
        market.acceptance_lead_times,
        [*orders, {}, {"supplier_ruc": 2}, {"supplier_ruc": None}],
    )
    assert_same_rows(
        actual, [(1, 6, 1, 1, 4, 4.125, 2, 9.5), (2, 1, 1, 0, 0, None, None, None)]
    )


def test_supplier_dependence_breaks_ties_by_lowest_tax_id(run):
    orders = [{"supplier_ruc": ruc} for ruc in (9, 9, 7, 7, 3, None)]
    assert run(market.supplier_dependence, orders) == [(10, 3, 500, 7, 40)]


def test_split_purchase_spans_at_most_seven_days(run):
    orders = [
        *(make_dated_order(2024, 1, day, subtotal_pen=50_000) for day in (1, 8, 14)),
        make_dated_order(2024, 1, 9, subtotal_pen=100_000),
    ]
    split_purchases = [row[3:] for row in run(market.split_purchases, orders)]
    assert split_purchases == [(date(2024, 1, 8), date(2024, 1, 14), 2, 100_000)]


def test_price_index_chains_matched_products_and_carries_forward_across_gaps(run):
    purchases = [
        (1, "a", 90),
        (1, "a", 110),
        (1, "b", 100),
        (2, "a", 800),
        (2, "b", 50),
        (2, "c", 350),
    ]
    purchases += [(4, "a", 1), (5, "a", 3)]
    orders = [
        make_dated_order(2024, month, part_number=part, unit_price_pen=price)
        for month, part, price in purchases
    ]
    assert_same_rows(
        run(market.unit_price_index, orders),
        [
            ("2024-01", 2, 0, None, 100, 100, None),
            ("2024-02", 3, 2, 2, 200, 400, 2),
            ("2024-04", 1, 0, None, 200, 1, None),
            ("2024-05", 1, 1, 3, 600, 3, 1),
        ],
    )


def test_redated_then_cancelled_order_restates_both_months(run):
    versions = [
        (20, {"subtotal_pen": 1}),
        (35, {}),
        (65, {"subtotal_pen": 2}),
        (70, make_dated_order(2024, 2, subtotal_pen=30)),
    ]
    versions.append((130, {"order_status": "ANULADO"}))
    staged_orders = [
        order("O000", _extracted_at=at(day), **overrides) for day, overrides in versions
    ]
    assert sorted(
        run(loading.spend_restatements, [{}], staged_orders=staged_orders)
    ) == [
        ("2024-01", "2024-01", 1, 100, 1, 100),
        ("2024-01", "2024-03", 0, 0, -1, -100),
        ("2024-02", "2024-03", 1, 30, 1, 30),
        ("2024-02", "2024-05", 0, 0, -1, -30),
    ]


def test_unknown_brands_and_labels_exclude_filtered_out_lines(run):
    description = "pc: procesador: 2 x faro k5 vram: 2 vram : 4 sist. oper: no:ram: 8"
    lines = [
        make_export_line("A", 3, product_description=description),
        make_export_line("A", 1, product_description=f" {description.upper()}"),
    ]
    lines.append(
        make_export_line(
            "B",
            category=" tableta",
            product_description="PC : PROCESADOR: OTRO COLOR: ROJO",
        )
    )
    assert sorted(run(quality.unlisted_terms, export_lines=lines)) == [
        ("category", "TABLETA", 1, at(0), at(0), 3),
        *(("label", label, 2, at(1), at(3), 1) for label in ("NO", "RAM", "VRAM")),
        ("processor_brand", "FARO", 2, at(1), at(3), 1),
    ]
