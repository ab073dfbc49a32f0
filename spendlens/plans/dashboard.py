"""Queries for the dashboard tables. Those without a ``filter_id`` use the default selection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens import storage
from spendlens.analytics import dashboard, display, facets
from spendlens.jobs.dashboard import (
    DISPLAY_COLUMNS,
    refresh_dashboard,
    refresh_selection_pages,
)
from spendlens.plans.data_folder import (
    AS_OF,
    create_workspace,
    read_orders,
    read_table,
    save_result,
    table_path,
)


def _read_default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return facets.select_orders(read_orders(spark, data_dir))


def _read_spec_view(spark: SparkSession, data_dir: str) -> DataFrame:
    all_null_facets = facets.find_all_null_facets(read_orders(spark, data_dir))
    return read_orders(spark, data_dir, specs=True).filter(
        facets.DEFAULT_SELECTION.condition(all_null_facets)
    )


def _read_filter_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filter_sets")


def refresh_dashboard_tables(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Run the dashboard job, and list the 19 tables it saved with their pages and sizes."""
    has_log = storage.exists(spark, table_path(data_dir, "load_log"))
    load_log = read_table(spark, data_dir, "load_log") if has_log else None
    # The stored orders lack derived columns. Materialize them once to avoid reparsing for each table.
    with storage.temporary_tables(spark, "dashboard_orders") as materialize:
        orders = materialize(
            read_orders(spark, data_dir, today, specs=True).select(*DISPLAY_COLUMNS)
        )
        return refresh_dashboard(
            create_workspace(spark),
            _read_filter_sets(spark, data_dir),
            orders,
            load_log,
        )


def selection_pages(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Write all five pages for every saved selection and return one row per metric."""
    with storage.temporary_tables(spark, "dashboard_orders") as materialize:
        orders = materialize(
            read_orders(spark, data_dir, today, specs=True).select(*DISPLAY_COLUMNS)
        )
        return display.unpivot_metrics(
            refresh_selection_pages(
                create_workspace(spark), _read_filter_sets(spark, data_dir), orders
            )
        )


def dashboard_display_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted party tables, bar charts and quarter labels for every saved selection."""
    all_null_facets = facets.find_all_null_facets(read_orders(spark, data_dir))
    orders = read_orders(spark, data_dir, specs=True)
    return display.build_display_rows(
        facets.SavedViews(orders, _read_filter_sets(spark, data_dir), all_null_facets)
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values of the five facets for each saved selection."""
    return facets.facet_choices(
        read_orders(spark, data_dir), _read_filter_sets(spark, data_dir)
    )


def facet_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that match each saved selection."""
    orders = read_orders(spark, data_dir)
    matches = facets.match_selections(
        orders, _read_filter_sets(spark, data_dir), facets.find_all_null_facets(orders)
    )
    return matches.select(
        "filter_id", "order_id", *facets.FACET_COLUMNS, "subtotal_pen"
    )


def facet_spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPIs for every combination of the five facets, with all subtotals."""
    return save_result(
        facets.spend_cube(_read_default_view(spark, data_dir)), "spend_cube"
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, spend, mean order value and supplier count for each saved selection."""
    orders = read_orders(spark, data_dir)
    return dashboard.overview_kpis(
        orders, _read_filter_sets(spark, data_dir), facets.find_all_null_facets(orders)
    )


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per month."""
    return dashboard.monthly_spend(_read_default_view(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per status."""
    return dashboard.status_counts(_read_default_view(spark, data_dir))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per value tier, from the lowest tier to the highest."""
    return dashboard.tier_counts(_read_default_view(spark, data_dir))


def supplier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all suppliers by order value and flag the top fifteen."""
    return dashboard.supplier_ranking(_read_default_view(spark, data_dir))


def top_supplier_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the top fifteen suppliers, in ascending order and labelled in whole soles."""
    return dashboard.supplier_chart(_read_default_view(spark, data_dir))


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers' share of total spend."""
    return dashboard.supplier_concentration(_read_default_view(spark, data_dir))


def entity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by spend and count each buyer's suppliers."""
    return dashboard.entity_ranking(_read_default_view(spark, data_dir))


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten delivery departments by spend."""
    return dashboard.top_departments(_read_default_view(spark, data_dir))


def cpu_brand_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and spend per processor brand."""
    return dashboard.cpu_brand_mix(_read_spec_view(spark, data_dir))


def top_cpu_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen processors by units purchased."""
    return dashboard.top_cpu_skus(_read_spec_view(spark, data_dir))


def brand_sku_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units purchased per computer manufacturer and processor."""
    return dashboard.brand_sku_units(_read_spec_view(spark, data_dir))


def brand_sku_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heat map of the top ten processors and manufacturers, one row per cell. Also write it in wide format."""
    matrix = save_result(
        dashboard.brand_sku_matrix(_read_spec_view(spark, data_dir)), "brand_sku_matrix"
    )
    save_result(dashboard.pivot_matrix(matrix), "brand_sku_matrix_wide")
    return matrix


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen computer models by spend."""
    return dashboard.top_models(_read_spec_view(spark, data_dir))


def ram_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently ordered memory configurations."""
    return dashboard.spec_distribution(_read_spec_view(spark, data_dir), "spec_ram")


def storage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently ordered storage configurations."""
    return dashboard.spec_distribution(_read_spec_view(spark, data_dir), "spec_storage")
