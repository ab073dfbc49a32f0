"""Dashboard job: build the tables for the sidebar and all five pages."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.analytics import dashboard, facets, quality
from spendlens.jobs.workspace import Workspace
from spendlens.operators.cleaning import conform_to_schema
from spendlens.schema import DERIVED_COLUMNS, LOAD_LOG

# All order columns that the dashboard reads.
DISPLAY_COLUMNS = (
    "order_id",
    "framework_code",
    "supplier_name",
    "entity_name",
    "order_status",
    "published_date",
    "product_brand",
    "delivery_department",
    "delivery_quantity",
    "subtotal_pen",
    *DERIVED_COLUMNS,
)


def build_view_pages(
    view: facets.View, quality_view: facets.View
) -> dict[str, dict[str, Callable[[], DataFrame]]]:
    """Return builder functions for the selection-dependent tables, keyed by page and table name."""
    return {
        "overview": {
            "monthly_spend": partial(dashboard.monthly_spend, view),
            "status_counts": partial(dashboard.status_counts, view),
            "tier_counts": partial(dashboard.tier_counts, view),
        },
        "suppliers": {
            "supplier_ranking": partial(dashboard.supplier_ranking, view),
            "supplier_concentration": partial(dashboard.supplier_concentration, view),
        },
        "entities": {
            "entity_ranking": partial(dashboard.entity_ranking, view),
            "top_departments": partial(dashboard.top_departments, view),
        },
        "products": {
            "cpu_brand_mix": partial(dashboard.cpu_brand_mix, view),
            "top_cpu_skus": partial(dashboard.top_cpu_skus, view),
            "brand_sku_matrix": partial(dashboard.brand_sku_matrix, view),
            "top_models": partial(dashboard.top_models, view),
            "ram_distribution": partial(dashboard.spec_distribution, view, "spec_ram"),
            "storage_distribution": partial(
                dashboard.spec_distribution, view, "spec_storage"
            ),
        },
        "data_quality": {
            "flag_trend": partial(quality.flag_trend, quality_view),
            "anomaly_rows": partial(quality.anomaly_rows, quality_view),
        },
    }


def build_dashboard_pages(
    orders: DataFrame,
    selections: DataFrame,
    load_log: DataFrame,
    shown: facets.Selection = facets.DEFAULT_SELECTION,
) -> dict[str, dict[str, Callable[[], DataFrame]]]:
    """Return :func:`build_view_pages` for the ``shown`` selection, plus the sidebar and remaining tables.

    The data quality page applies that selection without its two exclusion filters. Tables with a
    ``filter_id`` column cover all saved ``selections``.
    """
    all_null_facets = facets.find_all_null_facets(orders)
    pages = build_view_pages(
        *(
            orders.filter(selection.condition(all_null_facets))
            for selection in (shown, shown.without_exclusions())
        )
    )
    pages["sidebar"] = {
        "facet_values": partial(facets.facet_choices, orders, selections)
    }
    pages["overview"]["overview_kpis"] = partial(
        dashboard.overview_kpis, orders, selections, all_null_facets
    )
    pages["data_quality"]["flag_rates"] = partial(
        quality.flag_rates, orders, selections, all_null_facets
    )
    pages["data_quality"]["recent_runs"] = partial(quality.recent_runs, load_log)
    return pages


def refresh_selection_pages(
    workspace: Workspace, selections: DataFrame, orders: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Atomically replace the fifteen page tables covering all saved selections, and read them back.

    ``orders`` defaults to the workspace's order table; the job fails if that is missing. Its files are listed
    once, so all tables reflect the same version. The number of scans is independent of the selections.
    """
    orders = workspace.warehouse.read_orders() if orders is None else orders
    views = facets.SavedViews(orders, selections, facets.find_all_null_facets(orders))
    pages = build_view_pages(views, views).values()
    return workspace.selection_pages.replace(
        {name: builder for tables in pages for name, builder in tables.items()}
    )


def refresh_dashboard(
    workspace: Workspace,
    selections: DataFrame | None = None,
    orders: DataFrame | None = None,
    load_log: DataFrame | None = None,
    shown: facets.Selection = facets.DEFAULT_SELECTION,
) -> DataFrame:
    """Atomically replace all dashboard tables and return ``page, table_name, row_count`` for each.

    ``selections`` defaults to ``shown``; ``orders`` and ``load_log`` default to the workspace's tables.
    A missing order table fails the job, while a missing load log leaves ``recent_runs`` empty.
    Each table scans only the few columns it needs, which is cheaper than caching the orders.
    """
    spark = workspace.spark
    warehouse = workspace.warehouse
    if orders is None:
        orders = warehouse.read_orders()
    if selections is None:
        selections = shown.as_table(spark)
    if load_log is None:
        load_log = (
            warehouse.load_log.read()
            if warehouse.load_log.exists()
            else conform_to_schema(spark.range(0), LOAD_LOG)
        )

    pages = build_dashboard_pages(orders, selections, load_log, shown)
    saved_tables = workspace.dashboard.replace(
        {name: builder for tables in pages.values() for name, builder in tables.items()}
    )
    row_counts = [
        saved_tables[name].agg(
            F.lit(page).alias("page"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for page, tables in pages.items()
        for name in tables
    ]
    return reduce(DataFrame.union, row_counts)
