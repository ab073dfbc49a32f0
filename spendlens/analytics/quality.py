"""Data quality metrics for stored orders and the load audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.analytics.facets import (
    SELECTION_COLUMNS,
    View,
    match_selections,
    get_view_key_columns,
    get_base_orders,
    filter_view,
    aggregate_view,
)
from spendlens.functions.money import percent, ratio, sum_or_zero
from spendlens.functions.orders import has_any_flag
from spendlens.operators.dedup import top_n_per_key
from spendlens.operators.filters import having
from spendlens.operators.ordered import add_trailing_sums
from spendlens.schema import FLAG_PREFIX, get_flag_columns
from spendlens.warehouse.audit import ERROR, UNKNOWN_SOURCE


def flag_rates(
    orders: DataFrame, selections: DataFrame, empty_facets: frozenset[str]
) -> DataFrame:
    """Compute the count and percentage of flagged orders per selection and flag, including empty selections."""
    flags = get_flag_columns(orders.columns)
    facet_counts = orders.groupBy(*SELECTION_COLUMNS).agg(
        F.count("*").alias("orders"),
        *(F.count_if(flag).alias(f"_{flag}") for flag in flags),
    )
    flagged_count = F.col("flagged_count")
    return (
        match_selections(facet_counts, selections, empty_facets)
        .unionByName(selections.select("filter_id"), allowMissingColumns=True)
        .groupBy("filter_id")
        .agg(
            sum_or_zero("orders").alias("orders"),
            *(sum_or_zero(f"_{flag}").alias(flag) for flag in flags),
        )
        .unpivot(["filter_id", "orders"], flags, "flag", "flagged_count")
        .select(
            "filter_id",
            "flag",
            F.initcap(
                F.translate(F.substr("flag", F.lit(len(FLAG_PREFIX) + 1)), "_", " ")
            ).alias("label"),
            flagged_count,
            F.coalesce(percent(flagged_count, F.col("orders")), F.lit(0.0)).alias(
                "pct_of_records"
            ),
            (flagged_count > 0).alias("any_flagged"),
        )
    )


def flag_trend(view: View) -> DataFrame:
    """Count flagged orders per month and flag, including zero counts."""
    flags = get_flag_columns(get_base_orders(view).columns)
    monthly_counts = aggregate_view(
        view, ["order_ym"], {f"_{flag}": F.count_if(flag) for flag in flags}
    )
    count_columns = [F.col(f"_{flag}").alias(flag) for flag in flags]
    return monthly_counts.unpivot(
        [*get_view_key_columns(view), "order_ym"], count_columns, "variable", "value"
    )


def anomaly_rows(view: View, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` flagged orders by order id for each flag."""
    flags = get_flag_columns(get_base_orders(view).columns)
    key_columns = get_view_key_columns(view)
    flag_name = F.explode(
        F.array(*(F.when(F.col(flag), flag) for flag in flags))
    ).alias("flag")
    flagged = filter_view(view, has_any_flag(flags)).select(
        *key_columns,
        flag_name,
        "order_id",
        "entity_name",
        "supplier_name",
        "subtotal_pen",
        "published_date",
    )
    return top_n_per_key(
        having(flagged, "flag"),
        [*key_columns, "flag"],
        [F.asc_nulls_last("order_id")],
        limit,
    )


def recent_runs(load_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest load attempts, including failed ones."""
    return load_log.orderBy(F.desc("loaded_at"), "id").limit(limit)


def reconcile_load_log(load_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare logged and stored row counts per source file.

    A positive ``difference`` indicates a load that failed after writing its orders.
    """
    logged = load_log.groupBy(
        F.coalesce("source_file", F.lit(UNKNOWN_SOURCE)).alias("source_file")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == ERROR).alias("errors"),
        F.sum("records_loaded").alias("logged_rows"),
        F.max_by("status", F.struct("loaded_at", "id")).alias("last_status"),
    )
    stored = orders.groupBy(
        F.coalesce("_source_file", F.lit(UNKNOWN_SOURCE)).alias("source_file")
    ).agg(F.count("*").alias("stored_rows"))
    difference = (F.col("stored_rows") - F.col("logged_rows")).alias("difference")
    return (
        logged.join(stored, "source_file", "full")
        .fillna(0)
        .select(
            "source_file",
            "attempts",
            "errors",
            "logged_rows",
            "stored_rows",
            difference,
            "last_status",
        )
    )


def flag_rate_drift(quality_flags: DataFrame, baseline_loads: int = 20) -> DataFrame:
    """Compare each non-empty load's flag rates with a baseline of preceding loads; ``lift`` is their ratio."""
    flags = get_flag_columns(quality_flags.columns)
    loads = (
        quality_flags.filter(F.col("total_records") > 0)
        .select("id", "loaded_at", "total_records", *flags)
        .fillna(0)
    )
    baseline_columns = {f"earlier_{name}": name for name in ("total_records", *flags)}
    rates = [
        F.struct(
            F.lit(flag).alias("flag"),
            ratio(F.col(flag), F.col("total_records")).alias("rate"),
            ratio(F.col(f"earlier_{flag}"), F.col("earlier_total_records")).alias(
                "baseline_rate"
            ),
        )
        for flag in flags
    ]
    lift = ratio(F.col("rate"), F.col("baseline_rate")).alias("lift")
    return (
        add_trailing_sums(loads, ["loaded_at", "id"], baseline_columns, baseline_loads)
        .select("id", "loaded_at", F.inline(F.array(*rates)))
        .select("id", "flag", "loaded_at", "rate", "baseline_rate", lift)
    )
