"""Aggregate tables for the dashboard's overview, supplier, buyer and product pages.

Unlike the reports, these drop null groups, apply no rounding, identify parties by name only, and
count only orders with a non-null ID. Each takes a view of one selection or of all saved selections;
ranks, top-N limits and shares are computed per selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.analytics.facets import (
    SELECTION_COLUMNS,
    View,
    match_selections,
    get_view_key_columns,
    aggregate_view,
)
from spendlens.config import DEFAULT_RULES, BusinessRules
from spendlens.functions.money import format_soles, percent, ratio, sum_or_zero, total
from spendlens.operators.dedup import top_n_per_key
from spendlens.operators.joins import join_lookup
from spendlens.operators.ordered import add_global_row_number
from spendlens.schema import TOTAL_TYPE
from spendlens.storage import checkpoint

SKU, MAKER = "spec_processor_sku", "product_brand"
CHART_BARS = 15


def _aggregate_measures(
    view: View, keys: Sequence[str], *measures: str, optional: Sequence[str] = ()
) -> DataFrame:
    agg_exprs = {
        "count": F.count("*"),
        "order_count": F.count("order_id"),
        "valued": F.count("subtotal_pen"),
        "unit_count": sum_or_zero("delivery_quantity"),
        "total_spend": total(),
    }
    return aggregate_view(
        view, keys, {name: agg_exprs[name] for name in measures}, optional
    )


def _top_n_per_selection(
    view: View, df: DataFrame, measure: str, tie_breakers: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per selection, sorted by ``measure`` descending, then by ``tie_breakers``."""
    order_by = [F.desc(measure), *tie_breakers]
    view_keys = get_view_key_columns(view)
    if not view_keys:
        return df.orderBy(*order_by).limit(limit)
    return top_n_per_key(df, view_keys, order_by, limit).sortWithinPartitions(
        *view_keys, *order_by
    )


def _rank_parties(
    view: View, parties: DataFrame, measure: str, name_col: str
) -> DataFrame:
    view_keys = get_view_key_columns(view)
    rank = F.col("rank")
    ranked = add_global_row_number(
        parties, [*view_keys, F.desc(measure), name_col], "rank"
    )
    if view_keys:
        offsets = ranked.groupBy(*view_keys).agg((F.min(rank) - 1).alias("earlier"))
        ranked = (
            join_lookup(ranked, offsets, view_keys)
            .withColumn("rank", rank - F.col("earlier"))
            .drop("earlier")
        )
    return ranked.withColumn("in_top_15", rank <= CHART_BARS)


def overview_kpis(
    orders: DataFrame, selections: DataFrame, all_null_facets: frozenset[str]
) -> DataFrame:
    """Return order count, spend, mean order value and distinct suppliers per selection, including empty ones."""
    partial_aggs = orders.groupBy(*SELECTION_COLUMNS, "supplier_name").agg(
        F.count("*").alias("orders"),
        F.count("subtotal_pen").alias("valued"),
        total().alias("spend"),
    )
    return (
        match_selections(partial_aggs, selections, all_null_facets)
        .unionByName(selections.select("filter_id"), allowMissingColumns=True)
        .groupBy("filter_id")
        .agg(
            sum_or_zero("orders").alias("order_count"),
            total("spend").alias("total_spend"),
            ratio(F.sum("spend"), F.sum("valued")).alias("avg_order_value"),
            F.count_distinct("supplier_name").alias("unique_suppliers"),
        )
    )


def monthly_spend(view: View) -> DataFrame:
    """Return spend per month in chronological order. Months without orders are omitted."""
    return _aggregate_measures(view, ["order_ym"], "total_spend").orderBy(
        *get_view_key_columns(view), "order_ym"
    )


def status_counts(view: View) -> DataFrame:
    """Count orders per status, most frequent first."""
    statuses = _aggregate_measures(view, ["order_status"], "count").withColumnRenamed(
        "order_status", "status"
    )
    return statuses.orderBy(*get_view_key_columns(view), F.desc("count"), "status")


def tier_counts(view: View, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Count orders per value tier, from the smallest tier to the largest."""
    tier_order = F.array_position(
        F.lit([name for name, _ in rules.tiers]), F.col("value_tier")
    ).cast("int")
    return (
        _aggregate_measures(view, ["value_tier"], "count")
        .select(
            *get_view_key_columns(view),
            F.col("value_tier").alias("tier"),
            tier_order.alias("tier_order"),
            "count",
        )
        .orderBy(*get_view_key_columns(view), "tier_order")
    )


def supplier_ranking(view: View) -> DataFrame:
    """Return all suppliers with their order count, total and mean value, ranked by total value."""
    suppliers = (
        _aggregate_measures(
            view, ["supplier_name"], "order_count", "total_spend", "valued"
        )
        .withColumn("valued", ratio(F.col("total_spend"), F.col("valued")))
        .withColumnsRenamed({"total_spend": "total_value", "valued": "avg_value"})
    )
    return _rank_parties(view, suppliers, "total_value", "supplier_name")


def supplier_chart(view: View) -> DataFrame:
    """Return the top suppliers in ascending order for a bottom-up bar chart, labelled in whole soles."""
    suppliers = _aggregate_measures(
        view, ["supplier_name"], "total_spend"
    ).withColumnRenamed("total_spend", "total_value")
    return (
        _top_n_per_selection(
            view, suppliers, "total_value", ["supplier_name"], CHART_BARS
        )
        .withColumn("label", format_soles(F.col("total_value")))
        .orderBy(*get_view_key_columns(view), "total_value", F.desc("supplier_name"))
    )


def supplier_concentration(view: View) -> DataFrame:
    """Split spend between the top five suppliers and all others, excluding null supplier names."""
    view_keys = get_view_key_columns(view)
    has_name = F.col("supplier_name").isNotNull()
    suppliers = _aggregate_measures(
        view, ["supplier_name"], "total_spend", optional=["supplier_name"]
    )
    supplier_spend = suppliers.select(
        *view_keys, F.when(has_name, F.col("total_spend")).alias("spend")
    )
    top_suppliers = _top_n_per_selection(
        view, supplier_spend, "spend", [], 5
    ).withColumnRenamed("spend", "leader_spend")
    top_spend = total("leader_spend")
    total_spend = total("spend")
    return (
        supplier_spend.unionByName(top_suppliers, allowMissingColumns=True)
        .groupBy(*view_keys)
        .agg(
            top_spend.alias("top5_spend"),
            (total_spend - top_spend).cast(TOTAL_TYPE).alias("other_spend"),
            total_spend.alias("total_spend"),
            F.coalesce(percent(top_spend, total_spend), F.lit(0.0)).alias("top5_pct"),
        )
    )


def entity_ranking(view: View) -> DataFrame:
    """Return all buyers with their order count, spend and supplier count, ranked by spend."""
    keys = ["entity_name", "supplier_name"]
    measures = ["order_count", "total_spend", "valued"]
    buyers = (
        _aggregate_measures(view, keys, *measures, optional=["supplier_name"])
        .groupBy(*get_view_key_columns(view), "entity_name")
        .agg(
            F.sum("order_count").alias("order_count"),
            total("total_spend").alias("total_spend"),
            ratio(F.sum("total_spend"), F.sum("valued")).alias("avg_value"),
            F.count("supplier_name").alias("n_suppliers"),
        )
    )
    return _rank_parties(view, buyers, "total_spend", "entity_name")


def top_departments(view: View, limit: int = 10) -> DataFrame:
    """Return the top delivery departments by spend."""
    keys = ["delivery_department"]
    return _top_n_per_selection(
        view, _aggregate_measures(view, keys, "total_spend"), "total_spend", keys, limit
    )


def cpu_brand_mix(view: View) -> DataFrame:
    """Return order count and spend per processor brand, with its share of the orders that have a brand."""
    # Each window partition has at most one row per configured brand.
    branded_order_count = F.sum("order_count").over(
        Window.partitionBy(*get_view_key_columns(view))
    )
    return (
        _aggregate_measures(
            view, ["spec_processor_brand"], "order_count", "total_spend"
        )
        .withColumn("pct_of_orders", percent(F.col("order_count"), branded_order_count))
        .orderBy(
            *get_view_key_columns(view), F.desc("order_count"), "spec_processor_brand"
        )
    )


def top_cpu_skus(view: View, limit: int = CHART_BARS) -> DataFrame:
    """Return the top processor SKUs by units purchased."""
    keys = ["spec_processor_brand", SKU]
    processors = _aggregate_measures(
        view, keys, "unit_count", "total_spend"
    ).withColumn("label", F.concat_ws(" ", *keys))
    return _top_n_per_selection(view, processors, "unit_count", keys, limit)


def brand_sku_units(view: View) -> DataFrame:
    """Return units purchased per computer brand and processor SKU."""
    return _aggregate_measures(view, [MAKER, SKU], "unit_count")


def brand_sku_matrix(view: View, size: int = 10) -> DataFrame:
    """Build a heat map of the top processor SKUs and computer brands: one row per cell, zero-filled.

    Both top-N lists are computed over all brand-SKU pairs before either is applied as a filter.
    """
    cells = checkpoint(brand_sku_units(view))
    view_keys = get_view_key_columns(view)

    def get_top_values(column: str) -> DataFrame:
        return _top_n_per_selection(
            view,
            cells.groupBy(*view_keys, column).agg(F.sum("unit_count").alias("units")),
            "units",
            [column],
            size,
        )

    # At most size * size cells remain per selection, so the whole grid can be collected into one row.
    unit_count = F.coalesce(
        F.try_element_at("units", F.array(SKU, MAKER)), F.lit(0)
    ).alias("unit_count")
    return (
        cells.join(get_top_values(SKU), [*view_keys, SKU], "left_semi")
        .join(get_top_values(MAKER), [*view_keys, MAKER], "left_semi")
        .groupBy(*view_keys)
        .agg(
            F.collect_set(SKU).alias("skus"),
            F.collect_set(MAKER).alias("makers"),
            F.map_from_entries(
                F.collect_list(F.struct(F.array(SKU, MAKER), "unit_count"))
            ).alias("units"),
        )
        .withColumn(SKU, F.explode("skus"))
        .withColumn(MAKER, F.explode("makers"))
        .select(*view_keys, SKU, MAKER, unit_count)
    )


def pivot_matrix(matrix: DataFrame) -> DataFrame:
    """Pivot a :func:`brand_sku_matrix` to one row per processor SKU and one column per computer brand.

    Spark column names are case-insensitive, so a name that collides with an earlier one gets a ``_`` suffix.
    """
    brands = sorted(brand for (brand,) in matrix.select(MAKER).distinct().collect())
    column_names = [SKU]
    for name in brands:
        while name.lower() in map(str.lower, column_names):
            name += "_"
        column_names.append(name)
    return (
        matrix.groupBy(SKU)
        .pivot(MAKER, brands)
        .sum("unit_count")
        .toDF(*column_names)
        .orderBy(SKU)
    )


def top_models(view: View, limit: int = CHART_BARS) -> DataFrame:
    """Return the top computer models by spend."""
    keys = ["product_category", "spec_model"]
    return _top_n_per_selection(
        view,
        _aggregate_measures(view, keys, "order_count", "total_spend"),
        "total_spend",
        keys,
        limit,
    )


def spec_distribution(view: View, spec_col: str, limit: int = 10) -> DataFrame:
    """Return the top values of a spec column, such as ``spec_ram``, by order count. Values are not normalized."""
    return _top_n_per_selection(
        view,
        _aggregate_measures(view, [spec_col], "order_count"),
        "order_count",
        [spec_col],
        limit,
    )
