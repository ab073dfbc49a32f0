"""Dashboard filters: five facets and two exclusions.

A facet with no selected values matches any non-null value, so orders with a null facet are hidden
by default. The exception is a facet that is null in every order (``vacant``); it applies no filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.money import total
from spendlens.functions.orders import not_cancelled
from spendlens.operators.filters import having, aggregate_non_null_groups
from spendlens.operators.joins import repartition_for_fan_out, join_lookup
from spendlens.schema import FILTER_SETS
from spendlens.storage import checkpoint

# Maps each facet field of a selection to the order column it filters.
FACETS = {
    "years": "order_year",
    "quarters": "order_quarter",
    "departments": "delivery_department",
    "frameworks": "framework_code",
    "categories": "product_category",
}
FACET_COLUMNS = tuple(FACETS.values())

# Maps each exclusion option of a selection to the column that flags the orders to drop.
EXCLUSIONS = {"exclude_cancelled": "is_cancelled", "exclude_zero": "flag_zero_value"}

# All columns that a selection filters on. Orders can be pre-aggregated by these before matching.
SELECTION_COLUMNS = (*FACET_COLUMNS, *EXCLUSIONS.values())


def _exclusion_filter(exclusion_column: str) -> Column:
    return (
        not_cancelled()
        if exclusion_column == "is_cancelled"
        else ~F.col(exclusion_column)
    )


@dataclass(frozen=True)
class Selection:
    """Filter values selected in the sidebar. The defaults match the dashboard's initial view."""

    years: Sequence[int] = ()
    quarters: Sequence[int] = ()
    departments: Sequence[str] = ()
    frameworks: Sequence[str] = ()
    categories: Sequence[str] = ()
    exclude_cancelled: bool = True
    exclude_zero: bool = True

    def condition(self, all_null_facets: frozenset[str] = frozenset()) -> Column:
        """Build the filter from simple comparisons that allow partition pruning and Parquet predicate pushdown."""
        condition = F.lit(True)
        for facet, column in FACETS.items():
            if selected_values := getattr(self, facet):
                condition &= F.col(column).isin(*selected_values)
            elif column not in all_null_facets:
                condition &= F.col(column).isNotNull()
        for option, column in EXCLUSIONS.items():
            if getattr(self, option):
                condition &= _exclusion_filter(column)
        return condition

    def without_exclusions(self) -> Selection:
        """Return a copy with exclusions disabled, as the quality page needs cancelled and zero-value orders."""
        return replace(self, **dict.fromkeys(EXCLUSIONS, False))

    def as_table(self, spark: SparkSession, filter_id: int = 1) -> DataFrame:
        """Return this selection as a single-row saved selections DataFrame."""
        return spark.createDataFrame(
            [{"filter_id": filter_id, **asdict(self)}], FILTER_SETS
        )


DEFAULT_SELECTION = Selection()


def find_all_null_facets(orders: DataFrame) -> frozenset[str]:
    """Return the facet columns that are null in every order.

    Short-circuits if any order has all five facets populated, so this usually reads only a few rows.
    """
    if not having(orders, *FACET_COLUMNS).isEmpty():
        return frozenset()
    counts = orders.agg(*map(F.count, FACET_COLUMNS)).first()
    return frozenset(
        column for column, count in zip(FACET_COLUMNS, counts) if count == 0
    )


def select_orders(
    orders: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the orders that match ``selection``."""
    return orders.filter(selection.condition(find_all_null_facets(orders)))


def match_selections(
    df: DataFrame, selections: DataFrame, all_null_facets: frozenset[str]
) -> DataFrame:
    """Join each row of ``df`` to every saved selection it matches, adding ``filter_id``.

    Selections are exploded by the quarters and departments they accept, and each row probes both its
    own department and a wildcard department within its quarter. This gives an equi-join, which Spark
    runs as a broadcast join if the selections are small and as a shuffle join otherwise.
    """

    def is_unselected(facet: str) -> Column:
        return F.size(facet) == 0

    def build_department_key(is_any: bool, department: Column) -> Column:
        return F.struct(F.lit(is_any).alias("is_any"), department.alias("department"))

    wildcard_key = build_department_key(True, F.lit(""))
    department_keys = F.transform(
        F.array_compact(F.array_distinct("departments")),
        lambda name: build_department_key(False, name),
    )
    all_quarters = F.lit(
        [1, 2, 3, 4, *([None] if "order_quarter" in all_null_facets else [])]
    )
    selected_quarters = F.array_compact(F.array_distinct("quarters"))
    selection_index = selections.withColumn(
        "_quarter",
        F.explode(
            F.when(is_unselected("quarters"), all_quarters).otherwise(selected_quarters)
        ),
    ).withColumn(
        "_place",
        F.explode(
            F.when(is_unselected("departments"), F.array(wildcard_key)).otherwise(
                department_keys
            )
        ),
    )
    probes = df.withColumn(
        "_probe",
        F.explode(
            F.array(
                wildcard_key, build_department_key(False, F.col("delivery_department"))
            )
        ),
    )

    conditions = [
        F.col("order_quarter").eqNullSafe(F.col("_quarter")),
        F.col("_probe") == F.col("_place"),
    ]
    for facet in ("years", "departments", "frameworks", "categories"):
        value = F.col(FACETS[facet])
        default_condition = (
            F.lit(True) if FACETS[facet] in all_null_facets else value.isNotNull()
        )
        conditions.append(
            F.when(is_unselected(facet), default_condition).otherwise(
                F.array_contains(facet, value)
            )
        )
    conditions += [
        ~F.col(option) | _exclusion_filter(column)
        for option, column in EXCLUSIONS.items()
    ]
    return probes.join(selection_index, conditions).select("filter_id", *df.columns)


@dataclass(frozen=True)
class SavedViews:
    """Orders and the saved selections to apply to them. Derived tables include a ``filter_id`` column."""

    orders: DataFrame
    selections: DataFrame
    vacant: frozenset[str]


# Input to a dashboard table: the filtered orders of one selection, or all saved selections.
View = DataFrame | SavedViews


def get_base_orders(view: View) -> DataFrame:
    """Return the view's underlying orders, for example to inspect their schema."""
    return view.orders if isinstance(view, SavedViews) else view


def get_view_key_columns(view: View) -> list[str]:
    """Return the key columns that identify a selection within the view."""
    return ["filter_id"] if isinstance(view, SavedViews) else []


def filter_view(view: View, condition: Column) -> DataFrame:
    """Return the orders in each selection that satisfy ``condition``."""
    filtered_orders = get_base_orders(view).filter(condition)
    return (
        match_selections(filtered_orders, view.selections, view.vacant)
        if isinstance(view, SavedViews)
        else filtered_orders
    )


def aggregate_view(
    view: View,
    keys: Sequence[str],
    agg_exprs: Mapping[str, Column],
    optional_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the counts and sums in ``agg_exprs`` per selection and ``keys``. Only ``optional_keys`` may be null.

    For saved selections, orders are pre-aggregated by ``keys`` and the selection columns, so the join
    fans out partial aggregates rather than individual orders.
    """
    is_saved = isinstance(view, SavedViews)
    group_cols = list(dict.fromkeys([*keys, *(SELECTION_COLUMNS if is_saved else ())]))
    required_keys = [key for key in keys if key not in optional_keys]
    measures = [measure.alias(name) for name, measure in agg_exprs.items()]
    orders = get_base_orders(view)
    if required_keys:
        aggregated = aggregate_non_null_groups(
            orders, group_cols, *measures, required=required_keys
        )
    else:
        aggregated = orders.groupBy(group_cols).agg(*measures)
    if not is_saved:
        return aggregated
    merge_exprs = [
        F.sum(name).cast(aggregated.schema[name].dataType).alias(name)
        for name in agg_exprs
    ]
    return (
        match_selections(aggregated, view.selections, view.vacant)
        .groupBy("filter_id", *keys)
        .agg(*merge_exprs)
    )


def facet_choices(orders: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the sidebar options for each selection as ``filter_id, facet, value``.

    Every facet lists all its values, except that quarters are limited to the selected years. Each
    option is therefore keyed by a scope (its facet name and, for quarters, also its year) and joined
    to the scopes visible to each selection.
    """
    facet_to_column = dict(
        zip(("year", "quarter", "department", "framework", "category"), FACET_COLUMNS)
    )

    def build_choice(facet: str, scope: Column) -> Column:
        value = F.col(facet_to_column[facet]).cast("string")
        return F.struct(
            F.lit(facet).alias("facet"),
            value.alias("value"),
            scope.cast("string").alias("scope"),
        )

    choice_structs = F.array(
        *(build_choice(facet, F.lit(facet)) for facet in facet_to_column),
        build_choice("quarter", F.col("order_year")),
    )
    choices = having(
        orders.select(*FACET_COLUMNS).distinct().select(F.inline(choice_structs)),
        "value",
    ).distinct()

    quarter_scopes = F.when(F.size("years") == 0, F.lit(["quarter"])).otherwise(
        F.col("years").cast("array<string>")
    )
    scopes = F.concat(
        F.lit([facet for facet in facet_to_column if facet != "quarter"]),
        quarter_scopes,
    )
    selection_scopes = selections.select("filter_id", F.explode(scopes).alias("scope"))
    return (
        choices.join(selection_scopes, "scope")
        .select("filter_id", "facet", "value")
        .distinct()
    )


def spend_cube(view: DataFrame) -> DataFrame:
    """Compute order count, spend and distinct suppliers for every grouping set of the facets.

    ``level`` is a bitmask of the rolled-up facets, from 16 for the year to 1 for the product category.
    ``cube`` would shuffle each supplier's partial aggregates 32 times for the distinct count. Instead,
    the partial aggregates (not the orders) are repartitioned by supplier and expanded within each partition.
    """
    level = F.col("level")
    keys = ["level", *FACET_COLUMNS]
    masked_facets = {
        name: F.when(F.getbit(level, F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(FACET_COLUMNS[::-1])
    }
    partial_aggs = checkpoint(
        view.groupBy(*FACET_COLUMNS, "supplier_name").agg(
            F.count("*").alias("orders"), total().alias("spend")
        )
    )

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(masked_facets) - 1)))
        ).withColumns(masked_facets)

    agg_exprs = [F.sum("orders").alias("orders"), total("spend").alias("spend")]
    totals = (
        expand_grouping_sets(partial_aggs.groupBy(*FACET_COLUMNS).agg(*agg_exprs))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
    suppliers = (
        expand_grouping_sets(repartition_for_fan_out(partial_aggs, "supplier_name"))
        .select(*keys, "supplier_name")
        .distinct()
    )
    supplier_counts = suppliers.groupBy(*keys).agg(
        F.count("supplier_name").alias("unique_suppliers")
    )
    return join_lookup(totals, supplier_counts, keys).withColumnsRenamed(
        {"orders": "order_count", "spend": "total_spend"}
    )
