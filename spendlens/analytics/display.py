"""Format the dashboard tables of each saved selection for display or export."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from spendlens.analytics import dashboard
from spendlens.analytics.facets import SavedViews, facet_choices
from spendlens.functions.dates import quarter_label
from spendlens.functions.money import format_soles
from spendlens.operators.cleaning import conform_to_schema
from spendlens.session import run_concurrently

# Key columns that identify a row of each table within a selection.
TABLE_KEYS = {
    "monthly_spend": ["order_ym"],
    "status_counts": ["status"],
    "tier_counts": ["tier"],
    "supplier_ranking": ["supplier_name"],
    "supplier_concentration": [],
    "entity_ranking": ["entity_name"],
    "top_departments": ["delivery_department"],
    "cpu_brand_mix": ["spec_processor_brand"],
    "top_cpu_skus": ["spec_processor_brand", "spec_processor_sku"],
    "brand_sku_matrix": ["spec_processor_sku", "product_brand"],
    "top_models": ["product_category", "spec_model"],
    "ram_distribution": ["spec_ram"],
    "storage_distribution": ["spec_storage"],
    "flag_trend": ["order_ym", "variable"],
    "anomaly_rows": ["flag", "order_id"],
}

_DISPLAY_ROW_SCHEMA = """filter_id bigint, table_name string, position bigint, label string, series string,
    bar_value decimal(28,4), order_count bigint, n_suppliers bigint, total_text string, avg_text string"""


def unpivot_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the numeric columns of the per-selection ``tables``, with row keys as ``label`` and ``detail``."""

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        label, detail, *_ = (
            *map(F.col, TABLE_KEYS[name]),
            *[F.lit(None).cast("string")] * 2,
        )
        numeric_cols = [
            field.name
            for field in df.drop("filter_id").schema
            if isinstance(field.dataType, NumericType)
        ]
        id_cols = [
            F.col("filter_id"),
            F.lit(name).alias("table_name"),
            label.alias("label"),
            detail.alias("detail"),
        ]
        return df.unpivot(
            id_cols,
            [F.col(c).cast("double").alias(c) for c in numeric_cols],
            "measure",
            "value",
        )

    return reduce(
        DataFrame.union, (unpivot_table(name, df) for name, df in tables.items())
    )


def build_display_rows(views: SavedViews) -> DataFrame:
    """Build the dashboard's display rows for each selection, numbered by ``position`` within each table.

    The supplier and buyer tables are ordered by rank and show whole soles. The buyer, processor and model
    charts are drawn bottom-up, so the largest value comes last. Quarter options are sorted ascending.
    """
    suppliers, buyers = run_concurrently(
        views.orders.sparkSession,
        lambda: dashboard.supplier_ranking(views),
        lambda: dashboard.entity_ranking(views),
    )
    processors = dashboard.top_cpu_skus(views).withColumnsRenamed(
        {"spec_processor_brand": "series"}
    )
    models = dashboard.top_models(views).withColumnsRenamed(
        {"product_category": "series", "spec_model": "label"}
    )
    quarters = facet_choices(views.orders, views.selections).filter(
        F.col("facet") == "quarter"
    )
    quarters = quarters.withColumn("label", quarter_label(F.col("value")))
    tables = {
        "supplier_table": _format_party_table(
            suppliers, "supplier_name", "total_value"
        ),
        "entity_table": _format_party_table(buyers, "entity_name", "total_spend"),
        "entity_chart": _format_chart(
            buyers.filter("in_top_15").withColumnRenamed("entity_name", "label"),
            "total_spend",
        ),
        "sku_chart": _format_chart(processors, "unit_count", "series"),
        "model_chart": _format_chart(models, "total_spend", "series"),
        "quarter_choices": quarters.withColumn("position", _row_position("value")),
    }
    schema = StructType.fromDDL(_DISPLAY_ROW_SCHEMA)
    display_dfs = (
        conform_to_schema(df.withColumn("table_name", F.lit(name)), schema)
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, display_dfs)


def _format_party_table(
    ranking: DataFrame, name_col: str, amount_col: str
) -> DataFrame:
    formatted_cols = {
        "total_text": format_soles(F.col(amount_col)),
        "avg_text": format_soles(F.col("avg_value")),
    }
    return ranking.withColumns(formatted_cols).withColumnsRenamed(
        {"rank": "position", name_col: "label"}
    )


def _format_chart(top_rows: DataFrame, value_col: str, *series_cols: str) -> DataFrame:
    position = _row_position(value_col, *map(F.desc, (*series_cols, "label"))).alias(
        "position"
    )
    return top_rows.select(
        "filter_id",
        position,
        "label",
        *series_cols,
        F.col(value_col).alias("bar_value"),
    )


def _row_position(*order_by: Column | str) -> Column:
    """Return the row number within each selection. Intended for small partitions: charts and quarter lists."""
    return F.row_number().over(Window.partitionBy("filter_id").orderBy(*order_by))
