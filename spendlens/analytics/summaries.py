"""Row counts and summary metrics for the extract, transform and load jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_RULES, BusinessRules
from spendlens.functions.money import (
    round_to_cents,
    rounded_quotient,
    sum_or_zero,
    total,
)
from spendlens.functions.orders import has_any_flag, is_active
from spendlens.operators.cleaning import clean
from spendlens.operators.dedup import top_n_per_key
from spendlens.operators.enrichment import add_quality_flags, add_specs
from spendlens.operators.filters import filter_outcome, having
from spendlens.operators.joins import join_lookup
from spendlens.operators.merge import new_orders
from spendlens.schema import (
    AMOUNT_COLUMNS,
    BATCH_KEY,
    DATE_COLUMNS,
    FLAG_INPUTS,
    SPEC_COLUMNS,
    get_flag_columns,
)

# Fields monitored for parse failures. Sequence numbers are deliberately excluded.
MONITORED_FIELDS = (
    *DATE_COLUMNS,
    *AMOUNT_COLUMNS,
    "delivery_quantity",
    "supplier_ruc",
    "entity_ruc",
)


def rename_batch_columns(df: DataFrame) -> DataFrame:
    """Rename the batch key columns to ``extracted_at`` and ``source_file`` for summary output."""
    return df.withColumnsRenamed({name: name.lstrip("_") for name in BATCH_KEY})


def extract_summary(lines: DataFrame) -> DataFrame:
    """Count lines per batch and raw status, with each batch's size, buyer and supplier counts, date range and spend."""
    batch_stats = (
        clean(lines, ["published_date", "subtotal_pen"])
        .groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("entity_name").alias("unique_entities"),
            F.count_distinct("supplier_name").alias("unique_suppliers"),
            F.min("published_date").alias("first_published"),
            F.max("published_date").alias("last_published"),
            total().alias("total_spend"),
        )
    )
    status_counts = lines.groupBy(*BATCH_KEY, "order_status").agg(
        F.count("*").alias("status_count")
    )
    return rename_batch_columns(join_lookup(status_counts, batch_stats, BATCH_KEY))


def _get_monitored_fields(lines: DataFrame) -> list[str]:
    return [name for name in MONITORED_FIELDS if name in lines.columns]


def _with_filter_outcome(lines: DataFrame, rules: BusinessRules) -> DataFrame:
    """Clean the lines, adding the filter outcome (``fate``) and a non-null indicator per raw monitored field."""
    presence_flags = {
        f"given_{name}": F.isnotnull(name) for name in _get_monitored_fields(lines)
    }
    return clean(
        lines.withColumns({"fate": filter_outcome(lines, rules), **presence_flags}),
        MONITORED_FIELDS + FLAG_INPUTS,
    )


def line_counts(
    lines: DataFrame, today: date, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with counts of input lines, parse failures, and lines flagged or dropped by each rule."""
    flagged = add_quality_flags(_with_filter_outcome(lines, rules), today)
    return flagged.agg(
        F.count("*").alias("rows_in"),
        *(
            (F.count_if(f"given_{name}") - F.count(name)).alias(f"unparsed_{name}")
            for name in _get_monitored_fields(lines)
        ),
        *(F.count_if(flag).alias(flag) for flag in get_flag_columns(flagged.columns)),
        *(
            F.count_if(F.col("fate") == rule).alias(f"dropped_{rule}")
            for rule in ("price", "category")
        ),
    )


def parse_metrics(lines: DataFrame, rules: BusinessRules = DEFAULT_RULES) -> DataFrame:
    """Count parsed values, nulls and parse failures (non-null input, null output) per field.

    Dates and numbers are counted over all lines, specs only over lines that pass the row filters.
    """
    passes_filters = F.col("fate") == "kept"
    cleaned = _with_filter_outcome(
        lines.withColumnRenamed("product_description", "description"), rules
    )
    parsed = add_specs(
        cleaned.withColumn(
            "product_description", F.when(passes_filters, F.col("description"))
        ),
        rules,
    )

    def build_metrics(field: str, in_scope: Column, has_input: Column) -> Column:
        row_count = F.count_if(in_scope)
        parsed_count = F.count(field)
        return F.struct(
            F.lit(field).alias("field"),
            row_count.alias("row_count"),
            parsed_count.alias("parsed_count"),
            (row_count - parsed_count).alias("null_count"),
            (F.count_if(has_input) - parsed_count).alias("lost_count"),
        )

    field_metrics = [
        *(
            build_metrics(field, F.lit(True), F.col(f"given_{field}"))
            for field in MONITORED_FIELDS
        ),
        *(
            build_metrics(field, passes_filters, F.isnotnull("product_description"))
            for field in SPEC_COLUMNS
        ),
    ]
    return parsed.agg(F.array(*field_metrics).alias("fields")).select(
        F.inline("fields")
    )


def row_funnel(
    lines: DataFrame, today: date, rules: BusinessRules = DEFAULT_RULES
) -> DataFrame:
    """Count input, flagged, filtered-out, duplicate and output lines, treating each batch independently."""
    flagged = add_quality_flags(_with_filter_outcome(lines, rules), today)
    flags = get_flag_columns(flagged.columns)

    def count_lines(outcome: str) -> Column:
        return sum_or_zero(F.when(F.col("fate") == outcome, F.col("lines")))

    rows_out = F.count_if(F.col("fate") == "kept")
    return rename_batch_columns(
        flagged.groupBy(*BATCH_KEY, "order_id", "fate")
        .agg(
            F.count("*").alias("lines"),
            *(F.count_if(flag).alias(flag) for flag in flags),
        )
        .groupBy(*BATCH_KEY)
        .agg(
            F.sum("lines").alias("rows_in"),
            *(F.sum(flag).alias(flag) for flag in flags),
            count_lines("price").alias("dropped_price"),
            count_lines("category").alias("dropped_category"),
            (count_lines("kept") - rows_out).alias("dropped_duplicate"),
            rows_out.alias("rows_out"),
        )
    )


def transform_summary(orders: DataFrame, max_departments: int = 3) -> DataFrame:
    """Return ``section, item, value`` rows with totals and order counts per year, top department, tier and flag.

    Cancelled orders are included. Total and mean spend cover only orders with a non-zero subtotal.
    """
    flags = get_flag_columns(orders.columns)
    dimensions = {
        "year": "order_year",
        "department": "delivery_department",
        "tier": "value_tier",
    }
    aggregates = orders.groupBy(*dimensions.values()).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("subtotal_pen") != 0).alias("valued"),
        total().alias("spend"),
        *(F.count_if(flag).alias(flag) for flag in flags),
    )
    # Add an all-null row so the totals and flags appear even when there are no orders.
    aggregates = aggregates.unionByName(
        orders.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )

    def build_entry(section: str, item: Column | str, amount_column: str) -> Column:
        item = F.lit(item).cast("string")
        return F.struct(
            F.lit(section).alias("section"),
            item.alias("item"),
            F.col(amount_column).alias("amount"),
        )

    entries = F.array(
        build_entry("totals", "records", "orders"),
        build_entry("totals", "total_spend", "spend"),
        build_entry("totals", "avg_order_value", "spend"),
        *(
            build_entry(section, F.col(column), "orders")
            for section, column in dimensions.items()
        ),
        *(build_entry("flag", flag, flag) for flag in flags),
    )
    section = F.col("section")
    amount = total("amount")
    is_mean = (section == "totals") & (F.col("item") == "avg_order_value")
    items = (
        having(aggregates.select(F.inline(entries), "valued"), "item")
        .groupBy("section", "item")
        .agg(
            round_to_cents(
                F.when(is_mean, rounded_quotient(amount, F.sum("valued"), 2)).otherwise(
                    amount
                )
            ).alias("value")
        )
    )
    # Only departments are limited to the top N; every other item has a unique key and is always kept.
    partition_keys = [section, F.when(section != "department", F.col("item"))]
    return top_n_per_key(
        items, partition_keys, [F.desc("value"), "item"], max_departments
    )


def period_summary(orders: DataFrame) -> DataFrame:
    """Summarize each year and quarter partition of the order table, including cancelled orders."""
    return orders.groupBy("order_year", "order_quarter").agg(
        F.count("*").alias("order_count"),
        total().alias("total_spend"),
        F.min("published_date").alias("first_published"),
        F.max("published_date").alias("last_published"),
        F.count_if("is_cancelled").alias("cancelled_count"),
        F.count_if(has_any_flag(orders.columns)).alias("flagged_count"),
        F.count("spec_model").alias("model_count"),
    )


def _active_spend() -> Column:
    return round_to_cents(total(F.when(is_active(), F.col("subtotal_pen")))).alias(
        "total_spend_pen"
    )


def load_summary(batches: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row with the loaded and skipped counts of ``batches``, and the table's row count and active spend."""
    counts = [
        batches.agg(sum_or_zero(name)).scalar().alias(name)
        for name in ("records_loaded", "records_skipped")
    ]
    return orders.agg(F.count("*").alias("total_records"), _active_spend()).select(
        *counts, "*"
    )


def preview_load(incoming: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the :func:`load_summary` for a dry run of loading ``incoming``. Nothing is written."""
    inserts = new_orders(incoming, orders).withColumn("is_new", F.lit(True))
    post_load_totals = orders.unionByName(inserts, allowMissingColumns=True).agg(
        F.count("is_new").alias("records_loaded"),
        F.count("*").alias("total_records"),
        _active_spend(),
    )
    skipped = incoming.agg(F.count("*")).scalar() - F.col("records_loaded")
    return post_load_totals.select(
        "records_loaded",
        skipped.alias("records_skipped"),
        "total_records",
        "total_spend_pen",
    )
