"""Queries that load orders into a working copy of the warehouse, or preview a load."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.analytics import summaries, versions
from spendlens.functions.money import total
from spendlens.jobs.full_run import run_all
from spendlens.jobs.load import run_load
from spendlens.operators.enrichment import add_order_facts, add_quality_flags
from spendlens.plans.data_folder import (
    AS_OF,
    create_workspace,
    output_folder,
    read_archive,
    read_orders,
    read_table,
    restore_workspace,
    save_result,
)
from spendlens.schema import STORED_ORDERS
from spendlens.session import run_concurrently
from spendlens.sources.tables import Table
from spendlens.warehouse.audit import batch_flag_counts
from spendlens.warehouse.loading import insert_if_absent, upsert_latest
from spendlens.warehouse.rollback import roll_back


def _read_staged_orders(
    spark: SparkSession, data_dir: str, to_parse: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "staged_orders", to_parse)


def _read_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_orders")


def load_orders(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Run the load job on the staged batches, and return the audit record for each batch."""
    workspace = restore_workspace(spark, data_dir, today)
    batches = run_load(
        workspace, _read_staged_orders(spark, data_dir), today=today
    ).batches
    return (
        batches.select(F.col("_extracted_at").alias("extracted_at"), "run_id")
        .filter(F.col("extracted_at").isNotNull())
        .join(workspace.warehouse.load_log.read(), "run_id")
        .join(
            workspace.warehouse.quality_flags.read().select("run_id", "total_records"),
            "run_id",
        )
        .select(
            "extracted_at",
            "source_file",
            "run_id",
            "records_loaded",
            "records_skipped",
            "total_records",
            "pipeline_version",
            "status",
        )
    )


def reset_and_reload(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Run the load job with a reset, and return each table's before and after row counts and a control total."""
    workspace = create_workspace(spark)
    tables = workspace.warehouse.tables

    def copy_and_count(name: str) -> int:
        # The copies are only counted and dropped, so they need no derived columns or partitioning.
        return (
            Table(spark, tables[name].folder)
            .replace(read_table(spark, data_dir, name))
            .count()
        )

    row_counts = run_concurrently(
        spark, *(partial(copy_and_count, name) for name in tables)
    )
    run_load(workspace, _read_staged_orders(spark, data_dir), today=today, reset=True)

    control_columns = {
        "stored_orders": "subtotal_pen",
        "load_log": "records_loaded",
        "quality_flags": "total_records",
    }
    table_summaries = [
        table.read().agg(
            F.lit(name).alias("table_name"),
            F.lit(rows_before).cast("bigint").alias("rows_before"),
            F.count("*").alias("rows_after"),
            total(control_columns[name]).alias("total_after"),
        )
        for (name, table), rows_before in zip(tables.items(), row_counts)
    ]
    return reduce(DataFrame.union, table_summaries)


def exports_to_warehouse(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Run extract, transform and load on all landed files, and return the inserted orders."""
    workspace = restore_workspace(spark, data_dir, today)
    files = read_archive(spark, data_dir)
    return run_all(workspace, files, today=today, snapshot=False).inserted


def insert_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first staged version of each new order, and return the order table."""
    orders = Table(spark, output_folder(spark, "stored_orders"), STORED_ORDERS)
    orders.replace(_read_stored_orders(spark, data_dir))
    insert_if_absent(orders, _read_staged_orders(spark, data_dir))
    return orders.read()


def upsert_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each order, including cancellations, and return the order table."""
    orders = Table(spark, output_folder(spark, "stored_orders"))
    return upsert_latest(
        orders,
        _read_staged_orders(spark, data_dir),
        stored=_read_stored_orders(spark, data_dir),
    )


def roll_back_poor_loads(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Quarantine orders from low-quality exports, replace them with staged versions, and return the action per order."""
    warehouse = restore_workspace(spark, data_dir, today).warehouse
    return roll_back(warehouse, _read_staged_orders(spark, data_dir), today).select(
        *(
            "order_id",
            "action",
            "previous_source_file",
            "order_status",
            "published_date",
        ),
        *(
            "supplier_ruc",
            "entity_ruc",
            "subtotal_pen",
            "_source_file",
            "_extracted_at",
        ),
    )


def spend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's spend as of every month end at which late exports or amendments restated it."""
    return versions.spend_restatements(
        _read_stored_orders(spark, data_dir), _read_staged_orders(spark, data_dir)
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's status history across all exports as validity intervals (SCD Type 2)."""
    return save_result(
        versions.status_history(
            _read_staged_orders(spark, data_dir), _read_stored_orders(spark, data_dir)
        ),
        "status_history",
    )


def missed_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders that count as spend although a later export marks them as cancelled."""
    return versions.missed_cancellations(
        read_orders(spark, data_dir), _read_staged_orders(spark, data_dir)
    )


def batch_quality_audit(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return the quality flag counts that a load would record for each staged batch."""
    return summaries.rename_batch_columns(
        batch_flag_counts(
            add_quality_flags(_read_staged_orders(spark, data_dir), today)
        )
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview loading the staged batches: rows inserted and skipped, and the resulting row count and spend."""
    return summaries.preview_load(
        add_order_facts(_read_staged_orders(spark, data_dir), AS_OF),
        read_orders(spark, data_dir),
    )


def stage_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged batches as CSV files, and read them back with types and values intact."""
    return save_result(
        _read_staged_orders(spark, data_dir, to_parse=True), "staged_orders", "csv"
    )


def rebuild_partitioned_table(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Write the 48-column order table partitioned by year and quarter, and summarise each partition."""
    stored_orders = read_table(spark, data_dir, "stored_orders", to_parse=True)
    return summaries.period_summary(
        create_workspace(spark).warehouse.rebuild_orders(stored_orders, today)
    )
