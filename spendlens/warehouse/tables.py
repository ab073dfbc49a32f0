"""Warehouse table definitions and maintenance operations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens import schema
from spendlens.config import DEFAULT_RULES, BusinessRules
from spendlens.operators.enrichment import enrich
from spendlens.session import run_concurrently
from spendlens.sources.tables import Table


class Warehouse:
    """The order table and its load audit tables, stored under one root folder.

    Orders are partitioned by year and quarter, and sorted within files by department and date, so
    period filters prune partitions and the next most common filters skip row groups.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.orders = Table(
            spark,
            f"{folder}/stored_orders",
            schema.ORDERS,
            partition_by=("order_year", "order_quarter"),
            sort_by=("delivery_department", "published_date"),
        )
        self.load_log = Table(spark, f"{folder}/load_log", schema.LOAD_LOG)
        self.quality_flags = Table(
            spark, f"{folder}/quality_flags", schema.QUALITY_FLAGS
        )
        # Holds orders from rolled-back loads. Not created until the first order is quarantined.
        self.quarantine = Table(spark, f"{folder}/quarantine", schema.ORDERS)

    @property
    def tables(self) -> dict[str, Table]:
        return {
            "stored_orders": self.orders,
            "load_log": self.load_log,
            "quality_flags": self.quality_flags,
        }

    def create(self) -> None:
        """Create the order and audit tables if they do not exist."""
        for table in self.tables.values():
            table.create()

    def reset(self) -> None:
        """Drop the order table and both audit tables, then recreate them empty."""
        for table in self.tables.values():
            table.clear()

    def read_orders(self) -> DataFrame:
        """Read the stored orders with all 48 columns."""
        if not self.orders.exists():
            raise FileNotFoundError(
                f"There is no order table at {self.orders.folder}; run the load job first"
            )
        return self.orders.read()

    def register_views(self) -> None:
        """Register the current state of the order and audit tables as temp views for ``spark.sql``."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def rebuild_orders(
        self, orders: DataFrame, today: date, rules: BusinessRules = DEFAULT_RULES
    ) -> DataFrame:
        """Recompute the derived columns of ``orders``, overwrite the order table, and read it back."""
        return self.orders.replace(enrich(orders, today, rules))

    def compact(self, today: date, rules: BusinessRules = DEFAULT_RULES) -> None:
        """Compact the files written by incremental loads and recompute the derived order columns."""
        self.restore(
            self.read_orders(),
            self.load_log.read(),
            self.quality_flags.read(),
            today,
            rules,
        )

    def restore(
        self,
        orders: DataFrame,
        load_log: DataFrame,
        quality_flags: DataFrame,
        today: date,
        rules: BusinessRules = DEFAULT_RULES,
    ) -> None:
        """Overwrite the order and audit tables from backups, leaving the backups unchanged."""
        run_concurrently(
            self.spark,
            lambda: self.rebuild_orders(orders, today, rules),
            lambda: self.load_log.replace(load_log),
            lambda: self.quality_flags.replace(quality_flags),
        )
