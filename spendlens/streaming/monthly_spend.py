"""Incrementally update the monthly spend report as cleaned batches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendlens.functions.dates import year_month
from spendlens.functions.money import round_to_cents, rounded_quotient, total
from spendlens.functions.orders import is_cancelled
from spendlens.operators.dedup import get_arrival_order_columns
from spendlens.operators.filters import having
from spendlens.operators.merge import not_stored
from spendlens.sources.tables import Table
from spendlens.storage import checkpoint
from spendlens.streaming.runner import start

_REPORT_SCHEMA = "month string, order_count bigint, total_spend_pen decimal(28,2), avg_order_value_pen decimal(28,2)"

# State for incremental updates: the unrounded spend and the id of the last applied micro-batch.
_INTERNAL_COLUMN_TYPES = {"_spend": "decimal(28,4)", "_batch_id": "bigint"}


def deduplicate_order_stream(orders: DataFrame) -> DataFrame:
    """Return an update-mode stream that emits each order's first row in the micro-batch where it arrives.

    ``dropDuplicates`` would keep an arbitrary row per order within a micro-batch. This keeps the earliest
    by arrival order, and detects new orders by the micro-batch timestamp, which is stable across retries.
    """
    first_row = F.min(
        F.struct(
            "_batch_time",
            *get_arrival_order_columns(orders),
            "published_date",
            "order_status",
            "subtotal_pen",
        )
    )
    return (
        orders.withColumn("_batch_time", F.current_timestamp())
        .groupBy("order_id")
        .agg(first_row.alias("first"), F.max("_batch_time").alias("last_batch_time"))
        .filter(F.col("first._batch_time") == F.col("last_batch_time"))
        .select(
            "order_id",
            "first.published_date",
            "first.order_status",
            "first.subtotal_pen",
        )
    )


def _monthly_contributions(orders: DataFrame) -> DataFrame:
    """Return the month, count and spend contributed by each dated, non-cancelled order with nonzero spend."""
    spend = F.col("subtotal_pen")
    return (
        having(orders, "published_date")
        .filter((spend != 0) & ~is_cancelled(F.col("order_status")))
        .select(
            year_month(F.col("published_date")).alias("month"),
            F.lit(1).alias("order_count"),
            spend.alias("_spend"),
        )
    )


class MonthlySpendTracker:
    """Maintains the report over the ``stored`` orders and the first version of each incoming order.

    Stored orders are aggregated once; after that, each micro-batch adds only its new orders.
    ``stored`` must contain the same orders after a restart.
    """

    def __init__(self, spark: SparkSession, folder: str, stored: DataFrame):
        self.folder, self.stored = folder, stored
        schema_ddl = ", ".join(
            [_REPORT_SCHEMA, *map(" ".join, _INTERNAL_COLUMN_TYPES.items())]
        )
        self.table = Table(spark, f"{folder}/report", StructType.fromDDL(schema_ddl))
        if not self.table.exists():
            self._publish(_monthly_contributions(stored), batch_id=-1)

    def start(
        self, orders: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process a stream of cleaned orders every ``trigger_interval``, or until caught up if it is unset."""
        return start(
            deduplicate_order_stream(orders),
            self._add,
            self.folder,
            "update",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the report in the same layout as ``monthly_spend_trend``."""
        return self.table.read().drop(*_INTERNAL_COLUMN_TYPES).orderBy("month")

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark updates the state store while computing the micro-batch, so materialize it even on a retry.
        batch_df = checkpoint(batch_df)
        report = self.table.read()
        if report.filter(F.col("_batch_id") == batch_id).isEmpty():
            contributions = _monthly_contributions(
                not_stored(batch_df, self.stored, incoming=batch_df)
            )
            self._publish(
                report.select(*contributions.columns).union(contributions), batch_id
            )

    def _publish(self, contributions: DataFrame, batch_id: int) -> None:
        order_count = F.sum("order_count")
        spend = total("_spend")
        report = contributions.groupBy("month").agg(
            order_count.alias("order_count"),
            round_to_cents(spend).alias("total_spend_pen"),
            round_to_cents(rounded_quotient(spend, order_count, 2)).alias(
                "avg_order_value_pen"
            ),
            spend.alias("_spend"),
            F.lit(batch_id).alias("_batch_id"),
        )
        self.table.replace(report)
