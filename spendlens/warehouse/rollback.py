"""Roll back loads of low-quality exports without resetting the warehouse."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_RULES, BusinessRules
from spendlens.operators.cleaning import conform_to_schema
from spendlens.operators.dedup import keep_first_versions
from spendlens.operators.filters import having
from spendlens.operators.joins import broadcast_if_small, join_lookup
from spendlens.schema import BATCH_KEY, FLAG_COLUMNS, ORDERS
from spendlens.sources.landing import MAX_BROADCAST_FILES
from spendlens.sources.tables import Table
from spendlens.storage import checkpoint
from spendlens.warehouse.audit import SUCCESS
from spendlens.warehouse.loading import prepare, with_specs
from spendlens.warehouse.tables import Warehouse

MAX_FLAGGED_PERCENT = 20


def find_low_quality_files(
    load_log: DataFrame,
    quality_flags: DataFrame,
    max_percent: int = MAX_FLAGGED_PERCENT,
) -> DataFrame:
    """Return the ``_source_file`` of each successful load where any single flag covers over ``max_percent`` of rows."""
    total_records, *flag_counts = (
        F.col(name).cast("decimal(20,0)") for name in ("total_records", *FLAG_COLUMNS)
    )
    exceeds_threshold = (
        count * 100 > total_records * max_percent for count in flag_counts
    )
    low_quality_runs = (
        quality_flags.filter((total_records > 0) & reduce(or_, exceeds_threshold))
        .select("run_id", "loaded_at")
        .distinct()
    )
    successful_loads = having(load_log, "source_file").filter(
        F.col("status") == SUCCESS
    )
    low_quality_loads = successful_loads.join(
        low_quality_runs, ["run_id", "loaded_at"], "left_semi"
    )
    return low_quality_loads.select(
        F.col("source_file").alias("_source_file")
    ).distinct()


def roll_back(
    warehouse: Warehouse,
    pending_df: DataFrame,
    today: date,
    rules: BusinessRules = DEFAULT_RULES,
    max_percent: int = MAX_FLAGGED_PERCENT,
) -> DataFrame:
    """Quarantine orders loaded from low-quality files and replace them where possible.

    Files are identified by :func:`find_low_quality_files`. Each affected order is replaced by its first
    version in ``pending_df`` that is not from such a file. No other orders are loaded, and the audit
    trail is unchanged.

    Returns one row per previously stored order, with its ``action`` (kept, replaced or withdrawn), its
    ``previous_source_file``, and its current column values.

    The quarantine write is idempotent and happens before the order table is overwritten, so a run can
    fail or be retried at any point without losing or duplicating an order.
    """
    stored_orders = warehouse.read_orders()
    low_quality_files = checkpoint(
        find_low_quality_files(
            warehouse.load_log.read(), warehouse.quality_flags.read(), max_percent
        )
    )
    low_quality_files = broadcast_if_small(
        low_quality_files, low_quality_files.count(), MAX_BROADCAST_FILES
    )
    removed_orders = checkpoint(
        stored_orders.join(low_quality_files, "_source_file", "left_semi")
    )
    removed_count = removed_orders.count()
    previous_sources = broadcast_if_small(
        removed_orders.select(
            "order_id", F.col("_source_file").alias("previous_source_file")
        ),
        removed_count,
    )
    if removed_count:
        _quarantine(removed_orders, warehouse.quarantine)
        candidates = prepare(pending_df, today, rules).join(
            low_quality_files, "_source_file", "left_anti"
        )
        replacements = with_specs(
            keep_first_versions(
                join_lookup(candidates, previous_sources, ["order_id"], "left_semi")
            ),
            rules,
        )
        retained_orders = stored_orders.join(
            low_quality_files, "_source_file", "left_anti"
        )
        warehouse.orders.replace(
            retained_orders.unionByName(conform_to_schema(replacements, ORDERS))
        )
    return _build_rollback_report(warehouse.read_orders(), previous_sources)


def _quarantine(removed_orders: DataFrame, table: Table) -> None:
    join_keys = ["order_id", *BATCH_KEY]
    table.create()
    table.append(
        join_lookup(
            removed_orders, table.read().select(join_keys), join_keys, "left_anti"
        )
    )


def _build_rollback_report(
    current_orders: DataFrame, previous_sources: DataFrame
) -> DataFrame:
    previous_file = F.col("previous_source_file")
    action = F.when(previous_file.isNull(), "kept").otherwise("replaced")
    annotated_orders = join_lookup(
        current_orders, previous_sources, ["order_id"], "left"
    ).withColumn("action", action)
    replaced_ids = annotated_orders.filter(previous_file.isNotNull()).select("order_id")
    withdrawn_orders = join_lookup(
        previous_sources, replaced_ids, ["order_id"], "left_anti"
    ).withColumn("action", F.lit("withdrawn"))
    annotated_orders = annotated_orders.withColumn(
        "previous_source_file", F.coalesce(previous_file, "_source_file")
    )
    return annotated_orders.unionByName(withdrawn_orders, allowMissingColumns=True)
