"""Helpers for the tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens import schema
from spendlens.jobs.workspace import Workspace
from spendlens.operators.enrichment import add_order_facts, add_product_kind, enrich
from spendlens.sources.stages import repartition_if_small
from spendlens.sources.tables import Table
from spendlens.storage import new_scratch_path

log = logging.getLogger(__name__)

# Default reference date, fixed so that query results are reproducible.
AS_OF = date(2024, 7, 1)

TABLES = {
    "export_files": schema.EXPORT_FILES,  # archive of the landing folder, one row per file
    "export_lines": schema.EXPORT_LINES,  # raw extracted lines
    "staged_orders": schema.STAGED_ORDERS,  # cleaned batches pending load
    "stored_orders": schema.STORED_ORDERS,  # loaded orders, without their derived columns
    "load_log": schema.LOAD_LOG,  # one row per load attempt
    "quality_flags": schema.QUALITY_FLAGS,  # one row of flag counts per successful load
    "filter_sets": schema.FILTER_SETS,  # saved dashboard filters
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, to_parse: bool = False
) -> DataFrame:
    """Read a table with its declared schema. ``to_parse`` repartitions a small table to use all cores."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    return repartition_if_small(df, key=TABLES[name].names[0]) if to_parse else df


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracted lines, partitioned for parallel parsing."""
    return read_table(spark, data_dir, "export_lines", to_parse=True)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived landing files, partitioned for parallel decoding."""
    return read_table(spark, data_dir, "export_files", to_parse=True)


def read_orders(
    spark: SparkSession, data_dir: str, today: date = AS_OF, specs: bool = False
) -> DataFrame:
    """Read the stored orders and add derived columns, including ``spec_*`` only if ``specs`` is set."""
    stored_orders = read_table(spark, data_dir, "stored_orders", to_parse=specs)
    return (
        enrich(stored_orders, today)
        if specs
        else add_product_kind(add_order_facts(stored_orders, today))
    )


def output_folder(spark: SparkSession, name: str) -> str:
    """Log and return a new scratch path for query output."""
    folder = new_scratch_path(spark, name)
    log.info("Writing %s to %s", name, folder)
    return folder


def create_workspace(spark: SparkSession) -> Workspace:
    """Create an empty workspace for a single job run."""
    return Workspace(spark, output_folder(spark, "workspace"))


def restore_workspace(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> Workspace:
    """Create a workspace whose warehouse is a working copy of the folder's order and audit tables."""
    workspace = create_workspace(spark)
    source_dfs = [
        read_table(spark, data_dir, name, to_parse=True)
        for name in workspace.warehouse.tables
    ]
    workspace.warehouse.restore(*source_dfs, today)
    return workspace


def save_result(df: DataFrame, name: str, file_format: str = "parquet") -> DataFrame:
    """Write ``df`` as a new table and read it back."""
    return Table(
        df.sparkSession, output_folder(df.sparkSession, name), file_format=file_format
    ).replace(df)
