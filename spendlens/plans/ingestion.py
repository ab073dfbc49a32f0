"""Queries that read the landed export files."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens import storage
from spendlens.functions.dates import utc_now
from spendlens.jobs.extract import run_extract
from spendlens.jobs.transform import Scope, run_transform
from spendlens.jobs.workspace import Workspace
from spendlens.operators.cleaning import conform_to_schema
from spendlens.plans.data_folder import (
    AS_OF,
    create_workspace,
    output_folder,
    read_archive,
    read_table,
)
from spendlens.schema import EXTRACTED_LINES, ORDERS, SOURCE_COLUMNS
from spendlens.sources import archive, landing
from spendlens.sources.csv_files import read_csv_pages
from spendlens.sources.exports import extract_records, read_workbooks, validate_files
from spendlens.sources.tables import Table

log = logging.getLogger(__name__)

_RECORD_COLUMNS = ("_source_file", "line_no", *SOURCE_COLUMNS)


def _unpack_to_landing(files: DataFrame) -> landing.LandingFolder:
    return archive.unpack(
        files, storage.new_scratch_path(files.sparkSession, "landing")
    )


def _filter_exports(files: DataFrame, file_format: str) -> DataFrame:
    return files.filter(landing.has_format(file_format) & ~landing.is_snapshot())


def extract_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job on the whole landing folder and return the records of every readable export."""
    files = landing.read_all_files(
        _unpack_to_landing(read_table(spark, data_dir, "export_files"))
    )
    return conform_to_schema(
        run_extract(create_workspace(spark), files).lines, EXTRACTED_LINES
    )


def extract_latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job on the latest export only. Return no rows if it finds no readable export."""
    try:
        lines = run_extract(
            create_workspace(spark),
            read_table(spark, data_dir, "export_files"),
            latest_only=True,
        ).lines
    except landing.NoReadableExport as error:
        log.warning("%s", error)
        lines = spark.range(0)
    return conform_to_schema(lines, EXTRACTED_LINES)


def exports_to_csv_stages(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Extract and transform each export separately, including partial ones, and stage both outputs as CSV."""
    workspace = Workspace(spark, output_folder(spark, "workspace"), csv_stages=True)
    run_extract(workspace, read_archive(spark, data_dir), snapshot=False)
    return run_transform(workspace, today=today, scope=Scope.EACH_EXPORT).orders.select(
        "line_no", *ORDERS.names
    )


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all CSV exports, handling per-file encodings and column layouts."""
    files = _unpack_to_landing(
        _filter_exports(read_table(spark, data_dir, "export_files"), "csv")
    ).read()
    return extract_records(read_csv_pages(files)).select(*_RECORD_COLUMNS)


def read_workbook_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all workbook exports as strings matching the CSV export format, and report unreadable files."""
    error_table = Table(spark, output_folder(spark, "unreadable_workbooks"))
    return read_workbooks(
        _filter_exports(read_archive(spark, data_dir), "xlsx"), error_table
    ).select(*_RECORD_COLUMNS)


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's format, encoding, record count and header drift, or why it is unreadable."""
    return validate_files(read_archive(spark, data_dir)).drop("modified_at", "error")


def replay_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the landed snapshot files as typed snapshots and replay them with amounts unchanged."""
    snapshots = create_workspace(spark).snapshots
    run_time = utc_now()
    snapshots.import_files(read_archive(spark, data_dir), run_time)
    return snapshots.replay(run_time).select(*EXTRACTED_LINES.names)
