"""Storage layout for job outputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from spendlens import storage
from spendlens.sources.snapshots import SnapshotStore
from spendlens.sources.stages import CsvStage
from spendlens.sources.tables import Table, TableSet
from spendlens.warehouse.tables import Warehouse


class Workspace:
    """Staging tables, snapshots, warehouse and outputs under one root, separate from the landing folder.

    Both staging tables use Parquet by default. Set ``csv_stages`` to write CSV for other tools to consume.
    """

    def __init__(self, spark: SparkSession, folder: str, csv_stages: bool = False):
        self.spark = spark
        self.folder = folder = folder.rstrip("/")
        stage_cls = CsvStage if csv_stages else Table
        self.extracted = stage_cls(spark, f"{folder}/stages/extracted")
        self.transformed = stage_cls(spark, f"{folder}/stages/transformed")
        self.snapshots = SnapshotStore(spark, f"{folder}/snapshots")
        self.warehouse = Warehouse(spark, f"{folder}/warehouse")
        self.file_report = Table(spark, f"{folder}/quality/file_report")
        self.extract_summary = Table(spark, f"{folder}/quality/extract_summary")
        self.column_profile = Table(
            spark, f"{folder}/quality/column_profile", file_format="csv"
        )
        self.reports = TableSet(spark, f"{folder}/reports")
        self.dashboard = TableSet(spark, f"{folder}/dashboard")
        self.selection_pages = TableSet(spark, f"{folder}/selection_pages")

    def require_outside(self, landing_folder: str) -> None:
        """Raise if the workspace is inside the landing folder, where its outputs would be ingested as exports."""
        if storage.is_within(self.spark, self.folder, landing_folder):
            raise ValueError(
                f"The workspace {self.folder} must lie outside the landing folder {landing_folder}"
            )
