"""Snapshots of extracted data that can be replayed through downstream jobs.

Snapshots are stored as typed Parquet, so amounts are never reparsed with a different number format.
They are kept outside the landing folder, so they are never mistaken for new exports.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import SNAPSHOT_PREFIX
from spendlens.functions.numbers import NumberFormat
from spendlens.operators.cleaning import clean, add_lineage_columns
from spendlens.schema import SNAPSHOT_LINES, TYPED_COLUMNS
from spendlens.sources.csv_files import read_csv_pages
from spendlens.sources.exports import extract_records
from spendlens.sources.landing import has_format, is_snapshot
from spendlens.sources.tables import Table


class SnapshotStore:
    """A table with one partition per snapshot. Saved snapshots are immutable."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, folder, SNAPSHOT_LINES, partition_by=("snapshot",))

    def save(self, lines: DataFrame, run_time: datetime) -> str:
        """Save extracted lines as a snapshot named after the UTC run time, and return its name."""
        name = f"{SNAPSHOT_PREFIX}{run_time.astimezone(timezone.utc):%Y%m%d_%H%M%S_%f}"
        self.table.append_partition(clean(lines, TYPED_COLUMNS), snapshot=name)
        return name

    def import_files(self, files: DataFrame, run_time: datetime) -> None:
        """Import each landed ``snapshot_*.csv`` under its file name, skipping those already stored.

        These files have no preamble and use a point as the decimal separator.
        """
        snapshot_files = files.filter(is_snapshot() & has_format("csv"))
        if self.table.exists():
            snapshot_files = snapshot_files.join(
                self.names(), F.col("file_name") == F.col("snapshot"), "left_anti"
            )
        lines = clean(
            extract_records(read_csv_pages(snapshot_files)),
            TYPED_COLUMNS,
            NumberFormat.DECIMAL_POINT,
        )
        self.table.append(
            add_lineage_columns(lines, run_time).withColumn(
                "snapshot", F.col("_source_file")
            )
        )

    def names(self) -> DataFrame:
        """Return one row per non-empty ``snapshot``."""
        return self.table.read().select("snapshot").distinct()

    def replay(self, run_time: datetime, name: str | None = None) -> DataFrame:
        """Read one or all snapshots as input for the transform job, with ``run_time`` as the extraction time."""
        lines = self.table.read()
        if name is not None:
            lines = lines.filter(F.col("snapshot") == name)
            if lines.isEmpty():
                raise FileNotFoundError(
                    f"No lines are saved as {name} in {self.table.folder}"
                )
        return add_lineage_columns(lines, run_time).drop("snapshot")
