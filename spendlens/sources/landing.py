"""Read the landing folder as a DataFrame of files: ``file_name``, ``modified_at`` and ``content``.

Files come from a folder or from an archive, a table with those three columns that scales better to
many small files. ``file_name`` is the path relative to the folder, so it is unique.
Folder reads add an ``oversized`` column with the location of any CSV file that is too large for one
task and therefore has no ``content``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import storage
from spendlens.config import SNAPSHOT_PREFIX
from spendlens.operators.joins import broadcast_if_small

OVERSIZED = "oversized"
MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024
MAX_BROADCAST_FILES = 50_000
EXPORT_FORMATS = ("csv", "xlsx")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LOCATION_TYPE = (
    "struct<folder: string, uri: string, bytes: bigint, listed_at: timestamp>"
)

# Landed files have no checksum files, and Hadoop fails to build the checksum path if a file name contains a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Prevent scans from interpreting the path as a glob pattern.
_NO_GLOB_OPTIONS = {**_NO_CHECKSUM_OPTIONS, "__globPaths__": False}

# By default, a stream ignores new files that are more than a week older than the latest one.
_MAX_FILE_AGE = "36500d"

# Spark assumes a 4 MB open cost per file, so a split holds at most 32 files, however small they are.
_SPLITS_PER_TASK = 16


class NoReadableExport(ValueError):
    """Raised when a job's input is not a readable export."""


def has_format(file_format: str) -> Column:
    """Check whether ``file_name`` has the given extension, ignoring case."""
    return F.col("file_name").rlike(rf"(?i)\.{file_format}\z")


def format_name() -> Column:
    """Return the file format based on its extension: ``csv``, ``xlsx`` or ``other``."""
    return F.coalesce(
        *(F.when(has_format(name), name) for name in EXPORT_FORMATS), F.lit("other")
    )


def is_snapshot() -> Column:
    """Check whether the file is a snapshot of an earlier extraction rather than a new export."""
    return F.col("file_name").rlike(rf"(?:\A|/){SNAPSHOT_PREFIX}")


def as_listed(path: Column, modified_at: Column) -> dict[str, Column]:
    """Identify a file by the path and modification time in the folder listing."""
    return {"file_name": path, "modified_at": modified_at}


@dataclass(frozen=True)
class LandingFolder:
    """A folder of exports, or a single export, on any file system that Spark can read.

    Spark ignores names that start with a dot or an underscore. Upload under such a name, then
    rename the file when it is complete. File listings are never collected into Python.
    """

    spark: SparkSession
    path: str
    with_subfolders: bool = False
    identify: Callable[[Column, Column], dict[str, Column]] = as_listed
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES

    def read(self) -> DataFrame:
        """Read the non-empty files. Files excluded by a filter on ``file_name`` are never opened."""
        return self._as_files(self._scan())

    def read_stream(self) -> DataFrame:
        """Stream the non-empty files as they land, emitting each once."""
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(**_NO_CHECKSUM_OPTIONS)
        )
        options = {
            "recursiveFileLookup": self.with_subfolders,
            "maxFileAge": _MAX_FILE_AGE,
        }
        return self._as_files(reader.load(_escape_glob(self.path), **options))

    def empty_files(self) -> DataFrame:
        """Return the zero-byte files, usually failed downloads. Spark lists them but produces no rows for them."""
        scan, uri = self._scan(), F.col("uri")
        scanned_df = scan.select(
            self._below_folder(F.col("_metadata.file_path")).alias("scanned")
        ).transform(bundled)
        empty_df = storage.list_input_files(scan).join(
            scanned_df, self._below_folder(uri) == F.col("scanned"), "left_anti"
        )
        id_columns = self.identify(self._below_folder(uri), _modification_time(uri))
        return empty_df.withColumns({**id_columns, "content": F.lit(b"")}).drop("uri")

    def _scan(self) -> DataFrame:
        reader = self.spark.read.format("binaryFile").options(**_NO_GLOB_OPTIONS)
        return reader.load(self.path, recursiveFileLookup=self.with_subfolders)

    def _as_files(self, scan: DataFrame) -> DataFrame:
        uri, size, listed_at = (
            F.col(f"_metadata.file_{name}")
            for name in ("path", "size", "modification_time")
        )
        id_columns = self.identify(self._below_folder(uri), listed_at)
        location = F.struct(F.lit(self.path), uri, size, listed_at).cast(_LOCATION_TYPE)
        is_oversized = has_format("csv") & (size > self.max_whole_bytes)
        files = scan.withColumns(id_columns)
        whole_files = files.filter(~is_oversized).select(*id_columns, "content")
        oversized_files = files.filter(is_oversized).select(
            *id_columns, location.alias(OVERSIZED)
        )
        return whole_files.unionByName(oversized_files, allowMissingColumns=True)

    def _below_folder(self, uri: Column) -> Column:
        """Return a file's decoded path relative to the folder. Spark reports URIs percent-encoded."""
        landing_path = unquote(
            urlsplit(storage.qualify_path(self.spark, self.path)).path
        )
        folder = (
            landing_path.rpartition("/")[0]
            if storage.is_file(self.spark, self.path)
            else landing_path.rstrip("/")
        )
        path = F.url_decode(
            F.replace(
                F.regexp_replace(uri, r"\A[^/]*(?://[^/]*)?", ""),
                F.lit("+"),
                F.lit("%2B"),
            )
        )
        return F.substr(path, F.lit(len(folder) + 2))


def open_landing(
    spark: SparkSession, path: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Validate and read the landing folder or single export at ``path``."""
    suffixes = tuple(f".{name}" for name in EXPORT_FORMATS)
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No landing folder or export at {path}")
    if storage.is_file(spark, path):
        if not path.lower().endswith(suffixes):
            raise NoReadableExport(
                f"{path} is not an export: its name must end in {' or '.join(suffixes)}"
            )
    elif storage.is_empty_folder(spark, path):
        raise FileNotFoundError(f"The landing folder {path} is empty")
    return read_all_files(LandingFolder(spark, path, max_whole_bytes=max_whole_bytes))


def read_all_files(folder: LandingFolder) -> DataFrame:
    """Read every file in ``folder``, including zero-byte files."""
    return folder.read().unionByName(
        storage.checkpoint(folder.empty_files()).coalesce(1), allowMissingColumns=True
    )


def bundled(scan: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files into fewer partitions, for pass-through steps."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.coalesce(
        max(2 * cores, scan.rdd.getNumPartitions() // _SPLITS_PER_TASK)
    )


def read_oversized_file_lines(files: DataFrame) -> tuple[DataFrame | None, int]:
    """Read one folder's oversized ``files``, one byte range per task, and return their lines and the file count.

    The folder is rescanned, pruned by file size and modification time during listing, then joined on full path.
    """
    oversized_files = files.filter(F.col(OVERSIZED).isNotNull()).select(
        "file_name", "modified_at", f"{OVERSIZED}.*"
    )
    mtime_micros = F.unix_micros("listed_at")
    bounds = [F.max("folder"), F.min("bytes"), F.min(mtime_micros), F.max(mtime_micros)]
    count, folder, min_bytes, *time_range = oversized_files.agg(
        F.count("*"), *bounds
    ).first()
    if not count:
        return None, 0
    reader = files.sparkSession.read.options(**_NO_GLOB_OPTIONS)
    in_time_range = F.col("_metadata.file_modification_time").between(
        *(F.timestamp_micros(F.lit(ts)) for ts in time_range)
    )
    lines = (
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
        .filter(in_time_range & (F.col("_metadata.file_size") >= min_bytes))
        .filter(F.col("_metadata.file_name").rlike(r"(?i)\.csv\z"))
        .select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
    )
    file_lookup = broadcast_if_small(
        oversized_files.select("uri", "file_name", "modified_at"),
        count,
        MAX_BROADCAST_FILES,
    )
    return lines.join(file_lookup, "uri").drop("uri"), count


def get_latest_export(files: DataFrame) -> DataFrame:
    """Return the most recently modified export with a lowercase extension, breaking ties by ascending name.

    Selection uses only names and modification times, so no content is read. A file with an unknown
    modification time may be the latest, so nulls sort first.
    """
    candidates = files.filter(
        F.col("file_name").rlike(rf"\.(?:{'|'.join(EXPORT_FORMATS)})\z")
        & ~is_snapshot()
    )
    latest_file = (
        candidates.orderBy(F.desc_nulls_first("modified_at"), "file_name")
        .select("file_name")
        .first()
    )
    if latest_file is None:
        raise NoReadableExport("None of the landed files is an export")
    return files.filter(F.col("file_name") == latest_file.file_name)


def _escape_glob(path: str) -> str:
    """Escape wildcards in ``path``, because streaming reads treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _modification_time(uri: Column) -> Column:
    """Look up each file's modification time on the executors; null if Arrow cannot access the file system."""

    def get_mtimes(uris: pa.Array) -> pa.Array:
        mtimes = []
        for file_uri in uris.to_pylist():
            try:
                file_system, path = fs.FileSystem.from_uri(quote(file_uri, safe="%:/@"))
                mtimes.append(file_system.get_file_info(path).mtime)
            except (pa.ArrowException, OSError):
                mtimes.append(None)
        return pa.array(mtimes, pa.timestamp("us", "UTC"))

    # Mark the UDF nondeterministic so predicate pushdown cannot run it before the few empty files are selected.
    return F.arrow_udf(get_mtimes, "timestamp").asNondeterministic()(
        storage.to_arrow_uri(uri)
    )
