"""Versioned Parquet or CSV tables that support safe overwrites and appends.

Overwriting a folder in place loses the old data if the write fails, and breaks concurrent readers.
Each overwrite therefore goes to the next version subfolder (``v000001``, ``v000002``, ...) and is
committed with a marker file; readers use the latest committed version. Earlier versions are never
deleted here. :meth:`Table.superseded` lists them for external retention management. A pointer file
stores the last committed version number so readers and writers need not list all versions.

Within a version, each write gets its own folder. In a shared folder, Hadoop's committer would
commit a crashed application's leftover output along with the next append, duplicating those rows.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from spendlens import storage
from spendlens.operators.cleaning import conform_to_schema
from spendlens.session import WRITE_CONF, default_settings, run_concurrently

# With these options, every value round-trips except empty strings, which are read back as null.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "enforceSchema": False,
    "mode": "FAILFAST",
    # Multi-line CSV files are not splittable, so keep them small.
    "maxRecordsPerFile": 200_000,
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}

_CLAIMED = "_CLAIMED"
_COMPLETE = "_COMPLETE"
_LATEST = "_LATEST"
WRITE_ID = "spendlens_write"


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/v{version:06d}"


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    """List all version numbers in ``folder``, committed or not, in ascending order."""
    return sorted(
        int(name[1:])
        for name in storage.child_names(spark, folder)
        if re.fullmatch(r"v[0-9]{6,}", name)
    )


def _list_recent_versions(spark: SparkSession, folder: str) -> list[int]:
    """List version numbers from the ``_LATEST`` pointer onward. It may be stale or missing after a crash."""
    pointer = storage.read_small_file(spark, f"{folder}/{_LATEST}")
    candidates = itertools.count(int(pointer)) if pointer.isdecimal() else ()
    versions = itertools.takewhile(
        lambda version: storage.exists(spark, _version_path(folder, version)),
        candidates,
    )
    return list(versions) or _list_versions(spark, folder)


def _current_version(spark: SparkSession, folder: str) -> str | None:
    version_paths = (
        _version_path(folder, version)
        for version in reversed(_list_recent_versions(spark, folder))
    )
    return next(
        (
            path
            for path in version_paths
            if storage.exists(spark, f"{path}/{_COMPLETE}")
        ),
        None,
    )


@contextmanager
def _next_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of a new version, and commit it if the block exits without an error."""
    version = max(_list_recent_versions(spark, folder), default=0) + 1
    path = _version_path(folder, version)
    storage.create_marker(spark, f"{path}/{_CLAIMED}")
    yield path
    storage.create_marker(spark, f"{path}/{_COMPLETE}")
    storage.write_small_file(spark, f"{folder}/{_LATEST}", str(version))


def _new_write_path(version_path: str) -> str:
    return f"{version_path}/{WRITE_ID}={uuid.uuid4()}"


@dataclass(frozen=True)
class Table:
    """A versioned table that supports a single writer and any number of concurrent readers.

    If ``schema`` is set, writes are conformed to it and reads skip schema inference.
    """

    spark: SparkSession
    folder: str
    schema: StructType | None = None
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return _current_version(self.spark, self.folder) is not None

    def location(self) -> str:
        """Return the current version's folder, which any reader of partitioned data can open."""
        path = _current_version(self.spark, self.folder)
        if path is None:
            raise FileNotFoundError(f"No table has been written to {self.folder}")
        return path

    def superseded(self) -> list[str]:
        """List the folders of earlier versions, which new readers no longer use."""
        current_path = self.location()
        paths = [
            _version_path(self.folder, version)
            for version in _list_versions(self.spark, self.folder)
        ]
        return paths[: paths.index(current_path)]

    def read(self) -> DataFrame:
        """Read the table's current contents. Later writes do not affect the returned DataFrame."""
        return self._read(self.location(), self.schema)

    def writes(self) -> set[str]:
        """Return the current version's write folders, or an empty set if the table does not exist."""
        version_path = _current_version(self.spark, self.folder)
        names = storage.child_names(self.spark, version_path) if version_path else []
        return {
            f"{version_path}/{name}"
            for name in names
            if name.startswith(f"{WRITE_ID}=")
        }

    def read_since(self, previous_writes: set[str]) -> DataFrame:
        """Read the rows added since :meth:`writes` returned ``previous_writes``, without opening older files."""
        new_dfs = [
            self._read(folder, self.schema)
            for folder in sorted(self.writes() - previous_writes)
        ]
        return (
            reduce(DataFrame.unionByName, new_dfs) if new_dfs else self.read().limit(0)
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.clear()

    def clear(self) -> None:
        """Truncate the table by committing an empty version."""
        with _next_version(self.spark, self.folder):
            pass

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if needed."""
        self.create()
        self._write(df, self.location())

    def append_partition(self, df: DataFrame, **values: str) -> None:
        """Append ``df`` to a single partition without a shuffle. Partition ``values`` are not escaped."""
        self.create()
        path = "/".join(
            [
                _new_write_path(self.location()),
                *(f"{name}={values[name]}" for name in self.partition_by),
            ]
        )
        self._save(self._fitted(df).drop(*self.partition_by), path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``df`` may be derived from the table itself."""
        with _next_version(self.spark, self.folder) as version_path:
            self._write(df, version_path)
        return self._read(version_path, self.schema or df.schema)

    def replace_with_metrics(
        self, df: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """:meth:`replace` the table and collect named aggregate metrics on ``df`` during the write.

        Counts are exact for unpartitioned tables, where the write tasks compute them and Spark
        counts each task once, even if it is retried.
        """
        if self.file_format == "csv":
            # Empty strings are read back as null, so treat them as null in the metrics too.
            df = df.replace("", None)
        observation = Observation()
        saved_df = self.replace(df.observe(observation, *metrics))
        return saved_df, observation.get

    def _read(self, version_path: str, schema: StructType | None) -> DataFrame:
        df = self.spark.read.load(
            version_path, self.file_format, schema, **_FORMAT_OPTIONS[self.file_format]
        )
        return (
            df.select(*schema.names)
            if schema and self.partition_by
            else df.drop(WRITE_ID)
        )

    def _write(self, df: DataFrame, version_path: str) -> None:
        df = self._fitted(df)
        if self.partition_by:
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            df = df.hint("rebalance", *self.partition_by).sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        self._save(df, _new_write_path(version_path), *self.partition_by)

    def _fitted(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema) if self.schema else df

    def _save(self, df: DataFrame, path: str, *partition_by: str) -> None:
        writer = df.write.format(self.file_format).options(
            **_FORMAT_OPTIONS[self.file_format]
        )
        with default_settings(df.sparkSession, WRITE_CONF):
            writer.partitionBy(*partition_by).save(path)


@dataclass(frozen=True)
class TableSet:
    """Named Parquet tables that are replaced atomically, so readers never see a mix of versions."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{Table(self.spark, self.folder).location()}/{name}"
        )

    def replace(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write the tables concurrently, then read them back."""

        def build_and_save(path: str, build: Callable[[], DataFrame]) -> DataFrame:
            df = build()
            df.write.parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)

        with _next_version(self.spark, self.folder) as version_path, default_settings(
            self.spark, WRITE_CONF
        ):
            writes = [
                partial(build_and_save, f"{version_path}/{name}", build)
                for name, build in builders.items()
            ]
            return dict(zip(builders, run_concurrently(self.spark, *writes)))
