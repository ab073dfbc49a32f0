"""Shared storage utilities: scratch folders, reliable checkpoints and file system helpers.

Paths are resolved through the Hadoop FileSystem API, so they may use any scheme the cluster supports.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress
from functools import cache
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendlens.session import WRITE_CONF, default_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once the data is written to the shared folder.
_SAVE_CONF = WRITE_CONF | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return folder or _create_process_temp_folder().name


@cache
def _create_process_temp_folder() -> tempfile.TemporaryDirectory:
    """Create a temporary folder that lasts for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="spendlens-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so it survives executor loss."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if not checkpoint_dir or not is_within(spark, checkpoint_dir, folder):
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and collect named aggregate metrics in the same job.

    Rows recomputed after executor loss are observed again, so use idempotent aggregates such as min
    and max, not counts.
    """
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, *metrics))
    return checkpointed_df, observation.get


def save_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as a new table in the shared folder and read it back."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, prefix))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with default_settings(spark, _SAVE_CONF):
        df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(
    spark: SparkSession, prefix: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame as a temporary table, valid within the block.

    Unlike checkpoints, these tables support column pruning and give the planner accurate size statistics.
    They are written to a new subfolder of the shared folder, which is deleted when the block exits.
    """
    folder = new_scratch_path(spark, prefix)
    try:
        yield lambda df: _write_and_read(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_empty_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return not file_system.listStatusIterator(hadoop_path).hasNext()


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``scan`` as a DataFrame built inside the JVM."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toSeq()
    listing = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("uri")


def parquet_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the Parquet files that ``df`` reads, based on Spark's file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    return sum(
        scan.relation().sizeInBytes()
        for scan in scans
        if scan.relation().toString() == "parquet"
    )


def to_arrow_uri(uri: Column) -> Column:
    """Convert a Hadoop URI to its Arrow equivalent, since Python tasks access files through Arrow."""
    return F.regexp_replace(uri, r"\As3[an]:", "s3:")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a very small text file. Return an empty string if it is missing or being overwritten."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        with suppress(Py4JJavaError), closing(file_system.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()
    return ""


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent folders. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` on the same file system. Fails if ``target`` already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Check whether ``path`` is ``folder`` or one of its descendants."""
    path_uri, folder_uri = (
        qualify_path(spark, location).rstrip("/") + "/" for location in (path, folder)
    )
    return path_uri.startswith(folder_uri)
