"""Helpers for creating a Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings affect performance only, never results. For sessions not created or tuned by this
# module, they apply only while writing a table or starting or replaying a stream.
WRITE_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile longer methods, which cleaning 27 columns at once would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike the default type, this one has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
STREAMING_CONF = {
    # Use RocksDB because per-order state can exceed the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_NEW_SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MIN_LISTING_TASKS = 32
MAX_CONCURRENT_ACTIONS = 8


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("spendlens").config(
        map={**_NEW_SESSION_CONF, **(settings or {})}
    )
    return apply_tuning_conf(
        (builder.master(master) if master else builder).getOrCreate()
    )


def get_tuning_conf(spark: SparkSession) -> dict[str, str]:
    """Return all Spark tuning settings for these jobs."""
    # Cap listing parallelism: a stream lists each new file by path, by default with one task per file.
    listing_tasks = max(spark.sparkContext.defaultParallelism, MIN_LISTING_TASKS)
    return (
        WRITE_CONF
        | STREAMING_CONF
        | {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                listing_tasks
            )
        }
    )


def apply_tuning_conf(spark: SparkSession) -> SparkSession:
    """Apply the :func:`get_tuning_conf` settings for the rest of the session, skipping any already set."""
    for name, value in get_tuning_conf(spark).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, skipping any already set."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Wait for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
