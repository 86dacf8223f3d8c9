"""Spark configuration defaults and helpers for jobs that share a session."""

import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Split skewed join partitions across tasks even if that introduces an extra shuffle.
BATCH_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Streaming state has one row per position, so store it on disk in RocksDB rather than on the heap.
STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_CONCURRENT_ACTIONS = 8
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RETRY_ON_MISMATCH = (
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch"
)


def apply_defaults(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Apply each of `defaults` to the session unless the key is already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete each action's shuffle files as soon as it completes."""
    return _conf_enabled(spark, _SHUFFLE_CLEANUP)


def retry_on_shuffle_mismatch(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, retry all consumers of a shuffle if a recomputed task's output differs.

    Required when tasks assign row numbers by position before a shuffle.
    """
    return _conf_enabled(spark, _RETRY_ON_MISMATCH)


@contextmanager
def _conf_enabled(spark: SparkSession, setting: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def set_worker_pythonpath(spark: SparkSession) -> None:
    """Add this library to the Python workers' `PYTHONPATH`, which suffices on a single machine.

    On a cluster, install the library or pass it with `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def shuffle_parallelism(spark: SparkSession) -> int:
    """Return the expected number of tasks for a shuffle of a large table."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run one Spark action per item concurrently, so small jobs don't wait for large ones."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
