"""Session settings and concurrent submission of independent Spark jobs. The settings don't affect query results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings for sessions created by this package.
STARTUP_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses 10x in Parquet, so 1 MB is enough work for a task.
    "spark.sql.files.openCostInBytes": "1m",
    # Skip checksum files: on local disk, one per Parquet file doubles the cost of a table with many date partitions.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def single_machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode overrides for defaults that launch too many or too few tasks. Empty on a cluster."""
    sc = spark.sparkContext
    if sc.master.partition("[")[0] != "local":
        return {}
    return {
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("civicmill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_missing_settings(spark, single_machine_settings(spark))
    return spark


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def using_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply default settings for the duration of a ``with`` block, without overriding explicitly set values."""
    applied_keys = _apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_in_parallel(
    spark: SparkSession,
    first_action: Callable[[], Any],
    *other_actions: Callable[[], Any],
) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]
