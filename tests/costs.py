"""Measure shuffle size and peak task memory from the task metrics in Spark's event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class CostMetrics:
    shuffled_bytes: int = 0
    task_memory_bytes: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[CostMetrics]:
    """Log Spark events to ``folder`` for the duration of a ``with`` block. The metrics are populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = CostMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as events:
        for task_metrics in filter(
            None, (json.loads(event).get("Task Metrics") for event in events)
        ):
            metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics.task_memory_bytes = max(
                metrics.task_memory_bytes, task_metrics["Peak Execution Memory"]
            )
