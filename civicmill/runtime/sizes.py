"""Estimate DataFrame sizes without running a Spark job."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for stored data, otherwise often a large overestimate."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the sources that ``df`` reads."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(sources.apply(i)) for i in range(sources.size()))


def input_file_count(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())
