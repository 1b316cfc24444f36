"""Complaint lifecycle metrics derived from the change history.

A complaint has at most one version per load, so per-complaint window partitions stay small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    last,
    lead,
    least,
    row_number,
    when,
)

from civicmill.functions.temporal import (
    MICROS_PER_HOUR,
    elapsed_hours,
    elapsed_micros,
    timestamp_literal,
    week_start,
)
from civicmill.models.staging import clean_column_expr
from civicmill.models.vocabulary import ACTIVE_STATUSES, DONE_STATUSES
from civicmill.operators.dimensions import coalesce_unknown
from civicmill.operators.percentiles import exact_percentiles


def _history_window() -> WindowSpec:
    return Window.partitionBy("complaint_id").orderBy("valid_from")


def _clean_column(column: str) -> Column:
    return expr(clean_column_expr(column))


def _monday_on_or_after(timestamp_expr: str) -> str:
    """Return a SQL expression for the first Monday that starts at or after ``timestamp_expr``."""
    return f"({week_start(f'{timestamp_expr} - INTERVAL 1 MICROSECOND')} + 7)"


def compute_weekly_caseload(history: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count complaints per agency and status at the start of each week, up to the latest bronze load.

    Each version emits +1 and -1 deltas for a running sum, which avoids exploding it into one row per week.
    """
    group_cols = ["agency_code", "status"]
    deltas_expr = f"stack(2, {_monday_on_or_after('valid_from')}, 1, {_monday_on_or_after('valid_to')}, -1)"
    deltas = (
        history.select(
            *(coalesce_unknown(_clean_column(c), c) for c in group_cols),
            expr(deltas_expr).alias("monday", "change"),
        )
        .filter("monday IS NOT NULL")
        .groupBy(*group_cols, "monday")
        .agg(F.sum("change").alias("change"))
    )
    weekly_window = Window.partitionBy(*group_cols).orderBy("monday")
    last_monday = bronze.selectExpr(week_start("max(extracted_at)")).scalar()
    return (
        deltas.select(
            *group_cols,
            "monday",
            F.sum("change").over(weekly_window).alias("complaints"),
            least(lead("monday").over(weekly_window) - 7, last_monday).alias("until"),
        )
        .filter("complaints > 0 AND monday <= until")
        .selectExpr(
            "explode(sequence(monday, until, INTERVAL 7 DAYS)) AS week_start",
            *group_cols,
            "complaints",
        )
    )


def compute_status_transitions(history: DataFrame) -> DataFrame:
    """Return the count and share of each status transition, and the median hours spent in the previous status."""
    status_periods = (
        history.select(
            "complaint_id",
            "valid_from",
            coalesce_unknown(_clean_column("status"), "to_status"),
        )
        .withColumn("from_status", lag("to_status").over(_history_window()))
        .filter("from_status IS DISTINCT FROM to_status")
        .withColumn("since", lag("valid_from").over(_history_window()))
    )
    transitions = status_periods.filter("from_status IS NOT NULL").withColumn(
        "micros", expr(elapsed_micros("since", "valid_from"))
    )
    return exact_percentiles(
        transitions,
        ["from_status", "to_status"],
        "micros",
        {"median_micros": 0.5},
        {"transitions": "true"},
    ).selectExpr(
        "from_status",
        "to_status",
        "transitions",
        "transitions / sum(transitions) OVER (PARTITION BY from_status) AS share",
        f"median_micros / {MICROS_PER_HOUR} AS median_hours",
    )


def handovers(history: DataFrame) -> DataFrame:
    """Count handovers per agency pair, and how many return a complaint to a previously assigned agency."""
    complaint_agency_window = Window.partitionBy("complaint_id", "to_agency").orderBy(
        "valid_from"
    )
    return (
        history.select(
            "complaint_id",
            "valid_from",
            _clean_column("agency_code").alias("to_agency"),
        )
        .filter("to_agency IS NOT NULL")
        .withColumn("from_agency", lag("to_agency").over(_history_window()))
        .withColumn("is_bounce", row_number().over(complaint_agency_window) > 1)
        .filter("from_agency != to_agency")
        .groupBy("from_agency", "to_agency")
        .agg(
            count("*").alias("handovers"),
            count_distinct("complaint_id").alias("complaints"),
            count_if("is_bounce").alias("bounces"),
        )
    )


def compute_agency_holding_times(history: DataFrame, as_of: datetime) -> DataFrame:
    """Sum the hours that active complaints were assigned to each agency, overall and for those later reassigned.

    Response times attribute the full duration to the last agency. ``passed_on_hours`` is the time spent at the others.
    """
    versions = history.withColumn(
        "agency_code", coalesce_unknown(_clean_column("agency_code"), "agency_code")
    )
    full_history_window = _history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    end_time_expr = (
        f"coalesce(valid_to, greatest(valid_from, {timestamp_literal(as_of)}))"
    )
    return (
        versions.withColumn(
            "is_passed_on",
            col("agency_code") != last("agency_code").over(full_history_window),
        )
        .filter(_clean_column("status").isin(*ACTIVE_STATUSES))
        .groupBy("complaint_id", "agency_code", "is_passed_on")
        .agg(F.sum(expr(elapsed_hours("valid_from", end_time_expr))).alias("hours"))
        .groupBy("agency_code")
        .agg(
            count("*").alias("complaints"),
            F.sum("hours").alias("held_hours"),
            count_if("is_passed_on").alias("passed_on_complaints"),
            expr("sum(if(is_passed_on, hours, 0)) AS passed_on_hours"),
        )
    )


def reopenings(history: DataFrame) -> DataFrame:
    """Return complaints that changed from a done status to an active one, ignoring statuses in neither group."""
    status = col("status")
    is_done = when(status.isin(*DONE_STATUSES), True).when(
        status.isin(*ACTIVE_STATUSES), False
    )
    was_done = last(is_done, ignorenulls=True).over(
        _history_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        history.withColumn("status", _clean_column("status"))
        .withColumn("reopened_at", when(was_done & ~is_done, col("valid_from")))
        .groupBy("complaint_id")
        .agg(
            count("reopened_at").alias("reopenings"),
            F.min("reopened_at").alias("first_reopened_at"),
            F.max("reopened_at").alias("last_reopened_at"),
            F.max(when(col("valid_to").isNull(), status)).alias("current_status"),
        )
        .filter("reopenings > 0")
    )
