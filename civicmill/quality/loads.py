"""Bronze load metrics: timing, volume, freshness and change counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from civicmill.functions.temporal import (
    count_day_boundaries,
    elapsed_hours,
    elapsed_micros,
    timestamp_literal,
    week_start,
)
from civicmill.models.history import COMPLAINT_TRACKING, snapshot_each_load_with_counts
from civicmill.models.staging import clean_column_expr, get_latest_records
from civicmill.operators.ordered import with_previous_timestamp
from civicmill.operators.percentiles import exact_percentiles

WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48
LATE_AFTER_DAYS = 2
STALE_AFTER_DAYS = 30


def freshness(
    bronze_df: DataFrame,
    first_check: datetime,
    last_check: datetime | None = None,
    interval: timedelta = timedelta(days=1),
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return the latest load's age and a pass, warn or error result, at one check time or at regular intervals.

    Each load is bucketed into the first check at or after its load time, leaving one row per check to forward-fill.
    """
    start_expr = timestamp_literal(first_check)
    interval_micros = interval // timedelta(microseconds=1)
    num_checks = ((last_check or first_check) - first_check) // interval + 1
    check_index_expr = f"greatest(({elapsed_micros(start_expr, 'extracted_at')} + {interval_micros - 1}) div {interval_micros}, 0)"
    in_range_df = bronze_df.filter(
        f"{num_checks} > 0 AND extracted_at <= {timestamp_literal(first_check + (num_checks - 1) * interval)}"
    )
    loads_df = (
        in_range_df.select("extracted_at")
        .distinct()
        .selectExpr(f"{check_index_expr} AS id", "extracted_at")
    )
    return (
        loads_df.unionByName(
            bronze_df.sparkSession.range(0, num_checks, 1, 1), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.max("extracted_at").alias("newest"))
        .select(
            expr(f"{start_expr} + id * INTERVAL {interval_micros} MICROSECONDS").alias(
                "checked_at"
            ),
            F.max("newest").over(Window.orderBy("id")).alias("last_loaded_at"),
        )
        .withColumn("age_hours", expr(elapsed_hours("last_loaded_at", "checked_at")))
        .withColumn(
            "result",
            when(col("age_hours") <= warn_after_hours, "pass")
            .when(col("age_hours") <= error_after_hours, "warn")
            .otherwise("error"),
        )
    )


def summarize_loads(bronze_df: DataFrame) -> DataFrame:
    """Return each load's row, file and reloaded file counts, and the hours since the previous load."""
    first_loaded_at = F.min("extracted_at").over(Window.partitionBy("filename"))
    loads_df = (
        bronze_df.groupBy("filename", "extracted_at")
        .count()
        .withColumn("is_reload", col("extracted_at") > first_loaded_at)
        .groupBy("extracted_at")
        .agg(
            F.sum("count").alias("rows_loaded"),
            count("*").alias("files"),
            count_if("is_reload").alias("reloaded_files"),
        )
    )
    gap_hours = expr(elapsed_hours("previous", "extracted_at"))
    return (
        with_previous_timestamp(loads_df, "extracted_at", "previous")
        .withColumn("hours_since_previous", gap_hours)
        .drop("previous")
    )


def count_changes_per_load(bronze_df: DataFrame) -> DataFrame:
    """Count each load's new, outdated, changed and unchanged ids, and its rows with a null id."""
    has_id = col("complaint_id").isNotNull()
    return (
        COMPLAINT_TRACKING.classify(snapshot_each_load_with_counts(bronze_df))
        .groupBy(col("valid_from").alias("extracted_at"))
        .agg(
            *(
                count_if(has_id & (col("effect") == change_type)).alias(
                    f"{change_type}_ids"
                )
                for change_type in ("new", "outdated", "changed", "unchanged")
            ),
            F.sum(when(has_id, 0).otherwise(col("records"))).alias("keyless_rows"),
        )
    )


def compute_arrival_delays(
    bronze_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the days from complaint creation to first bronze load, by creation week.

    This shows how long late-arriving data can keep changing a week's metrics.
    """
    first_loaded_at = F.min("extracted_at").alias("first_loaded_at")
    latest_df = get_latest_records(
        bronze_df,
        ["complaint_id", "created_at"],
        clean_column_expr("complaint_id"),
        totals=[first_loaded_at],
    )
    delays_df = latest_df.filter("created_at IS NOT NULL").selectExpr(
        f"{week_start('created_at')} AS created_week",
        f"{count_day_boundaries('created_at', 'first_loaded_at')} AS delay",
    )
    return exact_percentiles(
        delays_df,
        ["created_week"],
        "delay",
        {"median_delay_days": 0.5, "p99_delay_days": 0.99, "max_delay_days": 1},
        counts={"complaints": "true", "late_complaints": f"delay > {late_after_days}"},
    ).withColumn("max_delay_days", col("max_delay_days").cast("bigint"))


def find_stale_backlog(
    enriched_df: DataFrame, as_of: datetime, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return the creation dates to re-extract because they have open complaints missing from recent loads.

    A run fetches only the newest records, so an old complaint may be closed at the source but still open in bronze.
    """
    days_since_load = expr(
        count_day_boundaries("extracted_at", timestamp_literal(as_of))
    )
    return (
        enriched_df.filter("is_open")
        .groupBy("created_date")
        .agg(
            count("*").alias("open_complaints"),
            count_if(days_since_load > stale_after_days).alias("silent_complaints"),
            F.max(days_since_load).alias("longest_silence_days"),
        )
        .filter("silent_complaints > 0")
    )
