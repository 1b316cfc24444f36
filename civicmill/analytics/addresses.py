"""Repeat complaint analysis by address.

Complaints can be heavily skewed towards one address, so address timelines are always processed in hourly buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    datediff,
    dense_rank,
    hour,
    upper,
)

from civicmill.operators.ordered import with_next_event


def add_normalized_address(complaints: DataFrame) -> DataFrame:
    """Drop complaints with a null address and add the upper-cased value as ``address``."""
    return complaints.filter("incident_address IS NOT NULL").withColumn(
        "address", upper("incident_address")
    )


def find_persistent_addresses(staged: DataFrame, min_complaints: int = 3) -> DataFrame:
    """Return complaint and type counts, active days, longest streak and peak 168-hour volume per address.

    The peak uses a sweep line: each complaint emits +1 at creation and -1 a week later. Events are pre-aggregated
    to a net change and a maximum running sum per hour, so the per-address window only scans hourly rows.
    """
    with_address = add_normalized_address(staged)
    deltas = (
        with_address.selectExpr(
            "address",
            "stack(2, created_at, 1, created_at + INTERVAL 168 HOURS, -1) AS (moment, step)",
        )
        .groupBy("address", "moment")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("filed"))
        .withColumns({"day": col("moment").cast("date"), "hour": hour("moment")})
    )
    hourly_stats = (
        deltas.withColumn(
            "level",
            F.sum("step").over(
                Window.partitionBy("address", "day", "hour").orderBy("moment")
            ),
        )
        .groupBy("address", "day", "hour")
        .agg(
            F.sum("step").alias("net"),
            F.max("level").alias("rise"),
            F.sum("filed").alias("filed"),
        )
    )
    address_window = Window.partitionBy("address")
    count_at_hour_start = F.sum("net").over(
        address_window.orderBy("day", "hour")
    ) - col("net")
    streaks = (
        hourly_stats.withColumn("peak", count_at_hour_start + col("rise"))
        .filter("filed > 0")
        .withColumn(
            "streak", col("day") - dense_rank().over(address_window.orderBy("day"))
        )
        .groupBy("address", "streak")
        .agg(
            F.sum("filed").alias("filed"),
            F.max("peak").alias("peak"),
            (datediff(F.max("day"), F.min("day")) + 1).cast("bigint").alias("days"),
        )
    )
    type_counts = with_address.groupBy("address").agg(
        count_distinct("complaint_type").alias("distinct_types")
    )
    return (
        streaks.groupBy("address")
        .agg(
            F.sum("filed").alias("complaints"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak_days"),
            F.max("peak").alias("peak_7d"),
        )
        .filter(col("complaints") >= min_complaints)
        .join(type_counts, "address")
        .select(
            "address",
            "complaints",
            "distinct_types",
            "active_days",
            "longest_streak_days",
            "peak_7d",
        )
    )


def find_recurring_complaints(
    enriched: DataFrame, within_hours: int = 720
) -> DataFrame:
    """Left join each resolved complaint to the next of the same type and address within ``within_hours`` of closure."""
    key_cols = ["address", "complaint_type"]
    eligible = add_normalized_address(enriched).filter("complaint_type IS NOT NULL")
    closures = eligible.filter(
        "is_resolved AND response_time_hours IS NOT NULL"
    ).select("complaint_id", *key_cols, "closed_at")
    events = (
        eligible.selectExpr(*key_cols, "created_at AS moment", "complaint_id")
        .union(closures.selectExpr(*key_cols, "closed_at", "NULL"))
        .groupBy(*key_cols, "moment")
        .agg(F.min("complaint_id").alias("complaint_id"))
    )
    next_complaints = (
        with_next_event(events, key_cols, "moment", "complaint_id", "next")
        .filter(f"next.moment <= moment + INTERVAL {within_hours} HOURS")
        .selectExpr(
            *key_cols,
            "moment AS closed_at",
            "next.complaint_id AS next_id",
            "next.moment AS next_created_at",
        )
    )
    joined = closures.join(next_complaints, [*key_cols, "closed_at"], "left")
    return joined.select(*closures.columns, "next_id", "next_created_at")
