"""Streaming metrics over incoming bronze rows.

Complaints can reach bronze weeks late, so these jobs set no watermark and never drop late data. They use Spark's
state store, and any state that grows with complaint volume is partitioned by keys that include the complaint id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, window
from pyspark.sql.streaming import StreamingQuery

from civicmill.models.staging import clean_records
from civicmill.operators.dimensions import coalesce_unknown
from civicmill.operators.joins import join_lookup
from civicmill.operators.merge import OrderedUpsert
from civicmill.operators.sessions import Sessionizer
from civicmill.sources.warehouse import (
    ADDRESS_SESSIONS,
    EMERGENCY_WINDOWS,
    LOAD_MONITOR,
    Warehouse,
)
from civicmill.streaming.batches import BatchMarker, is_batch_committed, start_stream

ALERT_THRESHOLD_PERCENT = 2
SESSION_GAP_SECONDS = 2 * 3600


def load_quality(bronze: DataFrame, borough_lookup: DataFrame) -> DataFrame:
    """Count unusable and incomplete records per load day. Alert on a high unusable rate or any unlisted borough."""
    records = clean_records(
        bronze, ["complaint_id", "created_at", "borough", "latitude", "longitude"]
    )
    known_boroughs = borough_lookup.selectExpr(
        "borough_name AS borough", "true AS is_listed"
    )
    return (
        join_lookup(records, known_boroughs, "borough")
        .groupBy(col("extracted_at").cast("date").alias("load_day"))
        .agg(
            expr("count(*) AS records"),
            expr("count_if(complaint_id IS NULL OR created_at IS NULL) AS unusable"),
            expr("count_if(borough IS NULL) AS without_borough"),
            expr(
                "count_if(borough IS NOT NULL AND is_listed IS NULL) AS unlisted_borough"
            ),
            expr("count_if(latitude IS NULL OR longitude IS NULL) AS without_position"),
        )
        .withColumn(
            "is_alert",
            expr(
                f"unusable * 100 > records * {ALERT_THRESHOLD_PERCENT} OR unlisted_borough > 0"
            ),
        )
    )


def follow_load_quality(
    warehouse: Warehouse,
    bronze: DataFrame,
    borough_lookup: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish `load_quality` after every batch."""
    return start_stream(
        warehouse,
        "load_quality",
        load_quality(bronze, borough_lookup),
        lambda daily_metrics, _marker: warehouse.table(LOAD_MONITOR).replace(
            daily_metrics
        ),
        output_mode="complete",
        interval=interval,
    )


def emergency_windows(
    bronze: DataFrame,
    type_lookup: DataFrame,
    window_duration: str = "6 hours",
    slide_duration: str = "2 hours",
) -> DataFrame:
    """Count distinct emergency complaints per borough and sliding ``created_at`` window. Redeliveries count once.

    Rows are deduplicated per window, since a corrected ``created_at`` can put a complaint in the same window twice.
    """
    records = clean_records(
        bronze, ["complaint_id", "created_at", "borough", "complaint_type"]
    )
    return (
        join_lookup(
            records, type_lookup.filter("is_emergency"), "complaint_type", "left_semi"
        )
        .filter("complaint_id IS NOT NULL AND created_at IS NOT NULL")
        .select(
            window("created_at", window_duration, slide_duration).alias("window"),
            "borough",
            "complaint_id",
        )
        .select(
            col("window.start").alias("window_start"),
            coalesce_unknown("borough", "borough_name"),
            "complaint_id",
        )
        .dropDuplicates()
        .groupBy("window_start", "borough_name")
        .agg(count("*").alias("complaints"))
    )


def follow_emergencies(
    warehouse: Warehouse,
    bronze: DataFrame,
    type_lookup: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the `emergency_windows` updated by each batch. Counts only increase, so replays are idempotent."""
    max_count_upsert = OrderedUpsert(["window_start", "borough_name"], ["complaints"])

    def upsert_windows(updates: DataFrame, _marker: BatchMarker) -> None:
        warehouse.table(EMERGENCY_WINDOWS).merge(updates, max_count_upsert)

    windows = emergency_windows(bronze, type_lookup)
    return start_stream(
        warehouse,
        "emergencies",
        windows,
        upsert_windows,
        output_mode="update",
        interval=interval,
    )


def follow_address_sessions(
    warehouse: Warehouse,
    bronze: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update `address_sessions`. A late report may extend an existing session or merge two.

    Spark's session windows would put all reports for a high-volume address in one task and, without a
    watermark, emit every session after every batch. This job stores and merges only time spans instead.
    """
    reports = (
        clean_records(bronze, ["complaint_id", "created_at", "incident_address"])
        .selectExpr("complaint_id", "upper(incident_address) AS address", "created_at")
        .dropna()
        .dropDuplicates()
    )
    sessionizer = Sessionizer("address", gap_seconds)

    def merge_sessions(batch: DataFrame, marker: BatchMarker) -> None:
        table = warehouse.table(ADDRESS_SESSIONS)
        if is_batch_committed(table, marker):
            # A replayed batch must still be evaluated, or Spark won't commit the deduplication state.
            batch.write.format("noop").mode("append").save()
        else:
            table.merge(sessionizer.spans(batch, "created_at"), sessionizer, marker)

    return start_stream(
        warehouse, "address_sessions", reports, merge_sessions, interval=interval
    )


def address_sessions(warehouse: Warehouse) -> DataFrame:
    """Return report sessions per address, so a crew can be dispatched once per session."""
    return warehouse.read(ADDRESS_SESSIONS).selectExpr(
        "address",
        "first_at AS first_created_at",
        "last_at AS last_created_at",
        "events AS reports",
    )
