"""Queries that run each streaming job by replaying its full input in several micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicmill.models.staging import extract_payload_fields
from civicmill.plans.silver import stored_history
from civicmill.queries.common import (
    AS_OF,
    IDENTIFYING_KEYS,
    LANDING_LOADED_AT,
    restored_landing,
    create_warehouse_from_inputs,
)
from civicmill.sources.inputs import Inputs
from civicmill.sources.replay import replay_files, replay_loads
from civicmill.sources.warehouse import (
    BRONZE,
    EMERGENCY_WINDOWS,
    LOAD_MONITOR,
    SUMMARY,
    Warehouse,
)
from civicmill.streaming import arrivals, models, monitors

NUM_BATCHES = 3


def _replay_stream(
    inputs: Inputs, start_query: Callable[[Warehouse, DataFrame], StreamingQuery]
) -> Warehouse:
    warehouse = create_warehouse_from_inputs(inputs)
    replay_files(
        inputs.spark,
        inputs.location("complaints_raw"),
        partial(start_query, warehouse),
        NUM_BATCHES,
    )
    return warehouse


def stream_landing_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed files into an empty bronze table and return its records."""
    files = Inputs(spark, folder).landed_files
    warehouse = Warehouse.scratch(spark)
    landing = restored_landing(warehouse, files)
    files_per_batch = min(files.count() // NUM_BATCHES + 1, arrivals.FILES_PER_BATCH)
    arrivals.watch_landing(
        warehouse, landing, lambda: LANDING_LOADED_AT, files_per_batch
    ).awaitTermination()
    return extract_payload_fields(warehouse.read(BRONZE), IDENTIFYING_KEYS).select(
        "filename", "record_index", *IDENTIFYING_KEYS
    )


def stream_current_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the current complaints table from the bronze stream.

    The final result matches batch staging of the full table, regardless of row arrival order.
    """
    return models.current_complaints(
        _replay_stream(Inputs(spark, folder), models.follow_complaints)
    )


def stream_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the star schema and summary as bronze rows arrive, and return the summary."""
    return _replay_stream(
        Inputs(spark, folder), partial(models.follow_gold, as_of=AS_OF)
    ).read(SUMMARY)


def stream_history(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the history table as loads arrive.

    Each load is treated as a separate snapshot, so the result doesn't depend on how loads are batched.
    """
    warehouse = Warehouse.scratch(spark)
    replay_loads(
        Inputs(spark, folder).bronze,
        partial(models.follow_history, warehouse),
        NUM_BATCHES,
    )
    return stored_history(warehouse)


def stream_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute data quality metrics and alerts for incoming rows per load day.

    Flags bad data on arrival, before it fails a build.
    """
    inputs = Inputs(spark, folder)
    return _replay_stream(
        inputs, partial(monitors.follow_load_quality, borough_lookup=inputs.boroughs)
    ).read(LOAD_MONITOR)


def stream_emergency_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count emergency complaints per borough in six-hour sliding windows.

    Windows use creation time as the event time and slide every two hours. Redelivered complaints are deduplicated.
    """
    inputs = Inputs(spark, folder)
    return _replay_stream(
        inputs, partial(monitors.follow_emergencies, type_lookup=inputs.types)
    ).read(EMERGENCY_WINDOWS)


def stream_address_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group complaints into session windows by address.

    Reports at most two hours apart share a session, so a crew only needs to be dispatched once for all of them.
    """
    return monitors.address_sessions(
        _replay_stream(Inputs(spark, folder), monitors.follow_address_sessions)
    )
