"""Incrementally update the staging table and the change history from new bronze loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from civicmill.models.history import (
    COMPLAINT_TRACKING,
    HISTORY_COLUMNS,
    snapshot_each_load,
    snapshot_as_of,
)
from civicmill.models.staging import drop_undated, latest_complaints
from civicmill.operators.merge import OrderedUpsert
from civicmill.plans.increments import ALL_LOADS, get_unprocessed_loads
from civicmill.sources.table import CommitMetadata, Table
from civicmill.sources.warehouse import BRONZE, HISTORY, LATEST_COMPLAINTS, Warehouse

# Files load atomically, so an existing row and an incoming row that match on these two columns are the same record.
_LATEST_RECORD_UPSERT = OrderedUpsert(
    ["complaint_id"], ["source_filename", "extracted_at"]
)


def refresh_staging(
    warehouse: Warehouse, cutoff: datetime = ALL_LOADS, full_refresh: bool = False
) -> None:
    """Upsert the complaints loaded at or before ``cutoff`` into staging, parsing only unprocessed records.

    The latest record is stored even if it has no creation time, so an older valid one can't restore the complaint.
    """
    staging_table = warehouse.table(LATEST_COMPLAINTS)
    increment = get_unprocessed_loads(
        warehouse.table(BRONZE), {} if full_refresh else staging_table.notes, cutoff
    )
    if increment.starts_over:
        staging_table.replace(latest_complaints(increment.rows), notes=increment.notes)
    elif increment.rows is not None:
        staging_table.merge(
            latest_complaints(increment.rows), _LATEST_RECORD_UPSERT, increment.notes
        )


def read_staging(warehouse: Warehouse) -> DataFrame:
    return drop_undated(warehouse.read(LATEST_COMPLAINTS))


def snapshot_history(
    warehouse: Warehouse, as_of: datetime, cutoff: datetime = ALL_LOADS
) -> None:
    """Open an SCD Type 2 version at ``as_of`` for each new or changed complaint, and close its previous version."""
    history_table = warehouse.table(HISTORY)
    increment = get_unprocessed_loads(
        warehouse.table(BRONZE), history_table.notes, cutoff
    )
    if increment.rows is not None:
        extend_history(
            history_table,
            snapshot_as_of(increment.rows, as_of),
            (as_of, as_of),
            increment.notes,
        )


def backfill_history(warehouse: Warehouse) -> DataFrame:
    """Rebuild the history as if a snapshot had been taken after every load. Later snapshots extend it."""
    all_loads = get_unprocessed_loads(warehouse.table(BRONZE), {})
    last_loaded_at = all_loads.rows.selectExpr("max(extracted_at)").first()[0]
    metadata = {
        **all_loads.notes,
        "observed_through": last_loaded_at and last_loaded_at.isoformat(),
    }
    warehouse.table(HISTORY).replace(
        COMPLAINT_TRACKING.start(snapshot_each_load(all_loads.rows)), notes=metadata
    )
    return stored_history(warehouse)


def extend_history(
    table: Table,
    snapshots_df: DataFrame,
    time_range: tuple[datetime, datetime] | None,
    metadata: CommitMetadata,
) -> None:
    """Merge any snapshots taken within ``time_range`` into the history. Versions are closed or added, never deleted."""
    if time_range:
        observed_through = table.notes.get("observed_through")
        if observed_through and time_range[0] < datetime.fromisoformat(
            observed_through
        ):
            raise ValueError(
                f"History runs through {observed_through} and can't take observations from {time_range[0].isoformat()}."
            )
        metadata = {**metadata, "observed_through": time_range[1].isoformat()}
    table.merge(snapshots_df, COMPLAINT_TRACKING, metadata)


def stored_history(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(HISTORY).select(*HISTORY_COLUMNS)
