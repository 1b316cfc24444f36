"""Incremental reads from bronze. Unprocessed loads are identified from table versions, without scanning any rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from civicmill.functions.temporal import timestamp_literal
from civicmill.sources.table import DEFAULT_PARTITION, CommitMetadata, Table

# Load time cutoff that includes every load.
ALL_LOADS = datetime.max


@dataclass(frozen=True)
class Increment:
    """Unprocessed bronze ``rows``, if any, and the checkpoint metadata (``notes``) to commit to the target table."""

    rows: DataFrame | None
    notes: CommitMetadata
    starts_over: bool = False


def filter_loaded_through(bronze_df: DataFrame, cutoff: datetime) -> DataFrame:
    return (
        bronze_df
        if cutoff == ALL_LOADS
        else bronze_df.filter(f"extracted_at <= {timestamp_literal(cutoff)}")
    )


def get_unprocessed_loads(
    bronze_table: Table, checkpoint: CommitMetadata, cutoff: datetime = ALL_LOADS
) -> Increment:
    """Return the rows loaded at or before ``cutoff`` that were not yet processed at ``checkpoint``.

    This covers rows appended since the checkpoint, even with older load times, and rows past the previous cutoff.
    Compaction adds no rows. A full refresh is needed only if there is no checkpoint, bronze was replaced, or the
    cutoff moved backwards.
    """
    new_checkpoint = {
        "bronze_version": bronze_table.version.number,
        "loaded_through": cutoff.isoformat(),
    }
    last_version = checkpoint.get("bronze_version")
    last_cutoff = last_version and datetime.fromisoformat(checkpoint["loaded_through"])
    if (
        not last_version
        or cutoff < last_cutoff
        or "replace" in bronze_table.changes_since(last_version)
    ):
        return Increment(
            filter_loaded_through(bronze_table.read(), cutoff),
            new_checkpoint,
            starts_over=True,
        )
    unprocessed_df = bronze_table.appended_since(last_version)
    if unprocessed_df is not None:
        unprocessed_df = filter_loaded_through(unprocessed_df, last_cutoff)
    if cutoff > last_cutoff:
        newer_df = filter_loaded_through(bronze_table.read(), cutoff).filter(
            f"extracted_at > {timestamp_literal(last_cutoff)}"
        )
        unprocessed_df = (
            newer_df if unprocessed_df is None else unprocessed_df.union(newer_df)
        )
    return Increment(unprocessed_df, new_checkpoint)


def get_recent_loads(bronze_table: Table, cutoff: datetime) -> DataFrame:
    """Read only the bronze partitions needed to find the latest load at or before ``cutoff``.

    Reads the last two load-day partitions, adding the default partition (imported data) if there are fewer than two.
    """
    load_days = [
        day for day in bronze_table.periods if day <= cutoff.date().isoformat()
    ]
    return filter_loaded_through(
        bronze_table.read([DEFAULT_PARTITION, *load_days][-2:]), cutoff
    )
