"""Change history of each complaint's status, closure, resolution and agency.

History preserves the raw source values, so ids and values are neither trimmed nor title-cased.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from civicmill.functions.temporal import timestamp_literal
from civicmill.models.staging import get_latest_records
from civicmill.operators.versions import VALIDITY_COLUMNS, Tracking

TRACKED_COLUMNS = (
    "status",
    "closed_at",
    "resolution_description",
    "resolution_updated_at",
    "agency_code",
)
STATE_COLUMNS = ("complaint_id", *TRACKED_COLUMNS)
HISTORY_COLUMNS = (*STATE_COLUMNS, *VALIDITY_COLUMNS)

COMPLAINT_TRACKING = Tracking(
    "complaint_id", TRACKED_COLUMNS, precedence="source_filename"
)


def _get_latest_states(bronze: DataFrame, *group_columns: str) -> DataFrame:
    latest = get_latest_records(bronze, STATE_COLUMNS, per=group_columns)
    return latest.selectExpr(
        *STATE_COLUMNS, "filename AS source_filename", *group_columns
    )


def get_latest_raw_states(bronze: DataFrame) -> DataFrame:
    """Return the tracked columns of the latest record for each complaint id."""
    return _get_latest_states(bronze).drop("source_filename")


def snapshot_as_of(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the latest states, valid from ``as_of``. Earlier intermediate states are not captured."""
    return _get_latest_states(bronze).withColumn(
        "valid_from", expr(timestamp_literal(as_of))
    )


def snapshot_each_load(bronze: DataFrame) -> DataFrame:
    """Return each complaint's latest state per load, valid from that load's extraction time."""
    return _get_latest_states(bronze, "extracted_at").withColumnRenamed(
        "extracted_at", "valid_from"
    )


def snapshot_each_load_with_counts(bronze: DataFrame) -> DataFrame:
    """Like `snapshot_each_load`, but add each row's source record count as ``records``. Null ids form a group."""
    aggregates = [count("*").alias("records")]
    return get_latest_records(
        bronze, STATE_COLUMNS, per=["extracted_at"], totals=aggregates, where="true"
    ).selectExpr(
        *STATE_COLUMNS,
        "filename AS source_filename",
        "extracted_at AS valid_from",
        "records",
    )


def replay_history(bronze: DataFrame) -> DataFrame:
    """Rebuild the history in a single scan of bronze, as if a snapshot had been taken after every load."""
    return COMPLAINT_TRACKING.start(snapshot_each_load(bronze)).select(*HISTORY_COLUMNS)
