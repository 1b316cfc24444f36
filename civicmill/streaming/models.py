"""Incremental updates to staging, gold and history from a stream of bronze rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civicmill.functions.text import is_one_of
from civicmill.models.enriched import enrich
from civicmill.models.history import snapshot_each_load
from civicmill.models.schemas import FACT_SCHEMA, SUMMARY_SCHEMA
from civicmill.models.staging import drop_undated, latest_complaints
from civicmill.models.star import build_fact_rows, join_dimensions
from civicmill.models.summary import aggregate_daily_summary
from civicmill.operators.joins import apply_hash_filter
from civicmill.operators.merge import OrderedUpsert
from civicmill.plans.gold import build_dimensions, validate_and_publish
from civicmill.plans.lookups import stored_lookups
from civicmill.plans.silver import extend_history
from civicmill.sources.table import CommitMetadata, Table
from civicmill.sources.warehouse import (
    FACT,
    HISTORY,
    STREAMED_COMPLAINTS,
    STREAMED_RECORDS,
    SUMMARY,
    TYPE_LOOKUP,
    Warehouse,
)
from civicmill.streaming.batches import BatchMarker, is_batch_committed, start_stream

_LOADED_FILE_KEY = ("filename", "extracted_at")


def _upsert_latest_records(warehouse: Warehouse, batch: DataFrame) -> Table:
    """Upsert the latest record per complaint. The result is idempotent and independent of batch order.

    Payloads only break ties within one loaded file, so they are stored separately instead of shuffled in every merge.
    A file split across batches is restaged together with its earlier rows, and that result takes precedence on ties.
    """
    table = warehouse.table(STREAMED_COMPLAINTS)
    records = warehouse.table(STREAMED_RECORDS)
    if "raw_data" in table.schema.names:
        _migrate_inline_payloads(table, records)
    previous_snapshot = warehouse.table(STREAMED_RECORDS)
    appended = records.append(batch, gather=False)
    if previous_snapshot.exists:
        existing = previous_snapshot.read(
            records.periods_changed_since(previous_snapshot.version.number)
        )
        split_files = (
            existing.select(*_LOADED_FILE_KEY)
            .distinct()
            .intersect(appended.select(*_LOADED_FILE_KEY).distinct())
        )
        batch = batch.unionByName(apply_hash_filter(existing, split_files))
    table.merge(
        latest_complaints(batch),
        OrderedUpsert(["complaint_id"], ["source_filename", "extracted_at"]),
    )
    return table


def _migrate_inline_payloads(table: Table, records: Table) -> None:
    """Move payloads from a legacy table that stores them inline into ``records``."""
    existing = table.read()
    columns = (
        "raw_data",
        "source_filename AS filename",
        "extracted_at",
        "source_relation",
        "record_index",
    )
    records.append(existing.selectExpr(*columns))
    table.replace(existing.drop("raw_data", "record_index"), gather=False)


def follow_complaints(
    warehouse: Warehouse, bronze: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Keep `current_complaints` equal to batch staging over all rows seen so far. Late data is never dropped."""
    return start_stream(
        warehouse,
        "complaints",
        bronze,
        lambda batch, _marker: _upsert_latest_records(warehouse, batch),
        interval=interval,
    )


def current_complaints(warehouse: Warehouse) -> DataFrame:
    return drop_undated(warehouse.read(STREAMED_COMPLAINTS))


def follow_gold(
    warehouse: Warehouse,
    bronze: DataFrame,
    as_of: datetime,
    interval: str | None = None,
) -> StreamingQuery:
    """Refresh the dimensions, fact and summary after each batch to match a full rebuild with the stored lookups.

    The staging and fact tables are partitioned by creation date. Only partitions in which a complaint was added,
    updated or removed are recomputed, and percentiles remain exact.
    """

    def refresh_gold(batch: DataFrame, _marker: BatchMarker) -> None:
        with warehouse.exclusive("build"):
            latest = _upsert_latest_records(warehouse, batch)
            fact = warehouse.table(FACT)
            summary = warehouse.table(SUMMARY)
            dimensions = build_dimensions(
                warehouse, drop_undated(latest.read()), stored_lookups(warehouse), as_of
            )

            days, metadata = _find_changed_days(
                latest, fact, settings=as_of.isoformat()
            )
            rows = build_fact_rows(
                enrich(drop_undated(latest.read(days)), as_of), dimensions, as_of
            )
            validate_and_publish(fact, rows, FACT_SCHEMA, days, metadata, gather=False)

            lookup_version = warehouse.table(TYPE_LOOKUP).version.number
            days, metadata = _find_changed_days(
                fact,
                summary,
                settings=f"{as_of.isoformat()} with lookup version {lookup_version}",
            )
            rows = aggregate_daily_summary(
                join_dimensions(fact.read(days), dimensions), as_of
            )
            if days is not None:
                rows = rows.unionByName(
                    summary.read().filter(
                        f"NOT {is_one_of('string(created_date)', ['', *days])}"
                    )
                )
            validate_and_publish(summary, rows, SUMMARY_SCHEMA, notes=metadata)

    return start_stream(warehouse, "gold", bronze, refresh_gold, interval=interval)


def _find_changed_days(
    source: Table, target: Table, settings: str
) -> tuple[set[str] | None, CommitMetadata]:
    """Return the days changed in ``source`` since ``target`` was built, or None (full refresh) if settings differ.

    Also returns the target's next commit metadata, which records the source version so a restart skips no days.
    """
    settings_match = target.notes.get("settings") == settings
    days = (
        source.periods_changed_since(target.notes["source_version"])
        if settings_match
        else None
    )
    return days, {"settings": settings, "source_version": source.version.number}


def follow_history(
    warehouse: Warehouse, bronze: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update the history as if a snapshot were taken after each load. Loads must arrive complete and in order."""

    def update_history(batch: DataFrame, marker: BatchMarker) -> None:
        history = warehouse.table(HISTORY)
        snapshots = snapshot_each_load(batch)
        first_load_at, last_load_at = batch.selectExpr(
            "min(extracted_at)", "max(extracted_at)"
        ).first()
        if not is_batch_committed(history, marker):
            extend_history(
                history,
                snapshots,
                first_load_at and (first_load_at, last_load_at),
                marker,
            )

    return start_stream(warehouse, "history", bronze, update_history, interval=interval)
