"""Helpers for applying micro-batches to tables exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civicmill.runtime.folders import Folder
from civicmill.runtime.session import single_machine_settings, using_defaults
from civicmill.sources.table import Table
from civicmill.sources.warehouse import Warehouse

BatchMarker = dict[str, int]

# These streams accept arbitrarily late data, so their state is unbounded and should be stored on disk.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A stream copies the session config on startup, so a concurrent start must not revert the temporary defaults meanwhile.
_STREAM_START_LOCK = threading.Lock()


def checkpoint_folder(warehouse: Warehouse, name: str) -> Folder:
    return warehouse.folder / f"streams/{name}"


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, BatchMarker], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch, marker)`` for each micro-batch, sequentially.

    Spark may replay the last batch after a restart. A non-idempotent handler must check `is_batch_committed`
    first, then commit ``marker`` to the table's ``notes`` atomically with the rows.

    State is stored in RocksDB unless the session configures another state store.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _STREAM_START_LOCK, using_defaults(
        stream.sparkSession,
        STATE_STORE_SETTINGS | single_machine_settings(warehouse.spark),
    ):
        return (
            stream.writeStream.foreachBatch(
                lambda batch, batch_id: handler(batch, {f"{name}_batch": batch_id})
            )
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint_folder(warehouse, name).uri)
            .trigger(**trigger)
            .start()
        )


def is_batch_committed(table: Table, marker: BatchMarker) -> bool:
    """Return whether the batch identified by ``marker`` is already committed to the table."""
    return marker.items() <= table.notes.items()
