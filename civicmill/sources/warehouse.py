"""The warehouse root directory and the tables stored in it."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civicmill.functions.temporal import day_of, month_of
from civicmill.runtime.folders import Folder
from civicmill.runtime.scratch import new_scratch_location
from civicmill.sources.catalog import Catalog
from civicmill.sources.table import Partitioner, Table

BRONZE = "bronze/complaints_raw"
PAGE_LOG = "bronze/page_log"
FILE_LOG = "bronze/file_log"
LOADED_FILES = "bronze/loaded_files"
STREAMED_RECORDS = "bronze/streamed_records"

LATEST_COMPLAINTS = "silver/latest_complaints"
STREAMED_COMPLAINTS = "silver/streamed_complaints"
BOROUGH_LOOKUP = "silver/borough_lookup"
TYPE_LOOKUP = "silver/complaint_type_lookup"
HISTORY = "silver/complaint_history"
QUARANTINE = "silver/quarantine"

DIM_BOROUGH = "gold/dim_borough"
DIM_TYPE = "gold/dim_complaint_type"
FACT = "gold/fact"
SUMMARY = "gold/daily_summary"
RESPONSE_SKETCHES = "gold/response_sketches"
ADDRESS_SKETCHES = "gold/address_sketches"

LOAD_MONITOR = "live/load_monitor"
EMERGENCY_WINDOWS = "live/emergency_windows"
ADDRESS_SESSIONS = "live/address_sessions"

# The tables that analysts query with SQL, and their names in the catalog.
CATALOG_NAMES = {
    table: table.replace("/", ".")
    for table in (
        BRONZE,
        BOROUGH_LOOKUP,
        TYPE_LOOKUP,
        HISTORY,
        DIM_BOROUGH,
        DIM_TYPE,
        FACT,
        SUMMARY,
    )
}


def _partition_by_time(truncate: Callable[[str], str], *time_cols: str) -> Partitioner:
    """Partition by the day or month of the first of ``time_cols`` that is present and non-null."""

    def partition_expr(columns: Collection[str]) -> str:
        candidates = (
            f"cast({truncate(column)} AS string), "
            for column in time_cols
            if column in columns
        )
        return f"coalesce({''.join(candidates)}'undated')"

    return partition_expr


def _partition_open_versions_by_day(_columns: Collection[str]) -> str:
    """Partition open versions by day. Closed versions are immutable, so they go in append-only monthly partitions."""
    return f"if(valid_to IS NULL, cast({day_of('valid_from')} AS string), concat('closed-', {month_of('valid_to')}))"


# Tables that grow with complaint volume are partitioned by day regardless of size. Most updates hit recent complaints.
PARTITIONERS = {
    BRONZE: _partition_by_time(day_of, "extracted_at"),
    STREAMED_RECORDS: _partition_by_time(day_of, "extracted_at"),
    LATEST_COMPLAINTS: _partition_by_time(day_of, "created_at", "extracted_at"),
    STREAMED_COMPLAINTS: _partition_by_time(day_of, "created_at", "extracted_at"),
    HISTORY: _partition_open_versions_by_day,
    FACT: _partition_by_time(day_of, "created_at", "extracted_at"),
    EMERGENCY_WINDOWS: _partition_by_time(month_of, "window_start"),
    ADDRESS_SESSIONS: _partition_by_time(day_of, "first_at"),
}

# These compress 10x or more in Parquet, and a task that stages or rewrites them sorts its entire input split.
LARGE_TABLES = {
    BRONZE,
    STREAMED_RECORDS,
    LATEST_COMPLAINTS,
    STREAMED_COMPLAINTS,
    FACT,
    HISTORY,
}

LEASE_SECONDS = 300


class WarehouseBusyError(RuntimeError):
    """Raised when another run of the same job is in progress."""


class Warehouse:
    """All persistent state for one deployment, under a root directory accessible to every executor."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._catalog = Catalog(self.folder / "catalog")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_location(spark, "warehouse"))

    @property
    def landing(self) -> Folder:
        """The default landing directory, for deployments without an external one."""
        return self.folder / "landing"

    def table(self, name: str) -> Table:
        open_table = partial(
            Table,
            self.folder / name,
            PARTITIONERS.get(name),
            bulky=name in LARGE_TABLES,
        )
        return (
            open_table(partial(self._catalog.follow, CATALOG_NAMES[name]))
            if name in CATALOG_NAMES
            else open_table()
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(self, as_of: datetime | None = None) -> list[str]:
        """Register each stored model in the catalog as ``<layer>.<name>`` and return the names. No data is copied.

        Subsequent writes are visible through the catalog as soon as they commit. The three silver views are
        unmaterialized views over bronze; they compute ages as of ``as_of``, or at query time if it is omitted.
        """
        if not self.table(BRONZE).exists:
            raise FileNotFoundError(
                f"{self.folder.uri} has no bronze table to publish."
            )
        tables = {name: self.table(table) for table, name in CATALOG_NAMES.items()}
        return self._catalog.publish(
            {name: table for name, table in tables.items() if table.exists}, as_of
        )

    @contextmanager
    def exclusive(
        self, job: str, lease_seconds: float = LEASE_SECONDS
    ) -> Iterator[None]:
        """Hold an exclusive lease to prevent concurrent runs of ``job``.

        Each run creates a lease file and renews it from a heartbeat thread. If the run is killed, its lease
        expires after ``lease_seconds`` and is then ignored.
        """
        leases = self.folder / f"leases/{job}"
        stop_event = threading.Event()
        with leases.temporary("run") as lease:
            lease.touch()
            other_leases = [name for name in leases.names() if name != lease.name]
            if any(leases.age_seconds(name) < lease_seconds for name in other_leases):
                raise WarehouseBusyError(
                    f"Another {job} run holds a lease in {leases.uri}."
                )

            def renew_lease() -> None:
                while not stop_event.wait(lease_seconds / 5):
                    lease.touch()

            heartbeat = threading.Thread(target=renew_lease, daemon=True)
            heartbeat.start()
            try:
                yield
            finally:
                stop_event.set()
                heartbeat.join()
