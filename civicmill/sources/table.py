"""Versioned Parquet tables with atomic commits.

Spark can't overwrite Parquet that it is reading, and a failed overwrite loses the table. Every write
therefore goes to a new folder and is committed by a small numbered manifest that lists the table's
folders. Readers use the latest manifest, so a job that fails before committing changes nothing.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from itertools import groupby, pairwise
from os.path import commonprefix, dirname
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from civicmill.operators.joins import BROADCAST_LIMIT_BYTES
from civicmill.operators.marks import (
    BITMAP_BYTES,
    build_row_bitmaps,
    split_by_bitmaps,
    with_row_positions,
)
from civicmill.operators.merge import MergeStrategy
from civicmill.runtime.folders import Folder
from civicmill.runtime.scratch import intermediates
from civicmill.runtime.sizes import input_bytes, input_file_count
from civicmill.runtime.splits import read_with_small_splits

CommitMetadata = Mapping[str, Any]
PartitionFolders = dict[str, list[str]]
ChangeType = Literal["replace", "append", "thin"]

# Takes the available column names and returns SQL for each row's partition value (a calendar period).
Partitioner = Callable[[Collection[str]], str]

# Holds data registered with `Table.adopt` and all rows of an unpartitioned table.
DEFAULT_PARTITION = "all"

_PARTITION_COLUMN = "period"

# Each merge may add a small file to a partition. Compact when there are more than this many besides full-size files.
_MAX_EXTRA_FILES = 4
_TARGET_FILE_BYTES = 8 * 1024**2

# The fastest zstd level produces files about half the size of Spark's default codec.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Row groups can't be split across tasks, and a default 128 MB row group would hold millions of these rows.
_FILE_OPTIONS = {**_COMPRESSION, "parquet.block.row.count.limit": "100000"}


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has committed to the table since this job opened it."""


@dataclass(frozen=True)
class TableVersion:
    """The contents of a version manifest. ``notes`` tracks how much of the table's input has been consumed."""

    number: int = 0
    schema: dict[str, Any] = field(default_factory=lambda: StructType().jsonValue())
    folders: PartitionFolders = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    change: ChangeType = "replace"


class Table:
    """A snapshot of a table as of when it was opened, plus any writes made through this instance.

    Args:
        folder: the table's root folder.
        partitioner: partitions rows by period, so that a write only rewrites the affected partitions.
        on_publish: callback invoked with the table after each commit.
        bulky: whether to read in small splits because rows are much larger in memory than on disk.
    """

    def __init__(
        self,
        folder: Folder,
        partitioner: Partitioner | None = None,
        on_publish: Callable[[Table], None] = lambda _: None,
        bulky: bool = False,
    ):
        self.spark = folder.spark
        self.folder = folder
        self._pointers = folder / "versions"
        self._period = partitioner
        self._on_publish = on_publish
        self._bulky = bulky
        manifests = self._pointers.names()
        self.version = (
            TableVersion(**self._pointers.read_json(manifests[-1]))
            if manifests
            else TableVersion()
        )

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def notes(self) -> CommitMetadata:
        return self.version.notes

    @property
    def periods(self) -> list[str]:
        return sorted(self.version.folders)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.version.schema)

    @property
    def location(self) -> str:
        """A single path matching exactly the committed files: a folder if possible, otherwise a glob."""
        uris = sorted(self._uris(self.version.folders)) or [self.folder.uri_of("empty")]
        return _paths_to_glob(
            [_paths_to_glob(list(siblings)) for _, siblings in groupby(uris, dirname)]
        )

    def read(
        self, periods: Collection[str] | None = None, placed: bool = False
    ) -> DataFrame:
        """Read committed rows, optionally limited to the given partitions. ``placed`` applies `with_row_positions`."""
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been published at {self.folder.uri}.")
        folders = self.version.folders
        return self._scan(
            self.schema,
            {p: folders[p] for p in folders if periods is None or p in periods},
            placed,
        )

    def create(self, schema_ddl: str) -> None:
        """Create an empty table."""
        self._start(StructType.fromDDL(schema_ddl), {})

    def adopt(self, location: str, schema: StructType | None = None) -> None:
        """Create the table over existing Parquet files, which are never copied, modified or deleted."""
        uri = Folder(self.spark, location).uri
        self._start(
            schema or self.spark.read.parquet(uri).schema, {DEFAULT_PARTITION: [uri]}
        )

    def replace(
        self,
        df: DataFrame,
        periods: Collection[str] | None = None,
        notes: CommitMetadata | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the whole table or the given partitions with ``df``. Rows for other partitions are appended.

        Pass ``gather=False`` to skip the rebalance shuffle when ``df`` is already clustered by partition. Skipping it
        for unclustered data writes the same rows to more files.
        """
        schema, retained = (
            (df.schema, {})
            if periods is None
            else (self._widened(df.schema), self._except(periods))
        )
        self._publish(
            schema,
            _merge_partition_folders(retained, self._write(df, gather)),
            notes or {},
            "replace",
        )

    def thin(self, df: DataFrame, periods: Collection[str]) -> None:
        """Keep only ``df`` in the given partitions, as a delete-only commit with no new rows for consumers."""
        self._publish(
            self.schema,
            _merge_partition_folders(self._except(periods), self._write(df)),
            self.notes,
            "thin",
        )

    def append(
        self, df: DataFrame, notes: CommitMetadata | None = None, gather: bool = True
    ) -> DataFrame:
        """Append ``df`` and return the rows as written. An empty append to an existing table is not committed."""
        new_folders = self._write(df, gather)
        appended = self._scan(df.schema, new_folders)
        if not (self.exists and appended.isEmpty()):
            folders = _merge_partition_folders(self.version.folders, new_folders)
            self._publish(
                self._widened(df.schema),
                folders,
                {**self.notes, **(notes or {})},
                "append",
            )
        return appended

    def merge(
        self,
        delta: DataFrame,
        strategy: MergeStrategy,
        notes: CommitMetadata | None = None,
        in_place: bool = False,
    ) -> None:
        """Merge ``delta`` into the table, rewriting only the partitions with rows that may change.

        Affected rows are identified by key alone. Other rows in their partitions are copied without a shuffle.
        Use ``in_place`` when the delta is cheap to re-read and already clustered by partition: it is then
        not materialized first, and is only shuffled if it must be combined with existing values.
        """
        if not self.exists:
            return self.replace(strategy.start(delta), notes=notes)
        period_sql = (
            self._period(self.schema.names)
            if self._period
            else f"'{DEFAULT_PARTITION}'"
        )
        with intermediates(self.spark, self._bulky) as materialize:
            updates, block_counts = delta if in_place else materialize(delta), {}
            if self.periods:
                bitmaps = materialize(
                    build_row_bitmaps(
                        strategy.affected(self.read(placed=True), updates), period_sql
                    )
                )
                block_counts = dict(
                    bitmaps.selectExpr("explode(labels) AS period")
                    .groupBy("period")
                    .count()
                    .collect()
                )
            # Rows registered with `adopt` could belong to any partition.
            to_rewrite = {*block_counts, DEFAULT_PARTITION}
            if (
                not block_counts
                or sum(block_counts.values()) * BITMAP_BYTES > BROADCAST_LIMIT_BYTES
            ):
                return self.replace(
                    strategy.combine(self.read(to_rewrite), updates), to_rewrite, notes
                )
            existing = self.read(to_rewrite, placed=True)
            affected, unaffected = split_by_bitmaps(existing, bitmaps)
            merged, rebalance = strategy.fold(
                affected, updates
            ), self._is_worth_gathering(existing, len(block_counts))
            if self._period and not rebalance and not (in_place and merged is updates):
                merged = self._dated(merged, gather=True).drop(_PARTITION_COLUMN)
            self.replace(
                unaffected.unionByName(merged, allowMissingColumns=True),
                to_rewrite,
                notes,
                rebalance,
            )

    def changes_since(self, version_number: int) -> set[ChangeType]:
        """Return the change types committed after the given version."""
        return {version.change for version in self._versions_from(version_number + 1)}

    def appended_since(self, version_number: int) -> DataFrame | None:
        """Return rows appended after the given version, if any. Partitions rewritten since are returned in full."""
        added = defaultdict(list)
        latest = self.version.folders
        for before, after in pairwise(self._versions_from(version_number)):
            for period, paths in (
                after.folders.items() if after.change == "append" else ()
            ):
                added[period] += paths[len(before.folders.get(period, [])) :]
        folders = {
            p: paths if {*paths} <= {*latest[p]} else latest[p]
            for p, paths in added.items()
            if paths and p in latest
        }
        return self._scan(self.schema, folders) if folders else None

    def periods_changed_since(self, version_number: int) -> set[str]:
        """Return the partitions appended to, rewritten or emptied after the given version."""
        previous = self._read_version(version_number).folders
        latest = self.version.folders
        return {
            period
            for period in previous.keys() | latest.keys()
            if previous.get(period) != latest.get(period)
        }

    def retired_folders(self, keep_versions: int) -> list[str]:
        """List table-owned data folders referenced only by older versions, for a storage retention policy to expire."""
        version_uris = [
            set(self._uris(version.folders))
            for version in reversed(self._versions_from(1))
        ]
        stale_uris = set().union(*version_uris[keep_versions:]) - set().union(
            *version_uris[: max(keep_versions, 1)]
        )
        return sorted(
            uri for uri in stale_uris if uri.startswith(self.folder.uri_of("data/"))
        )

    def _start(self, schema: StructType, folders: PartitionFolders) -> None:
        if self.exists:
            raise FileExistsError(f"{self.folder.uri} already holds a table.")
        self._publish(schema, folders, {}, "replace")

    def _read_version(self, version_number: int) -> TableVersion:
        return TableVersion(**self._pointers.read_json(_pointer_name(version_number)))

    def _versions_from(self, start_version: int) -> list[TableVersion]:
        return [
            self._read_version(number)
            for number in range(start_version, self.version.number + 1)
        ]

    def _uris(self, folders: PartitionFolders) -> list[str]:
        paths = (
            path for partition_paths in folders.values() for path in partition_paths
        )
        return [
            self.folder.uri_of(path) if path.startswith("data/") else path
            for path in paths
        ]

    def _scan(
        self, schema: StructType, folders: PartitionFolders, placed: bool = False
    ) -> DataFrame:
        if not folders:
            null_columns = (
                f"cast(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in schema
            )
            return self.spark.range(0).selectExpr(*null_columns).limit(0)

        def read_parquet(spark: SparkSession) -> DataFrame:
            df = spark.read.schema(schema).parquet(
                *self._uris(folders), recursiveFileLookup=True
            )
            # Add row positions here, since file metadata is unavailable after reading with small splits.
            return with_row_positions(df) if placed else df

        return (
            read_with_small_splits(self.spark, read_parquet)
            if self._bulky
            else read_parquet(self.spark)
        )

    def _is_worth_gathering(self, df: DataFrame, periods: int) -> bool:
        """Return whether to compact: the data is unpartitioned, under the target file size or in too many files."""
        num_full_files = input_bytes(df) // _TARGET_FILE_BYTES
        is_fragmented = (
            input_file_count(df) > num_full_files + periods * _MAX_EXTRA_FILES
        )
        return DEFAULT_PARTITION in self.periods or not num_full_files or is_fragmented

    def _dated(self, df: DataFrame, gather: bool) -> DataFrame:
        with_period = df.withColumn(_PARTITION_COLUMN, expr(self._period(df.columns)))
        # Rebalancing spreads a large partition over many tasks without having each task write to every partition.
        return (
            with_period.hint("rebalance", _PARTITION_COLUMN) if gather else with_period
        )

    def _write(self, df: DataFrame, gather: bool = True) -> PartitionFolders:
        path = f"data/{uuid.uuid4().hex}"
        if self._period is None:
            df.write.options(**_FILE_OPTIONS).parquet(self.folder.uri_of(path))
            return {DEFAULT_PARTITION: [path]}
        self._dated(df, gather).write.options(**_FILE_OPTIONS).partitionBy(
            _PARTITION_COLUMN
        ).parquet(self.folder.uri_of(path))
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): [f"{path}/{name}"]
            for name in (self.folder / path).names()
        }

    def _except(self, periods: Collection[str]) -> PartitionFolders:
        return {
            period: paths
            for period, paths in self.version.folders.items()
            if period not in periods
        }

    def _widened(self, incoming_schema: StructType) -> StructType:
        schema = self.schema
        return StructType(
            [
                *schema,
                *(
                    column
                    for column in incoming_schema
                    if column.name not in schema.names
                ),
            ]
        )

    def _publish(
        self,
        schema: StructType,
        folders: PartitionFolders,
        notes: CommitMetadata,
        change: ChangeType,
    ) -> None:
        version = TableVersion(
            self.version.number + 1, schema.jsonValue(), folders, dict(notes), change
        )
        if not self._pointers.create_json(
            _pointer_name(version.number), asdict(version)
        ):
            raise ConcurrentWriteError(
                f"{self.folder.uri} was published by another job; nothing was changed."
            )
        self.version = version
        self._on_publish(self)


def _pointer_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _merge_partition_folders(
    existing: PartitionFolders, added: PartitionFolders
) -> PartitionFolders:
    return {
        period: existing.get(period, []) + added.get(period, [])
        for period in sorted({*existing, *added})
    }


def _paths_to_glob(paths: list[str]) -> str:
    prefix = commonprefix(paths).partition("{")[0]
    return (
        paths[0]
        if len(paths) == 1
        else f"{prefix}{{{','.join(path.removeprefix(prefix) for path in paths)}}}"
    )
