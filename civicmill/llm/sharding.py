"""Size-balanced sharding using a fixed number of virtual slots.

A record's key always hashes to the same virtual slot. Only the small slot-to-shard map depends on the data, so
rebalancing or changing the shard count moves the records of a few slots and leaves all others in place.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from civicmill.llm.frames import nest_columns, unnest_columns
from civicmill.runtime.folders import Folder

VIRTUAL_SLOTS = 8192
MAX_VIRTUAL_SLOTS = 2**20
TOLERANCE = 0.02


@dataclass(frozen=True)
class SlotMap:
    """A mapping from virtual slots to shards. Version 0 has no shards yet and is never stored."""

    version: int
    shards: int
    shard_of: list[int]

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots assigned to a different shard than in ``previous``."""
        return [
            slot
            for slot, shard in enumerate(self.shard_of)
            if shard != previous.shard_of[slot]
        ]


class SlotMapStore:
    """A folder-backed store for all versions of one dataset's slot map. Published versions are immutable."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def load(self, version: int) -> SlotMap:
        return SlotMap(**self._folder.read_json(f"{version:08d}.json"))

    def latest(self) -> SlotMap | None:
        file_names = self._folder.names()
        return SlotMap(**self._folder.read_json(file_names[-1])) if file_names else None

    def publish(self, slot_map: SlotMap) -> None:
        if not self._folder.create_json(
            f"{slot_map.version:08d}.json", asdict(slot_map)
        ):
            raise FileExistsError(
                f"Another job has published version {slot_map.version} in {self._folder.uri}."
            )


def rebalance_slots(
    current: SlotMap,
    slot_bytes: Sequence[int],
    n_shards: int,
    tolerance: float = TOLERANCE,
) -> SlotMap:
    """Reassign slots until every shard is within ``tolerance`` of the mean load, or no single move improves balance.

    Unassigned slots go to the least loaded shard, largest first. Slots are then moved from the most loaded shard to
    the least loaded one. Returns ``current`` itself if nothing changes.
    """
    slots_by_shard: list[list[int]] = [[] for _ in range(n_shards)]
    unassigned = []
    for slot, shard in enumerate(current.shard_of):
        if shard < min(n_shards, current.shards):
            slots_by_shard[shard].append(slot)
        else:
            (
                unassigned if slot_bytes[slot] else slots_by_shard[slot % n_shards]
            ).append(slot)
    loads = [sum(slot_bytes[slot] for slot in slots) for slots in slots_by_shard]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(unassigned, key=lambda slot: -slot_bytes[slot]):
        shard = load_heap[0][1]
        slots_by_shard[shard].append(slot)
        loads[shard] += slot_bytes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))

    mean_load = sum(loads) / n_shards
    while max(max(loads) - mean_load, mean_load - min(loads)) > tolerance * mean_load:
        source, target = loads.index(max(loads)), loads.index(min(loads))
        candidates = [
            slot
            for slot in slots_by_shard[source]
            if 0 < slot_bytes[slot] < loads[source] - loads[target]
        ]
        if not candidates:
            break
        ideal_bytes = min(loads[source] - mean_load, mean_load - loads[target])
        slot = min(candidates, key=lambda slot: abs(slot_bytes[slot] - ideal_bytes))
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].append(slot)
        loads[source] -= slot_bytes[slot]
        loads[target] += slot_bytes[slot]

    shard_of = [
        shard
        for _, shard in sorted(
            (slot, shard)
            for shard, slots in enumerate(slots_by_shard)
            for slot in slots
        )
    ]
    unchanged = (n_shards, shard_of) == (current.shards, current.shard_of)
    return current if unchanged else SlotMap(current.version + 1, n_shards, shard_of)


def _lookup_by_slot(values: Sequence[int], element_type: str) -> Column:
    """Look up each row's value by ``virtual_slot`` in a literal array, avoiding a join."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")[
        col("virtual_slot")
    ]


def _compute_slot_offsets(
    slot_map: SlotMap, slot_row_counts: Sequence[int]
) -> list[int]:
    """Return each slot's starting row offset within its shard, with slots laid out in ascending order."""
    shard_row_counts = [0] * slot_map.shards
    offsets = []
    for shard, row_count in zip(slot_map.shard_of, slot_row_counts, strict=True):
        offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += row_count
    return offsets


def assign_shards(
    records: DataFrame,
    key_columns: Sequence[str],
    size: Column,
    n_shards: int,
    map_store: SlotMapStore,
    virtual_slots: int = VIRTUAL_SLOTS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add each record's ``virtual_slot``, ``shard`` and contiguous zero-based ``position`` within the shard.

    The latest map in ``map_store`` is rebalanced for these records and published if it changed. ``virtual_slots``
    applies only to the first version; allow a few dozen per shard at the largest expected shard count. Only one row
    per slot is collected to the driver, and records are sorted per slot, never per shard.

    A null size counts as 0, and null is a valid key. Records with equal keys share a slot and get consecutive
    positions, so the key should be close to unique. Empty input produces an evenly distributed map and no rows.
    """
    current = map_store.latest() or SlotMap(0, 0, [0] * virtual_slots)
    n_slots = len(current.shard_of)
    if not 0 < n_shards <= n_slots <= MAX_VIRTUAL_SLOTS:
        raise ValueError(
            f"Need 0 < shards <= virtual slots <= {MAX_VIRTUAL_SLOTS}, not {n_shards} and {n_slots}."
        )
    slotted_df = nest_columns(
        records,
        key=struct(*key_columns),
        size=size,
        virtual_slot=pmod(xxhash64(*key_columns), n_slots).cast("int"),
    )

    slot_bytes = [0] * n_slots
    slot_row_counts = [0] * n_slots
    for slot, total_bytes, row_count in (
        slotted_df.groupBy("virtual_slot").agg(F.sum("size"), count("*")).collect()
    ):
        slot_bytes[slot], slot_row_counts[slot] = total_bytes or 0, row_count
    slot_map = rebalance_slots(current, slot_bytes, n_shards, tolerance)
    if slot_map is not current:
        map_store.publish(slot_map)

    position_in_slot = (
        row_number().over(Window.partitionBy("virtual_slot").orderBy("key")) - 1
    )
    return unnest_columns(
        slotted_df,
        "virtual_slot",
        shard=_lookup_by_slot(slot_map.shard_of, "int"),
        position=_lookup_by_slot(
            _compute_slot_offsets(slot_map, slot_row_counts), "bigint"
        )
        + position_in_slot,
    )


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Write the result of `assign_shards` to a new folder as Parquet, partitioned by shard and sorted by position."""
    sharded_df.orderBy("shard", "position").write.partitionBy("shard").parquet(location)
