"""Test that shards are balanced, positions are contiguous and rebalancing moves little data."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, octet_length

from civicmill.llm.sharding import (
    SlotMap,
    SlotMapStore,
    assign_shards,
    rebalance_slots,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.rows import collect_multiset, collect_as_dict

SLOT_BYTES = random.Random(0).choices(range(500, 1_500), k=4_096)
UNASSIGNED = SlotMap(0, 0, [0] * len(SLOT_BYTES))


@pytest.fixture
def maps(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


def loads(slot_map, slot_bytes):
    shard_bytes = Counter()
    for shard, size in zip(slot_map.shard_of, slot_bytes, strict=True):
        shard_bytes[shard] += size
    return [
        shard_bytes[shard] * slot_map.shards / sum(slot_bytes)
        for shard in range(slot_map.shards)
    ]


@pytest.mark.parametrize(
    ("shards", "share_moved"), [(41, 1 / 41), (39, 1 / 40), (80, 1 / 2)]
)
def test_resharding_keeps_data_movement_near_minimum(shards, share_moved):
    initial_map = rebalance_slots(UNASSIGNED, SLOT_BYTES, 40)
    rebalanced_map = rebalance_slots(initial_map, SLOT_BYTES, shards)
    assert loads(initial_map, SLOT_BYTES) + loads(
        rebalanced_map, SLOT_BYTES
    ) == pytest.approx([1] * (40 + shards), abs=0.02)
    assert sum(
        SLOT_BYTES[slot] for slot in rebalanced_map.moved_since(initial_map)
    ) <= 1.1 * share_moved * sum(SLOT_BYTES)


def test_only_skewed_growth_creates_new_map_version():
    initial_map = rebalance_slots(UNASSIGNED, SLOT_BYTES, 8)
    assert (
        rebalance_slots(initial_map, [2 * size for size in SLOT_BYTES], 8)
        is initial_map
    )
    skewed_slot_bytes = [
        size * (2 if shard == 3 else 1)
        for shard, size in zip(initial_map.shard_of, SLOT_BYTES, strict=True)
    ]
    rebalanced_map = rebalance_slots(initial_map, skewed_slot_bytes, 8)
    assert rebalanced_map.version == 2 and loads(
        rebalanced_map, skewed_slot_bytes
    ) == pytest.approx([1] * 8, abs=0.02)
    assert {
        initial_map.shard_of[slot] for slot in rebalanced_map.moved_since(initial_map)
    } == {3}


def test_records_keep_their_slots_and_follow_the_stored_map(spark, maps, tmp_path):
    records_df = spark.range(6_000).selectExpr("id", "100 + id % 900 AS bytes")
    old_assignments = collect_as_dict(
        assign_shards(records_df, ["id"], col("bytes"), 5, maps),
        "id",
        "virtual_slot",
        "shard",
    )
    resharded_df = assign_shards(
        records_df.repartition(7), ["id"], col("bytes"), 6, maps
    )
    new_assignments = collect_as_dict(resharded_df, "id", "virtual_slot", "shard")
    moved_slots = set(maps.latest().moved_since(maps.load(1)))
    assert all(
        new_assignments[record_id] == (slot, 5 if slot in moved_slots else shard)
        for record_id, (slot, shard) in old_assignments.items()
    )
    shard_sizes = collect_as_dict(
        resharded_df.groupBy("shard").agg(F.sum("bytes").alias("bytes")),
        "shard",
        "bytes",
    ).values()
    assert max(shard_sizes) <= 1.05 * min(shard_sizes)
    write_shards(resharded_df, str(tmp_path / "shards"))
    assert (
        collect_as_dict(
            spark.read.parquet(str(tmp_path / "shards")), "id", "virtual_slot", "shard"
        )
        == new_assignments
    )
    with pytest.raises(FileExistsError):
        maps.publish(maps.latest())


def test_edge_case_and_duplicate_rows_get_contiguous_positions(spark, maps):
    df = with_colliding_columns(
        documents(
            spark,
            [*enumerate(EDGE_CASE_TEXTS), *[(3, "one"), (None, None), (None, "a")] * 3],
        )
    )
    sharded_df = assign_shards(df, ["doc_id"], octet_length("text"), 4, maps)
    assert collect_multiset(sharded_df, "doc_id", "text") == collect_multiset(
        df, "doc_id", "text"
    ) and colliding_columns_preserved(sharded_df, "shard")
    expected_positions = {
        (shard, position)
        for (shard,), count in collect_multiset(sharded_df, "shard").items()
        for position in range(count)
    }
    assert collect_multiset(sharded_df, "shard", "position") == Counter(
        expected_positions
    )


def test_empty_input_produces_balanced_slot_map(spark, maps):
    assert assign_shards(
        documents(spark, []), ["doc_id"], length("text"), 4, maps, virtual_slots=64
    ).isEmpty()
    assert Counter(maps.latest().shard_of) == dict.fromkeys(range(4), 16)
