"""Table writes are atomic and rewrite only the affected partitions."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from civicmill.operators.merge import Upsert
from civicmill.runtime.scratch import materialized, get_shared_folder
from civicmill.sources.table import ConcurrentWriteError
from civicmill.sources.warehouse import BRONZE, FACT, WarehouseBusyError
from tests.rows import (
    at,
    collect_multiset,
    bronze,
    make_df,
    collect_as_dict,
    make_bronze_row,
)

UPSERT_BY_ID = Upsert(["id"])


def make_facts(spark, **month_by_id):
    rows = [
        (key, month and at(f"2026-{month:02}-15")) for key, month in month_by_id.items()
    ]
    return make_df(spark, "id string, created_at timestamp_ntz", rows)


def stored_months(warehouse):
    return collect_as_dict(warehouse.read(FACT), "id", "month(created_at)")


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.table(FACT).replace(make_facts(spark, a=1))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, cast(id AS string), raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.table(FACT).replace(failing_df)
    assert stored_months(warehouse) == {"a": 1}


def test_reads_have_snapshot_isolation(spark, warehouse):
    warehouse.table(FACT).replace(make_facts(spark, a=1))
    snapshot_df = warehouse.read(FACT)
    warehouse.table(FACT).replace(make_facts(spark, b=2))
    assert collect_multiset(snapshot_df) == collect_multiset(make_facts(spark, a=1))
    assert stored_months(warehouse) == {"b": 2}


def test_second_concurrent_writer_fails(spark, warehouse):
    first_writer = warehouse.table(FACT)
    second_writer = warehouse.table(FACT)
    first_writer.replace(make_facts(spark, a=1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(make_facts(spark, b=2))
    assert stored_months(warehouse) == {"a": 1}


def test_merge_rewrites_only_partitions_with_changed_keys(spark, warehouse):
    table = warehouse.table(FACT)
    table.replace(make_facts(spark, a=1, b=2, c=3, d=2, e=None))
    table.merge(make_facts(spark, b=3, f=4), UPSERT_BY_ID)
    assert stored_months(warehouse) == {
        "a": 1,
        "b": 3,
        "c": 3,
        "d": 2,
        "e": None,
        "f": 4,
    }
    assert table.periods_changed_since(1) == {"2026-02-15", "2026-03-15", "2026-04-15"}
    assert [folder[-10:] for folder in table.retired_folders(keep_versions=1)] == [
        "2026-02-15"
    ]
    assert collect_multiset(
        spark.read.parquet(table.location, recursiveFileLookup=True)
    ) == collect_multiset(table.read())


def test_new_column_is_null_in_unchanged_partitions(spark, warehouse):
    table = warehouse.table(FACT)
    table.replace(make_facts(spark, a=1))
    table.merge(make_facts(spark).selectExpr("*", "'' AS early"), UPSERT_BY_ID)
    table.merge(
        make_facts(spark, b=2).selectExpr("*", "'web' AS channel"), UPSERT_BY_ID
    )
    assert table.periods_changed_since(1) == {"2026-02-15"}
    assert collect_as_dict(warehouse.read(FACT), "id", "early", "channel") == {
        "a": (None, None),
        "b": (None, "web"),
    }


def test_fact_is_partitioned_by_load_date_until_created_at_is_added(spark, warehouse):
    table = warehouse.table(FACT)
    table.replace(make_facts(spark, a=1, b=2).toDF("id", "extracted_at"))
    assert table.periods == ["2026-01-15", "2026-02-15"]
    for key in ("b", "a"):
        table.merge(make_facts(spark, **{key: 3}), UPSERT_BY_ID)
    assert table.periods == ["2026-03-15"] and stored_months(warehouse) == {
        "a": 3,
        "b": 3,
    }


def test_external_files_are_not_modified_or_marked_for_cleanup(
    spark, warehouse, awkward
):
    source_path = Path(awkward.location("complaints_raw"))
    table = warehouse.table(BRONZE)
    original_bytes = source_path.read_bytes()
    table.adopt(str(source_path))
    table.append(bronze(spark, make_bronze_row("new")))
    assert table.read().count() == awkward.bronze.count() + 1
    table.replace(bronze(spark))
    assert not any(
        source_path.name in folder for folder in table.retired_folders(keep_versions=1)
    )
    assert source_path.read_bytes() == original_bytes


def test_lease_prevents_concurrent_runs_of_same_job(warehouse):
    with warehouse.exclusive("build"), warehouse.exclusive("another job"):
        with pytest.raises(WarehouseBusyError), warehouse.exclusive("build"):
            pass
    with warehouse.exclusive("build"):
        pass


def test_expired_lease_is_ignored_but_not_deleted(warehouse):
    lease_path = Path(
        warehouse.folder.uri.removeprefix("file:"), "leases/build/run-killed"
    )
    lease_path.parent.mkdir(parents=True)
    lease_path.touch()
    os.utime(lease_path, (1, 1))
    with warehouse.exclusive("build"):
        pass
    assert lease_path.exists()


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with materialized(spark, spark.range(3)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert files and all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert not any(file.exists() for file in files)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
