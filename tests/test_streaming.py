"""Streaming jobs match the batch result regardless of arrival order and restarts."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from operator import methodcaller
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from civicmill.plans.silver import stored_history
from civicmill.queries import streams_sql
from civicmill.queries.common import AS_OF, create_warehouse_from_inputs
from civicmill.sources.files import write_files
from civicmill.sources.replay import read_bronze_stream, replay_files
from civicmill.sources.warehouse import (
    BRONZE,
    EMERGENCY_WINDOWS,
    FILE_LOG,
    LOAD_MONITOR,
    SUMMARY,
)
from civicmill.streaming import arrivals, models, monitors
from civicmill.streaming.batches import start_stream
from tests.compare import assert_same_table, run_sql
from tests.rows import at, collect_multiset, make_df, collect_as_dict


def delete_last_checkpoint_commit(warehouse):
    """Simulate a crash between the table update and the checkpoint commit, so that Spark replays the batch."""
    commits = Path(warehouse.folder.uri.removeprefix("file:")).glob(
        "streams/*/commits/[0-9]"
    )
    last_commit = max(commits)
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def shuffled(rows):
    indices = random.Random(0).sample(range(len(rows)), len(rows))
    return [
        rows.take(chunk) for chunk in (indices[:1_200], indices[1_200:-3], indices[-3:])
    ]


def by_load(rows):
    is_early = pc.field("extracted_at") <= at("2026-03-08 02:30")
    return [rows.filter(is_early), rows.filter(~is_early), rows.slice(0, 0)]


def streaming_job_cases(inputs):
    """Map each query name to its streaming job, output reader and function for splitting input into batches."""
    gold_job = partial(models.follow_gold, as_of=AS_OF)
    load_quality_job = partial(
        monitors.follow_load_quality, borough_lookup=inputs.boroughs
    )
    emergencies_job = partial(monitors.follow_emergencies, type_lookup=inputs.types)
    return {
        "STREAM_CURRENT_COMPLAINTS": (
            models.follow_complaints,
            models.current_complaints,
            shuffled,
        ),
        "STREAM_GOLD_REFRESH": (gold_job, methodcaller("read", SUMMARY), shuffled),
        "STREAM_HISTORY": (models.follow_history, stored_history, by_load),
        "STREAM_LOAD_MONITOR": (
            load_quality_job,
            methodcaller("read", LOAD_MONITOR),
            shuffled,
        ),
        "STREAM_EMERGENCY_WINDOWS": (
            emergencies_job,
            methodcaller("read", EMERGENCY_WINDOWS),
            shuffled,
        ),
        "STREAM_ADDRESS_SESSIONS": (
            monitors.follow_address_sessions,
            monitors.address_sessions,
            shuffled,
        ),
    }


@pytest.fixture(scope="module")
def results(spark, awkward, tmp_path_factory):
    def run_job(input_dir, start_job, read_output, split_batches):
        warehouse = create_warehouse_from_inputs(awkward)
        for batch_index, batch in enumerate(
            split_batches(pq.read_table(awkward.location("complaints_raw")))
        ):
            pq.write_table(batch, input_dir / f"{batch_index}.parquet")
            start_job(
                warehouse, read_bronze_stream(spark, str(input_dir))
            ).awaitTermination()
            if batch_index == 1:
                delete_last_checkpoint_commit(warehouse)
        return read_output(warehouse).toArrow()

    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(run_job, tmp_path_factory.mktemp("inbox"), *case)
            for name, case in streaming_job_cases(awkward).items()
        }


@pytest.mark.parametrize(
    "name",
    [
        "STREAM_CURRENT_COMPLAINTS",
        "STREAM_GOLD_REFRESH",
        "STREAM_HISTORY",
        "STREAM_LOAD_MONITOR",
        "STREAM_EMERGENCY_WINDOWS",
        "STREAM_ADDRESS_SESSIONS",
    ],
)
def test_restarts_and_batch_replay_are_idempotent(awkward, results, name):
    assert_same_table(
        results[name].result(), run_sql(getattr(streams_sql, name), awkward.folder)
    )


def test_ingests_landing_files_exactly_once_and_reports_malformed_files(warehouse):
    def write_and_ingest(**contents):
        day_dir = Path(warehouse.landing.uri.removeprefix("file:"), "day")
        day_dir.mkdir(parents=True, exist_ok=True)
        for name, content in contents.items():
            (day_dir / f"{name}.json").write_text(content)
        arrivals.watch_landing(
            warehouse, warehouse.landing, lambda: AS_OF
        ).awaitTermination()

    # The truncated and empty files are synthetic test data.
    write_and_ingest(first="[{}, {}]", cut="[{}, {", empty="")
    delete_last_checkpoint_commit(warehouse)
    write_and_ingest(second="[{}]", nothing="[]")
    write_and_ingest(**{"empty + alone": ""})
    assert collect_multiset(warehouse.read(BRONZE), "filename") == {
        ("day/first.json",): 2,
        ("day/second.json",): 1,
    }
    assert (
        sum(
            collect_as_dict(
                warehouse.read(FILE_LOG), "filename", "rows_loaded"
            ).values()
        )
        == 3
    )
    expected_malformed = {
        (f"day/{name}.json",) for name in ("cut", "empty", "empty + alone")
    }
    assert (
        set(collect_multiset(arrivals.get_malformed_files(warehouse)))
        == expected_malformed
    )


def test_logs_every_file_across_micro_batches(spark, warehouse):
    contents = {f"{i}.json": "[{}]" * (i % 2) for i in range(11)}
    write_files(
        warehouse.landing,
        make_df(spark, "filename string, content string", contents.items()),
    )
    arrivals.watch_landing(
        warehouse, warehouse.landing, lambda: AS_OF, files_per_batch=1
    ).awaitTermination()
    assert (
        collect_as_dict(
            warehouse.read(FILE_LOG), "filename", "repeat('[{}]', rows_loaded)"
        )
        == contents
    )


def test_state_store_defaults_to_rocksdb(spark, awkward, warehouse):
    original_conf = spark.conf.getAll
    stream_df = read_bronze_stream(spark, f"{awkward.folder}/complaints_raw*")
    monitors.follow_address_sessions(warehouse, stream_df).awaitTermination()
    checkpoint_dir = Path(
        warehouse.folder.uri.removeprefix("file:"), "streams/address_sessions"
    )
    assert "RocksDBStateStoreProvider" in (checkpoint_dir / "offsets/0").read_text()
    assert spark.conf.getAll == original_conf and "RocksDB" not in str(original_conf)


def test_replays_multi_file_bronze_in_place(spark, awkward, warehouse, tmp_path):
    location, batches = str(tmp_path / "bronze"), []
    awkward.bronze.repartition(6).write.parquet(location)

    def start_job(stream_df):
        paths_df = stream_df.select("_metadata.file_path")
        return start_stream(
            warehouse,
            "paths",
            paths_df,
            lambda batch_df, _stamp: batches.append(collect_multiset(batch_df)),
        )

    replay_files(spark, location, start_job, batches=3)
    assert [len(rows_per_file) for rows_per_file in batches] == [2, 2, 2]
    assert all(
        location in path for rows_per_file in batches for (path,) in rows_per_file
    )
    assert (
        sum(rows_per_file.total() for rows_per_file in batches)
        == awkward.bronze.count()
    )
