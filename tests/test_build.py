"""Tests for the warehouse build: quality gates, idempotent reruns, failure recovery and published tables."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import partial

import pytest

from civicmill.models.staging import stage
from civicmill.plans.build import STAGES, Build
from civicmill.plans.drill import (
    SimulatedFailure,
    FailingWarehouse,
    stop_after,
    stop_while_writing,
)
from civicmill.plans.gold import build_star
from civicmill.plans.silver import backfill_history, stored_history
from civicmill.plans.upkeep import compact
from civicmill.plans.withdrawal import roll_back_loads
from civicmill.queries import common_sql
from civicmill.queries.builds import BAD_LOAD_DAYS, keep_layers_current
from civicmill.queries.builds_sql import (
    LANDING_TO_FACT_MERGE,
    PUBLISH_LAYERS,
    REMAINING_BRONZE,
    TRANSFORM_RESUME,
)
from civicmill.queries.common import (
    AS_OF,
    LANDING_LOADED_AT,
    LANDING_MERGED_AT,
    MONTHLY_RUNS,
    create_warehouse_from_inputs,
)
from civicmill.queries.ingestion_sql import LOAD_BRONZE
from civicmill.queries.modelling_sql import FACT_INCREMENTAL_MERGE, HISTORY_SNAPSHOT
from civicmill.sources.paged import RecordedSource
from civicmill.sources.warehouse import (
    BRONZE,
    DIM_BOROUGH,
    DIM_TYPE,
    FACT,
    HISTORY,
    SUMMARY,
)
from civicmill.streaming.arrivals import source_to_dashboard
from tests.compare import assert_same_table, run_sql
from tests.rows import at, collect_multiset, bronze, collect_as_dict

PUBLISHED_TABLES = (BRONZE, DIM_BOROUGH, DIM_TYPE, FACT, SUMMARY, HISTORY)


def versions(warehouse):
    return {name: warehouse.table(name).version.number for name in PUBLISHED_TABLES}


def test_resumed_and_repeated_builds_match_uninterrupted_builds(awkward):
    warehouse = create_warehouse_from_inputs(awkward)
    first_build, second_build, third_build = (
        Build(warehouse, *run, checks=()) for run in MONTHLY_RUNS.items()
    )
    first_build.run()
    stop_after(second_build, "fact")
    assert [outcome.stage for outcome in second_build.resume()] == [
        "summary",
        "history",
    ]
    fact_rows_before = collect_multiset(warehouse.read(FACT))
    stop_while_writing(third_build, FACT)
    assert collect_multiset(warehouse.read(FACT)) == fact_rows_before
    assert [outcome.stage for outcome in third_build.resume()] == [
        "fact",
        "summary",
        "history",
    ]
    assert third_build.resume() == []
    for stage_name in reversed(STAGES):
        third_build.run([stage_name])
    assert_same_table(
        warehouse.read(FACT).toArrow(), run_sql(FACT_INCREMENTAL_MERGE, awkward.folder)
    )
    assert_same_table(
        warehouse.read(SUMMARY).toArrow(), run_sql(TRANSFORM_RESUME, awkward.folder)
    )
    assert_same_table(
        stored_history(warehouse).toArrow(), run_sql(HISTORY_SNAPSHOT, awkward.folder)
    )


def test_end_to_end_pipeline_is_idempotent(awkward, warehouse):
    build = Build(warehouse, AS_OF, lookups=awkward.lookups, checks=())
    run_pipeline = partial(
        source_to_dashboard,
        RecordedSource(awkward.attempts),
        warehouse.landing,
        AS_OF,
        build,
    )
    assert len(run_pipeline()) == len(STAGES)
    assert run_pipeline() == []
    assert versions(warehouse) == dict.fromkeys(PUBLISHED_TABLES, 1)


def test_compaction_preserves_staged_rows_and_is_idempotent(awkward, warehouse):
    warehouse.table(BRONZE).adopt(awkward.location("complaints_raw"))
    rows_removed_by_day = collect_as_dict(
        compact(warehouse), "string(load_day)", "rows_before - rows_after"
    )
    assert sum(rows_removed_by_day.values()) > 0
    assert warehouse.table(BRONZE).periods == sorted(rows_removed_by_day)
    assert collect_multiset(stage(warehouse.read(BRONZE))) == collect_multiset(
        stage(awkward.bronze)
    )
    assert compact(warehouse).filter("rows_before != rows_after").isEmpty()


def test_published_relations_reflect_daily_load_and_build(spark, sample):
    def run_reference_query(sql):
        return run_sql(sql, sample.folder).to_pydict()

    snapshots_df = keep_layers_current(spark, sample.folder)
    after_publish, after_load, after_build = (
        collect_as_dict(
            snapshots_df.filter(f"moment = '{phase}'"),
            "relation",
            "row_count",
            "newest_at",
        )
        for phase in ("published", "loaded", "built")
    )
    baseline = run_reference_query(PUBLISH_LAYERS)
    loaded_count = sum(run_reference_query(LOAD_BRONZE)["rows_loaded"])
    insert_count = run_reference_query(LANDING_TO_FACT_MERGE)["change_type"].count(
        "insert"
    )
    assert [after_publish[name][0] for name in baseline["relation"]] == baseline[
        "row_count"
    ]
    assert [
        name for name in baseline["relation"] if after_load[name] != after_publish[name]
    ] == baseline["relation"][:4]
    assert after_load["flatten_complaints"] == (
        after_publish["complaints_raw"][0] + loaded_count,
        LANDING_LOADED_AT,
    )
    assert after_build["fact"] == (
        after_publish["fact"][0] + insert_count,
        LANDING_LOADED_AT,
    )
    assert (
        after_build["daily_summary"][1]
        == after_build["dim_borough"][1]
        == LANDING_MERGED_AT
    )
    assert (
        after_build["complaint_type_lookup"] != after_publish["complaint_type_lookup"]
    )


def test_retried_rollback_matches_rebuild_without_bad_loads(sample):
    warehouse = create_warehouse_from_inputs(sample)
    build_star(warehouse, AS_OF)
    backfill_history(warehouse)
    with suppress(SimulatedFailure):
        roll_back_loads(FailingWarehouse(warehouse, SUMMARY), *BAD_LOAD_DAYS, AS_OF)
    roll_back_loads(warehouse, *BAD_LOAD_DAYS, AS_OF)
    staged_sql = common_sql.staged(REMAINING_BRONZE)
    star_queries = (
        common_sql.fact(staged_sql),
        common_sql.boroughs(staged_sql),
        common_sql.types(staged_sql),
    )
    actual_dfs = [
        *map(warehouse.read, (FACT, DIM_BOROUGH, DIM_TYPE, SUMMARY)),
        stored_history(warehouse),
    ]
    reference_queries = [
        *star_queries,
        common_sql.summary(*star_queries),
        common_sql.replay_history_sql(REMAINING_BRONZE),
    ]
    for df, sql in zip(actual_dfs, reference_queries, strict=True):
        assert_same_table(df.toArrow(), run_sql(f"FROM {sql}", sample.folder))
