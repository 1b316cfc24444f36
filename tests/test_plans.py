"""Tests for physical plan properties that determine query scalability."""

from __future__ import annotations

import re

import pytest

from civicmill.models.staging import stage
from civicmill.operators.joins import join_lookup
from civicmill.operators.merge import filter_above_high_water_mark
from civicmill.plans.increments import get_unprocessed_loads
from civicmill.queries import assurance, ingestion, modelling, reports
from civicmill.queries.common import create_warehouse_from_inputs
from civicmill.sources.inputs import Inputs
from civicmill.sources.warehouse import BRONZE
from tests.rows import at

SINGLE_PASS_QUERIES = (
    modelling.flatten_complaints,
    modelling.stage_complaints,
    modelling.latest_raw_state,
    assurance.check_staging,
    assurance.check_enriched,
    assurance.repeated_ids,
    assurance.arrival_delay,
    assurance.load_change_counts,
    assurance.cleaning_losses,
    reports.complaints_per_capita,
    reports.dashboard_metrics,
    reports.agency_scorecard,
    reports.status_transitions,
    reports.grid_density,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def executed_steps(plan_of):
    """Return a function that executes a DataFrame and describes each node in its final adaptive (AQE) plan."""

    def explain(df):
        df.collect()
        tree, *nodes = re.split(r"\n\n+", plan_of(df))
        executed_ids = re.findall(
            r" (\(\d+\))", tree.partition("== Initial Plan ==")[0]
        )
        return [
            node.partition(" ")[2]
            for node in nodes
            if node.startswith(tuple(executed_ids))
        ]

    return explain


@pytest.mark.parametrize("query", SINGLE_PASS_QUERIES)
def test_query_parses_json_once_stays_in_jvm_and_does_not_shuffle_payload(
    sample, executed_steps, query
):
    nodes = executed_steps(query(sample.spark, sample.folder))
    # Expect one from_json for every record, plus a conditional fallback for ambiguous numeric values.
    parse_nodes = [node for node in nodes for _ in range(node.count("from_json("))]
    assert len(parse_nodes) == 2 and "if (exists(" in parse_nodes[1]
    assert not any(
        re.search("Python|MapInArrow|CartesianProduct|NestedLoop", node)
        for node in nodes
    )
    assert not any("raw_data" in node for node in nodes if node.startswith("Exchange"))


def test_deduplication_uses_partial_aggregation_before_single_shuffle(
    sample, executed_steps
):
    operators = [node.split()[0] for node in executed_steps(stage(sample.bronze))]
    shuffle_and_agg_operators = [
        operator for operator in operators if re.search("Exchange|Aggregate", operator)
    ]
    assert shuffle_and_agg_operators == ["SortAggregate", "Exchange", "SortAggregate"]


def test_column_pruning_skips_cleaning_unused_columns(sample, plan_of):
    assert "regexp_extract_all" in plan_of(stage(sample.bronze))
    assert "regexp_extract_all" not in plan_of(
        stage(sample.bronze).select("complaint_id")
    )


@pytest.mark.parametrize(
    "query",
    [ingestion.load_report, ingestion.source_freshness, ingestion.list_landed_files],
)
def test_load_reports_do_not_read_payload(spark, sample, plan_of, query):
    assert "raw_data" not in plan_of(query(spark, sample.folder))


def test_incremental_filters_are_pushed_down_to_scan(sample, plan_of):
    processed_df = sample.bronze.filter("extracted_at < '2026-03-01'")
    bronze = create_warehouse_from_inputs(sample).table(BRONZE)
    unprocessed_df = get_unprocessed_loads(
        bronze, get_unprocessed_loads(bronze, {}, at("2026-03-01")).notes
    ).rows
    for incremental_df in (
        unprocessed_df,
        filter_above_high_water_mark(sample.bronze, processed_df, "extracted_at"),
    ):
        assert re.search(
            r"PushedFilters: .*GreaterThan\(extracted_at", plan_of(incremental_df)
        )


def test_lookup_is_broadcast_only_when_known_to_be_small(spark, sample, plan_of):
    df = spark.range(10**9).selectExpr("string(id) AS complaint_type")
    assert "BroadcastHashJoin" in plan_of(
        join_lookup(df, sample.types, "complaint_type")
    )
    salted_plan = plan_of(join_lookup(df, df.distinct(), "complaint_type"))
    assert "Broadcast" not in salted_plan and "_salt" in salted_plan


def test_reading_table_does_not_change_session_config(spark, sample):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = session.conf.getAll
    create_warehouse_from_inputs(Inputs(session, sample.folder)).read(BRONZE)
    assert session.conf.getAll == original_conf
