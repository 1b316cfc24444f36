"""Tests that reports from materialised warehouse tables match those computed directly from bronze."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from civicmill.plans.gold import build_star, build_summary
from civicmill.plans.reports import REPORTS, report
from civicmill.plans.silver import backfill_history
from civicmill.queries import assurance_sql, ingestion_sql, reports_sql
from civicmill.queries.common import AS_OF, create_warehouse_from_inputs
from tests.compare import assert_same_table, run_sql

STATEMENTS = {**vars(assurance_sql), **vars(ingestion_sql), **vars(reports_sql)}
DRIFT_REPORTS = ("orphan_facts", "fact_reconciliation")


@pytest.fixture(scope="module")
def results(awkward):
    warehouse = create_warehouse_from_inputs(awkward)
    build_star(warehouse, AS_OF)
    build_summary(warehouse, AS_OF)
    backfill_history(warehouse)
    with ThreadPoolExecutor(max_workers=8) as pool:
        return {
            name: pool.submit(
                lambda name: report(warehouse, name, AS_OF).toArrow(), name
            )
            for name in REPORTS
        }


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in REPORTS
        if name.upper() in STATEMENTS and name not in DRIFT_REPORTS
    ],
)
def test_stored_report_matches_sql(awkward, results, name):
    assert_same_table(
        results[name].result(), run_sql(STATEMENTS[name.upper()], awkward.folder)
    )


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name.upper() not in STATEMENTS]
)
def test_ml_reports_handle_edge_case_rows(results, name):
    assert len(results[name].result()) > 0


def test_fresh_build_has_no_drift(results):
    assert len(results["orphan_facts"].result()) == 0
    assert set(results["fact_reconciliation"].result()["finding"].to_pylist()) == {
        "equal"
    }


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("complaints_per_capita", "complaints_per_100k"),
        ("median_response_by_category", "median_hours"),
        ("monthly_trend", "month"),
    ],
)
def test_rankings_and_trends_are_sorted(awkward, results, name, column):
    expected = run_sql(STATEMENTS[name.upper()], awkward.folder)[column]
    assert results[name].result()[column].to_pylist() == expected.to_pylist()
