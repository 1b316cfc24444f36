"""Tests that estimates from bounded-size sketches match exact results within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from civicmill.analytics import sketches
from civicmill.queries import estimates
from civicmill.queries.common_sql import BRONZE, WITH_MODELS, clean_sql
from tests.compare import run_sql
from tests.rows import collect_as_dict


@pytest.fixture(params=["sample", "awkward"])
def inputs(request):
    return request.getfixturevalue(request.param)


def exact_rows(sql, inputs):
    return [tuple(row.values()) for row in run_sql(sql, inputs.folder).to_pylist()]


def assert_within_rank_error(estimate, sorted_values):
    assert estimate.complaints == len(sorted_values)
    assert estimate.p50_hours <= estimate.p90_hours <= estimate.p99_hours
    for name, quantile in sketches.RESPONSE_PERCENTILES.items():
        assert bisect_right(sorted_values, estimate[name]) >= max(
            math.floor((quantile - 0.02) * len(sorted_values)), 1
        )
        assert bisect_left(sorted_values, estimate[name]) <= math.ceil(
            (quantile + 0.02) * len(sorted_values)
        )
        assert estimate[name] <= sorted_values[-1]


def test_response_percentiles(spark, inputs):
    sql = f"""{WITH_MODELS} SELECT created_month, category, list_sort(list(response_time_hours))
              FROM described WHERE response_time_hours IS NOT NULL GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in exact_rows(sql, inputs)}
    estimated = {
        row[:2]: row
        for row in estimates.approx_response_percentiles(spark, inputs.folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, estimate in estimated.items():
        assert_within_rank_error(estimate, exact[group])


def test_distinct_addresses(spark, inputs):
    sql = f"""{WITH_MODELS} SELECT ifnull(borough, 'Unknown'), strftime(created_at, '%Y-%m'), upper(incident_address)
              FROM staged WHERE incident_address IS NOT NULL"""
    exact = defaultdict(list)
    for borough, month, address in exact_rows(sql, inputs):
        exact["borough_month", borough, month].append(address)
        exact["borough", borough, "All"].append(address)
        exact["month", "All", month].append(address)
        exact["all", "All", "All"].append(address)
    estimated_df = estimates.approx_distinct_addresses(spark, inputs.folder)
    assert collect_as_dict(
        estimated_df, "(breakdown, borough_name, period)", "complaints", "addresses"
    ) == {
        group: (len(addresses), pytest.approx(len(set(addresses)), rel=0.05, abs=2))
        for group, addresses in exact.items()
    }


def test_heavy_hitter_addresses(spark, inputs):
    sql = f"""SELECT upper(incident_address), complaint_type, count(*) FROM {clean_sql(BRONZE)}
              WHERE incident_address IS NOT NULL AND complaint_type IS NOT NULL GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in exact_rows(sql, inputs)}
    total = sum(exact.values())
    estimated = estimates.approx_heavy_addresses(spark, inputs.folder)
    estimated = collect_as_dict(
        estimated, "(address, complaint_type)", "records", "total_records"
    )
    assert {
        pair for pair, count in exact.items() if count * 1_000 >= total
    } <= estimated.keys()
    assert all(exact[pair] * 2_000 >= total for pair in estimated)
    assert estimated == {
        pair: (pytest.approx(exact[pair], abs=total / 2_000), total)
        for pair in estimated
    }


def test_daily_sketches_stay_small_and_accurate_on_large_input(spark):
    complaints_df = spark.range(300_000).selectExpr(
        "DATE '2026-01-01' + int(id % 2) AS created_date",
        "'Water' AS category",
        "'Brennoch' AS borough",
        "id AS response_time_hours",
        "string(id div 3) AS incident_address",
    )
    response_sketch_df = sketches.response_sketches(complaints_df)
    address_sketch_df = sketches.address_sketches(complaints_df)
    assert (
        max(
            len(row.sketch)
            for row in [*response_sketch_df.collect(), *address_sketch_df.collect()]
        )
        < 25_000
    )
    assert_within_rank_error(
        sketches.estimate_monthly_response_percentiles(response_sketch_df).first(),
        range(300_000),
    )
    assert sketches.estimate_distinct_addresses(
        address_sketch_df
    ).first().addresses == pytest.approx(100_000, rel=0.05)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "CASE WHEN id % 1000 = 0 THEN 'just' WHEN id % 2500 = 1 THEN 'rare' WHEN id % 4 = 2 THEN 'hot' END"
    payload_expr = f"named_struct('complaint_type', 'Leak', 'incident_address', coalesce({address_expr}, string(id)))"
    bronze_df = spark.range(200_000).selectExpr(
        f"to_json({payload_expr}) AS raw_data",
        "'a' AS filename",
        "NULL AS extracted_at",
        "NULL AS source_relation",
    )
    estimated = collect_as_dict(
        sketches.find_heavy_hitter_addresses(bronze_df), "address", "records"
    )
    assert estimated == pytest.approx({"JUST": 200, "HOT": 50_000}, abs=100)
