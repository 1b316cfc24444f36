"""Tests for staging, enrichment, star schema and history business rules, using small hand-checkable datasets."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from decimal import Decimal
from hashlib import md5

import pytest

from civicmill.models.enriched import enrich
from civicmill.models.history import replay_history
from civicmill.models.staging import stage
from civicmill.models.star import (
    Dimensions,
    borough_dimension,
    denormalize_complaints,
    build_fact_rows,
    type_dimension,
)
from civicmill.models.summary import aggregate_daily_summary
from tests.rows import (
    at,
    collect_multiset,
    bronze,
    lookups,
    collect_as_dict,
    make_bronze_row,
)

CLOCK = at("2026-05-01 06:00")


@pytest.fixture
def five_outcomes(spark):
    records = [
        make_bronze_row("1", status="Closed", closed_date="2026-01-02 10:00:00"),
        make_bronze_row("2", status="Closed"),
        make_bronze_row("3", status="Open"),
        make_bronze_row("4", status="Closed", closed_date="2025-12-31 10:00:00"),
        make_bronze_row("5", status="Pending", closed_date="2026-01-01 16:00:00"),
    ]
    return enrich(stage(bronze(spark, *records)), CLOCK)


def test_flags_and_response_hours(five_outcomes):
    assert collect_as_dict(
        five_outcomes, "complaint_id", "is_resolved", "is_open", "response_time_hours"
    ) == {
        "1": (True, False, 24),
        "2": (False, True, None),
        "3": (False, True, None),
        "4": (True, False, None),
        "5": (False, True, 6),
    }


def test_summary_response_times_include_open_complaints(spark, five_outcomes):
    [summary_row] = aggregate_daily_summary(
        denormalize_complaints(five_outcomes, lookups(spark).types), CLOCK
    ).collect()
    assert summary_row[1:8] == ("Brennoch", "Water", 5, 2, 3, 0, 5)
    assert summary_row[8:12] == tuple(map(Decimal, ["40.0", "15.0", "22.2", "24.00"]))


def test_unknown_status_with_closed_date_is_neither_open_nor_resolved(spark):
    records = [
        make_bronze_row(str(status), status=status, closed_date="2026-01-03")
        for status in ("Unspecified", None)
    ]
    assert collect_multiset(
        enrich(stage(bronze(spark, *records)), CLOCK), "is_resolved", "is_open"
    ) == {(False, False): 2}


def test_age_buckets(spark):
    ages = {
        "Same Day": [0],
        "Same Week": [-1, 1, 7],
        "Within Month": [8, 30],
        "Within Quarter": [31, 90],
    }
    expected = {
        91: "Over Quarter",
        **{age: bucket for bucket, group in ages.items() for age in group},
    }
    records = [
        make_bronze_row(age, created_date=str(CLOCK.date() - timedelta(days=age)))
        for age in expected
    ]
    complaints_df = enrich(stage(bronze(spark, *records)), CLOCK)
    assert (
        collect_as_dict(complaints_df, "days_since_created", "complaint_age_bucket")
        == expected
    )


def test_staging_deduplicates_by_max_filename_before_dropping_invalid_rows(spark):
    bronze_df = bronze(
        spark,
        make_bronze_row("by name", file="batch9000.json", status="wins"),
        make_bronze_row(
            " by name ", "2026-01-09", file="batch10000.json", status="loses"
        ),
        make_bronze_row("reloaded", "2026-01-02", file="a.json", status="z loses"),
        make_bronze_row("reloaded", "2026-01-03", file="a.json", status="wins"),
        make_bronze_row(7, status="wins"),
        make_bronze_row("7", status="loses"),
        make_bronze_row("spoilt", "2026-01-02"),
        make_bronze_row("spoilt", "2026-01-03", created_date="junk"),
        make_bronze_row("  ", status="wins"),
        make_bronze_row(None),
    )
    assert collect_as_dict(stage(bronze_df), "complaint_id", "status") == dict.fromkeys(
        ["by name", "reloaded", "7", ""], "Wins"
    )


def test_placeholders_and_out_of_bounds_coordinates_become_null(spark):
    bronze_df = bronze(
        spark,
        make_bronze_row("1", borough=" n/a ", latitude="40.4", longitude="-73.69"),
        make_bronze_row("2", borough="Unspecified", latitude=41.0, longitude="-74.3"),
        make_bronze_row(
            "3", borough="SORREL SKERRY", latitude="41.01", longitude="abc"
        ),
    )
    assert collect_as_dict(
        stage(bronze_df), "complaint_id", "borough", "latitude", "longitude"
    ) == {
        "1": (None, Decimal("40.4"), None),
        "2": (None, Decimal("41"), Decimal("-74.3")),
        "3": ("Sorrel Skerry", None, None),
    }


@pytest.mark.parametrize("tasks", [1, 2, 7])
def test_payload_breaks_ties_within_and_across_partitions(spark, tasks):
    tied = [
        make_bronze_row(str(key), status=status)
        for key in range(9)
        for status in ("b", "z wins", "c", "a", "y")[: 2 + key]
    ]
    bronze_df = bronze(
        spark,
        *tied,
        make_bronze_row("0", file="a.json", status="zz older"),
        make_bronze_row("alone", status="z wins"),
    )
    expected = dict.fromkeys([*map(str, range(9)), "alone"], "Z Wins")
    assert (
        collect_as_dict(
            stage(bronze_df.repartition(tasks), ["status"]), "complaint_id", "status"
        )
        == expected
    )


def test_staging_column_subset_returns_same_rows(awkward):
    projected_df = stage(awkward.bronze.repartition(5), ["status", "latitude"])
    assert collect_multiset(projected_df) == collect_multiset(
        stage(awkward.bronze), *projected_df.columns
    )


def test_density_uses_unrounded_area(spark):
    staged_df = stage(
        bronze(
            spark,
            make_bronze_row("1"),
            make_bronze_row("2", borough="atlantis"),
            make_bronze_row("3", borough="unknown"),
        )
    )
    boroughs_df = borough_dimension(staged_df, lookups(spark).boroughs, CLOCK)
    assert collect_as_dict(
        boroughs_df,
        "borough_name",
        "area_sq_mi",
        "population_density_per_sq_mi",
        "is_missing_metadata",
    ) == {
        "Brennoch": (23, 74_212, False),
        "Atlantis": (None, None, True),
        "Unknown": (None, None, False),
    }


def test_unmatched_facts_reference_unknown_dimension_member(spark):
    empty_df, (boroughs_df, types_df) = stage(bronze(spark)), lookups(spark)
    dimensions = Dimensions(
        borough_dimension(empty_df, boroughs_df, CLOCK),
        type_dimension(empty_df, types_df, CLOCK),
    )
    unknown_sk = md5(b"Unknown").hexdigest()
    assert collect_as_dict(dimensions.types, "complaint_type_sk", "category") == {
        unknown_sk: "Other"
    }
    complaints_df = enrich(
        stage(
            bronze(
                spark,
                make_bronze_row("1"),
                make_bronze_row("2", borough=None, complaint_type=""),
            )
        ),
        CLOCK,
    )
    assert collect_multiset(
        build_fact_rows(complaints_df, dimensions, CLOCK),
        "borough_sk",
        "complaint_type_sk",
    ) == {(unknown_sk, unknown_sk): 2}


def test_history_adds_version_only_for_newer_change_to_tracked_field(spark):
    bronze_df = bronze(
        spark,
        make_bronze_row("1", "2026-01-01"),
        make_bronze_row("1", "2026-01-03", borough="MARLOWICK"),
        make_bronze_row(
            "1", "2026-01-04", file="source/2026-01-02/late.json", status="Pending"
        ),
        make_bronze_row("1", "2026-01-05", status="OPEN"),
        make_bronze_row("1", "2026-01-06"),
    )
    assert collect_multiset(
        replay_history(bronze_df), "status", "day(valid_from)", "day(valid_to)"
    ) == Counter([("Open", 1, 5), ("OPEN", 5, 6), ("Open", 6, None)])
