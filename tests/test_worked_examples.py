"""Test reports and audits on small synthetic datasets against hand-calculated expected values."""

from __future__ import annotations

import json
from datetime import date, timedelta

from civicmill.analytics import addresses, dashboard, lifecycle, service
from civicmill.models.enriched import enrich
from civicmill.models.history import replay_history
from civicmill.models.staging import stage
from civicmill.quality import audits, extraction, loads, profile
from tests.rows import (
    at,
    collect_multiset,
    bronze,
    make_df,
    lookups,
    collect_as_dict,
    make_bronze_row,
)

CLOCK = at("2026-05-01 06:00")
FILED_AT = at("2026-01-01 10:00")


def complaints(spark, *records):
    return enrich(stage(bronze(spark, *records)), CLOCK)


def after(**offset):
    return (FILED_AT + timedelta(**offset)).isoformat()


def resolved(key, hours, **payload):
    return make_bronze_row(
        key, status="Closed", closed_date=after(hours=hours), **payload
    )


def test_spike_requires_over_three_stddevs_and_at_least_five_complaints(spark):
    today = date(2026, 3, 1)
    # Four complaints every other day give a mean of 2 and a standard deviation of 2, so the threshold is 8.
    baseline_rows = [
        (today - timedelta(days_ago), category, 4)
        for days_ago in range(2, 29, 2)
        for category in ("at limit", "above")
    ]
    out_of_window_row = (today - timedelta(29), "above", 1_000)
    today_rows = [
        (today, "at limit", 8),
        (today, "above", 9),
        (today, "four", 4),
        (today, "five", 5),
    ]
    summary_df = make_df(
        spark,
        "created_date date, category string, total_complaints long",
        [*baseline_rows, out_of_window_row, *today_rows],
    )
    spikes_df = dashboard.detect_volume_spikes(
        summary_df.selectExpr("*", "'B' AS borough_name")
    ).filter(f"created_date = '{today}'")
    assert collect_as_dict(
        spikes_df, "category", "baseline_mean", "baseline_sd", "is_spike"
    ) == {
        "at limit": (2, 2, False),
        "above": (2, 2, True),
        "four": (0, 0, False),
        "five": (0, 0, True),
    }


def test_outlier_must_exceed_iqr_threshold_for_type_with_at_least_twenty_complaints(
    spark,
):
    # Q1 is 10 hours and Q3 is 20 hours, so the threshold is Q3 + 3 * IQR = 20 + 3 * 10.
    leak_rows = [
        resolved(f"leak {i}", hours)
        for i, hours in enumerate([10] * 9 + [20] * 9 + [50, 51])
    ]
    rare_type_rows = [
        resolved(f"rare {i}", hours, complaint_type="Rare")
        for i, hours in enumerate([1] * 18 + [999])
    ]
    outliers_df = service.find_resolution_time_outliers(
        complaints(spark, *leak_rows, *rare_type_rows)
    )
    assert collect_as_dict(outliers_df, "response_time_hours", "limit_hours") == {
        51: 50
    }


def test_peak_7d_window_excludes_168_hour_boundary(spark):
    timestamps_by_address = {
        "INSIDE": [after(), after(days=1), after(hours=168, seconds=-1)],
        "OUTSIDE": [after(), after(), after(hours=168)],
        "TWICE": [after(), after()],
    }
    records = [
        make_bronze_row(
            f"{address}{i}", incident_address=address.lower(), created_date=timestamp
        )
        for address, timestamps in timestamps_by_address.items()
        for i, timestamp in enumerate(timestamps)
    ]
    persistent_df = addresses.find_persistent_addresses(complaints(spark, *records))
    assert collect_as_dict(
        persistent_df, "address", "active_days", "longest_streak_days", "peak_7d"
    ) == {
        "INSIDE": (3, 2, 3),
        "OUTSIDE": (2, 1, 2),
    }


def test_recurrence_is_strictly_after_closure_and_within_720_hours(spark):
    refiled_at = {
        "at once": after(hours=1),
        "last moment": after(hours=721),
        "too late": after(hours=721, seconds=1),
    }
    original_rows = [
        resolved(address, 1, incident_address=address) for address in refiled_at
    ]
    refiled_rows = [
        make_bronze_row(
            f"{key} {address}",
            incident_address=address,
            created_date=refiled_at[address],
        )
        for address in refiled_at
        for key in "ba"
    ]
    assert collect_as_dict(
        addresses.find_recurring_complaints(
            complaints(spark, *original_rows, *refiled_rows)
        ),
        "complaint_id",
        "next_id",
    ) == {
        "at once": None,
        "last moment": "a last moment",
        "too late": None,
    }


def test_reconciliation_reports_all_six_finding_types(spark):
    schema = (
        "complaint_id string, status string, complaint_age_bucket string, days_since_created int, "
        "created_month int, fct_loaded_at int"
    )
    row_pairs = {
        "only_incremental": (("Open", "Same Day", 0), None),
        "only_full": (None, ("Open", "Same Day", 0)),
        "values_differ": ((None, "Same Day", 0), ("Open", "Same Week", 1)),
        "bucket_stale": (("Open", "Same Week", 7), ("Open", "Within Month", 8)),
        "age_stale": (("Open", "Same Week", 6), ("Open", "Same Week", 7)),
        "equal": ((None, "Same Day", 0), (None, "Same Day", 0)),
    }
    incremental_df, full_refresh_df = (
        make_df(
            spark,
            schema,
            [
                (key, *pair[side], month, side)
                for month, (key, pair) in enumerate(row_pairs.items())
                if pair[side]
            ],
        )
        for side in (0, 1)
    )
    findings_df = audits.reconcile_fact(incremental_df, full_refresh_df)
    assert collect_multiset(findings_df) == {
        (month, finding, 1): 1 for month, finding in enumerate(row_pairs)
    }


def test_profiling_handles_duplicate_keys_in_nested_json(spark):
    payloads = [
        '{"unique_key":"2","location":{"a":1,"a":2}}',
        '{"unique_key":0,"location":{"a":1,"a":2}}',
        "{}",
        "[]",
    ]
    bronze_df = bronze(
        spark,
        *(
            (payload, "page", CLOCK, "S3")
            for payload in [*payloads, '{"unique_key":"0"}']
        ),
    )
    assert collect_multiset(
        profile.profile_schema_drift(bronze_df),
        "payload_key",
        "json_type",
        "records",
        "share",
    ) == {
        ("unique_key", "string", 2, 0.5): 1,
        ("unique_key", "number", 1, 0.25): 1,
        ("location", "object", 2, 0.5): 1,
    }
    assert collect_as_dict(
        profile.profile_pages(bronze_df, ["filename"]), "records", "missing_unique_key"
    ) == {5: 3}


def test_source_reliability(spark):
    outcomes = [
        (1, "ok", 5),
        (2, "ok", 5),
        (3, "empty", 0),
        (3, "unreachable", None),
        (2, "http_error", None),
    ]
    pages_df = make_df(
        spark, "attempts int, result string, records int", outcomes
    ).selectExpr("*", "0 AS page_offset")
    assert collect_multiset(extraction.compute_source_reliability(pages_df)) == {
        (0, 5, 2, 1, 1, 0, 0.4): 1
    }


def test_extraction_overlap(spark):
    keys_by_run = {1: ["a", "b", "b"], 2: [" a", "c", "d", "e", None], 3: ["e"]}
    pages = [
        (run_id, 0, "ok", json.dumps([{"unique_key": key} for key in keys]))
        for run_id, keys in keys_by_run.items()
    ]
    overlap_df = extraction.compute_run_overlap(
        make_df(
            spark, "run_id long, page_offset long, result string, body string", pages
        )
    )
    assert collect_as_dict(
        overlap_df, "run_id", "complaints", "new_complaints", "overlap_share"
    ) == {
        1: (2, 2, 0),
        2: (4, 3, 0.25),
        3: (1, 0, 1),
    }


def test_spelling_suggestions(spark):
    spellings = ["Brenoch", "BRENOCH", "Marlwik", "Mrlwik", "Brennoch", "Leek"]
    complaints_df = complaints(
        spark, *(make_bronze_row(i, borough=name) for i, name in enumerate(spellings))
    )
    suggestions_df = audits.find_likely_misspellings(complaints_df, lookups(spark))
    assert collect_as_dict(
        suggestions_df, "bad_value", "suggestion", "edits", "complaints"
    ) == {
        "Brenoch": ("Brennoch", 1, 2),
        "Marlwik": ("Marlowick", 2, 1),
    }


def test_cleaning_effects(spark):
    raw_values = [
        (None, "north"),
        ("n/a", "12.5"),
        (" ", 40.5),
        ("brennoch", "40.6"),
        ("Brennoch", None),
    ]
    bronze_df = bronze(
        spark,
        *(
            make_bronze_row("1", borough=borough, latitude=latitude)
            for borough, latitude in raw_values
        ),
    )
    effects_df = profile.profile_cleaning_effects(bronze_df).filter(
        "column_name IN ('borough', 'latitude')"
    )
    assert collect_as_dict(
        effects_df,
        "column_name",
        "absent",
        "unreadable",
        "discarded",
        "rewritten",
        "untouched",
    ) == {
        "borough": (1, 0, 2, 1, 1),
        "latitude": (1, 1, 1, 0, 2),
    }


def test_stale_backlog(spark):
    complaints_df = complaints(
        spark,
        make_bronze_row("31 days silent", "2026-03-31"),
        make_bronze_row("30 days silent", "2026-04-01"),
        resolved("closed long ago", 1),
        make_bronze_row(
            "on a day without silent ones", "2026-04-30", created_date="2026-02-02"
        ),
    )
    assert collect_multiset(loads.find_stale_backlog(complaints_df, CLOCK)) == {
        (FILED_AT.date(), 2, 1, 31): 1
    }


def test_lateness_by_borough(spark):
    # Citywide, half of the leak complaints and none of the party complaints are late.
    brennoch_rows = [resolved("1", 73), make_bronze_row("2"), resolved("3", 72)]
    marlowick_rows = [
        resolved("4", 1, borough="Marlowick"),
        resolved("5", 1, borough="Marlowick", complaint_type="Party"),
    ]
    too_recent_row = make_bronze_row("6", created_date="2026-04-24")
    lateness_df = service.compute_lateness_by_borough(
        complaints(spark, *brennoch_rows, *marlowick_rows, too_recent_row)
    )
    assert collect_as_dict(
        lateness_df,
        "borough_name",
        "complaints",
        "late_complaints",
        "expected_late",
        "late_ratio",
    ) == {
        "Brennoch": (3, 2, 1.5, 2 / 1.5),
        "Marlowick": (2, 0, 0.5, 0),
    }


def test_agency_holding_time(spark):
    bronze_df = bronze(
        spark,
        make_bronze_row("passed on", "2026-04-01", agency="AA"),
        make_bronze_row("passed on", "2026-04-03", agency="BB"),
        make_bronze_row("passed on", "2026-04-04", agency="BB", status="Closed"),
        make_bronze_row("still open", "2026-05-01", agency="AA"),
    )
    holding_times_df = lifecycle.compute_agency_holding_times(
        replay_history(bronze_df), CLOCK
    )
    assert collect_multiset(holding_times_df) == {
        ("AA", 2, 54, 1, 48): 1,
        ("BB", 1, 24, 0, 0): 1,
    }


def test_inconsistent_columns(spark):
    boroughs_by_key = {
        "moved": ["A", "B"],
        "recased": ["A", " a"],
        "gap": ["A", None],
        "never": [None, "n/a"],
        "once": ["A"],
    }
    bronze_df = bronze(
        spark,
        *(
            make_bronze_row(key, borough=borough)
            for key, boroughs in boroughs_by_key.items()
            for borough in boroughs
        ),
    )
    counts_by_column = collect_as_dict(
        audits.find_inconsistent_columns(bronze_df),
        "column_name",
        "redelivered",
        "disagreeing",
        "sometimes_missing",
    )
    assert counts_by_column == dict.fromkeys(audits.FILING_COLUMNS, (4, 0, 0)) | {
        "borough": (4, 1, 1)
    }


def test_zip_borough_conflicts(spark):
    zip_borough_pairs = [
        *[("01", "A")] * 3,
        ("01", "B"),
        ("01", None),
        ("02", "A"),
        ("02", "B"),
        (None, "B"),
    ]
    conflicts_df = audits.find_zip_borough_conflicts(
        make_df(spark, "incident_zip string, borough string", zip_borough_pairs)
    )
    assert collect_multiset(conflicts_df) == {("01", "B", 1, "A", 0.75): 1}
