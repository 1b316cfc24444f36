"""Tests for ML models, evaluated on holdout complaints. Handwritten texts are synthetic test data."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from hashlib import md5

import numpy as np
import pytest

from civicmill.learning.forecast import compute_daily_counts, forecast_volume
from civicmill.learning.labels import BoroughLocator, CategorySuggester
from civicmill.learning.themes import extract_resolution_themes
from civicmill.learning.timing import LateResolution, ResponseHours
from civicmill.learning.zones import assign_crew_zones
from civicmill.models.enriched import enrich
from civicmill.models.staging import stage
from civicmill.queries import estimates
from civicmill.queries.common import AS_OF
from civicmill.queries.common_sql import WITH_MODELS
from tests.compare import run_sql
from tests.rows import bronze, make_df, lookups, collect_as_dict, make_bronze_row

ML_QUERIES = (
    estimates.predict_response_hours,
    estimates.predict_late_resolution,
    estimates.suggest_category,
    estimates.infer_borough,
    estimates.forecast_daily_volume,
    estimates.service_zones,
    estimates.resolution_themes,
)


def is_held_out(complaint_id):
    return md5(complaint_id.encode()).hexdigest()[0] in "0123"


@pytest.fixture(scope="module")
def results(spark, sample):
    with ThreadPoolExecutor() as pool:
        return {
            query: pool.submit(
                lambda query: query(spark, sample.folder).collect(), query
            )
            for query in ML_QUERIES
        }


def get_ground_truth(sample, expression, where="true"):
    sql = f"{WITH_MODELS} SELECT complaint_id, {expression} AS value FROM described d WHERE {where}"
    return {
        row["complaint_id"]: row["value"]
        for row in run_sql(sql, sample.folder).to_pylist()
    }


def validate_holdout_rows(rows, label_col, labels):
    """Assert that the rows are exactly the complaints excluded from training, and return the labelled ones."""
    assert len(rows) == len({row.complaint_id for row in rows})
    expected = {
        key: value for key, value in labels.items() if value is None or is_held_out(key)
    }
    assert {row.complaint_id: row[label_col] for row in rows} == expected
    return [row for row in rows if row[label_col] is not None]


def test_predicted_response_hours_beat_median_baseline(sample, results):
    rows = results[estimates.predict_response_hours].result()
    labels = get_ground_truth(sample, "if(is_resolved, response_time_hours, NULL)")
    actual, predicted = np.log1p(
        [row[1:] for row in validate_holdout_rows(rows, "actual_hours", labels)]
    ).T
    median = np.log1p(
        np.median(
            [
                hours
                for key, hours in labels.items()
                if hours is not None and not is_held_out(key)
            ]
        )
    )
    assert all(0 <= row.predicted_hours < math.inf for row in rows)
    assert np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - median).mean()


def test_late_probability_meets_auc_and_calibration_thresholds(sample, results):
    rows = results[estimates.predict_late_resolution].result()
    labels = get_ground_truth(
        sample,
        "if(days_since_created > 7, (is_resolved AND response_time_hours <= 72) IS NOT TRUE, NULL)",
    )
    is_late, score = np.array(
        [row[1:] for row in validate_holdout_rows(rows, "is_late", labels)]
    ).T
    assert all(0 <= row.late_probability <= 1 for row in rows)
    assert (
        np.sign(score[is_late == 1, None] - score[is_late == 0]).mean() + 1
    ) / 2 >= 0.8
    assert score.mean() == pytest.approx(is_late.mean(), abs=0.05)


def test_suggested_categories_meet_accuracy_threshold(sample, results):
    rows = results[estimates.suggest_category].result()
    labels = get_ground_truth(
        sample,
        "(SELECT category FROM complaint_type_lookup l WHERE l.complaint_type = d.complaint_type)",
    )
    assert all(row.suggested_category and 0 <= row.confidence <= 1 for row in rows)
    assert (
        np.mean(
            [
                row.known_category == row[3]
                for row in validate_holdout_rows(rows, "known_category", labels)
            ]
        )
        >= 0.9
    )


def test_inferred_boroughs_meet_accuracy_threshold(sample, results):
    rows = results[estimates.infer_borough].result()
    labels = get_ground_truth(
        sample,
        "(SELECT borough_name FROM borough_lookup WHERE borough_name = borough)",
        "has_geolocation",
    )
    assert all(row.inferred_borough for row in rows)
    assert (
        np.mean(
            [
                row.known_borough == row.inferred_borough
                for row in validate_holdout_rows(rows, "known_borough", labels)
            ]
        )
        >= 0.95
    )


def test_forecast_is_no_worse_than_seasonal_naive_baseline(sample, results):
    rows = results[estimates.forecast_daily_volume].result()
    actual, naive, forecast = np.array([row[2:] for row in rows]).T
    assert len(rows) == 30 * len(
        set(
            get_ground_truth(sample, "category", "created_date < '2026-04-01'").values()
        )
    )
    assert actual.sum() == len(
        get_ground_truth(sample, "1", "created_month = '2026-04-01'")
    )
    assert np.abs(actual - forecast).sum() <= np.abs(actual - naive).sum()


def test_zones_are_compact_and_centred(sample, results):
    rows = results[estimates.service_zones].result()
    coordinates = get_ground_truth(sample, "[latitude, longitude]", "has_geolocation")
    assert sorted(row.complaint_id for row in rows) == sorted(coordinates)
    km_per_degree = np.array([111.2, 84.3])
    points = (
        np.array([coordinates[row.complaint_id] for row in rows], float) * km_per_degree
    )
    zones = np.array([row.zone_id for row in rows])
    centroids = np.array(sorted({row[1:4] for row in rows}))[:, 1:] * km_per_degree
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert len(centroids) == 12 and set(zones) == set(range(12))
    assert [row.distance_km for row in rows] == pytest.approx(
        distances[range(len(rows)), zones], abs=1e-6
    )
    assert [row.distance_km for row in rows] == pytest.approx(
        distances.min(axis=1), abs=1e-3
    )
    assert all(
        math.dist(points[zones == zone].mean(axis=0), centroids[zone]) <= 0.1
        for zone in range(12)
    )
    assert (distances.min(axis=1) ** 2).sum() <= 0.15 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_themes_cover_all_resolution_descriptions(sample, results):
    themes = {
        row.theme: row.complaints
        for row in results[estimates.resolution_themes].result()
    }
    assert sum(themes.values()) == len(
        get_ground_truth(
            sample, "1", "is_resolved AND resolution_description IS NOT NULL"
        )
    )
    assert {"fixed", "nothing found", "passed on"} <= themes.keys()


def make_two_class_complaints(spark, flipped_labels):
    """Build two separable classes of complaints plus one unlabelled outlier.

    The classes are quickly resolved leaks in the south and slowly resolved loud parties in the north.
    Holdout rows take the opposite class's value for each field in `flipped_labels`.
    """
    features = [
        {"descriptor": "Burst Pipe", "latitude": "40.5", "longitude": "-74"},
        {"descriptor": "Drums", "latitude": "40.9", "longitude": "-74"},
    ]
    labels = [
        {
            "closed_date": "2026-01-01 12:00:00",
            "complaint_type": "Leak",
            "borough": "Brennoch",
        },
        {
            "closed_date": "2026-01-20 12:00:00",
            "complaint_type": "Loud Party",
            "borough": "Marlowick",
        },
    ]
    outlier_fields = {
        "complaint_type": None,
        "borough": None,
        "latitude": 41,
        "longitude": -73.7,
    }
    records = [make_bronze_row("odd", created_date="2062-01-01", **outlier_fields)]
    for i in range(60):
        class_id = i % 2
        overrides = {
            name: labels[1 - class_id][name]
            for name in flipped_labels
            if is_held_out(str(i))
        }
        records.append(
            make_bronze_row(
                i,
                status="Closed",
                **{**features[class_id], **labels[class_id], **overrides},
            )
        )
    return enrich(stage(bronze(spark, *records)), AS_OF)


@pytest.mark.parametrize(
    ("make", "label_key", "answer"),
    [
        (lambda _: ResponseHours(), "closed_date", "round(predicted_hours, 3)"),
        (lambda _: LateResolution(), "closed_date", "round(late_probability, 5)"),
        (
            lambda lookup_tables: CategorySuggester(lookup_tables.types),
            "complaint_type",
            "suggested_category",
        ),
        (
            lambda lookup_tables: BoroughLocator(lookup_tables.boroughs),
            "borough",
            "inferred_borough",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_stored_model(
    spark, warehouse, make, label_key, answer
):
    model = make(lookups(spark))
    original_df = make_two_class_complaints(spark, [])
    predictions = collect_as_dict(
        model.train(warehouse, original_df), "complaint_id", answer
    )
    assert predictions["odd"] is not None and len(set(predictions.values())) > 1
    model.train(warehouse, make_two_class_complaints(spark, [label_key]))
    assert (
        predictions.items()
        <= collect_as_dict(
            model.score(warehouse, original_df), "complaint_id", answer
        ).items()
    )
    assert model.stored_quality(warehouse).first().held_out == len(predictions) - 1


def test_forecast_learns_weekly_seasonality_without_lookahead(spark):
    start = date(2026, 4, 6)
    history = [
        ("Water", start - timedelta(lag))
        for lag in range(1, 57)
        for _ in range(90 if lag % 7 == 0 else 10)
    ]
    future = [("Water", start)] * 500 + [("New", start)]
    forecast_df = forecast_volume(
        make_df(spark, "category string, created_date date", history + future),
        start,
        days=2,
    )
    assert collect_as_dict(
        forecast_df,
        "day(forecast_date)",
        "actual_complaints",
        "naive_complaints",
        "forecast_complaints",
    ) == {
        6: (500, 90, pytest.approx(90, rel=0.1)),
        7: (0, 10, pytest.approx(10, rel=0.1)),
    }


def test_forecast_follows_linear_trend_despite_date_outlier(spark):
    start = date(2026, 4, 6)
    rising = [
        ("Rising", start - timedelta(lag))
        for lag in range(1, 85)
        for _ in range(100 - lag)
    ]
    falling = [
        ("Falling", start - timedelta(lag)) for lag in range(1, 85) for _ in range(lag)
    ]
    df = make_df(
        spark,
        "category string, created_date date",
        [*rising, *falling, ("Falling", date(1970, 1, 1))],
    )
    last_day_df = forecast_volume(df, start, days=25).filter(
        "forecast_date = '2026-04-30'"
    )
    assert collect_as_dict(
        last_day_df, "category", "forecast_complaints"
    ) == pytest.approx({"Rising": 124, "Falling": 0}, abs=3)


@pytest.mark.parametrize("positions", [0, 1, 5])
def test_assigns_one_zone_per_location_when_fewer_locations_than_zones(
    spark, positions
):
    rows = [
        (f"{location}-{copy}", 40.7 + location * 1e-6, -74.0)
        for location in range(positions)
        for copy in range(3)
    ]
    complaints_df = make_df(
        spark,
        "complaint_id string, latitude double, longitude double",
        [*rows, ("nowhere", None, 1)],
    )
    zone_counts_df = assign_crew_zones(complaints_df).groupBy("zone_id").count()
    assert collect_as_dict(zone_counts_df, "zone_id", "count") == dict.fromkeys(
        range(positions), 3
    )


def count_complaints_by_theme(spark, texts, **options):
    closed_fields = {"status": "Closed", "closed_date": "2026-01-02"}
    records = [
        make_bronze_row(i, resolution_description=text, **closed_fields)
        for i, text in enumerate(texts)
    ]
    return collect_as_dict(
        extract_resolution_themes(
            enrich(stage(bronze(spark, *records)), AS_OF), **options
        ),
        "theme",
        "complaints",
    )


def test_rare_outcomes_get_separate_themes(spark):
    texts = [
        *["Our crew repaired the damage on site."] * 1_000,
        *["The case was referred to another office."] * 6,
        *["The inspector saw no evidence of it."] * 5,
        *["A summons was served."] * 4,
    ]
    assert count_complaints_by_theme(spark, texts) == {
        "fixed": 1_000,
        "passed on": 6,
        "nothing found": 5,
        "penalty": 4,
    }


def test_themes_match_embedded_boilerplate_and_cluster_other_texts_by_similarity(spark):
    texts = [
        *["Our crew repaired the damage on site."] * 40,
        "Note. " * 3_000 + "Our crew repaired the damage on site. Job 17.",
        *["Awaiting spare parts."] * 20,
        *["Still awaiting some spare parts."] * 2,
        "Owner moved abroad.",
        None,
    ]
    expected = {
        "fixed": 41,
        "other: awaiting spare parts": 22,
        "other: owner moved abroad": 1,
    }
    assert count_complaints_by_theme(spark, texts, clusters=2) == expected


def test_daily_counts_are_zero_filled_from_first_complaint(spark):
    start = date(2026, 4, 6)
    rows = [
        ("Water", start - timedelta(100)),
        *[("Water", start - timedelta(1))] * 5_000,
    ]
    counts_df = compute_daily_counts(
        make_df(spark, "category string, created_date date", rows), start, days=1
    )
    assert collect_as_dict(counts_df, "day", "known") == dict.fromkeys(
        range(-100, 0), 0
    ) | {-100: 1, -1: 5_000, 0: None}


@pytest.mark.parametrize(
    ("make", "column", "guess"),
    [
        (lambda _: ResponseHours(), "predicted_hours", pytest.approx(72)),
        (lambda _: LateResolution(), "late_probability", pytest.approx(0.5)),
        (
            lambda lookup_tables: CategorySuggester(lookup_tables.types),
            "suggested_category",
            "Other",
        ),
        (
            lambda lookup_tables: BoroughLocator(lookup_tables.boroughs),
            "inferred_borough",
            "Unknown",
        ),
    ],
)
def test_falls_back_to_default_prediction_without_labels(
    spark, warehouse, make, column, guess
):
    record = make_bronze_row(
        "1",
        created_date="2026-04-30",
        complaint_type="New",
        borough=None,
        latitude=41,
        longitude=-74,
    )
    predictions_df = make(lookups(spark)).train(
        warehouse, enrich(stage(bronze(spark, record)), AS_OF)
    )
    assert collect_as_dict(predictions_df, "complaint_id", column) == {"1": guess}
