"""Approximate and ML queries, validated by error metrics rather than exact equality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civicmill.analytics import sketches
from civicmill.learning.forecast import forecast_volume
from civicmill.learning.labels import BoroughLocator, CategorySuggester
from civicmill.learning.themes import extract_resolution_themes
from civicmill.learning.timing import LateResolution, ResponseHours
from civicmill.learning.training import Learner
from civicmill.learning.zones import assign_crew_zones
from civicmill.queries.common import (
    OUTCOME_COLUMNS,
    COORDINATE_COLUMNS,
    described,
    enriched,
    staged,
)
from civicmill.sources.inputs import Inputs
from civicmill.sources.warehouse import ADDRESS_SKETCHES, RESPONSE_SKETCHES, Warehouse

FORECAST_START = date(2026, 4, 1)


def _train_model(learner: Learner, spark: SparkSession, folder: str) -> DataFrame:
    return learner.train(
        Warehouse.scratch(spark), enriched(spark, folder, *learner.inputs)
    )


def approx_response_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily response-time sketches and estimate monthly percentiles from them.

    Exact daily percentiles can't be combined into monthly ones, but sketches are mergeable.
    """
    table = Warehouse.scratch(spark).table(RESPONSE_SKETCHES)
    table.replace(
        sketches.response_sketches(described(spark, folder, *OUTCOME_COLUMNS))
    )
    return sketches.estimate_monthly_response_percentiles(table.read())


def approx_distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily address sketches and estimate distinct address counts from them.

    Daily distinct counts aren't additive, because the same address can appear on many days.
    """
    table = Warehouse.scratch(spark).table(ADDRESS_SKETCHES)
    table.replace(
        sketches.address_sketches(
            enriched(spark, folder, "incident_address", "borough")
        )
    )
    return sketches.estimate_distinct_addresses(table.read())


def approx_heavy_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find address and complaint type pairs that account for at least 0.1% of bronze rows.

    These heavy hitters skew reports. Memory use is fixed regardless of address cardinality.
    """
    return sketches.find_heavy_hitter_addresses(Inputs(spark, folder).bronze)


def predict_response_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the response time of open and held-out complaints.

    Uses only features known at filing time, so the complainant can be given an estimate.
    """
    return _train_model(ResponseHours(), spark, folder)


def predict_late_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the risk that recent and held-out complaints take more than three days to resolve.

    Uses only features known at filing time, so high-risk complaints can be prioritised early.
    """
    return _train_model(LateResolution(), spark, folder)


def suggest_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for held-out complaints and those whose type is missing from the lookup.

    Unmapped types default to Other until a maintainer adds them to the lookup.
    """
    return _train_model(CategorySuggester(Inputs(spark, folder).types), spark, folder)


def infer_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a borough for held-out complaints and geolocated ones with no borough match in the lookup.

    The model learns from nearby complaints, so it needs no boundary data.
    """
    return _train_model(BoroughLocator(Inputs(spark, folder).boroughs), spark, folder)


def forecast_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-month forecast of daily volume per category, alongside the actuals."""
    return forecast_volume(described(spark, folder), FORECAST_START)


def service_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster geolocated complaints into twelve compact crew zones and return each complaint's zone."""
    return assign_crew_zones(staged(spark, folder, *COORDINATE_COLUMNS))


def resolution_themes(spark: SparkSession, folder: str) -> DataFrame:
    """The themes of free-text resolutions, such as fixed, nothing found or passed on."""
    return extract_resolution_themes(
        enriched(
            spark, folder, "agency_name", "resolution_description", *OUTCOME_COLUMNS
        )
    )
