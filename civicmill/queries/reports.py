"""Reports on demand, service levels, complaint life cycles, addresses and locations.

Reports that scan their input more than once materialize it first, to avoid parsing each record twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicmill.analytics import (
    addresses,
    dashboard,
    demand,
    lifecycle,
    service,
    spatial,
)
from civicmill.models.history import replay_history
from civicmill.queries.common import (
    AS_OF,
    OUTCOME_COLUMNS,
    COORDINATE_COLUMNS,
    described,
    enriched,
    staged,
    summary,
)
from civicmill.runtime.scratch import materialize
from civicmill.sources.inputs import Inputs


def complaints_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Rank boroughs by complaints per 100,000 residents.

    Populations differ too much to compare raw counts. Boroughs without a known population are excluded.
    """
    complaints = staged(spark, folder, "borough").withColumnRenamed(
        "borough", "borough_name"
    )
    return demand.compute_per_capita_rates(complaints, Inputs(spark, folder).boroughs)


def median_response_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories by median resolution time in hours.

    Uses the median because a few very slow complaints would skew the mean.
    """
    return service.compute_category_medians(described(spark, folder, *OUTCOME_COLUMNS))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly complaint volume and resolution rate."""
    return dashboard.compute_monthly_totals(summary(spark, folder))


def dashboard_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute dashboard metrics, overall and by borough, category and day."""
    return dashboard.compute_volume_breakdowns(summary(spark, folder))


def daily_trend_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving averages of daily volume and flag spikes per borough and category."""
    return dashboard.detect_volume_spikes(summary(spark, folder))


def agency_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare agency performance by month.

    Returns one row per creation month and agency, with volume, resolution rate, resolution times and rank.
    """
    return service.build_agency_scorecard(
        enriched(spark, folder, "agency_code", *OUTCOME_COLUMNS)
    )


def borough_service_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each borough's late complaints with the number expected for its mix of complaint types."""
    return service.compute_lateness_by_borough(
        enriched(spark, folder, "borough", "complaint_type", *OUTCOME_COLUMNS)
    )


def hour_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count complaints by category, day of week and hour.

    Includes all 168 hours of the week, even those with no complaints, to support shift planning.
    """
    return demand.compute_hour_of_week_volume(described(spark, folder))


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each submission channel's weekly share and location data completeness."""
    return demand.compute_channel_shares(
        enriched(spark, folder, "submission_channel", "borough", *COORDINATE_COLUMNS)
    )


def top_types_by_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent complaint types for each community board.

    A lift above 1 indicates a local problem rather than a citywide one.
    """
    return demand.rank_top_complaint_types(
        staged(spark, folder, "community_board", "complaint_type")
    )


def backlog_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket each agency's open complaints by age.

    Returns one row per agency and age bucket, including the ID of the oldest complaint.
    """
    return service.bucket_open_complaints_by_age(
        described(spark, folder, "agency_code", *OUTCOME_COLUMNS)
    )


def backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily backlog of unresolved complaints per borough.

    Shows where complaints are opened faster than they are closed.
    """
    return service.compute_daily_backlog(
        enriched(spark, folder, "borough", *OUTCOME_COLUMNS), AS_OF.date()
    )


def slow_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find complaints whose resolution time is a high outlier for their type."""
    return service.find_resolution_time_outliers(
        materialize(
            enriched(spark, folder, "complaint_type", "agency_code", *OUTCOME_COLUMNS)
        )
    )


def resolution_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a survival curve per category: the share of complaints still unresolved after N days.

    Unlike a median over closed complaints, this accounts for those that are still open (right-censored).
    """
    return service.compute_survival_curves(described(spark, folder, *OUTCOME_COLUMNS))


def resolution_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Find each agency's recurring resolution description templates."""
    return service.find_resolution_templates(
        enriched(
            spark, folder, "agency_code", "resolution_description", *OUTCOME_COLUMNS
        )
    )


def status_at_week_start(spark: SparkSession, folder: str) -> DataFrame:
    """Count each agency's complaints by status at the start of every week.

    Counts are point-in-time: they come from the history and reflect what was known then, not the current state.
    """
    bronze = Inputs(spark, folder).bronze
    return lifecycle.compute_weekly_caseload(replay_history(bronze), bronze)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize status transitions and the time spent in the previous status.

    Shows which statuses are bottlenecks.
    """
    return lifecycle.compute_status_transitions(
        replay_history(Inputs(spark, folder).bronze)
    )


def agency_reassignments(spark: SparkSession, folder: str) -> DataFrame:
    """Count reassignments between agencies and how many return a complaint to an earlier agency.

    Frequent reassignments indicate that complaints are misrouted when they are filed.
    """
    return lifecycle.handovers(replay_history(Inputs(spark, folder).bronze))


def agency_holding_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long active complaints were assigned to each agency, including those later reassigned."""
    return lifecycle.compute_agency_holding_times(
        replay_history(Inputs(spark, folder).bronze), AS_OF
    )


def reopened_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Find complaints that were closed and later reopened.

    Reopenings aren't visible in the current state, so they inflate the resolution rate.
    """
    return lifecycle.reopenings(replay_history(Inputs(spark, folder).bronze))


def repeat_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses with repeated complaints, with their longest streak and peak volume.

    A long streak suggests a persistent cause; a high peak suggests a single event reported by many people.
    """
    return addresses.find_persistent_addresses(
        materialize(staged(spark, folder, "incident_address", "complaint_type"))
    )


def recurrence_after_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Match each resolved complaint to the next one with the same type and address.

    A new complaint within 30 days of closure suggests that the fix didn't last.
    """
    return addresses.find_recurring_complaints(
        materialize(
            enriched(
                spark, folder, "incident_address", "complaint_type", *OUTCOME_COLUMNS
            )
        )
    )


def grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Count complaints per grid cell for a heat map."""
    return spatial.build_heat_map(
        described(spark, folder, *OUTCOME_COLUMNS, *COORDINATE_COLUMNS)
    )


def incident_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each complaint to an incident cluster.

    Many people may report the same incident, so complaints of the same type are clustered by location and time.
    """
    return spatial.cluster_incidents(
        materialize(staged(spark, folder, "complaint_type", *COORDINATE_COLUMNS))
    )


def hotspot_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find regions of adjacent high-volume grid cells for each category.

    A cell is high-volume if its count exceeds the median for its category, so rare categories have hotspots too.
    """
    return spatial.find_hotspots(described(spark, folder, *COORDINATE_COLUMNS))
