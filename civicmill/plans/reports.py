"""Registry of reports over a built warehouse. Only the reports on bronze need to parse raw records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from civicmill.analytics import (
    addresses,
    dashboard,
    demand,
    lifecycle,
    service,
    sketches,
    spatial,
)
from civicmill.learning.forecast import forecast_volume
from civicmill.learning.themes import extract_resolution_themes
from civicmill.learning.zones import assign_crew_zones
from civicmill.models.star import build_fact_with_derived_keys
from civicmill.plans.stored import StoredModels
from civicmill.quality import audits, loads, profile
from civicmill.sources.warehouse import Warehouse

REPORTS: dict[str, Callable[[StoredModels], DataFrame]] = {
    "complaints_per_capita": lambda models: demand.compute_per_capita_rates(
        models.described, models.dim_borough
    ),
    "median_response_by_category": lambda models: service.compute_category_medians(
        models.described
    ),
    "monthly_trend": lambda models: dashboard.compute_monthly_totals(
        models.daily_summary
    ),
    "dashboard_metrics": lambda models: dashboard.compute_volume_breakdowns(
        models.daily_summary
    ),
    "daily_trend_spikes": lambda models: dashboard.detect_volume_spikes(
        models.daily_summary
    ),
    "hour_weekday_profile": lambda models: demand.compute_hour_of_week_volume(
        models.described
    ),
    "channel_mix": lambda models: demand.compute_channel_shares(models.fact),
    "top_types_by_board": lambda models: demand.rank_top_complaint_types(
        models.stage_complaints
    ),
    "forecast_daily_volume": lambda models: forecast_volume(
        models.described, models.as_of.date()
    ),
    "agency_scorecard": lambda models: service.build_agency_scorecard(models.fact),
    "borough_service_gap": lambda models: service.compute_lateness_by_borough(
        models.enrich_complaints
    ),
    "backlog_ageing": lambda models: service.bucket_open_complaints_by_age(
        models.described_now
    ),
    "backlog_daily": lambda models: service.compute_daily_backlog(
        models.enrich_complaints, models.as_of.date()
    ),
    "slow_outliers": lambda models: service.find_resolution_time_outliers(
        models.enrich_complaints
    ),
    "resolution_curve": lambda models: service.compute_survival_curves(
        models.described_now
    ),
    "resolution_templates": lambda models: service.find_resolution_templates(
        models.fact
    ),
    "resolution_themes": lambda models: extract_resolution_themes(
        models.enrich_complaints
    ),
    "status_at_week_start": lambda models: lifecycle.compute_weekly_caseload(
        models.history, models.complaints_raw
    ),
    "status_transitions": lambda models: lifecycle.compute_status_transitions(
        models.history
    ),
    "agency_reassignments": lambda models: lifecycle.handovers(models.history),
    "agency_holding_time": lambda models: lifecycle.compute_agency_holding_times(
        models.history, models.as_of
    ),
    "reopened_complaints": lambda models: lifecycle.reopenings(models.history),
    "repeat_addresses": lambda models: addresses.find_persistent_addresses(
        models.stage_complaints
    ),
    "recurrence_after_closure": lambda models: addresses.find_recurring_complaints(
        models.enrich_complaints
    ),
    "grid_density": lambda models: spatial.build_heat_map(models.described),
    "hotspot_regions": lambda models: spatial.find_hotspots(models.described),
    "incident_clusters": lambda models: spatial.cluster_incidents(
        models.stage_complaints
    ),
    "service_zones": lambda models: assign_crew_zones(models.fact),
    "load_report": lambda models: loads.summarize_loads(models.complaints_raw),
    "load_change_counts": lambda models: loads.count_changes_per_load(
        models.complaints_raw
    ),
    "arrival_delay": lambda models: loads.compute_arrival_delays(models.complaints_raw),
    "days_to_refetch": lambda models: loads.find_stale_backlog(
        models.enrich_complaints, models.as_of
    ),
    "payload_key_drift": lambda models: profile.profile_schema_drift(
        models.complaints_raw
    ),
    "cleaning_losses": lambda models: profile.profile_cleaning_effects(
        models.complaints_raw
    ),
    "repeated_ids": lambda models: audits.find_duplicate_ids(models.complaints_raw),
    "untracked_changes": lambda models: audits.find_inconsistent_columns(
        models.complaints_raw
    ),
    "approx_heavy_addresses": lambda models: sketches.find_heavy_hitter_addresses(
        models.complaints_raw
    ),
    "unaccepted_values": lambda models: audits.find_unlisted_values(
        models.stage_complaints, models.lookups
    ),
    "spelling_suggestions": lambda models: audits.find_likely_misspellings(
        models.stage_complaints, models.lookups
    ),
    "invariant_violations": lambda models: audits.find_invariant_violations(
        models.enrich_complaints
    ),
    "zip_borough_conflicts": lambda models: audits.find_zip_borough_conflicts(
        models.stage_complaints
    ),
    "orphan_facts": lambda models: audits.find_orphan_facts(
        models.fact, models.dimensions
    ),
    "fact_reconciliation": lambda models: audits.reconcile_fact(
        models.fact,
        build_fact_with_derived_keys(models.enrich_complaints, models.as_of),
    ),
}


def report(warehouse: Warehouse, name: str, as_of: datetime) -> DataFrame:
    """Build the named report from `REPORTS`, computing ages relative to ``as_of``."""
    return REPORTS[name](StoredModels(warehouse, as_of))
