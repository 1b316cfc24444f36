"""Data quality checks and supporting audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from civicmill.functions.temporal import timestamp_literal
from civicmill.models.enriched import enrich
from civicmill.models.runs import merged_fact, staged_versions
from civicmill.models.schemas import FACT_SCHEMA
from civicmill.models.staging import PAYLOAD_KEYS, flatten
from civicmill.models.star import (
    Dimensions,
    denormalize_complaints,
    build_fact_rows,
    build_fact_with_derived_keys,
    join_dimensions,
)
from civicmill.models.summary import SUMMARY_INPUTS, aggregate_daily_summary
from civicmill.plans.gold import (
    build_dimensions,
    build_star,
    build_summary,
    publish_if_conforming,
)
from civicmill.plans.silver import refresh_staging, read_staging
from civicmill.plans.stored import StoredModels
from civicmill.plans.upkeep import quarantine_rejects
from civicmill.quality import audits, loads
from civicmill.quality.checks import Models, failing_values, run_checks
from civicmill.quality.profile import profile_cleaning_effects, profile_schema_drift
from civicmill.quality.suites import (
    enriched_checks,
    gold_checks,
    layer_checks,
    staging_checks,
)
from civicmill.queries.common import (
    AS_OF,
    MONTHLY_RUNS,
    OUTCOME_COLUMNS,
    COORDINATE_COLUMNS,
    RUN_TIMESTAMPS,
    enriched,
    staged,
    create_warehouse_from_inputs,
)
from civicmill.runtime.scratch import materialize
from civicmill.sources.inputs import Inputs
from civicmill.sources.warehouse import FACT, Warehouse


def _stage_monthly_runs(inputs: Inputs, *columns: str) -> DataFrame:
    """Return the staged versions of the three monthly runs, materialized because every audit rereads them."""
    return materialize(staged_versions(inputs.bronze, RUN_TIMESTAMPS, columns))


def _build_scratch_dimensions(inputs: Inputs, complaints: DataFrame) -> Dimensions:
    return build_dimensions(
        Warehouse.scratch(inputs.spark), complaints, inputs.lookups, AS_OF
    )


def _get_source_models(inputs: Inputs) -> Models:
    return {
        "complaints_raw": inputs.bronze,
        "borough_lookup": inputs.boroughs,
        "complaint_type_lookup": inputs.types,
    }


def _build_monthly_run_models(inputs: Inputs) -> Models:
    versions = _stage_monthly_runs(inputs, *SUMMARY_INPUTS, *COORDINATE_COLUMNS)
    complaints = versions.filter("is_staged")
    fact = merged_fact(versions)
    dimensions = _build_scratch_dimensions(inputs, complaints)
    return {
        **_get_source_models(inputs),
        "stage_complaints": complaints,
        "enrich_complaints": enrich(complaints, AS_OF),
        "dim_borough": dimensions.boroughs,
        "dim_complaint_type": dimensions.types,
        "fact": fact,
        "daily_summary": aggregate_daily_summary(
            join_dimensions(fact, dimensions), AS_OF
        ),
    }


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run all data quality checks after three monthly runs. Use `has_errors` to decide whether to alert."""
    return run_checks(layer_checks(), _build_monthly_run_models(Inputs(spark, folder)))


def check_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failing values and their row counts for each failed check in `quality_report`."""
    return failing_values(
        layer_checks(), _build_monthly_run_models(Inputs(spark, folder))
    )


def check_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Run the data quality checks on bronze, the lookups and staging."""
    complaints = staged(spark, folder, "borough", "status")
    return run_checks(
        staging_checks(),
        {**_get_source_models(Inputs(spark, folder)), "stage_complaints": complaints},
    )


def check_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Run the data quality checks on the enriched complaints."""
    return run_checks(
        enriched_checks(),
        {
            "enrich_complaints": enriched(
                spark, folder, "borough", *OUTCOME_COLUMNS, *COORDINATE_COLUMNS
            )
        },
    )


def check_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the data quality checks on the dimensions, merged fact table and summary after three monthly runs.

    The runs are executed rather than simulated, and the persisted tables are checked to catch merge bugs.
    """
    warehouse = create_warehouse_from_inputs(Inputs(spark, folder))
    checks = gold_checks()
    for run_at, cutoff in MONTHLY_RUNS.items():
        build_star(warehouse, run_at, cutoff)
    build_summary(warehouse, AS_OF)
    return run_checks(checks, StoredModels(warehouse, AS_OF).needed_by(checks))


def enforce_fact_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Validate three candidates against the fact schema, publish the valid one, and return per-column results.

    Consumers rely on the column names, types and nullability, so a build that breaks them must not replace the table.
    """
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse_from_inputs(inputs)
    refresh_staging(warehouse)
    complaints = enrich(read_staging(warehouse), AS_OF)
    dimensions = build_dimensions(warehouse, complaints, inputs.lookups, AS_OF)
    candidates = {
        "flatten_complaints": flatten(inputs.bronze),
        "enrich_complaints": complaints,
        "fact_full_refresh": build_fact_rows(complaints, dimensions, AS_OF),
    }
    validation_results = [
        publish_if_conforming(warehouse.table(FACT), df, FACT_SCHEMA).selectExpr(
            f"'{name}' AS candidate", "*"
        )
        for name, df in candidates.items()
    ]
    return reduce(DataFrame.union, validation_results)


def repeated_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate complaint ids in bronze and report whether their payloads differ.

    Duplicates across files are how the source sends updates. Duplicates within a file suggest a pagination bug.
    """
    return audits.find_duplicate_ids(Inputs(spark, folder).bronze)


def untracked_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often the source changes a complaint's filing attributes, which the history table doesn't track."""
    return audits.find_inconsistent_columns(Inputs(spark, folder).bronze)


def unaccepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged boroughs, statuses and types that are missing from the accepted values or lookups.

    Each value comes with a complaint count and an example for the lookup maintainers to review.
    """
    complaints = staged(spark, folder, "borough", "complaint_type", "status")
    return audits.find_unlisted_values(complaints, Inputs(spark, folder).lookups)


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest lookup value for unlisted boroughs and types that look like misspellings."""
    complaints = staged(spark, folder, "borough", "complaint_type", "status")
    return audits.find_likely_misspellings(complaints, Inputs(spark, folder).lookups)


def invariant_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find complaints with inconsistent dates and status.

    The checks only count violations; this returns one row per complaint and violated rule, with its source file.
    """
    return audits.find_invariant_violations(enriched(spark, folder, *OUTCOME_COLUMNS))


def zip_borough_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find ZIP code and borough pairs that conflict with the majority borough for that ZIP code."""
    return audits.find_zip_borough_conflicts(
        staged(spark, folder, "incident_zip", "borough")
    )


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Find merged fact rows that reference a dimension member that no longer exists.

    These rows are silently dropped from every report that joins the dimension.
    """
    inputs = Inputs(spark, folder)
    versions = _stage_monthly_runs(inputs, "borough", "complaint_type")
    return audits.find_orphan_facts(
        merged_fact(versions),
        _build_scratch_dimensions(inputs, versions.filter("is_staged")),
    )


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the incrementally merged fact table against a full rebuild.

    Merged rows keep stale age values and are never deleted. The counts indicate when a full refresh is due.
    """
    versions = _stage_monthly_runs(Inputs(spark, folder), *PAYLOAD_KEYS)
    rebuilt_fact = build_fact_with_derived_keys(
        enrich(versions.filter("is_staged"), AS_OF), AS_OF
    )
    return audits.reconcile_fact(merged_fact(versions), rebuilt_fact)


def staging_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the bronze rows that staging drops and return them with their rejection reasons.

    Rejected and staged rows together account for every bronze row.
    """
    rejects = quarantine_rejects(Warehouse.scratch(spark), Inputs(spark, folder).bronze)
    return rejects.drop("source_relation", "raw_data")


def payload_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the source's payload keys and value types, and when each was first and last seen.

    Flattening ignores unknown keys and reads missing ones as null, so schema drift is not visible elsewhere.
    """
    return profile_schema_drift(Inputs(spark, folder).bronze)


def cleaning_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each column that were absent, unreadable, discarded or rewritten during staging."""
    return profile_cleaning_effects(Inputs(spark, folder).bronze)


def days_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Find creation dates with open complaints that were last extracted more than a month ago."""
    return loads.find_stale_backlog(enriched(spark, folder, *OUTCOME_COLUMNS), AS_OF)


def load_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new, changed, unchanged and outdated ids in each load.

    Mostly unchanged ids mean extraction runs too often; outdated ids mean data was loaded out of order.
    """
    return loads.count_changes_per_load(Inputs(spark, folder).bronze)


def arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Report the delay between complaint creation and first arrival in bronze, by week.

    This indicates how long to wait before treating a week's metrics as final.
    """
    return loads.compute_arrival_delays(Inputs(spark, folder).bronze)


def summary_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find dashboard metrics from the previous monthly run that late-arriving or updated records have changed.

    This explains why a number reported last month no longer matches the dashboard.
    """
    inputs = Inputs(spark, folder)
    published_at = RUN_TIMESTAMPS[-2]
    versions = materialize(
        staged_versions(inputs.bronze, [published_at, AS_OF], SUMMARY_INPUTS)
    )
    complaints = denormalize_complaints(enrich(versions, AS_OF), inputs.types)
    previous_summary = aggregate_daily_summary(
        complaints.filter(f"run_at = {timestamp_literal(published_at)}"), published_at
    )
    current_summary = aggregate_daily_summary(complaints.filter("is_staged"), AS_OF)
    return audits.find_restatements(
        previous_summary, current_summary, published_at.date()
    )
