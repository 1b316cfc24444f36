"""Queries for the silver and gold models and the SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from civicmill.models.enriched import enrich
from civicmill.models.history import get_latest_raw_states
from civicmill.models.schemas import FACT_SCHEMA, SUMMARY_SCHEMA
from civicmill.models.staging import flatten, stage
from civicmill.plans.gold import (
    build_borough_dimension,
    build_star,
    build_type_dimension,
    validate_and_publish,
)
from civicmill.plans.silver import backfill_history, snapshot_history, stored_history
from civicmill.quality.declared import DeclaredSchema
from civicmill.queries.common import (
    AS_OF,
    MONTHLY_RUNS,
    staged,
    summary,
    create_warehouse_from_inputs,
)
from civicmill.sources.inputs import Inputs
from civicmill.sources.warehouse import FACT, SUMMARY, Warehouse


def _build_incremental_fact(
    inputs: Inputs, schemas: Sequence[DeclaredSchema]
) -> DataFrame:
    warehouse = create_warehouse_from_inputs(inputs)
    for (run_at, load_cutoff), schema in zip(
        MONTHLY_RUNS.items(), schemas, strict=True
    ):
        build_star(warehouse, run_at, load_cutoff, schema=schema)
    return warehouse.read(FACT)


def flatten_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every bronze row into typed columns.

    Nothing is cleaned or dropped, so use this to inspect what the source sent.
    """
    return flatten(Inputs(spark, folder).bronze)


def stage_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and deduplicate complaints, keeping the latest record for each id.

    The source redelivers complaints. Downstream models rely on this grain of one row per id.
    """
    return stage(Inputs(spark, folder).bronze)


def enrich_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Add calendar fields, response times, flags and age to staged complaints.

    The resolved, open and age rules are defined once in this model, so that all reports agree.
    """
    return enrich(stage(Inputs(spark, folder).bronze), AS_OF)


def dim_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the borough dimension.

    It holds the observed boroughs with their lookup attributes, plus an Unknown member for complaints without one.
    """
    lookup = Inputs(spark, folder).boroughs
    return build_borough_dimension(
        Warehouse.scratch(spark), staged(spark, folder, "borough"), lookup, AS_OF
    )


def dim_complaint_type(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the complaint-type dimension.

    A type missing from the lookup still gets a row, with category Other, so no complaint is dropped from reports.
    """
    lookup = Inputs(spark, folder).types
    return build_type_dimension(
        Warehouse.scratch(spark), staged(spark, folder, "complaint_type"), lookup, AS_OF
    )


def fact_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store both dimensions and then the fact table, from all of bronze.

    One row per complaint. Use this for the initial build or to correct drift from incremental merges.
    """
    return build_star(
        create_warehouse_from_inputs(Inputs(spark, folder)), AS_OF, full_refresh=True
    )


def fact_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after three monthly runs, each upserting only rows loaded since the previous run."""
    return _build_incremental_fact(Inputs(spark, folder), [FACT_SCHEMA] * 3)


def fact_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after three monthly runs that add one column to its schema and then drop another.

    Neither change needs a rebuild: existing rows are null in the added column and keep their values in the dropped one.
    """
    leading_columns = ("complaint_id", "status")
    audit_columns = ("extracted_at", "fct_loaded_at")
    schemas = [
        FACT_SCHEMA.only(*leading_columns, "incident_zip", *audit_columns),
        FACT_SCHEMA.only(
            *leading_columns, "incident_zip", *audit_columns, "submission_channel"
        ),
        FACT_SCHEMA.only(*leading_columns, *audit_columns, "submission_channel"),
    ]
    return _build_incremental_fact(Inputs(spark, folder), schemas)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the dashboard table.

    One row per created date, borough and category, so that a dashboard never has to scan the fact table.
    """
    return validate_and_publish(
        Warehouse.scratch(spark).table(SUMMARY), summary(spark, folder), SUMMARY_SCHEMA
    )


def latest_raw_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uncleaned tracked columns of each complaint's latest record.

    History snapshots use this to detect changes. It bypasses cleaning, so a new rule can't create spurious versions.
    """
    return get_latest_raw_states(Inputs(spark, folder).bronze)


def history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history table after three monthly snapshots.

    One row per version of a complaint's status, closure, resolution and agency, which the source itself overwrites.
    """
    warehouse = create_warehouse_from_inputs(Inputs(spark, folder))
    for run_at, load_cutoff in MONTHLY_RUNS.items():
        snapshot_history(warehouse, run_at, load_cutoff)
    return stored_history(warehouse)


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the history table as if a snapshot had followed every load.

    This initialises the history of a new warehouse. Later snapshots continue from it.
    """
    return backfill_history(create_warehouse_from_inputs(Inputs(spark, folder)))
