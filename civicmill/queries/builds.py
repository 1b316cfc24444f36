"""End-to-end jobs, from entry point to persisted tables."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from civicmill.models.schemas import SUMMARY_SCHEMA
from civicmill.plans.build import Build, read_build_journal
from civicmill.plans.drill import stop_after, stop_while_writing
from civicmill.plans.gold import (
    apply_lookup_edits,
    build_star,
    build_summary,
    classify_merge_changes,
)
from civicmill.plans.ingest import load_new_files
from civicmill.plans.lookups import load_lookup_files, store_lookups
from civicmill.plans.silver import backfill_history
from civicmill.plans.withdrawal import roll_back_loads
from civicmill.queries.common import (
    AS_OF,
    EXTRACTION_LOADED_AT,
    LANDING_LOADED_AT,
    LANDING_MERGED_AT,
    MONTHLY_RUNS,
    restored_landing,
    create_warehouse_from_inputs,
)
from civicmill.runtime.scratch import materialize
from civicmill.runtime.session import run_in_parallel
from civicmill.runtime.splits import small_splits
from civicmill.sources.catalog import describe_relations, describe_freshness
from civicmill.sources.inputs import Inputs
from civicmill.sources.paged import RecordedSource
from civicmill.sources.warehouse import BRONZE, FACT, SUMMARY, Warehouse
from civicmill.streaming.arrivals import source_to_dashboard

BAD_LOAD_DAYS = (date(2026, 4, 10), date(2026, 4, 16))


def _build_gold(warehouse: Warehouse) -> None:
    build_star(warehouse, AS_OF)
    build_summary(warehouse, AS_OF)


def _build_standalone_warehouse(inputs: Inputs) -> Warehouse:
    """Create a warehouse with its own copy of bronze and the lookups, and build its gold layer."""
    warehouse = Warehouse.scratch(inputs.spark)
    store_bronze = partial(warehouse.table(BRONZE).replace, inputs.bronze, gather=False)
    run_in_parallel(
        inputs.spark, store_bronze, partial(store_lookups, warehouse, inputs.lookups)
    )
    _build_gold(warehouse)
    return warehouse


def transform_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run three monthly builds with quality gates and return the status of each stage.

    A failed error-severity check skips the downstream stages, so dashboards keep their last valid data.
    """
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse_from_inputs(inputs)
    for run_at, cutoff in MONTHLY_RUNS.items():
        Build(warehouse, run_at, cutoff, inputs.lookups).run()
    return read_build_journal(warehouse).drop("checks_run")


def build_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Run three monthly builds model by model, gated on all checks, and return the status of each model.

    Bronze and the lookups are also checked, and an error skips only the models downstream of the failing one.
    """
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse_from_inputs(inputs)
    for run_at, cutoff in MONTHLY_RUNS.items():
        Build(warehouse, run_at, cutoff, inputs.lookups, by_model=True).run()
    return read_build_journal(warehouse).withColumnsRenamed(
        {"stage": "model", "stage_rows": "model_rows"}
    )


def transform_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery by interrupting and resuming two of three ungated monthly builds, and return the summary.

    One is interrupted between stages, the other after the new fact files are written but before they are published.
    """
    warehouse = create_warehouse_from_inputs(Inputs(spark, folder))
    first_build, second_build, third_build = (
        Build(warehouse, *run, gated=False) for run in MONTHLY_RUNS.items()
    )
    first_build.run()
    stop_after(second_build, "fact")
    second_build.resume()
    stop_while_writing(third_build, FACT)
    third_build.resume()
    return warehouse.read(SUMMARY)


def api_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on recorded API runs and return the stored summary, empty if a check stopped the build."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    build = Build(warehouse, AS_OF, lookups=inputs.lookups)
    source_to_dashboard(
        RecordedSource(inputs.attempts), warehouse.landing, EXTRACTION_LOADED_AT, build
    )
    table = warehouse.table(SUMMARY)
    return table.read() if table.exists else SUMMARY_SCHEMA.empty(spark)


def landing_to_fact_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily incremental load of new landing files into a built warehouse and return the merged complaints."""
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse_from_inputs(inputs)
    restore_files = partial(restored_landing, warehouse, inputs.landed_files)
    fact_before, landing = run_in_parallel(
        spark, partial(build_star, warehouse, AS_OF), restore_files
    )
    load_new_files(warehouse, landing, LANDING_LOADED_AT)
    merged = build_star(warehouse, LANDING_MERGED_AT)
    return classify_merge_changes(merged, fact_before).select(
        "complaint_id",
        "change_type",
        "previous_status",
        "status",
        "borough_sk",
        "complaint_type_sk",
        "created_at",
        "closed_at",
        "response_time_hours",
        "is_resolved",
        "days_since_created",
        "extracted_at",
    )


def lookup_edit_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold, apply the lookup edits without modifying the fact table, and return the refreshed summary."""
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse_from_inputs(inputs)
    _build_gold(warehouse)
    apply_lookup_edits(warehouse, inputs.read("lookup_files"), AS_OF)
    return warehouse.read(SUMMARY)


def publish_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold, publish all three layers to the session catalog, and describe the published relations."""
    relation_names = _build_standalone_warehouse(Inputs(spark, folder)).publish(AS_OF)
    with small_splits(spark):
        return materialize(describe_relations(spark, relation_names))


def keep_layers_current(spark: SparkSession, folder: str) -> DataFrame:
    """Publish once, then load and build, reporting the freshness of each catalog relation after each step.

    Committed writes are immediately visible through the catalog, so there is no need to republish.
    """
    inputs = Inputs(spark, folder)
    warehouse = _build_standalone_warehouse(inputs)
    relation_names = warehouse.publish(AS_OF)
    snapshots = []

    def record_freshness(step: str) -> None:
        with small_splits(spark):
            snapshots.append(
                materialize(
                    describe_freshness(spark, relation_names).selectExpr(
                        f"'{step}' AS moment", "*"
                    )
                )
            )

    record_freshness("published")
    load_new_files(
        warehouse, restored_landing(warehouse, inputs.landed_files), LANDING_LOADED_AT
    )
    record_freshness("loaded")
    load_lookup_files(warehouse, inputs.read("lookup_files"))
    build_star(warehouse, LANDING_MERGED_AT)
    build_summary(warehouse, LANDING_MERGED_AT)
    record_freshness("built")
    return reduce(DataFrame.union, snapshots)


def withdraw_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back a week of bad loads from a built warehouse and return the outcome for each affected complaint.

    Later loads are preserved, and every table ends up as if the bad loads had never been ingested.
    """
    warehouse = _build_standalone_warehouse(Inputs(spark, folder))
    backfill_history(warehouse)
    return roll_back_loads(warehouse, *BAD_LOAD_DAYS, AS_OF)
