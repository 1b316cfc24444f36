"""Queries for ingesting source records into bronze and reporting on ingestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civicmill.analytics.demand import paginate_latest_complaints
from civicmill.models.staging import extract_payload_fields
from civicmill.plans.ingest import extract, ingest, load_new_files
from civicmill.plans.lookups import load_lookup_files, stored_lookups
from civicmill.plans.upkeep import compact
from civicmill.quality.extraction import compute_source_reliability, compute_run_overlap
from civicmill.quality.loads import freshness, summarize_loads
from civicmill.quality.profile import profile_pages, summarize_runs
from civicmill.queries.common import (
    EXTRACTION_LOADED_AT,
    IDENTIFYING_KEYS,
    LANDING_LOADED_AT,
    restored_landing,
    staged,
    create_warehouse_from_inputs,
)
from civicmill.runtime.scratch import materialize
from civicmill.sources.inputs import Inputs
from civicmill.sources.landing import build_file_inventory, with_filename_metadata
from civicmill.sources.paged import RecordedSource, pulled_pages, resolve_page_results
from civicmill.sources.warehouse import BRONZE, PAGE_LOG, Warehouse

FRESHNESS_CHECK_TIMES = (datetime(2026, 1, 1, 6), datetime(2026, 5, 3, 6))


def fetch_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final result of every recorded page under the retry policy.

    One row per run and offset. Only timeouts and connection errors are retried; any response, even
    an error or a malformed one, is final.
    """
    return resolve_page_results(Inputs(spark, folder).attempts).drop(
        "received_at", "body"
    )


def source_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failure rate and the number of pages recovered by retries for each offset."""
    return compute_source_reliability(fetch_pages(spark, folder))


def extraction_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how many of each recorded run's complaints were already extracted by earlier runs."""
    with pulled_pages(spark, RecordedSource(Inputs(spark, folder).attempts)) as pages:
        return materialize(compute_run_overlap(pages))


def extract_and_land(spark: SparkSession, folder: str) -> DataFrame:
    """Extract, profile and land every recorded run, and return per-run totals.

    Pages are saved as files exactly as received, so bronze can be reloaded without calling the source.
    """
    warehouse = Warehouse.scratch(spark)
    source = RecordedSource(Inputs(spark, folder).attempts)
    extract(warehouse, source, warehouse.landing)
    return summarize_runs(warehouse.read(PAGE_LOG))


def ingest_api_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the recorded runs into an empty bronze table, and return each record with its source page."""
    warehouse = Warehouse.scratch(spark)
    source = RecordedSource(Inputs(spark, folder).attempts)
    ingest(warehouse, source, warehouse.landing, EXTRACTION_LOADED_AT)
    records = extract_payload_fields(
        with_filename_metadata(warehouse.read(BRONZE)), IDENTIFYING_KEYS
    )
    return records.select(
        "run_id", "page_offset", "record_index", "landed_day", *IDENTIFYING_KEYS
    )


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files that aren't in bronze yet, and return the outcome for every file.

    Each file loads atomically, and a malformed file doesn't block the others.
    """
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse_from_inputs(inputs)
    return load_new_files(
        warehouse, restored_landing(warehouse, inputs.landed_files), LANDING_LOADED_AT
    )


def load_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the lookup tables from the edited CSV files, and return the rows of both tables.

    The files are edited by hand, so a file with any validation error is rejected and its table is left unchanged.
    """
    inputs = Inputs(spark, folder)
    warehouse = create_warehouse_from_inputs(inputs)
    load_lookup_files(warehouse, inputs.read("lookup_files"))
    boroughs, types = (
        lookup.selectExpr(
            f"'{name}' AS lookup_name",
            f"{lookup.columns[0]} AS lookup_key",
            *lookup.columns[1:],
        )
        for name, lookup in zip(
            ("borough_lookup", "complaint_type_lookup"),
            stored_lookups(warehouse),
            strict=True,
        )
    )
    return boroughs.unionByName(types, allowMissingColumns=True)


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the landed files with their size, checksum and load status."""
    inputs = Inputs(spark, folder)
    return build_file_inventory(inputs.landed_files, inputs.bronze)


def page_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing fields, empty strings and duplicate ids in every delivered page.

    This exposes source data quality issues before cleaning masks them, and traces each one to its page.
    """
    return profile_pages(Inputs(spark, folder).bronze, ["filename", "extracted_at"])


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, file and reload counts for every bronze load, with the time since the previous load."""
    return summarize_loads(Inputs(spark, folder).bronze)


def most_recent_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10,000 most recent complaints in pages of 1,000.

    This is the window covered by one extraction run. Ties on creation time are broken by id.
    """
    return paginate_latest_complaints(staged(spark, folder, "status"))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report bronze freshness at each daily check.

    More than 24 hours without a load is a warning and more than 48 is an error, but neither blocks a build.
    """
    return freshness(Inputs(spark, folder).bronze, *FRESHNESS_CHECK_TIMES)


def compact_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite bronze to deduplicate reloaded records, and return before and after row counts per load day."""
    return compact(create_warehouse_from_inputs(Inputs(spark, folder)))
