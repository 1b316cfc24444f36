"""Timestamps and base DataFrames shared by the queries. Fixed timestamps make every result reproducible."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civicmill.models.enriched import enrich
from civicmill.models.staging import stage
from civicmill.models.star import denormalize_complaints
from civicmill.models.summary import SUMMARY_INPUTS, aggregate_daily_summary
from civicmill.plans.increments import ALL_LOADS
from civicmill.runtime.folders import Folder
from civicmill.sources.files import write_files
from civicmill.sources.inputs import Inputs
from civicmill.sources.warehouse import BOROUGH_LOOKUP, BRONZE, TYPE_LOOKUP, Warehouse

AS_OF = datetime(2026, 5, 1, 6)
RUN_TIMESTAMPS = (datetime(2026, 3, 1, 6), datetime(2026, 4, 1, 6), AS_OF)
# Maps each run timestamp to its inclusive load-time cutoff.
MONTHLY_RUNS = {run_at: run_at for run_at in RUN_TIMESTAMPS} | {AS_OF: ALL_LOADS}
EXTRACTION_LOADED_AT = datetime(2026, 5, 1, 5)
LANDING_LOADED_AT = datetime(2026, 5, 9, 5)
LANDING_MERGED_AT = datetime(2026, 5, 9, 6)

# Payload keys that identify the record in a bronze row.
IDENTIFYING_KEYS = ("unique_key", "created_date", "status")

# Model columns for a complaint's outcome and location.
OUTCOME_COLUMNS = ("status", "closed_at")
COORDINATE_COLUMNS = ("latitude", "longitude")


def staged(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return staged complaints with their id, creation time and the given model columns."""
    return stage(Inputs(spark, folder).bronze, columns)


def enriched(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return `staged` plus every column that can be derived from the given columns."""
    return enrich(staged(spark, folder, *columns), AS_OF)


def described(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Return `enriched` denormalized with the complaint type, category and flags."""
    return denormalize_complaints(
        enriched(spark, folder, "complaint_type", *columns), Inputs(spark, folder).types
    )


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full-refresh daily summary directly from bronze, without writing intermediate models."""
    return aggregate_daily_summary(described(spark, folder, *SUMMARY_INPUTS), AS_OF)


def create_warehouse_from_inputs(inputs: Inputs) -> Warehouse:
    """Create a scratch warehouse whose bronze and lookup tables reference the inputs without copying them."""
    warehouse = Warehouse.scratch(inputs.spark)
    for table, df in {
        BRONZE: inputs.bronze,
        BOROUGH_LOOKUP: inputs.boroughs,
        TYPE_LOOKUP: inputs.types,
    }.items():
        warehouse.table(table).adopt(
            inputs.location(table.partition("/")[2]), df.schema
        )
    return warehouse


def restored_landing(warehouse: Warehouse, files: DataFrame) -> Folder:
    """Write the archived files unchanged to the warehouse's landing folder and return that folder."""
    write_files(warehouse.landing, files)
    return warehouse.landing
