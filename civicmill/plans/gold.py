"""Build the gold tables. Each is published only if it matches its declared columns, types and not-null constraints."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from civicmill.models.enriched import enrich
from civicmill.models.schemas import (
    DIM_BOROUGH_SCHEMA,
    DIM_TYPE_SCHEMA,
    FACT_SCHEMA,
    SUMMARY_SCHEMA,
)
from civicmill.models.star import (
    Dimensions,
    Lookups,
    borough_dimension,
    build_fact_rows,
    join_dimensions,
    type_dimension,
)
from civicmill.models.summary import aggregate_daily_summary
from civicmill.operators.merge import Upsert, filter_above_high_water_mark
from civicmill.plans.increments import ALL_LOADS
from civicmill.plans.lookups import load_lookup_files, stored_lookups
from civicmill.plans.silver import refresh_staging, read_staging
from civicmill.quality.declared import DeclaredSchema, SchemaViolation
from civicmill.runtime.session import run_in_parallel
from civicmill.sources.table import CommitMetadata, Table
from civicmill.sources.warehouse import DIM_BOROUGH, DIM_TYPE, FACT, SUMMARY, Warehouse


def validate_and_publish(
    table: Table,
    df: DataFrame,
    schema: DeclaredSchema,
    partitions: Collection[str] | None = None,
    notes: CommitMetadata | None = None,
    gather: bool = True,
) -> DataFrame:
    """Overwrite the table or the given partitions and return the table. A schema violation raises and leaves it unchanged."""
    with schema.enforced(df) as validated_df:
        table.replace(validated_df, partitions, notes, gather)
    return table.read()


def build_borough_dimension(
    warehouse: Warehouse, staged: DataFrame, lookup: DataFrame, as_of: datetime
) -> DataFrame:
    return validate_and_publish(
        warehouse.table(DIM_BOROUGH),
        borough_dimension(staged, lookup, as_of),
        DIM_BOROUGH_SCHEMA,
    )


def build_type_dimension(
    warehouse: Warehouse, staged: DataFrame, lookup: DataFrame, as_of: datetime
) -> DataFrame:
    return validate_and_publish(
        warehouse.table(DIM_TYPE),
        type_dimension(staged, lookup, as_of),
        DIM_TYPE_SCHEMA,
    )


def build_dimensions(
    warehouse: Warehouse, staged: DataFrame, lookups: Lookups, as_of: datetime
) -> Dimensions:
    """Fully rebuild both dimension tables."""
    build_boroughs = partial(
        build_borough_dimension, warehouse, staged, lookups.boroughs, as_of
    )
    build_types = partial(build_type_dimension, warehouse, staged, lookups.types, as_of)
    return Dimensions(*run_in_parallel(warehouse.spark, build_boroughs, build_types))


def read_dimensions(warehouse: Warehouse) -> Dimensions:
    return Dimensions(warehouse.read(DIM_BOROUGH), warehouse.read(DIM_TYPE))


def build_fact(
    warehouse: Warehouse,
    enriched_df: DataFrame,
    as_of: datetime,
    full_refresh: bool = False,
    schema: DeclaredSchema = FACT_SCHEMA,
) -> DataFrame:
    """Upsert the complaints loaded after the fact table's high-water mark and return the merged rows.

    Nothing is deleted, and unaffected rows keep the age computed when they were merged. ``schema`` may add or
    drop columns between runs. A ``full_refresh`` overwrites the entire fact table.
    """
    table = warehouse.table(FACT)
    fact_df = build_fact_rows(enriched_df, read_dimensions(warehouse), as_of, schema)
    # The staging table is partitioned by creation date, and so is the fact table when it has created_at.
    is_copartitioned = "created_at" in schema.columns
    if full_refresh or not table.exists:
        return validate_and_publish(table, fact_df, schema, gather=not is_copartitioned)
    delta_df = filter_above_high_water_mark(fact_df, table.read(), "extracted_at")
    with schema.enforced(delta_df) as validated_df:
        table.merge(validated_df, Upsert(["complaint_id"]), in_place=is_copartitioned)
    return delta_df


def build_summary(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Rebuild the dashboard table from the stored fact and dimension tables."""
    joined_df = join_dimensions(warehouse.read(FACT), read_dimensions(warehouse))
    return validate_and_publish(
        warehouse.table(SUMMARY),
        aggregate_daily_summary(joined_df, as_of),
        SUMMARY_SCHEMA,
    )


def build_star(
    warehouse: Warehouse,
    as_of: datetime,
    through: datetime = ALL_LOADS,
    full_refresh: bool = False,
    schema: DeclaredSchema = FACT_SCHEMA,
) -> DataFrame:
    """Refresh staging, both dimensions and the fact table without data quality checks. Returns the merged rows."""
    with warehouse.exclusive("build"):
        refresh_staging(warehouse, through, full_refresh)
        staged = read_staging(warehouse)
        build_dimensions(warehouse, staged, stored_lookups(warehouse), as_of)
        return build_fact(warehouse, enrich(staged, as_of), as_of, full_refresh, schema)


def apply_lookup_edits(
    warehouse: Warehouse, files_df: DataFrame, as_of: datetime
) -> dict[str, str]:
    """Load edited lookups and, if the fact table exists, rebuild the dimensions and the summary from them.

    Dimension keys derive from names alone, so the fact table stays valid and is not rewritten. Returns each file's outcome.
    """
    with warehouse.exclusive("build"):
        outcomes = load_lookup_files(warehouse, files_df)
        if warehouse.table(FACT).exists:
            # Staging may be ahead of gold after a failed check, so reuse the published dimension members.
            boroughs_df, types_df = read_dimensions(warehouse)
            members_df = boroughs_df.selectExpr("borough_name AS borough").unionByName(
                types_df, allowMissingColumns=True
            )
            build_dimensions(warehouse, members_df, stored_lookups(warehouse), as_of)
            build_summary(warehouse, as_of)
    return outcomes


def classify_merge_changes(
    merged_df: DataFrame, previous_fact_df: DataFrame
) -> DataFrame:
    """Label each merged row as an insert or an update, and add its previous status."""
    existing_df = previous_fact_df.selectExpr(
        "complaint_id", "'update' AS change_type", "status AS previous_status"
    )
    return merged_df.join(existing_df, "complaint_id", "left").fillna(
        {"change_type": "insert"}
    )


def publish_if_conforming(
    table: Table, candidate_df: DataFrame, schema: DeclaredSchema
) -> DataFrame:
    """Publish a candidate only if it conforms to ``schema``. Returns per-column validation results with ``is_published``."""
    try:
        candidate_df, is_published = (
            validate_and_publish(table, candidate_df, schema),
            True,
        )
    except SchemaViolation:
        is_published = False
    return schema.review(candidate_df).withColumn("is_published", lit(is_published))
