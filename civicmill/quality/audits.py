"""Audit reports that identify the rows failing a check or measure the drift between two builds."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    struct,
    when,
)

from civicmill.functions.temporal import parse_timestamp
from civicmill.functions.text import literal
from civicmill.models.staging import (
    clean_records,
    clean_column_expr,
    get_version_order_columns,
    with_raw_columns,
)
from civicmill.models.star import BOROUGH, COMPLAINT_TYPE, Dimensions, Lookups
from civicmill.models.summary import SUMMARY_GRAIN
from civicmill.models.vocabulary import DOCUMENTED_STATUSES
from civicmill.operators.joins import join_lookup
from civicmill.operators.latest import flag_latest
from civicmill.operators.spelling import fuzzy_match_names
from civicmill.quality.suites import CONSISTENCY_RULES

# Columns that should not change after a complaint is filed. History doesn't track them, but reports group by them.
FILING_COLUMNS = (
    "created_at",
    "complaint_type",
    "borough",
    "incident_address",
    "submission_channel",
)


def find_duplicate_ids(bronze_df: DataFrame) -> DataFrame:
    """Return duplicate ids in bronze, with counts of their files, files with duplicates, and distinct payloads.

    Payloads are compared by SHA-256 hash to avoid shuffling the raw text.
    """
    records_df = (
        with_raw_columns(bronze_df, ["complaint_id"])
        .filter("complaint_id IS NOT NULL")
        .selectExpr(
            f"{clean_column_expr('complaint_id')} AS complaint_id",
            "extracted_at",
            "stack(2, true, cast(filename AS binary), false, unhex(sha2(raw_data, 256))) AS (is_file, value)",
        )
    )
    return (
        records_df.groupBy("complaint_id", "is_file", "value")
        .agg(
            count("*").alias("copies"),
            F.min("extracted_at").alias("first"),
            F.max("extracted_at").alias("last"),
        )
        .groupBy("complaint_id")
        .agg(
            expr("sum(if(is_file, copies, 0)) AS records"),
            expr("count_if(is_file) AS files"),
            expr("count_if(is_file AND copies > 1) AS files_with_repeats"),
            expr("count_if(NOT is_file) AS payloads"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
        .filter("records > 1")
    )


def find_inconsistent_columns(bronze_df: DataFrame) -> DataFrame:
    """For each filing column, count the redelivered complaints with conflicting or intermittently null values.

    These changes silently move complaints between report groups. A high count suggests history should track the column.
    """
    check_exprs = [
        f"""struct({literal(column)} AS column_name, min({column}) != max({column}) AS disagrees,
                   count({column}) NOT IN (0, count(*)) AS has_gaps)"""
        for column in FILING_COLUMNS
    ]
    return (
        clean_records(bronze_df, ["complaint_id", *FILING_COLUMNS])
        .filter("complaint_id IS NOT NULL")
        .groupBy("complaint_id")
        .agg(
            count("*").alias("records"),
            array(*map(expr, check_exprs)).alias("findings"),
        )
        .filter("records > 1")
        .select(inline("findings"))
        .groupBy("column_name")
        .agg(
            count("*").alias("redelivered"),
            count_if("disagrees").alias("disagreeing"),
            count_if("has_gaps").alias("sometimes_missing"),
        )
    )


def find_rejected_records(bronze_df: DataFrame) -> DataFrame:
    """Return every bronze row that staging drops, with its payload and rejection ``reason``."""
    records_df = with_raw_columns(bronze_df, ["complaint_id", "created_at"]).selectExpr(
        *bronze_df.columns,
        f"{clean_column_expr('complaint_id')} AS complaint_id",
        "created_at AS created_text",
    )
    reason_expr = f"""CASE WHEN complaint_id IS NULL THEN 'missing_id'
                      WHEN NOT is_latest THEN 'superseded'
                      WHEN {parse_timestamp("created_text")} IS NULL THEN 'bad_created_at' END"""
    return (
        flag_latest(
            records_df,
            ["complaint_id"],
            get_version_order_columns(bronze_df.columns),
            "is_latest",
        )
        .selectExpr(
            "complaint_id",
            f"{reason_expr} AS reason",
            "created_text",
            "filename AS source_filename",
            "extracted_at",
            "source_relation",
            "raw_data",
        )
        .filter("reason IS NOT NULL")
    )


def _get_lookup_values(lookups: Lookups) -> DataFrame:
    boroughs_df = lookups.boroughs.selectExpr(
        "'borough' AS column_name", "borough_name AS name"
    )
    return boroughs_df.union(
        lookups.types.selectExpr("'complaint_type'", "complaint_type")
    )


def find_unlisted_values(staged_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return boroughs, complaint types and statuses missing from the reference data, for maintainers to add."""
    undocumented_status = when(~col("status").isin(*DOCUMENTED_STATUSES), col("status"))
    return (
        staged_df.withColumn("status", undocumented_status)
        .unpivot(
            ["complaint_id", "created_at"],
            ["borough", "complaint_type", "status"],
            "column_name",
            "bad_value",
        )
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(
            count("*").alias("complaints"),
            F.min("created_at").alias("first_created_at"),
            F.min("complaint_id").alias("example_id"),
        )
        .join(
            _get_lookup_values(lookups).toDF("column_name", "bad_value"),
            ["column_name", "bad_value"],
            "left_anti",
        )
    )


def find_likely_misspellings(
    staged_df: DataFrame, lookups: Lookups, max_edits: int = 2
) -> DataFrame:
    """Return unlisted boroughs and types within ``max_edits`` of a lookup value, with the closest as ``suggestion``.

    A single misspelt borough fails the build, and should be fixed at the source rather than added to the lookup.
    """
    unlisted_df = find_unlisted_values(staged_df, lookups).selectExpr(
        "column_name", "bad_value AS text", "complaints"
    )
    return (
        fuzzy_match_names(
            unlisted_df, _get_lookup_values(lookups), ["column_name"], max_edits
        )
        .groupBy("column_name", "text", "complaints")
        .agg(F.min(struct("edits", "name")).alias("nearest"))
        .selectExpr(
            "column_name",
            "text AS bad_value",
            "complaints",
            "nearest.name AS suggestion",
            "nearest.edits",
        )
    )


def find_invariant_violations(enriched_df: DataFrame) -> DataFrame:
    """Return one row for each date or status rule that a complaint violates."""
    rules = {**CONSISTENCY_RULES, "not_in_future": "days_since_created >= 0"}
    violations_sql = ", ".join(
        f"if(NOT ({condition}), {literal(rule)}, NULL)"
        for rule, condition in rules.items()
    )
    return enriched_df.selectExpr(
        "complaint_id",
        f"explode(array({violations_sql})) AS rule",
        "status",
        "created_at",
        "closed_at",
        "source_filename",
    ).filter("rule IS NOT NULL")


def find_zip_borough_conflicts(staged_df: DataFrame) -> DataFrame:
    """Return ZIP code and borough pairs that conflict with the ZIP code's majority borough, ``usual_borough``.

    Single-column checks miss these conflicts because each value is valid on its own.
    """
    pair_counts_df = (
        staged_df.filter("incident_zip IS NOT NULL AND borough IS NOT NULL")
        .groupBy("incident_zip", "borough")
        .count()
    )
    zip_stats_df = pair_counts_df.groupBy("incident_zip").agg(
        F.max(struct("count", "borough")).alias("usual"), F.sum("count").alias("total")
    )
    return (
        pair_counts_df.join(zip_stats_df, "incident_zip")
        .filter("usual.count * 2 > total AND borough != usual.borough")
        .selectExpr(
            "incident_zip",
            "borough",
            "count AS complaints",
            "usual.borough AS usual_borough",
            "usual.count / total AS usual_share",
        )
    )


def find_orphan_facts(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return fact rows whose foreign key has no matching dimension row.

    Orphans can occur because dimensions are rebuilt while fact rows are never deleted.
    """
    dimensions_by_key = {
        BOROUGH.key: dimensions.boroughs,
        COMPLAINT_TYPE.key: dimensions.types,
    }
    orphan_dfs = [
        join_lookup(
            fact_df.select("complaint_id", key, "fct_loaded_at"),
            dimension_df.select(key),
            key,
            "left_anti",
        ).selectExpr(
            "complaint_id",
            f"{literal(key)} AS column_name",
            f"{key} AS missing_key",
            "fct_loaded_at",
        )
        for key, dimension_df in dimensions_by_key.items()
    ]
    return reduce(DataFrame.union, orphan_dfs)


def reconcile_fact(incremental_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Compare the incrementally merged fact table with a full rebuild, by creation month.

    Age columns are computed at merge time and go stale, so they are reported separately from data mismatches.
    """
    age_columns = ("complaint_age_bucket", "days_since_created")
    content_struct = struct(
        *(
            column
            for column in rebuilt_df.columns
            if column not in (*age_columns, "fct_loaded_at")
        )
    )
    comparison_columns = [
        "complaint_id",
        "created_month",
        *age_columns,
        content_struct.alias("content"),
    ]
    finding_expr = """CASE WHEN new.content IS NULL THEN 'only_incremental'
                      WHEN old.content IS NULL THEN 'only_full'
                      WHEN old.content != new.content THEN 'values_differ'
                      WHEN old.complaint_age_bucket IS DISTINCT FROM new.complaint_age_bucket THEN 'bucket_stale'
                      WHEN old.days_since_created IS DISTINCT FROM new.days_since_created THEN 'age_stale'
                      ELSE 'equal' END"""
    return (
        incremental_df.select(comparison_columns)
        .alias("old")
        .join(
            rebuilt_df.select(comparison_columns).alias("new"), "complaint_id", "full"
        )
        .selectExpr(
            "coalesce(new.created_month, old.created_month) AS created_month",
            f"{finding_expr} AS finding",
        )
        .groupBy("created_month", "finding")
        .agg(count("*").alias("complaints"))
    )


def find_restatements(
    old_df: DataFrame, new_df: DataFrame, published_before: date
) -> DataFrame:
    """Return the summary groups that were added, removed or changed for dates that were already published."""
    metrics = {
        "total": "total_complaints",
        "resolved": "resolved_complaints",
        "median_hours": "median_response_hours",
    }

    def select_published_metrics(summary_df: DataFrame, prefix: str) -> DataFrame:
        metric_exprs = (
            f"{column} AS {prefix}_{name}" for name, column in metrics.items()
        )
        return summary_df.filter(
            f"created_date < DATE '{published_before}'"
        ).selectExpr(*SUMMARY_GRAIN, *metric_exprs)

    change_expr = "CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        select_published_metrics(old_df, "old")
        .join(select_published_metrics(new_df, "new"), list(SUMMARY_GRAIN), "full")
        .filter(
            " OR ".join(f"old_{name} IS DISTINCT FROM new_{name}" for name in metrics)
        )
        .selectExpr(
            *SUMMARY_GRAIN,
            f"{change_expr} AS change_type",
            *(f"{prefix}_{name}" for name in metrics for prefix in ("old", "new")),
        )
    )
