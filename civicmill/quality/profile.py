"""Data profiling for source records. Profiles only compute counts and never drop records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, zeroifnull

from civicmill.functions.payload import outline, is_provably_string
from civicmill.functions.text import literal
from civicmill.models.staging import (
    PAYLOAD_KEYS,
    clean_column_expr,
    with_raw_columns,
    cast_columns,
)
from civicmill.operators.steps import apply_steps, alias_exprs
from civicmill.operators.unpack import parse_json_object_steps, with_member_types
from civicmill.runtime.scratch import materialize

REQUIRED_KEYS = ("unique_key", "created_date", "complaint_type", "borough")
_RECORD_COUNTERS = (*(f"missing_{key}" for key in REQUIRED_KEYS), "empty_strings")
PAGE_COUNTERS = (*_RECORD_COUNTERS, "duplicate_keys")


def _is_falsy_json(value_expr: str) -> str:
    """Return a SQL predicate matching falsy non-string JSON text: zero, false, or an empty array or object."""
    return rf"{value_expr} RLIKE r'\A(?:-?0(?:\.0+)?(?:[eE][+-]?\d+)?|false|\[\]|\{{\}})\z'"


def _is_string(key: str) -> str:
    return f"(_types IS NULL OR array_contains(_types, named_struct('key', '{key}', 'type', 'string')))"


def _is_missing(key: str) -> str:
    return f"({key} IS NULL OR {key} = '' OR (NOT {_is_string(key)} AND {_is_falsy_json(key)}))"


def _parse_for_profiling(records: DataFrame, page_columns: Sequence[str]) -> DataFrame:
    """Extract the required keys as strings. Parse ``_values`` and ``_types`` only for rows that may need them."""
    may_have_empty_strings = """_record IS NOT NULL AND contains(raw_data, '""')"""
    falsy_conditions = [_is_falsy_json(f"_record.{key}") for key in REQUIRED_KEYS]
    needs_type_check = " OR ".join(
        [*falsy_conditions, f"NOT {is_provably_string('raw_data', 'unique_key')}"]
    )
    parsed = apply_steps(
        records, parse_json_object_steps("raw_data", REQUIRED_KEYS, "_record")
    )
    return with_member_types(
        parsed, f"if({needs_type_check}, raw_data, NULL)", "_types"
    ).selectExpr(
        *page_columns,
        *(f"_record.{key}" for key in REQUIRED_KEYS),
        f"map_values(from_json(if({may_have_empty_strings}, raw_data, NULL), 'map<string, string>')) AS _values",
        "_types",
    )


def profile_pages(records: DataFrame, page_columns: Sequence[str]) -> DataFrame:
    """Count missing required keys, empty strings and duplicate ids in each page of ``raw_data``.

    Ids are compared as received: they are not trimmed, and a numeric id differs from its string form.
    """
    record_metrics = _parse_for_profiling(records, page_columns).selectExpr(
        *page_columns,
        f"if({_is_missing('unique_key')}, NULL, struct({_is_string('unique_key')}, unique_key)) AS _id",
        *(f"cast({_is_missing(key)} AS int) AS missing_{key}" for key in REQUIRED_KEYS),
        "zeroifnull(size(_values) - size(array_remove(_values, ''))) AS empty_strings",
    )
    counter_sums = [F.sum(counter).alias(counter) for counter in _RECORD_COUNTERS]
    return (
        record_metrics.groupBy(*page_columns, "_id")
        .agg(count("*").alias("records"), *counter_sums)
        .groupBy(*page_columns)
        .agg(
            F.sum("records").alias("records"),
            *counter_sums,
            expr("count_if(_id IS NOT NULL AND records > 1) AS duplicate_keys"),
        )
    )


def summarize_runs(page_log: DataFrame) -> DataFrame:
    """Aggregate records, saved files, failed pages and page counters for each extraction run."""
    return page_log.groupBy("run_id").agg(
        zeroifnull(F.sum("records")).alias("total_records"),
        count("filename").alias("files_saved"),
        count_if(col("records").isNull()).alias("failed_pages"),
        *(zeroifnull(F.sum(counter)).alias(counter) for counter in PAGE_COUNTERS),
    )


def profile_schema_drift(bronze: DataFrame) -> DataFrame:
    """Return the frequency and the first and last load time of each top-level key and JSON type.

    Records are pre-aggregated by payload outline, so only the few distinct outlines need to be parsed.
    """
    aggregations = [
        F.sum("records").alias("records"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    ]
    outlines = bronze.selectExpr(
        f"{outline('raw_data')} AS outline",
        "1 AS records",
        "extracted_at AS first_loaded_at",
        "extracted_at AS last_loaded_at",
    )
    # Append a null-key entry to every object so the same scan also yields the total object count.
    key_stats = (
        with_member_types(
            outlines.groupBy("outline").agg(*aggregations), "outline", "_types"
        )
        .selectExpr(
            "*", "inline(array_append(_types, NULL)) AS (payload_key, json_type)"
        )
        .groupBy("payload_key", "json_type")
        .agg(*aggregations)
    )
    key_stats = materialize(key_stats)
    object_count = (
        key_stats.filter("payload_key IS NULL").agg(F.sum("records")).scalar()
    )
    return key_stats.filter("payload_key IS NOT NULL").select(
        "payload_key",
        "json_type",
        "records",
        (col("records") / object_count).alias("share"),
        "first_loaded_at",
        "last_loaded_at",
        col("payload_key").isin(*PAYLOAD_KEYS.values()).alias("is_modelled"),
    )


def profile_cleaning_effects(bronze: DataFrame) -> DataFrame:
    """Count the parsing and cleaning outcomes for each modelled column across all bronze rows.

    Parsing and cleaning silently convert invalid values to null, so a source format change would
    otherwise go unnoticed. Each value is ``absent``, ``unreadable`` (failed cast), ``discarded``
    (blank, placeholder or out of bounds), ``rewritten`` (trimmed or case-normalized) or ``untouched``.
    """
    effects = ("absent", "unreadable", "discarded", "rewritten", "untouched")
    presence_exprs = {
        f"sent_{column}": f"cast({column} AS string) IS NOT NULL"
        for column in PAYLOAD_KEYS
    }
    effect_code_exprs = {
        column: f"""CASE WHEN NOT sent_{column} THEN 0
                         WHEN {column} IS NULL THEN 1
                         ELSE coalesce(3 + cast({clean_column_expr(column)} = {column} AS int), 2) END"""
        for column in PAYLOAD_KEYS
    }
    return (
        cast_columns(
            with_raw_columns(bronze, PAYLOAD_KEYS).selectExpr(
                *PAYLOAD_KEYS, *alias_exprs(presence_exprs)
            )
        )
        .selectExpr(*alias_exprs(effect_code_exprs))
        .selectExpr("posexplode(array(*)) AS (position, effect)")
        .groupBy("position")
        .agg(
            *(
                count_if(col("effect") == code).alias(name)
                for code, name in enumerate(effects)
            )
        )
        .selectExpr(
            f"array({', '.join(map(literal, PAYLOAD_KEYS))})[position] AS column_name",
            *effects,
        )
    )
