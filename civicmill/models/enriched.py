"""Enrich staged complaints with calendar, response time, status, age and completeness columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from civicmill.functions.temporal import (
    Clock,
    as_of_to_sql,
    day_of,
    count_day_boundaries,
    count_hour_boundaries,
    month_of,
    week_start,
)
from civicmill.functions.text import is_one_of, literal
from civicmill.models.staging import PAYLOAD_KEYS
from civicmill.models.vocabulary import ACTIVE_STATUSES, AGE_BUCKETS, DONE_STATUSES
from civicmill.operators.steps import Step, apply_steps, alias_exprs


def calendar_exprs(timestamp: str, prefix: str) -> dict[str, str]:
    return {
        f"{prefix}_date": day_of(timestamp),
        f"{prefix}_month": month_of(timestamp),
        f"{prefix}_week": week_start(timestamp),
        f"{prefix}_year": f"year({timestamp})",
        f"{prefix}_hour": f"hour({timestamp})",
        f"{prefix}_day_of_week": f"dayname({timestamp})",
    }


def response_time_exprs(start: str, end: str) -> dict[str, str]:
    """Return SQL for response times, regardless of status. An end before the start is a data error and yields null."""
    return {
        "response_time_hours": f"if({end} >= {start}, {count_hour_boundaries(start, end)}, NULL)",
        "response_time_days": f"if({end} >= {start}, {count_day_boundaries(start, end)}, NULL)",
    }


def status_flag_exprs(status: str, closed_at: str) -> dict[str, str]:
    """Return SQL for the status flags. Both are false if ``closed_at`` is set but the status is unrecognized."""
    return {
        "is_resolved": f"({closed_at} IS NOT NULL AND {is_one_of(status, DONE_STATUSES)}) IS TRUE",
        "is_open": f"({closed_at} IS NULL OR {is_one_of(status, ACTIVE_STATUSES)}) IS TRUE",
    }


def age_exprs(timestamp: str, as_of_sql: str) -> dict[str, str]:
    days = count_day_boundaries(timestamp, as_of_sql)
    when_clauses = " ".join(
        f"WHEN {days} {condition} THEN {literal(name)}"
        for name, condition in AGE_BUCKETS.items()
    )
    return {
        "days_since_created": days,
        "complaint_age_bucket": f"CASE {when_clauses} END",
    }


def completeness_exprs(flag_name: str, *columns: str) -> dict[str, str]:
    """Return SQL for a flag that is true when all the columns are non-null."""
    return {flag_name: " AND ".join(f"{column} IS NOT NULL" for column in columns)}


def is_late_expr(late_after_hours: int = 72, grace_period_days: int = 7) -> str:
    """Return SQL for whether an enriched complaint missed its resolution deadline.

    The result is null during the grace period, while updates may still arrive.
    """
    resolved_on_time = f"is_resolved AND response_time_hours <= {late_after_hours}"
    return f"if(days_since_created > {grace_period_days}, ({resolved_on_time}) IS NOT TRUE, NULL)"


def enrich_steps(staged_columns: Sequence[str], as_of: Clock) -> list[Step]:
    """Return the steps applied by `enrich`."""
    expr_groups = [
        ({"created_at"}, calendar_exprs("created_at", "created")),
        ({"created_at", "closed_at"}, response_time_exprs("created_at", "closed_at")),
        ({"status", "closed_at"}, status_flag_exprs("status", "closed_at")),
        ({"created_at"}, age_exprs("created_at", as_of_to_sql(as_of))),
        (
            {"latitude", "longitude"},
            completeness_exprs("has_geolocation", "latitude", "longitude"),
        ),
        ({"borough"}, completeness_exprs("has_borough", "borough")),
    ]
    derived_exprs = [
        expr
        for inputs, exprs in expr_groups
        if inputs <= set(staged_columns)
        for expr in alias_exprs(exprs)
    ]
    model_columns = [column for column in staged_columns if column in PAYLOAD_KEYS]
    return [
        Step(
            [
                *model_columns,
                *derived_exprs,
                *(column for column in staged_columns if column not in PAYLOAD_KEYS),
            ]
        )
    ]


def enrich(staged: DataFrame, as_of: Clock) -> DataFrame:
    """Add every derived column whose inputs are present in ``staged``. Ages are relative to ``as_of``."""
    return apply_steps(staged, enrich_steps(staged.columns, as_of))
