"""The daily summary table used by the dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from civicmill.functions.numeric import percentage
from civicmill.functions.temporal import timestamp_literal
from civicmill.models.schemas import SUMMARY_SCHEMA
from civicmill.operators.percentiles import exact_percentiles

SUMMARY_GRAIN = ("created_date", "borough_name", "category")

# Staged columns required to compute the summary, in addition to created_at.
SUMMARY_INPUTS = ("status", "closed_at", "borough", "complaint_type")


def aggregate_daily_summary(denormalized: DataFrame, as_of: datetime) -> DataFrame:
    """Compute counts, resolution rate and exact response-time percentiles per day, borough and category.

    The percentiles include every complaint with a response time, whether or not it is resolved.
    """
    aggregated = exact_percentiles(
        denormalized,
        SUMMARY_GRAIN,
        "response_time_hours",
        {
            "median_response_hours": 0.5,
            "p90_response_hours": 0.9,
            "max_response_hours": 1,
        },
        counts={
            "total_complaints": "true",
            "resolved_complaints": "is_resolved",
            "open_complaints": "is_open",
            "quality_of_life_complaints": "is_quality_of_life",
            "emergency_complaints": "is_emergency",
        },
        result_type="decimal(24, 6)",
    )
    return SUMMARY_SCHEMA.pick(
        aggregated.selectExpr(
            "*",
            f"{percentage('resolved_complaints', 'total_complaints')} AS pct_resolved",
            f"{timestamp_literal(as_of)} AS report_loaded_at",
        )
    )
