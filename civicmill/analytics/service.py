"""Resolution time and backlog metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    product,
    struct,
    try_divide,
    when,
)

from civicmill.functions.temporal import day_of
from civicmill.functions.text import text_template
from civicmill.models.enriched import is_late_expr
from civicmill.operators.dimensions import coalesce_unknown
from civicmill.operators.joins import join_lookup
from civicmill.operators.percentiles import exact_percentiles
from civicmill.runtime.scratch import materialize


def compute_category_medians(described: DataFrame) -> DataFrame:
    """Return the median resolution time in hours per category, slowest first."""
    resolved = described.filter("is_resolved")
    return exact_percentiles(
        resolved,
        ["category"],
        "response_time_hours",
        {"median_hours": 0.5},
        {"complaints": "true"},
    ).orderBy(desc_nulls_first("median_hours"))


def build_agency_scorecard(enriched: DataFrame) -> DataFrame:
    """Compare agencies on monthly volume, resolution rate and resolution time. Equal medians share a rank."""
    complaints = enriched.select(
        "created_month",
        coalesce_unknown("agency_code"),
        "is_resolved",
        "is_open",
        when(col("is_resolved"), col("response_time_hours")).alias("hours"),
    )
    return exact_percentiles(
        complaints,
        ["created_month", "agency_code"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
        {
            "complaints": "true",
            "resolved_complaints": "is_resolved",
            "open_complaints": "is_open",
        },
    ).selectExpr(
        "created_month",
        "agency_code",
        "complaints",
        "resolved_complaints",
        "open_complaints",
        "resolved_complaints / complaints AS resolved_share",
        "median_hours",
        "p90_hours",
        """if(median_hours IS NULL, NULL,
              rank() OVER (PARTITION BY created_month ORDER BY median_hours NULLS LAST)) AS speed_rank""",
    )


def compute_lateness_by_borough(enriched: DataFrame) -> DataFrame:
    """Compare each borough's late complaint count with the count expected from citywide rates per type.

    This is indirect standardization: raw rates would mostly reflect each borough's mix of complaint types.
    A ``late_ratio`` above 1 means that the same types are late more often there than citywide.
    """
    counts = materialize(
        enriched.withColumn("is_late", expr(is_late_expr()))
        .filter("is_late IS NOT NULL")
        .groupBy(
            coalesce_unknown("borough", "borough_name"),
            coalesce_unknown("complaint_type"),
        )
        .agg(count("*").alias("complaints"), count_if("is_late").alias("late"))
    )
    city_rates = counts.groupBy("complaint_type").agg(
        expr("sum(late) / sum(complaints) AS city_rate")
    )
    return (
        counts.join(city_rates, "complaint_type")
        .groupBy("borough_name")
        .agg(
            F.sum("complaints").alias("complaints"),
            F.sum("late").alias("late_complaints"),
            expr("sum(complaints * city_rate) AS expected_late"),
        )
        .withColumn("late_ratio", try_divide("late_complaints", "expected_late"))
    )


def find_resolution_time_outliers(
    enriched: DataFrame, min_complaints: int = 20, iqr_multiplier: float = 3
) -> DataFrame:
    """Return resolved complaints whose resolution time exceeds ``Q3 + iqr_multiplier * IQR`` for their type."""
    resolved = enriched.filter(
        "is_resolved AND response_time_hours IS NOT NULL"
    ).select(
        "complaint_id",
        coalesce_unknown("complaint_type"),
        "agency_code",
        "response_time_hours",
    )
    quartiles = exact_percentiles(
        resolved,
        ["complaint_type"],
        "response_time_hours",
        {"q1": 0.25, "q3": 0.75},
        {"complaints": "true"},
    )
    thresholds = quartiles.filter(col("complaints") >= min_complaints).selectExpr(
        "complaint_type", f"q3 + {iqr_multiplier} * (q3 - q1) AS limit_hours"
    )
    return (
        join_lookup(resolved, materialize(thresholds), "complaint_type", "inner")
        .filter("response_time_hours > limit_hours")
        .select(*resolved.columns, "limit_hours")
    )


def compute_survival_curves(described: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier estimate of the unresolved share by category and duration in days.

    Open complaints are right-censored at their current age. Excluding them would make slow categories look faster.
    """
    duration_expr = """CASE WHEN is_resolved THEN response_time_days
                       WHEN is_open AND days_since_created >= 0 THEN days_since_created END"""
    ascending_window = Window.partitionBy("category").orderBy("duration_days")
    descending_window = Window.partitionBy("category").orderBy(desc("duration_days"))
    return (
        described.selectExpr(
            "category",
            "is_resolved",
            f"cast({duration_expr} AS bigint) AS duration_days",
        )
        .groupBy("category", "duration_days")
        .agg(count("*").alias("ending"), count_if("is_resolved").alias("resolved"))
        .select(
            "category",
            "duration_days",
            F.sum("ending").over(descending_window).alias("at_risk"),
            "resolved",
        )
        .filter("duration_days IS NOT NULL AND resolved > 0")
        .withColumn(
            "unresolved_share",
            product(1 - col("resolved") / col("at_risk")).over(ascending_window),
        )
    )


def find_resolution_templates(enriched: DataFrame) -> DataFrame:
    """Return the resolution descriptions that each agency uses more than once, with numbers masked."""
    template_stats = (
        enriched.filter("is_resolved AND resolution_description IS NOT NULL")
        .groupBy(
            coalesce_unknown("agency_code"),
            expr(text_template("resolution_description")).alias("template"),
        )
        .agg(
            count("*").alias("complaints"),
            avg(col("response_time_hours").cast("double")).alias("mean_hours"),
        )
    )
    # Single-use templates only count towards the agency total. Collapse them first to keep window partitions small.
    collapsed = template_stats.groupBy(
        "agency_code", when(col("complaints") > 1, col("template")).alias("template")
    ).agg(
        F.sum("complaints").alias("complaints"), F.max("mean_hours").alias("mean_hours")
    )
    share = col("complaints") / F.sum("complaints").over(
        Window.partitionBy("agency_code")
    )
    return collapsed.select(
        "agency_code", "template", "complaints", share.alias("share"), "mean_hours"
    ).filter("template IS NOT NULL")


def bucket_open_complaints_by_age(described: DataFrame) -> DataFrame:
    """Aggregate open complaints by agency and age bucket, including the ID of the oldest in each group."""
    return (
        described.filter("is_open")
        .groupBy(coalesce_unknown("agency_code"), "complaint_age_bucket")
        .agg(
            count("*").alias("open_complaints"),
            count_if("is_emergency").alias("emergency_complaints"),
            avg("days_since_created").alias("mean_age_days"),
            F.min(struct("created_at", "complaint_id"))["complaint_id"].alias(
                "oldest_id"
            ),
        )
    )


def compute_daily_backlog(enriched: DataFrame, end_date: date) -> DataFrame:
    """Return each borough's end-of-day unresolved count, from the city's first complaint through ``end_date``.

    Each complaint emits one open event and at most one close event, regardless of its duration.
    The backlog is the running sum of opened minus closed.
    """
    closed_date_expr = (
        f"if(is_resolved, greatest(created_date, {day_of('closed_at')}), NULL)"
    )
    daily_counts = materialize(
        enriched.select(
            coalesce_unknown("borough", "borough_name"),
            expr(f"stack(2, created_date, 1, 0, {closed_date_expr}, 0, 1)").alias(
                "calendar_day", "opened", "closed"
            ),
        )
        .groupBy("borough_name", "calendar_day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    date_spine = (
        daily_counts.select("borough_name")
        .distinct()
        .withColumn("first_day", daily_counts.agg(F.min("calendar_day")).scalar())
        .filter(f"first_day <= DATE '{end_date}'")
        .selectExpr(
            "borough_name",
            f"explode(sequence(first_day, DATE '{end_date}')) AS calendar_day",
        )
    )
    cumulative_window = Window.partitionBy("borough_name").orderBy("calendar_day")
    return (
        date_spine.join(daily_counts, ["borough_name", "calendar_day"], "left")
        .fillna(0)
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )
