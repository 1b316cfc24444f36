"""Roll-ups of the daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, unix_date, zeroifnull

from civicmill.functions.numeric import percentage
from civicmill.functions.temporal import month_of

BASELINE_DAYS = 28
SPIKE_DEVIATIONS = 3
SPIKE_MIN_COMPLAINTS = 5


def compute_monthly_totals(summary: DataFrame) -> DataFrame:
    """Return monthly volume and resolution rate, oldest first.

    The rate is a ratio of sums, not a mean of daily rates.
    """
    return (
        summary.groupBy(expr(month_of("created_date")).alias("month"))
        .agg(
            F.sum("total_complaints").alias("complaints"),
            expr(percentage("sum(resolved_complaints)", "sum(total_complaints)")).alias(
                "pct_resolved"
            ),
        )
        .orderBy("month")
    )


def compute_volume_breakdowns(summary: DataFrame) -> DataFrame:
    """Return volume, share and resolution rate overall and by borough, category and day."""
    unpivoted = summary.selectExpr(
        """stack(4, 'all', 'All', 'borough', borough_name, 'category', category,
                 'day', cast(created_date AS string)) AS (breakdown, member)""",
        "total_complaints AS complaints",
        "resolved_complaints",
        "open_complaints",
    )
    return (
        unpivoted.groupBy("breakdown", "member")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("complaints", "resolved_complaints", "open_complaints")
            )
        )
        .selectExpr(
            "*",
            f"{percentage('resolved_complaints', 'complaints')} AS pct_resolved",
            f"{percentage('complaints', 'sum(complaints) OVER (PARTITION BY breakdown)')} AS pct_of_total",
        )
    )


def detect_volume_spikes(summary: DataFrame) -> DataFrame:
    """Compare daily volume per borough and category with a rolling baseline, counting missing days as 0.

    A spike is more than three standard deviations above the mean of the previous 28 days. The inequality is
    squared and cross-multiplied to use only integers, so floating-point error can't affect borderline days.
    """
    daily_window = Window.partitionBy("borough_name", "category").orderBy(
        unix_date("created_date")
    )
    baseline_window = daily_window.rangeBetween(-BASELINE_DAYS, -1)
    volume = col("total_complaints")
    baseline_sum = zeroifnull(F.sum(volume).over(baseline_window)).cast(
        "decimal(16, 0)"
    )
    sum_of_squares = zeroifnull(
        F.sum(volume.cast("decimal(14, 0)") * volume).over(baseline_window)
    )
    scaled_variance = BASELINE_DAYS * sum_of_squares - baseline_sum * baseline_sum
    excess = BASELINE_DAYS * volume - baseline_sum
    is_spike = (
        (volume >= SPIKE_MIN_COMPLAINTS)
        & (excess > 0)
        & (excess * excess > SPIKE_DEVIATIONS**2 * scaled_variance)
    )
    return summary.select(
        "created_date",
        "borough_name",
        "category",
        volume,
        (F.sum(volume).over(daily_window.rangeBetween(-6, 0)) / 7).alias("mean_7d"),
        (baseline_sum.cast("double") / BASELINE_DAYS).alias("baseline_mean"),
        (sqrt(scaled_variance) / BASELINE_DAYS).alias("baseline_sd"),
        is_spike.alias("is_spike"),
    )
