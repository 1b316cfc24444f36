"""Daily volume forecasting. After the initial aggregation, there is one row per category and calendar day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from civicmill.runtime.scratch import materialize

# Candidate weekly decay factors for fitting level and trend, selected per category. Slow decay smooths noise, while
# fast decay recovers from a structural break, such as the years-long gap after a misdated complaint.
WEEKLY_DECAYS = (0.9, 0.75, 0.55)
# Pseudocount added to every weekday to smooth the seasonality of low-volume categories.
WEEKDAY_PRIOR = 10
# Spikes are capped at this many standard deviations above the weighted mean.
SURGE_DEVIATIONS = 2
# A slope this many standard errors from zero is shrunk by half.
TREND_SHRINKAGE = 2


def forecast_volume(
    complaints_df: DataFrame, start_date: date, days: int = 30
) -> DataFrame:
    """Forecast daily complaints per category for ``days`` days from ``start_date``, fitting only on earlier dates.

    The forecast is a weekday factor times a linear trend, with recent weeks weighted most heavily. The
    output also includes actual counts and a seasonal naive baseline that repeats the last week.
    """
    fitted_df = _add_trend(
        _add_weekday_seasonality(compute_daily_counts(complaints_df, start_date, days)),
        days,
    )
    return fitted_df.filter("day >= 0 AND usual > 0").select(
        "category",
        date_add(lit(start_date), "day").alias("forecast_date"),
        col("count").alias("actual_complaints"),
        "naive_complaints",
        F.expr("greatest(trend, 0) * weekday_factor AS forecast_complaints"),
    )


def compute_daily_counts(
    complaints_df: DataFrame, start_date: date, days: int
) -> DataFrame:
    """Return the ``count`` per category and ``day`` since the earliest complaint, filling missing days with zero.

    Day 0 is ``start_date``. The ``known`` column is null from that day onward.
    """
    counts_df = materialize(
        complaints_df.groupBy(
            "category", datediff("created_date", lit(start_date)).alias("day")
        ).count()
    )
    date_spine_df = (
        counts_df.select("category")
        .distinct()
        .withColumn("first_day", counts_df.selectExpr("least(min(day), -7)").scalar())
        .selectExpr(
            "category",
            f"explode(sequence(first_day, {days - 1})) AS day",
            "0L AS count",
        )
    )
    return (
        date_spine_df.union(counts_df.filter(col("day") < days))
        .groupBy("category", "day")
        .agg(F.sum("count").alias("count"))
        .withColumn("known", when(col("day") < 0, col("count")))
    )


def _add_weekday_seasonality(series_df: DataFrame) -> DataFrame:
    """Add the ``weekday_factor`` and the deseasonalized ``level`` of each historical day."""
    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", pmod("day", lit(7)))
    expected_total = col("usual") * count("known").over(weekday_window)
    return (
        series_df.withColumn("usual", avg("known").over(category_window))
        .withColumn(
            "weekday_factor",
            (F.sum("known").over(weekday_window) + WEEKDAY_PRIOR)
            / (expected_total + WEEKDAY_PRIOR),
        )
        .withColumn(
            "naive_complaints",
            F.max(when(col("day") >= -7, col("known"))).over(weekday_window),
        )
        .withColumn("level", col("known") / col("weekday_factor"))
    )


def _add_trend(series_df: DataFrame, days: int) -> DataFrame:
    """Add the weighted least-squares ``trend`` of the level, shrinking the slope according to its uncertainty.

    Uses the decay in `WEEKLY_DECAYS` that minimizes forecast variance at the midpoint of the horizon.
    """
    fit_window = Window.partitionBy("category", "decay")
    recency_weight = when(col("day") < 0, F.pow("decay", -col("day") / 7))

    def weighted_mean(expr: str) -> Column:
        return F.sum(col("weight") * F.expr(expr)).over(fit_window)

    level_cap = weighted_mean("level") + SURGE_DEVIATIONS * sqrt(
        F.abs(weighted_mean("level * level") - weighted_mean("level") ** 2)
    )
    slope = col("slope")
    mse = weighted_mean("pow(rise - slope * run, 2)")
    slope_variance = mse * weighted_mean("weight") / weighted_mean("run * run")
    shrinkage_factor = zeroifnull(
        try_divide(slope**2, slope**2 + TREND_SHRINKAGE**2 * slope_variance)
    )
    variance = (
        mse * (1 + 3 * weighted_mean("weight"))
        + slope_variance * (days / 2 - weighted_mean("day")) ** 2
    )
    return (
        series_df.withColumn("decay", explode(lit(list(WEEKLY_DECAYS))))
        .withColumn("weight", recency_weight / F.sum(recency_weight).over(fit_window))
        .withColumn("level", when(col("day") < 0, least("level", level_cap)))
        .withColumns(
            {
                "run": col("day") - weighted_mean("day"),
                "rise": col("level") - weighted_mean("level"),
            }
        )
        .withColumn("slope", weighted_mean("run * rise") / weighted_mean("run * run"))
        .withColumns(
            {
                "trend": weighted_mean("level") + shrinkage_factor * slope * col("run"),
                "variance": variance,
            }
        )
        .withColumn(
            "chosen",
            F.min(struct("variance", "decay")).over(Window.partitionBy("category")),
        )
        .filter("decay = chosen.decay")
    )
