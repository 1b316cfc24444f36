"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr


def _interpolated_percentile_expr(value_col: str, percentile: float) -> str:
    """Return SQL for the value at zero-based position ``percentile * (n - 1)``. Positions are scaled to integers."""
    numerator, scale = Fraction(str(percentile)).as_integer_ratio()
    position = f"((_values - 1) * {numerator})"
    lower = f"min(if(_through * {scale} > {position}, {value_col}, NULL))"
    upper = f"min(if((_through - 1) * {scale} >= {position}, {value_col}, NULL))"
    return f"{lower} + cast({upper} - {lower} AS decimal(24, 4)) * cast(max({position}) % {scale} AS int) / {scale}"


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, float],
    counts: Mapping[str, str] | None = None,
    result_type: str = "double",
) -> DataFrame:
    """Compute linearly interpolated percentiles per group in exact arithmetic, for up to four decimal places.

    Rows are first counted per group and value, before the shuffle. The percentiles come from that histogram's
    cumulative counts, so a task holds only a group's distinct values, which can spill to disk, and never all
    its rows. Nulls are ignored; a group with no non-null values yields null.

    Args:
        percentiles: output column -> percentile between 0 and 1; 1 gives the maximum.
        counts: output column -> SQL condition, to count matching rows in the same pass.
        result_type: the SQL type that the exact percentiles are cast to.
    """
    counts = counts or {}
    histogram_df = df.groupBy(*keys, value_col).agg(
        count(value_col).alias("_rows"),
        *(count_if(expr(condition)).alias(name) for name, condition in counts.items()),
    )
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY {value_col} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative_df = histogram_df.selectExpr(
        "*",
        f"sum(_rows) OVER ({window_prefix} CURRENT ROW) AS _through",
        f"sum(_rows) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS _values",
    )
    return cumulative_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts),
        *(
            expr(_interpolated_percentile_expr(value_col, p))
            .cast(result_type)
            .alias(name)
            for name, p in percentiles.items()
        ),
    )
