"""Cumulative window operations (prefix scans) for keys with too many rows to sort in one task.

Each operator splits a key's rows into consecutive blocks in sort order, scans the blocks
independently, and then scans one summary row per block to carry values across blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when, zeroifnull

from civicmill.functions.temporal import time_bucket


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Column,
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add the aggregate over preceding rows in the block as ``_near``, and over preceding blocks as ``_far``."""
    df = df.withColumn("_block", block)
    row_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks_df = (
        df.groupBy(*keys, "_block")
        .agg(agg_func(value).alias("_total"))
        .select(
            *keys, "_block", agg_func(col("_total")).over(block_window).alias("_far")
        )
    )
    within_block_df = df.withColumn("_near", agg_func(value).over(row_window))
    return within_block_df.join(preceding_blocks_df, [*keys, "_block"]).drop("_block")


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the key's preceding rows. Requires non-null keys and ``block`` ascending with ``order_by``."""
    cumulative_df = _aggregate_preceding_rows(
        df, keys, block, col(order_by), F.sum, value
    )
    return cumulative_df.withColumn(
        output_col, zeroifnull("_near") + zeroifnull("_far")
    ).drop("_near", "_far")


def with_previous_timestamp(df: DataFrame, time_col: str, output_col: str) -> DataFrame:
    """Add the previous row's ``time_col``. Timestamps must be distinct."""
    cumulative_df = _aggregate_preceding_rows(
        df, [], col(time_col).cast("date"), col(time_col), F.max, col(time_col)
    )
    return cumulative_df.withColumn(output_col, coalesce("_near", "_far")).drop(
        "_near", "_far"
    )


def with_next_event(
    df: DataFrame, keys: Sequence[str], time_col: str, event_col: str, output_col: str
) -> DataFrame:
    """Add the key's first event strictly after each row's timestamp, as a struct of ``time_col`` and ``event_col``.

    This is a forward as-of join that generates no candidate pairs. ``df`` must have one row per non-null key and
    timestamp, with a null ``event_col`` on rows that only look up the next event.
    """
    event_struct = when(col(event_col).isNotNull(), struct(time_col, event_col))
    descending_hour = -expr(time_bucket(time_col, 3600))
    cumulative_df = _aggregate_preceding_rows(
        df, keys, descending_hour, col(time_col).desc(), F.min, event_struct
    )
    return cumulative_df.withColumn(output_col, coalesce("_near", "_far")).drop(
        "_near", "_far"
    )
