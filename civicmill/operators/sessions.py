"""Incremental sessionization of each key's events by inactivity gap, with support for out-of-order events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from civicmill.functions.temporal import time_bucket
from civicmill.operators.merge import MergeStrategy


@dataclass(frozen=True)
class Sessionizer(MergeStrategy):
    """Merge spans (rows of ``key``, ``first_at``, ``last_at`` and ``events``) at most ``gap_seconds`` apart."""

    key: str
    gap_seconds: int

    def spans(self, events_df: DataFrame, time_col: str) -> DataFrame:
        """Pre-aggregate events into one span per key and time bucket of ``gap_seconds``.

        Events in the same bucket always share a session, so a hot key is reduced before the shuffle to a
        row count bounded by its time range rather than its event count.
        """
        return (
            events_df.groupBy(
                self.key, expr(time_bucket(time_col, self.gap_seconds)).alias("_slot")
            )
            .agg(
                F.min(time_col).alias("first_at"),
                F.max(time_col).alias("last_at"),
                count("*").alias("events"),
            )
            .drop("_slot")
        )

    def start(self, delta_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(self.key).orderBy("first_at")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            delta_df.withColumn("_starts", col("first_at") > previous_end + self._gap)
            .withColumn("_session", count_if("_starts").over(window))
            .groupBy(self.key, "_session")
            .agg(*self._extent("first_at", "last_at"), F.sum("events").alias("events"))
            .drop("_session")
        )

    def reach(self, delta_df: DataFrame) -> tuple[DataFrame, Column]:
        delta_bounds_df = delta_df.groupBy(col(self.key).alias("_key")).agg(
            *self._extent("_from", "_until")
        )
        is_within_gap = (col("last_at") >= col("_from") - self._gap) & (
            col("first_at") <= col("_until") + self._gap
        )
        return delta_bounds_df, (col(self.key) == col("_key")) & is_within_gap

    def fold(self, affected_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return self.start(affected_df.unionByName(delta_df))

    @property
    def _gap(self) -> Column:
        return expr(f"INTERVAL {self.gap_seconds} SECONDS")

    @staticmethod
    def _extent(start_alias: str, end_alias: str) -> list[Column]:
        return [F.min("first_at").alias(start_alias), F.max("last_at").alias(end_alias)]
