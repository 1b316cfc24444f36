"""Incremental loading: high-water mark filtering and merge strategies."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from civicmill.functions.temporal import timestamp_literal
from civicmill.operators.latest import keep_latest


def filter_above_high_water_mark(
    source_df: DataFrame, target_df: DataFrame, time_col: str
) -> DataFrame:
    """Return the source rows strictly newer than the target's high-water mark, or all rows if the target is empty.

    The high-water mark is inlined as a literal so that predicate pushdown skips older row groups in the source.
    """
    high_water_mark = target_df.agg(F.max(time_col)).first()[0]
    return (
        source_df
        if high_water_mark is None
        else source_df.filter(f"{time_col} > {timestamp_literal(high_water_mark)}")
    )


class MergeStrategy(ABC):
    """Strategy for merging a delta of incoming rows into a target table."""

    def start(self, delta_df: DataFrame) -> DataFrame:
        """Return the result of the initial load, when there are no target rows yet."""
        return delta_df

    @abstractmethod
    def reach(self, delta_df: DataFrame) -> tuple[DataFrame, Column]:
        """Return a narrow summary of the delta and the join condition matching the target rows it may change."""

    @abstractmethod
    def fold(self, affected_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge the delta with the affected target rows and return the rows that replace them."""

    def affected(self, target_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Return the target rows that the delta may change."""
        return target_df.join(*self.reach(delta_df), "left_semi")

    def combine(self, target_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Return the merged replacement for ``target_df``, any subset of the table that includes the affected rows.

        Unaffected rows pass through unchanged and bypass all windows and aggregations.
        """
        unaffected_df = target_df.join(*self.reach(delta_df), "left_anti")
        return unaffected_df.unionByName(
            self.fold(self.affected(target_df, delta_df), delta_df),
            allowMissingColumns=True,
        )


@dataclass(frozen=True)
class Upsert(MergeStrategy):
    """Update target rows that match a delta key and insert the remaining delta rows. Nothing is deleted.

    Supports schema evolution. A delta-only column is null on unaffected rows. A target-only column
    keeps its value on updated rows and is null on inserted rows.
    """

    keys: list[str]

    def reach(self, delta_df: DataFrame) -> tuple[DataFrame, Column]:
        delta_keys_df = delta_df.selectExpr(*(f"{key} AS _{key}" for key in self.keys))
        return delta_keys_df, expr(" AND ".join(f"{key} = _{key}" for key in self.keys))

    def fold(self, affected_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        missing_cols = [
            column for column in affected_df.columns if column not in delta_df.columns
        ]
        return (
            delta_df.join(
                affected_df.select(*self.keys, *missing_cols), self.keys, "left"
            )
            if missing_cols
            else delta_df
        )


@dataclass(frozen=True)
class OrderedUpsert(Upsert):
    """Upsert that keeps the row with the greatest ``order`` values, so replays and out-of-order data are safe.

    On a tie, the incoming row is kept.
    """

    order: Sequence[str]

    def fold(self, affected_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        union_df = affected_df.withColumn("_arriving", lit(False)).unionByName(
            delta_df.withColumn("_arriving", lit(True))
        )
        return keep_latest(union_df, self.keys, [*self.order, "_arriving"]).drop(
            "_arriving"
        )


@dataclass(frozen=True)
class ReplaceByKey(MergeStrategy):
    """Delete target rows whose ``key`` SQL expression is in the single-column ``keys``, then insert the delta.

    A listed key with no rows in the delta is deleted.
    """

    key: str
    keys: DataFrame

    def reach(self, delta_df: DataFrame) -> tuple[DataFrame, Column]:
        return self.keys.toDF("_key"), expr(f"{self.key} = _key")

    def fold(self, affected_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return delta_df
