"""Star schema dimensions: members, surrogate keys and the Unknown member for missing values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from civicmill.functions.text import literal, surrogate_key
from civicmill.operators.joins import join_lookup

UNKNOWN = "Unknown"


def coalesce_unknown(column: Column | str, alias: str | None = None) -> Column:
    """Replace null labels with Unknown, so that missing values stay visible in reports."""
    return coalesce(column, lit(UNKNOWN)).alias(alias or column)


@dataclass(frozen=True)
class Dimension:
    """Specification for building a dimension from a fact column.

    Attributes:
        source: the fact column that holds the natural key.
        member: the natural key column in the dimension and its lookup table.
        key: the surrogate key column.
        unknown: attribute values for the Unknown member; unspecified attributes are null.
        defaults: attribute values for members missing from the lookup table; unspecified attributes are null.
    """

    source: str
    member: str
    key: str
    unknown: Mapping[str, Any]
    defaults: Mapping[str, Any] = field(default_factory=dict)

    @staticmethod
    def key_of(natural_key: str) -> str:
        """Return SQL that derives the surrogate key from ``natural_key``. Null maps to the Unknown member's key."""
        return surrogate_key(f"coalesce({natural_key}, {literal(UNKNOWN)})")

    def build(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Build one row per distinct value, with attributes and a surrogate key, and always exactly one Unknown row."""
        unknown_member = df.sparkSession.range(0, 1, 1, 1).select(
            lit(UNKNOWN).alias(self.source)
        )
        members = df.select(self.source).dropna().union(unknown_member).distinct()
        return self.describe(members, lookup).withColumn(
            self.key, expr(self.key_of(self.member))
        )

    def describe(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Add the member name, attributes and ``is_missing_metadata`` by joining directly to the lookup table."""
        is_unknown = col(self.member) == UNKNOWN
        attributes = {
            name: when(is_unknown, lit(self.unknown.get(name))).otherwise(
                coalesce(name, lit(self.defaults.get(name)))
            )
            for name in lookup.columns
            if name != self.member
        }
        members = df.withColumn(self.member, coalesce_unknown(self.source))
        return (
            join_lookup(members, lookup.withColumn("_listed", lit(True)), self.member)
            .withColumns(
                {
                    **attributes,
                    "is_missing_metadata": col("_listed").isNull() & ~is_unknown,
                }
            )
            .drop("_listed")
        )

    def assign_keys(self, df: DataFrame, dimension: DataFrame) -> DataFrame:
        """Add the foreign key. Null and unmatched values map to the Unknown member, so the key is never null."""
        key_lookup = dimension.select(col(self.member).alias(self.source), self.key)
        unknown_key = expr(self.key_of("NULL"))
        return join_lookup(df, key_lookup, self.source).withColumn(
            self.key, coalesce(self.key, unknown_key)
        )
