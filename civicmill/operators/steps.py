"""Chains of projections that can be applied to a DataFrame or rendered as SQL for a view."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Step:
    """``SELECT columns FROM <previous step> WHERE where SORT BY sort_by``."""

    columns: Sequence[str]
    where: str | None = None
    sort_by: Sequence[str] = ()


def alias_exprs(exprs_by_name: Mapping[str, str]) -> list[str]:
    """Convert a mapping of column names to SQL expressions into aliased select-list entries."""
    return [f"{expression} AS {name}" for name, expression in exprs_by_name.items()]


def once(expression: str) -> str:
    """Wrap an expensive expression in a single-row generator so that it is evaluated only once.

    Spark inlines a plain projection into every filter that it pushes down past it.
    """
    return f"explode(array({expression}))"


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    for step in steps:
        df = (df.filter(step.where) if step.where else df).selectExpr(*step.columns)
        if step.sort_by:
            df = df.sortWithinPartitions(*map(expr, step.sort_by))
    return df


def build_view_sql(relation: str, steps: Sequence[Step]) -> str:
    """Build the query that applies ``steps`` to a catalog relation."""
    for step in steps:
        where_clause = f" WHERE {step.where}" if step.where else ""
        sort_clause = f" SORT BY {', '.join(step.sort_by)}" if step.sort_by else ""
        relation = f"(SELECT {', '.join(step.columns)}\nFROM {relation}{where_clause}{sort_clause})"
    return f"SELECT * FROM {relation}"
