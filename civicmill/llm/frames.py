"""DataFrame helpers shared by the corpus operators: column nesting, materialization and skew-resistant joins."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, inline, struct

from civicmill.operators.joins import BROADCAST_LIMIT_BYTES
from civicmill.runtime.scratch import Materializer, intermediates
from civicmill.runtime.session import using_defaults
from civicmill.runtime.sizes import estimated_bytes

_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results to shared storage until the context exits.

    After an executor loss only the current step is recomputed, and a finished step's shuffle files are freed at once.
    """
    with using_defaults(spark, _SHUFFLE_CLEANUP), intermediates(spark) as materializer:
        yield materializer


def nest_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``working_columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unnest_columns(df: DataFrame, *kept: str, **new_columns: Column) -> DataFrame:
    """Undo `nest_columns`. The ``kept`` working columns and ``new_columns`` replace nested ones of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    outputs = {name: col(name) for name in kept} | new_columns
    return df.select(
        *(
            columns
            | {name.lower(): column.alias(name) for name, column in outputs.items()}
        ).values()
    )


def expand_struct(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add an expensive struct's fields as columns. A generator keeps downstream filters from re-evaluating it."""
    expanded_df = df.select(struct("*").alias("row"), inline(array(struct_column)))
    return unnest_columns(expanded_df, *expanded_df.columns[1:])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it is known to fit the size limit, to avoid shuffling the other side of a join."""
    return broadcast(df) if estimated_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
