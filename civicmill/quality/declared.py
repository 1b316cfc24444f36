"""Declared table schemas, enforced before data is published."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from civicmill.operators.steps import alias_exprs

_TYPE_FAMILIES = {
    **dict.fromkeys(("string", "varchar", "char"), "text"),
    **dict.fromkeys(
        ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal"), "number"
    ),
    **dict.fromkeys(("timestamp", "timestamp_ntz"), "timestamp"),
}


class SchemaViolation(ValueError):
    """Raised when a DataFrame's columns, types or null values violate the declared schema."""


def _get_type_family(sql_type: str) -> str:
    base_type = sql_type.partition("(")[0]
    return _TYPE_FAMILIES.get(base_type, base_type)


@dataclass(frozen=True)
class DeclaredSchema:
    """A table's column names and SQL types, and its ``required`` (NOT NULL) columns.

    Spark's schema coercion would drop extra columns, fill missing ones and cast numbers to strings,
    and Parquet doesn't preserve NOT NULL constraints, so all of these are validated here.
    """

    table: str
    columns: Mapping[str, str]
    required: Sequence[str] = ()

    def only(self, *names: str) -> DeclaredSchema:
        """Return a copy of this schema restricted to the given columns."""
        required = tuple(name for name in self.required if name in names)
        return replace(
            self,
            columns={name: self.columns[name] for name in names},
            required=required,
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.range(0).selectExpr(
            *(
                f"cast(NULL AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            )
        )

    def drift(self, df: DataFrame) -> dict[str, str]:
        """Return the columns that are missing, unexpected or of the wrong type. Precision differences are ignored."""
        actual_types = dict(df.dtypes)
        mismatches = {
            name: "unexpected" for name in actual_types if name not in self.columns
        }
        for name, sql_type in self.columns.items():
            if name not in actual_types:
                mismatches[name] = "missing"
            elif _get_type_family(actual_types[name]) != _get_type_family(sql_type):
                mismatches[name] = "wrong_type"
        return mismatches

    def conform(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the declared column order and types, ready to write. Raises on any schema drift.

        A null in a required column fails the write itself, so the NOT NULL check needs no extra scan.
        """
        self._refuse(self.drift(df))
        column_exprs = self._casts()
        for name in self.required:
            column_exprs[name] = (
                f"coalesce({column_exprs[name]}, raise_error('{self._null_message}{name}'))"
            )
        return df.selectExpr(*alias_exprs(column_exprs))

    def pick(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns, dropping intermediate ones. Raises on any other schema drift."""
        self._refuse(
            {
                name: mismatch
                for name, mismatch in self.drift(df).items()
                if mismatch != "unexpected"
            }
        )
        return df.selectExpr(*alias_exprs(self._casts()))

    @contextmanager
    def enforced(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the result of `conform` for writing, and re-raise NOT NULL failures as `SchemaViolation`."""
        try:
            yield self.conform(df)
        except (PySparkException, Py4JJavaError) as error:
            if match := re.search(
                rf"\[USER_RAISED_EXCEPTION\] ({self._null_message}\w+)", str(error)
            ):
                raise SchemaViolation(match[1]) from error
            raise

    def review(self, df: DataFrame) -> DataFrame:
        """Return a validation ``verdict`` and ``null_rows`` count for each declared or actual column, in one pass."""
        drift, actual_columns = self.drift(df), df.columns

        def build_check_expr(name: str) -> str:
            null_count_expr = (
                f"count_if(`{name}` IS NULL)"
                if name in actual_columns
                else "cast(NULL AS bigint)"
            )
            null_check_expr = (
                f"if({null_count_expr} > 0, 'has_nulls', 'ok')"
                if name in self.required
                else "'ok'"
            )
            verdict_expr = f"'{drift[name]}'" if name in drift else null_check_expr
            return f"named_struct('column_name', '{name}', 'verdict', {verdict_expr}, 'null_rows', {null_count_expr})"

        checks_sql = ", ".join(
            map(build_check_expr, dict.fromkeys([*self.columns, *actual_columns]))
        )
        return df.agg(expr(f"array({checks_sql})").alias("findings")).select(
            inline("findings")
        )

    @property
    def _null_message(self) -> str:
        return f"{self.table} has a null in required column "

    def _casts(self) -> dict[str, str]:
        return {
            name: f"cast({name} AS {sql_type})"
            for name, sql_type in self.columns.items()
        }

    def _refuse(self, drift: Mapping[str, str]) -> None:
        if drift:
            raise SchemaViolation(
                f"{self.table} doesn't match its declared columns: {drift}"
            )
