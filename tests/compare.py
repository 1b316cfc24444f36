"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from civicmill.sources.inputs import INPUT_SCHEMAS


def run_sql(sql: str, folder: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in ``folder``, replacing any that are named in ``overrides``."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS.keys() - overrides.keys():
            path = Path(folder, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in overrides.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = [
        f.name
        for f in sorted(
            table.schema, key=lambda f: (pa.types.is_floating(f.type), f.name)
        )
    ]
    return table.select(sort_columns).sort_by(
        [(name, "ascending") for name in sort_columns]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring order."""
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert len(actual) == len(expected)
    actual, expected = _sort_table(actual), _sort_table(expected)
    if all(
        left.equals(right)
        for left, right in zip(actual.columns, expected.columns, strict=True)
    ):
        return
    for actual_row, expected_row in zip(
        actual.to_pylist(), expected.to_pylist(), strict=True
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"
