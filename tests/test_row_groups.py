"""Tests that Parquet files stay splittable across tasks regardless of compression ratio."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from civicmill.sources.warehouse import FACT, SUMMARY


@pytest.mark.parametrize("name", [FACT, SUMMARY])
def test_large_file_has_bounded_row_group_sizes(spark, warehouse, tmp_path, name):
    warehouse.table(name).replace(
        spark.range(0, 250_000, 1, 1).selectExpr(
            "TIMESTAMP_NTZ '2026-01-01' AS created_at"
        )
    )
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    row_counts = [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]
    assert sum(row_counts) == 250_000 and max(row_counts) <= 100_000
