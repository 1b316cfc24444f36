"""Write tasks sort small splits, keeping task memory bounded regardless of the data volume per core."""

from __future__ import annotations

import pytest

from civicmill.models.enriched import enrich
from civicmill.operators.merge import OrderedUpsert, Upsert
from civicmill.plans.gold import build_dimensions, build_fact
from civicmill.plans.silver import refresh_staging, read_staging
from civicmill.queries.common import AS_OF
from civicmill.runtime.session import using_defaults
from civicmill.sources.warehouse import BRONZE, FACT, LATEST_COMPLAINTS
from tests.costs import measured
from tests.rows import collect_multiset, lookups

ROWS, DAYS = 4_800, 80
DAY_SQL = f"timestampadd(DAY, int(id % {DAYS}), TIMESTAMP_NTZ '2026-01-01')"
# Synthetic payload: 8 kB of poorly compressible text per row, 39 MB in total.
HIGH_ENTROPY_TEXT_SQL = (
    "array_join(transform(sequence(1, 64), n -> sha2(concat(id, '/', n), 512)), '')"
)
MAX_TASK_BYTES = 20 * 1024**2


@pytest.fixture(autouse=True)
def splits_as_for_one_core(spark):
    with using_defaults(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield


def test_fact_build_reads_staging_in_small_splits(spark, warehouse, tmp_path):
    fields_sql = f"'unique_key', string(id), 'created_date', {DAY_SQL}, 'status', 'Open', 'incident_zip', {HIGH_ENTROPY_TEXT_SQL}"
    lineage_exprs = (
        "'page' AS filename",
        "TIMESTAMP_NTZ '2026-04-01' AS extracted_at",
        "'S3' AS source_relation",
    )
    bronze_df = spark.range(ROWS).selectExpr(
        f"to_json(named_struct({fields_sql})) AS raw_data", *lineage_exprs
    )
    warehouse.table(BRONZE).replace(bronze_df)
    refresh_staging(warehouse)
    build_dimensions(warehouse, read_staging(warehouse), lookups(spark), AS_OF)
    with measured(spark, tmp_path) as metrics:
        build_fact(warehouse, enrich(read_staging(warehouse), AS_OF), AS_OF)
    assert collect_multiset(warehouse.read(FACT), "status") == {("Open",): ROWS}
    assert metrics.task_memory_bytes < MAX_TASK_BYTES


def test_fact_merge_copies_unchanged_rows_in_small_splits(spark, warehouse, tmp_path):
    table = warehouse.table(FACT)
    table.replace(
        spark.range(ROWS).selectExpr(
            "id",
            f"{DAY_SQL} AS created_at",
            "'Open' AS status",
            f"{HIGH_ENTROPY_TEXT_SQL} AS text",
        )
    )
    updates_df = spark.range(DAYS).selectExpr(
        "id", f"{DAY_SQL} AS created_at", "'Closed' AS status", "'' AS text"
    )
    with measured(spark, tmp_path) as metrics:
        table.merge(updates_df, Upsert(["id"]), in_place=True)
    assert collect_multiset(table.read(), "status") == {
        ("Closed",): DAYS,
        ("Open",): ROWS - DAYS,
    }
    assert metrics.task_memory_bytes < MAX_TASK_BYTES


def test_merge_ranks_source_rows_in_small_splits(spark, warehouse, tmp_path):
    table = warehouse.table(LATEST_COMPLAINTS)
    created_at_sql = "TIMESTAMP_NTZ '2026-01-01' AS created_at"
    versions_df = spark.range(0, ROWS, 1, DAYS).selectExpr(
        "id % 2 AS key",
        "id AS version",
        created_at_sql,
        f"{HIGH_ENTROPY_TEXT_SQL} AS text",
    )
    table.replace(versions_df.filter("version < 2"))
    with measured(spark, tmp_path) as metrics:
        table.merge(versions_df, OrderedUpsert(["key"], ["version"]))
    assert collect_multiset(table.read(), "key", "version") == {
        (0, ROWS - 2): 1,
        (1, ROWS - 1): 1,
    }
    assert metrics.task_memory_bytes < MAX_TASK_BYTES
