"""Jobs avoid unnecessary shuffles of wide rows, and task memory stays bounded as tables grow."""

from __future__ import annotations

from datetime import date

import pytest

from civicmill.models.enriched import enrich
from civicmill.models.history import get_latest_raw_states
from civicmill.models.staging import latest_complaints, stage
from civicmill.operators.merge import Upsert
from civicmill.plans.gold import build_fact, build_star
from civicmill.plans.silver import refresh_staging, read_staging
from civicmill.queries.builds import publish_layers
from civicmill.queries.common import AS_OF, create_warehouse_from_inputs
from civicmill.runtime.sizes import input_bytes
from civicmill.sources.inputs import Inputs
from civicmill.sources.replay import read_bronze_stream
from civicmill.sources.warehouse import BRONZE, FACT, STREAMED_COMPLAINTS
from civicmill.streaming.models import (
    current_complaints,
    follow_complaints,
    follow_gold,
)
from tests.costs import measured
from tests.rows import (
    collect_multiset,
    bronze,
    lookups,
    collect_as_dict,
    make_bronze_row,
)

# 8 kB of synthetic text that shuffle compression cannot shrink.
HIGH_ENTROPY_TEXT_SQL = (
    "array_join(transform(sequence(1, 64), n -> sha2(concat(id, '/', n), 512)), '')"
)


def complaints(
    spark, folder, num_rows, key="remarks", text=HIGH_ENTROPY_TEXT_SQL, files=3
):
    """Write input tables of synthetic complaints, with payload field ``key`` set to the SQL expression ``text``."""
    fields = f"'unique_key', string(id), 'created_date', '2026-01-01T10:00:00', 'status', 'Open', '{key}', {text}"
    bronze_df = spark.range(0, num_rows, 1, files).selectExpr(
        f"to_json(named_struct({fields})) AS raw_data",
        "concat('page', spark_partition_id()) AS filename",
        "TIMESTAMP_NTZ '2026-01-02' AS extracted_at",
        "'S3' AS source_relation",
    )
    inputs, (boroughs_df, types_df) = Inputs(spark, str(folder)), lookups(spark)
    for name, df in {
        "complaints_raw": bronze_df,
        "borough_lookup": boroughs_df,
        "complaint_type_lookup": types_df,
    }.items():
        df.write.parquet(inputs.location(name), compression="none")
    return inputs


def test_streaming_gold_does_not_shuffle_payloads(spark, tmp_path):
    inputs = complaints(spark, tmp_path, 300, files=2)
    warehouse = create_warehouse_from_inputs(inputs)
    with measured(spark, tmp_path) as metrics:
        follow_gold(
            warehouse,
            read_bronze_stream(spark, inputs.location("complaints_raw"), 1),
            AS_OF,
        ).awaitTermination()
    assert warehouse.read(FACT).count() == 300
    assert metrics.shuffled_bytes < input_bytes(inputs.bronze) / 4


def test_streaming_drops_existing_payload_column_and_still_breaks_ties(
    spark, warehouse, tmp_path
):
    initial_bronze_df = bronze(
        spark,
        make_bronze_row("a", status="Pending"),
        make_bronze_row("b", status="Assigned"),
    )
    existing_df = latest_complaints(
        initial_bronze_df.selectExpr("*", "int(NULL) AS record_index"),
        carry=["record_index", "raw_data"],
    )
    warehouse.table(STREAMED_COMPLAINTS).replace(existing_df)
    bronze(
        spark,
        make_bronze_row("a", status="Assigned"),
        make_bronze_row("b", status="Pending"),
    ).write.parquet(str(tmp_path / "inbox"))
    follow_complaints(
        warehouse, read_bronze_stream(spark, str(tmp_path / "inbox"))
    ).awaitTermination()
    assert collect_as_dict(current_complaints(warehouse), "complaint_id", "status") == {
        "a": "Pending",
        "b": "Pending",
    }
    assert "raw_data" not in warehouse.read(STREAMED_COMPLAINTS).columns


def test_merge_does_not_shuffle_unchanged_rows(spark, warehouse, tmp_path):
    created_at_expr = "TIMESTAMP_NTZ '2026-01-01' AS created_at"
    table = warehouse.table(FACT)
    text = "concat(sha2(string(id), 512), sha2(string(-id), 512), sha2(string(id), 384)) AS text"
    table.replace(
        spark.range(70_000).selectExpr("nullif(id, 5) AS id", created_at_expr, text)
    )
    upsert_ids = [0, 7, 8, 32_767, 32_768, 69_999, 70_000]
    with measured(spark, tmp_path) as metrics:
        table.merge(
            spark.sql(
                f"SELECT explode(array{tuple(upsert_ids)}) AS id, {created_at_expr}, 'new' AS text"
            ),
            Upsert(["id"]),
        )
    expected = {None if key == 5 else key: key in upsert_ids for key in range(70_001)}
    assert collect_as_dict(table.read(), "id", "text = 'new'") == expected
    assert metrics.shuffled_bytes < input_bytes(table.read()) / 10


def test_fact_merge_does_not_shuffle_incoming_staging_rows(spark, tmp_path):
    inputs = complaints(spark, tmp_path, 2_500, key="incident_zip")
    warehouse = create_warehouse_from_inputs(inputs)
    build_star(warehouse, AS_OF)
    update_exprs = (
        "replace(raw_data, 'Open', 'Pending')",
        "'page9'",
        "TIMESTAMP_NTZ '2026-01-03'",
        "source_relation",
    )
    updates_df = (
        inputs.bronze.filter("filename = 'page0'")
        .selectExpr(*update_exprs)
        .toDF(*inputs.bronze.columns)
    )
    warehouse.table(BRONZE).append(updates_df)
    refresh_staging(warehouse)
    with measured(spark, tmp_path) as metrics:
        build_fact(warehouse, enrich(read_staging(warehouse), AS_OF), AS_OF)
    assert collect_multiset(warehouse.read(FACT), "status") == {
        ("Pending",): 833,
        ("Open",): 1_667,
    }
    assert metrics.shuffled_bytes < input_bytes(inputs.bronze) / 20


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    return complaints(
        spark,
        tmp_path_factory.mktemp("large"),
        18_000,
        text="repeat('x', 8000)",
        files=12,
    )


def test_staging_refresh_sorts_payloads_with_bounded_task_memory(
    spark, large, tmp_path
):
    warehouse = create_warehouse_from_inputs(large)
    with measured(spark, tmp_path) as metrics:
        refresh_staging(warehouse)
    assert read_staging(warehouse).count() == 18_000
    assert metrics.task_memory_bytes < 24 * 1024**2


def test_publishing_does_not_shuffle_bronze(spark, tmp_path):
    inputs = complaints(spark, tmp_path, 300)
    original_conf = spark.conf.getAll
    with measured(spark, tmp_path) as metrics:
        counts = collect_as_dict(
            publish_layers(spark, inputs.folder), "relation", "row_count"
        )
    assert (
        counts["complaints_raw"] == counts["stage_complaints"] == counts["fact"] == 300
    )
    assert metrics.shuffled_bytes < input_bytes(inputs.bronze) / 4
    assert spark.conf.getAll == original_conf


def test_reports_sort_payloads_with_bounded_task_memory(spark, large, tmp_path):
    with measured(spark, tmp_path) as metrics:
        assert collect_multiset(get_latest_raw_states(large.bronze), "status") == {
            ("Open",): 18_000
        }
        assert collect_multiset(stage(large.bronze, ["status"]), "status") == {
            ("Open",): 18_000
        }
    assert metrics.task_memory_bytes < 24 * 1024**2
