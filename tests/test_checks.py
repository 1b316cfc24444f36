"""Each type of data quality check and schema rule fails on invalid rows and reports the reason."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from civicmill.plans.gold import validate_and_publish, publish_if_conforming
from civicmill.quality.declared import DeclaredSchema, SchemaViolation
from civicmill.quality.loads import freshness
from civicmill.quality.profile import profile_pages
from civicmill.queries.assurance import check_failures
from civicmill.queries.assurance_sql import QUALITY_REPORT
from tests.compare import run_sql
from tests.rows import (
    at,
    collect_multiset,
    bronze,
    make_df,
    collect_as_dict,
    make_bronze_row,
)

PRICES_SCHEMA = DeclaredSchema(
    "prices", {"item": "string", "price": "decimal(5,1)"}, required=["item"]
)


@pytest.fixture
def models(spark):
    child_rows = [
        ("a", 1),
        ("a", 2),
        ("a", 2),
        ("it's", None),
        ("z", -1),
        ("z", 0),
        ("", 3),
        (None, 4),
        (None, 4),
    ]
    parent_rows = [("a",), ("a",), ("it's",), ("childless",), (None,)]
    return {
        "child": make_df(spark, "key string, n int", child_rows),
        "parent": make_df(spark, "key string", parent_rows),
    }


def test_failure_details_reconcile_with_quality_report(spark, awkward):
    failure_counts = Counter()
    for row in check_failures(spark, awkward.folder).collect():
        failure_counts[row.model, row.rule, row.target] += row.failures
    report = run_sql(QUALITY_REPORT, awkward.folder).to_pylist()
    assert failure_counts == {
        (row["model"], row["rule"], row["target"]): row["failures"]
        for row in report
        if row["failures"]
    }


@pytest.mark.parametrize(
    ("columns", "faults"),
    [
        (["'a' AS item"], {"price": "missing"}),
        (["'a' AS item", "1 AS price", "1 AS extra"], {"extra": "unexpected"}),
        (["'a' AS item", "'1' AS price"], {"price": "wrong_type"}),
        (["if(id = 1, NULL, 'a') AS item", "1 AS price"], {"item": "has_nulls"}),
    ],
)
def test_schema_violation_blocks_publishing(spark, warehouse, columns, faults):
    validate_and_publish(
        warehouse.table("prices"),
        spark.sql("SELECT 1.25 AS price, 'kept' AS item"),
        PRICES_SCHEMA,
    )
    invalid_df = spark.range(3).selectExpr(*columns)
    with pytest.raises(SchemaViolation, match=next(iter(faults))):
        validate_and_publish(warehouse.table("prices"), invalid_df, PRICES_SCHEMA)
    validation_df = publish_if_conforming(
        warehouse.table("prices"), invalid_df, PRICES_SCHEMA
    )
    assert (
        collect_as_dict(
            validation_df.filter("verdict != 'ok' OR is_published"),
            "column_name",
            "verdict",
        )
        == faults
    )
    assert collect_multiset(warehouse.read("prices")) == {("kept", Decimal("1.3")): 1}


def test_freshness_thresholds_are_inclusive(spark):
    bronze_df = bronze(spark, make_bronze_row("1", "2026-01-02 06:00"))
    results = collect_as_dict(
        freshness(bronze_df, at("2026-01-01 06:00"), at("2026-01-05 06:00")),
        "day(checked_at)",
        "result",
    )
    assert results == {1: "error", 2: "pass", 3: "pass", 4: "warn", 5: "error"}


def test_page_profile_distinguishes_missing_keys_from_unusual_values(spark):
    # Synthetic payloads; the last one is intentionally malformed.
    keys = [
        '"a"',
        '"a"',
        '"a"',
        '"7"',
        "7",
        '" "',
        '"0"',
        '""',
        "0",
        "false",
        "[]",
        "{}",
        "null",
    ]
    records = [
        *((1, f'{{"unique_key": {key}, "tags": [""]}}') for key in keys),
        (2, '{"unique_key": ""'),
    ]
    profile_df = profile_pages(
        make_df(spark, "page int, raw_data string", records), ["page"]
    )
    assert collect_as_dict(
        profile_df,
        "page",
        "records",
        "missing_unique_key",
        "empty_strings",
        "duplicate_keys",
    ) == {
        1: (13, 6, 1, 1),
        2: (1, 1, 0, 0),
    }
