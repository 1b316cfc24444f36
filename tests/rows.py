"""Helpers for building small test DataFrames and collecting results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicmill.models.star import Lookups
from civicmill.sources.inputs import BRONZE_SCHEMA, INPUT_SCHEMAS

BOROUGH_HEADER = "borough_name,borough_code,county_name,population_2020,area_sq_mi\n"
TYPE_HEADER = "complaint_type,category,is_quality_of_life,is_emergency\r\n"


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def make_bronze_row(
    key: object,
    loaded_at: str = "2026-01-02",
    file: str | None = None,
    **overrides: object,
) -> tuple:
    """Build a bronze row for an open complaint, applying ``overrides`` to its JSON payload."""
    defaults = {
        "created_date": "2026-01-01T10:00:00",
        "status": "Open",
        "borough": "BRENNOCH",
        "complaint_type": "LEAK",
    }
    filename = file or f"source/{loaded_at}/batch0.json"
    return (
        json.dumps({"unique_key": key, **defaults, **overrides}),
        filename,
        at(loaded_at),
        "S3",
    )


def bronze(spark: SparkSession, *records: tuple) -> DataFrame:
    return make_df(spark, BRONZE_SCHEMA, records)


def lookups(spark: SparkSession) -> Lookups:
    boroughs = [
        ("Brennoch", "BR", "North", 1_694_251, Decimal("22.83")),
        ("Marlowick", "MW", "South", 200_000, None),
    ]
    complaint_types = [
        ("Leak", "Water", False, True),
        ("Loud Party", "Sound", True, False),
    ]
    return Lookups(
        make_df(spark, INPUT_SCHEMAS["borough_lookup"], boroughs),
        make_df(spark, INPUT_SCHEMAS["complaint_type_lookup"], complaint_types),
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter[tuple]:
    """Collect rows into a Counter, ignoring order but counting duplicates."""
    return Counter(map(tuple, df.selectExpr(*columns or df.columns).collect()))


def collect_as_dict(df: DataFrame, key: str, *values: str) -> dict:
    """Collect rows into a dict mapping each key to its value or tuple of values. Keys must be unique."""
    rows = df.selectExpr(key, *values).collect()
    result = {row[0]: row[1] if len(values) == 1 else row[1:] for row in rows}
    assert len(result) == len(rows), f"{key} repeats in {rows}"
    return result
