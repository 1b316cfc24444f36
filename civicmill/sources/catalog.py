"""Register warehouse models in the Spark catalog so that analysts can query them with SQL."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicmill.functions.text import literal
from civicmill.models.enriched import enrich_steps
from civicmill.models.staging import (
    STAGED_COLUMNS,
    flatten_steps,
    stage_source_sql,
    stage_steps,
)
from civicmill.operators.steps import Step, build_view_sql
from civicmill.runtime.folders import Folder
from civicmill.sources.table import Table

LAYERS = ("bronze", "silver", "gold")

_BRONZE = "bronze.complaints_raw"
_FLATTENED = "silver.flatten_complaints"
_STAGED = "silver.stage_complaints"
_ENRICHED = "silver.enrich_complaints"
_PUBLISH_MARKER = "published.json"


class Catalog:
    """Manages ``<layer>.<name>`` catalog entries, which track the tables of the most recently published warehouse."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._spark = folder.spark
        self._owner = f"Published from {folder.uri}"

    def publish(self, tables: Mapping[str, Table], as_of: datetime | None) -> list[str]:
        """Register ``tables`` (which must include bronze) and the three views over bronze, and return their names."""
        for layer in LAYERS:
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {literal(self._folder.uri_of(layer))}"
            )
        for name, table in tables.items():
            self._point_at(name, table)
        self._define(_FLATTENED, _BRONZE, flatten_steps())
        self._define(
            _ENRICHED,
            _STAGED,
            enrich_steps(STAGED_COLUMNS, as_of or "localtimestamp()"),
        )
        self._folder.create_json(_PUBLISH_MARKER, {"layers": LAYERS})
        return [*tables, _FLATTENED, _STAGED, _ENRICHED]

    def follow(self, name: str, table: Table) -> None:
        """Sync an entry to the table's new version if this warehouse is published and still owns the entries."""
        catalog = self._spark.catalog
        if self._folder.exists(_PUBLISH_MARKER) and catalog.tableExists(_BRONZE):
            if catalog.getTable(_BRONZE).description == self._owner:
                self._point_at(name, table)

    def _define(self, view: str, source: str, steps: Sequence[Step]) -> None:
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {build_view_sql(source, steps)}"
        )

    def _point_at(self, name: str, table: Table) -> None:
        """Create or update an external table. Additive changes are applied in place so that readers don't fail."""
        sql = self._spark.sql
        schema = table.schema.toNullable()
        location = literal(table.location)
        num_existing_columns = self._reusable_columns(name, schema)
        if not num_existing_columns:
            sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true) "
                f"COMMENT {literal(self._owner)} LOCATION {location}"
            )
        elif num_existing_columns < len(schema):
            sql(
                f"ALTER TABLE {name} ADD COLUMNS ({schema[num_existing_columns:].toDDL()})"
            )
        if name == _BRONZE and num_existing_columns < len(schema):
            self._define(
                _STAGED,
                stage_source_sql(_BRONZE, schema.names),
                stage_steps(schema.names),
            )
        if num_existing_columns:
            sql(f"ALTER TABLE {name} SET LOCATION {location}")

    def _reusable_columns(self, name: str, schema: StructType) -> int:
        """Count the leading columns of ``schema`` already registered. Drop the table if it can't be extended."""
        if not self._spark.catalog.tableExists(name):
            return 0
        existing_table = self._spark.catalog.getTable(name)
        if existing_table.tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and isn't an external table; replacing it could destroy its data."
            )
        existing_columns = [
            row[:2] for row in self._spark.sql(f"DESCRIBE TABLE {name}").collect()
        ]
        target_columns = [
            (column.name, column.dataType.simpleString()) for column in schema
        ]
        if (
            existing_table.description == self._owner
            and existing_columns == target_columns[: len(existing_columns)]
        ):
            return len(existing_columns)
        self._spark.sql(f"DROP TABLE {name}")
        return 0


def _aggregate_per_relation(
    spark: SparkSession,
    names: Iterable[str],
    build_metrics: Callable[[str, list[str]], list[str]],
) -> DataFrame:
    def aggregate_relation(name: str) -> DataFrame:
        (layer, relation), df = map(literal, name.split(".")), spark.table(name)
        return df.selectExpr(
            f"{layer} AS layer",
            f"{relation} AS relation",
            *build_metrics(name, df.columns),
        )

    return reduce(DataFrame.union, map(aggregate_relation, names))


def describe_relations(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return each relation's kind (table or view), row count and column count, queried through the catalog."""

    def build_metrics(name: str, columns: list[str]) -> list[str]:
        kind = "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
        return [
            f"{literal(kind)} AS kind",
            "count(*) AS row_count",
            f"{len(columns)} AS column_count",
        ]

    return _aggregate_per_relation(spark, names, build_metrics)


def describe_freshness(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return each relation's row count and latest load or build time, queried through the catalog."""

    def build_metrics(_name: str, columns: list[str]) -> list[str]:
        timestamp_col = next(
            (
                c
                for c in ("extracted_at", "dim_loaded_at", "report_loaded_at")
                if c in columns
            ),
            "NULL",
        )
        return [
            "count(*) AS row_count",
            f"max(cast({timestamp_col} AS timestamp_ntz)) AS newest_at",
        ]

    return _aggregate_per_relation(spark, names, build_metrics)
