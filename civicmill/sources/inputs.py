"""Schemas and readers for input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from civicmill.models.star import Lookups
from civicmill.runtime.splits import read_with_small_splits

BRONZE_SCHEMA = "raw_data string, filename string, extracted_at timestamp_ntz, source_relation string"
# Loads run by this pipeline also store each record's index within its source file.
LOADED_BRONZE_SCHEMA = f"{BRONZE_SCHEMA}, record_index int"
ATTEMPT_SCHEMA = (
    "run_id bigint, page_offset bigint, attempt int, received_at timestamp_ntz, "
    "outcome string, http_status int, body string"
)
INPUT_SCHEMAS = {
    "complaints_raw": BRONZE_SCHEMA,
    "api_responses": ATTEMPT_SCHEMA,
    "landed_files": "filename string, modified_at timestamp_ntz, content string",
    "lookup_files": "lookup_name string, content string",
    "borough_lookup": (
        "borough_name string, borough_code string, county_name string, population_2020 bigint, area_sq_mi decimal(6,2)"
    ),
    "complaint_type_lookup": "complaint_type string, category string, is_quality_of_life boolean, is_emergency boolean",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in a folder."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.location(name))

    @property
    def bronze(self) -> DataFrame:
        return read_with_small_splits(
            self.spark, lambda spark: Inputs(spark, self.folder).read("complaints_raw")
        )

    @property
    def attempts(self) -> DataFrame:
        return self.read("api_responses")

    @property
    def landed_files(self) -> DataFrame:
        return self.read("landed_files")

    @property
    def boroughs(self) -> DataFrame:
        return self.read("borough_lookup")

    @property
    def types(self) -> DataFrame:
        return self.read("complaint_type_lookup")

    @property
    def lookups(self) -> Lookups:
        return Lookups(self.boroughs, self.types)
