"""Bronze table maintenance: compaction and quarantine of rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from civicmill.models.staging import get_version_order_columns
from civicmill.operators.latest import keep_latest
from civicmill.quality.audits import find_rejected_records
from civicmill.sources.warehouse import BRONZE, QUARANTINE, Warehouse


def compact(warehouse: Warehouse) -> DataFrame:
    """Deduplicate bronze, rewrite it partitioned by load day, and return row and file counts per day.

    Deduplication keeps the record that staging would select, so the next build has nothing to reprocess.
    Readers see the previous table version until the rewrite is committed.
    """
    with warehouse.exclusive("bronze"):
        bronze_table = warehouse.table(BRONZE)
        before_df = bronze_table.read()
        dedup_keys = ["filename", "raw_data"]
        order_columns = [
            column
            for column in get_version_order_columns(before_df.columns)
            if column not in dedup_keys
        ]
        bronze_table.thin(
            keep_latest(before_df, dedup_keys, order_columns), bronze_table.periods
        )
    load_day = col("extracted_at").cast("date").alias("load_day")
    compacted_by_day = bronze_table.read().groupBy(load_day)
    return (
        before_df.groupBy(load_day)
        .agg(count("*").alias("rows_before"))
        .join(
            compacted_by_day.agg(
                count("*").alias("rows_after"),
                count_distinct("filename").alias("source_files"),
            ),
            "load_day",
            "left",
        )
        .fillna(0)
    )


def quarantine_rejects(warehouse: Warehouse, bronze_df: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the rows staging rejects, including payload and reason, and return them."""
    quarantine_table = warehouse.table(QUARANTINE)
    quarantine_table.replace(find_rejected_records(bronze_df))
    return quarantine_table.read()
