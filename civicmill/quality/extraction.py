"""Reliability and overlap metrics for extraction runs against the paginated source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from civicmill.models.staging import clean_column_expr, with_raw_columns
from civicmill.runtime.scratch import materialize
from civicmill.sources.landing import extract_page_records

FAILED_RESULTS = ("unreachable", "http_error", "invalid_json")


def compute_source_reliability(pages_df: DataFrame) -> DataFrame:
    """For each page offset, count the pages that ultimately failed, by cause, and those that succeeded on retry.

    Sources tend to slow down at high offsets, so this helps decide whether to reduce the page size or add retries.
    """
    return (
        pages_df.groupBy("page_offset")
        .agg(
            count("*").alias("pages"),
            expr("count_if(attempts > 1 AND records IS NOT NULL) AS saved_by_retry"),
            *(
                count_if(col("result") == result).alias(result)
                for result in FAILED_RESULTS
            ),
        )
        .withColumn("failed_share", expr(f"({' + '.join(FAILED_RESULTS)}) / pages"))
    )


def compute_run_overlap(pages_df: DataFrame) -> DataFrame:
    """For each run that landed complaints, count its distinct ids and the share already seen under a lower run id.

    A run fetches only the newest records. No overlap with earlier runs may indicate a gap in the data, while
    near-total overlap means the run fetches more than it needs.
    """
    records_df = with_raw_columns(
        extract_page_records(pages_df), ["complaint_id"]
    ).filter("complaint_id IS NOT NULL")
    run_complaints_df = materialize(
        records_df.selectExpr(
            "run_id", f"{clean_column_expr('complaint_id')} AS complaint_id"
        ).distinct()
    )
    first_seen_df = run_complaints_df.groupBy("complaint_id").agg(
        F.min("run_id").alias("run_id")
    )
    return (
        run_complaints_df.selectExpr("run_id", "false AS is_first")
        .union(first_seen_df.selectExpr("run_id", "true"))
        .groupBy("run_id")
        .agg(
            expr("count_if(NOT is_first) AS complaints"),
            expr("count_if(is_first) AS new_complaints"),
        )
        .withColumn("overlap_share", expr("(complaints - new_complaints) / complaints"))
    )
