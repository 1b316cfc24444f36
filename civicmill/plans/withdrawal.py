"""Roll back bad bronze loads and revert their effects on downstream tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from civicmill.models.enriched import enrich
from civicmill.models.history import COMPLAINT_TRACKING, snapshot_each_load
from civicmill.models.schemas import FACT_SCHEMA
from civicmill.models.staging import (
    clean_column_expr,
    latest_complaints,
    with_raw_columns,
)
from civicmill.models.star import build_fact_rows
from civicmill.operators.joins import join_lookup, apply_hash_filter
from civicmill.operators.merge import ReplaceByKey, filter_above_high_water_mark
from civicmill.plans.gold import build_dimensions, build_summary
from civicmill.plans.lookups import stored_lookups
from civicmill.plans.silver import refresh_staging, stored_history, read_staging
from civicmill.runtime.scratch import materialize, materialized
from civicmill.runtime.session import run_in_parallel
from civicmill.sources.table import DEFAULT_PARTITION
from civicmill.sources.warehouse import (
    BRONZE,
    FACT,
    HISTORY,
    LATEST_COMPLAINTS,
    Warehouse,
)

_CLEAN_ID_EXPR = clean_column_expr("complaint_id")

_FactAndHistory = tuple[DataFrame, DataFrame]


def roll_back_loads(
    warehouse: Warehouse, start_date: date, end_date: date, as_of: datetime
) -> DataFrame:
    """Remove the loads in an inclusive date range from a built warehouse, and report on each affected complaint.

    Only the affected complaints are recomputed from their remaining records, and their history is rebuilt with one
    snapshot per remaining load. Data quality checks don't block the rollback. Bronze is updated last, so an
    interrupted rollback can be retried, and rerunning a completed one is a no-op.

    Landed files are not deleted. Fix or remove the bad ones, or the next load will ingest them again.
    """
    in_date_range = f"extracted_at >= DATE '{start_date}' AND extracted_at < DATE '{end_date + timedelta(days=1)}'"
    with warehouse.exclusive("bronze"), warehouse.exclusive("build"):
        bronze_table = warehouse.table(BRONZE)
        before = _read_fact_and_history(warehouse)
        partitions = [
            DEFAULT_PARTITION,
            *(
                day
                for day in bronze_table.periods
                if str(start_date) <= day <= str(end_date)
            ),
        ]
        candidates_df = bronze_table.read(partitions)
        removed_counts_df = materialize(
            _with_id(candidates_df.filter(in_date_range))
            .groupBy("complaint_id")
            .count()
        )
        if not removed_counts_df.isEmpty():
            _recompute_complaints(
                warehouse,
                bronze_table.read().filter(f"NOT ({in_date_range})"),
                removed_counts_df.select("complaint_id"),
                as_of,
            )
            bronze_table.thin(
                candidates_df.filter(f"NOT ({in_date_range})"), partitions
            )
        return _build_rollback_report(
            removed_counts_df.dropna(), before, _read_fact_and_history(warehouse)
        )


def _with_id(bronze_df: DataFrame) -> DataFrame:
    return with_raw_columns(bronze_df, ["complaint_id"]).withColumn(
        "complaint_id", expr(_CLEAN_ID_EXPR)
    )


def _recompute_complaints(
    warehouse: Warehouse, remaining_df: DataFrame, ids_df: DataFrame, as_of: datetime
) -> None:
    refresh_staging(warehouse)
    staging_table = warehouse.table(LATEST_COMPLAINTS)
    history_table = warehouse.table(HISTORY)
    merge_strategy = ReplaceByKey(_CLEAN_ID_EXPR, ids_df)
    affected_df = join_lookup(
        _with_id(remaining_df), ids_df, "complaint_id", "left_semi"
    ).select(remaining_df.columns)
    with materialized(warehouse.spark, affected_df) as records_df:
        run_in_parallel(
            warehouse.spark,
            lambda: staging_table.merge(
                latest_complaints(records_df), merge_strategy, staging_table.notes
            ),
            lambda: history_table.merge(
                COMPLAINT_TRACKING.start(snapshot_each_load(records_df)),
                merge_strategy,
                history_table.notes,
            ),
        )
    staged_df = read_staging(warehouse)
    fact_table = warehouse.table(FACT)
    dimensions = build_dimensions(
        warehouse, staged_df, stored_lookups(warehouse), as_of
    )
    fact_df = build_fact_rows(enrich(staged_df, as_of), dimensions, as_of)
    # Include loads that are not merged yet, or a recomputed row could advance the high-water mark past them.
    merge_ids_df = ids_df.union(
        filter_above_high_water_mark(
            staged_df, fact_table.read(), "extracted_at"
        ).select("complaint_id")
    )
    with FACT_SCHEMA.enforced(
        fact_df.join(merge_ids_df, "complaint_id", "left_semi")
    ) as conformed_df:
        fact_table.merge(conformed_df, ReplaceByKey(_CLEAN_ID_EXPR, merge_ids_df))
    build_summary(warehouse, as_of)


def _read_fact_and_history(warehouse: Warehouse) -> _FactAndHistory:
    return warehouse.read(FACT), stored_history(warehouse)


def _build_rollback_report(
    removed_counts_df: DataFrame, before: _FactAndHistory, after: _FactAndHistory
) -> DataFrame:
    report_df = removed_counts_df
    ids_df = removed_counts_df.select("complaint_id")
    for label, (fact_df, history_df) in {"before": before, "after": after}.items():
        affected_df = apply_hash_filter(fact_df, ids_df).selectExpr(
            "complaint_id", f"struct(*) AS {label}"
        )
        versions_df = apply_hash_filter(
            history_df.selectExpr(f"{_CLEAN_ID_EXPR} AS complaint_id"), ids_df
        )
        version_counts_df = versions_df.groupBy("complaint_id").agg(
            count("*").alias(f"versions_{label}")
        )
        report_df = report_df.join(affected_df, "complaint_id", "left").join(
            version_counts_df, "complaint_id", "left"
        )
    return report_df.selectExpr(
        "complaint_id",
        "count AS withdrawn_rows",
        """CASE WHEN before <=> after THEN 'none'
                WHEN after IS NULL THEN 'removed'
                WHEN before IS NULL THEN 'restored'
                ELSE 'reverted' END AS effect""",
        "after.status",
        "after.extracted_at",
        "zeroifnull(versions_before) AS versions_before",
        "zeroifnull(versions_after) AS versions_after",
    )
