"""Compact, mergeable sketches for non-additive metrics that can't be rolled up from the daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from civicmill.analytics.addresses import add_normalized_address
from civicmill.functions.temporal import month_of
from civicmill.models.staging import clean_records
from civicmill.operators.dimensions import coalesce_unknown

# KLL quantile sketches of this size stay below 25 kB and have a rank error of about 0.4%.
QUANTILE_SKETCH_SIZE = 800
# HyperLogLog sketches with 2^14 registers take 16 kB and have a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

RESPONSE_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

_PARTITIONS_PER_SUMMARY = 256


def response_sketches(described: DataFrame) -> DataFrame:
    """Build a KLL sketch of response hours per day and category, regardless of complaint status."""
    hours = col("response_time_hours").cast("bigint")
    return (
        described.filter(hours.isNotNull())
        .groupBy("created_date", "category")
        .agg(
            count("*").alias("complaints"),
            kll_sketch_agg_bigint(hours, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )


def estimate_monthly_response_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate response time percentiles per month and category using only `response_sketches` output."""
    return (
        sketches.groupBy(
            expr(month_of("created_date")).alias("created_month"), "category"
        )
        .agg(
            F.sum("complaints").alias("complaints"),
            kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumns(
            {
                name: kll_sketch_get_quantile_bigint("sketch", lit(quantile)).cast(
                    "double"
                )
                for name, quantile in RESPONSE_PERCENTILES.items()
            }
        )
        .drop("sketch")
    )


def address_sketches(enriched: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of complaint addresses per day and borough."""
    return (
        add_normalized_address(enriched)
        .groupBy("created_date", coalesce_unknown("borough", "borough_name"))
        .agg(
            count("*").alias("complaints"),
            hll_sketch_agg("address", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct addresses by borough-month, borough, month and overall using only `address_sketches` output."""
    merge_aggs = [
        F.sum("complaints").alias("complaints"),
        hll_union_agg("sketch").alias("sketch"),
    ]
    return (
        sketches.groupBy(
            "borough_name", expr("left(cast(created_date AS string), 7) AS period")
        )
        .agg(*merge_aggs)
        .selectExpr(
            """stack(4, 'borough_month', borough_name, period, 'borough', borough_name, 'All',
                     'month', 'All', period, 'all', 'All', 'All') AS (breakdown, borough_name, period)""",
            "complaints",
            "sketch",
        )
        .groupBy("breakdown", "borough_name", "period")
        .agg(*merge_aggs)
        .withColumn("addresses", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def find_heavy_hitter_addresses(
    bronze: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Find address and type pairs in at least ``1 / inverse_support`` of bronze rows, without counting every pair.

    A frequent-items sketch of ``16 * inverse_support`` entries has an error below a quarter of that support
    threshold, so a cutoff at three quarters of it gives no false negatives and excludes pairs below half of it.
    Sketches are merged in two stages so that no single task receives the sketches of all input partitions.
    """
    sketch_size = 16 * inverse_support
    pairs = add_normalized_address(
        clean_records(bronze, ["incident_address", "complaint_type"])
    ).dropna(subset="complaint_type")
    return (
        pairs.selectExpr(
            "to_json(array(address, complaint_type)) AS pair",
            f"spark_partition_id() div {_PARTITIONS_PER_SUMMARY} AS batch",
        )
        .groupBy("batch")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {sketch_size}) AS sketch"),
            count("*").alias("records"),
        )
        # Group by a constant so empty input returns no rows. A global aggregate would fail with no sketches to combine.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
            F.sum("records").alias("total_records"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))",
            "total_records",
        )
        .filter(f"count * {4 * inverse_support} >= total_records * 3")
        .selectExpr(
            "from_json(item, 'array<string>') AS pair", "count", "total_records"
        )
        .selectExpr(
            "pair[0] AS address",
            "pair[1] AS complaint_type",
            "count AS records",
            "total_records",
        )
    )
