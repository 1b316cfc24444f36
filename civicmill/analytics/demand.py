"""Complaint volume by area, type, time and submission channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_first,
    explode,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from civicmill.functions.numeric import rounded_ratio
from civicmill.operators.dimensions import UNKNOWN, coalesce_unknown
from civicmill.sources.paged import DEFAULT_PAGINATION, Paging

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def paginate_latest_complaints(
    staged: DataFrame, pagination: Paging = DEFAULT_PAGINATION
) -> DataFrame:
    """Return the latest complaints with the page offset and record index that a paginated extraction would use."""
    newest_first = [desc("created_at"), asc("complaint_id")]
    return (
        staged.select("complaint_id", "created_at", "status")
        .orderBy(*newest_first)
        .limit(pagination.max_records)
        .withColumn("place", row_number().over(Window.orderBy(*newest_first)) - 1)
        .selectExpr(
            f"(place div {pagination.page_size}) * {pagination.page_size} AS page_offset",
            f"pmod(place, {pagination.page_size}) AS record_index",
            "complaint_id",
            "created_at",
            "status",
        )
    )


def compute_per_capita_rates(described: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Return complaints per 100,000 residents, highest first. ``boroughs`` is the dimension or its lookup table."""
    populations = (
        boroughs.select("borough_name", "population_2020")
        .dropna()
        .filter(col("borough_name") != UNKNOWN)
    )
    rate_expr = rounded_ratio("count", "population_2020", places=2, per=100_000)
    return (
        described.groupBy("borough_name")
        .count()
        .join(populations, "borough_name")
        .selectExpr(
            "borough_name",
            "population_2020",
            "count AS total_complaints",
            f"cast({rate_expr} AS decimal(18, 2)) AS complaints_per_100k",
        )
        .orderBy(desc_nulls_first("complaints_per_100k"))
    )


def compute_hour_of_week_volume(described: DataFrame) -> DataFrame:
    """Count complaints per category for all 168 hours of the week and flag the peak hours."""
    group_cols = ["category", "created_day_of_week", "created_hour"]
    category_stats = (
        described.groupBy(group_cols)
        .count()
        .groupBy("category")
        .agg(
            map_from_entries(
                collect_list(struct(struct(*group_cols[1:]), "count"))
            ).alias("by_hour"),
            F.sum("count").alias("total"),
            F.max("count").alias("peak"),
        )
    )
    hourly_count = zeroifnull(try_element_at("by_hour", struct(*group_cols[1:])))
    return (
        category_stats.withColumn("created_day_of_week", explode(lit(list(WEEKDAYS))))
        .withColumn("created_hour", explode(sequence(lit(0), lit(23))))
        .select(
            *group_cols,
            hourly_count.alias("complaints"),
            (hourly_count / col("total")).alias("share"),
            (hourly_count == col("peak")).alias("is_peak"),
        )
    )


def compute_channel_shares(enriched: DataFrame) -> DataFrame:
    """Return each channel's weekly share, previous week's share, and geolocation and borough completeness."""
    weekly_stats = (
        enriched.groupBy("created_week", coalesce_unknown("submission_channel"))
        .agg(
            count("*").alias("complaints"),
            avg(col("has_geolocation").cast("int")).alias("geolocated_share"),
            avg(col("has_borough").cast("int")).alias("borough_share"),
        )
        .withColumn(
            "share",
            col("complaints")
            / F.sum("complaints").over(Window.partitionBy("created_week")),
        )
    )
    # Duplicate each row into the following week to avoid a self-join.
    stacked = weekly_stats.selectExpr(
        "*", "stack(2, true, created_week, false, created_week + 7) AS (is_own, week)"
    )
    shifted_share = when(~col("is_own"), col("share"))
    has_previous_week = count(shifted_share).over(Window.partitionBy("week")) > 0
    previous_share = F.max(shifted_share).over(
        Window.partitionBy("week", "submission_channel")
    )
    return (
        stacked.withColumn(
            "previous_share", coalesce(previous_share, when(has_previous_week, 0.0))
        )
        .filter("is_own")
        .select(
            "created_week",
            "submission_channel",
            "complaints",
            "share",
            "previous_share",
            "geolocated_share",
            "borough_share",
        )
    )


def rank_top_complaint_types(staged: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each community board's most frequent complaint types and their ``lift`` over the citywide share."""
    group_cols = ["community_board", "complaint_type"]
    counts = (
        staged.filter("community_board IS NOT NULL AND complaint_type IS NOT NULL")
        .groupBy(group_cols)
        .count()
    )
    rank_window = Window.partitionBy("community_board").orderBy(
        desc("count"), "complaint_type"
    )
    share = col("count") / col("in_board")
    city_share = col("of_type") / counts.agg(F.sum("count")).scalar()
    return (
        counts.withColumn("type_rank", row_number().over(rank_window))
        .filter(col("type_rank") <= top_n)
        .join(
            counts.groupBy("community_board").agg(F.sum("count").alias("in_board")),
            "community_board",
        )
        .join(
            counts.groupBy("complaint_type").agg(F.sum("count").alias("of_type")),
            "complaint_type",
        )
        .select(
            "community_board",
            "type_rank",
            "complaint_type",
            col("count").alias("complaints"),
            share.alias("share"),
            (share / city_share).alias("lift"),
        )
    )
