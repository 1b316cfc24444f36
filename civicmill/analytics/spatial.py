"""Spatial aggregation and clustering of complaints.

Complaints are pre-aggregated by grid cell. Later steps operate on cells, so a location
with a million complaints costs no more than one with a single complaint.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, pmod, struct

from civicmill.functions.temporal import time_bucket
from civicmill.operators.components import assign_node_ids, with_components
from civicmill.operators.joins import NUM_SALTS
from civicmill.operators.percentiles import exact_percentiles

MAP_CELLS_PER_DEGREE = 500
INCIDENT_CELLS_PER_DEGREE = 1_000
INCIDENT_GAP_SECONDS = 3_600

CELL_COLUMNS = ["cell_y", "cell_x"]


def add_grid_cell(complaints: DataFrame, cells_per_degree: int) -> DataFrame:
    """Add grid cell indices using exact arithmetic. An index is null if its coordinate is missing."""
    return complaints.selectExpr(
        "*",
        f"cast(floor(latitude * {cells_per_degree}) AS int) AS cell_y",
        f"cast(floor(longitude * {cells_per_degree}) AS int) AS cell_x",
    )


def _explode_offsets(
    df: DataFrame, axes: Sequence[str], offsets: Iterable[tuple[int, ...]]
) -> DataFrame:
    """Replicate each row once per offset, adding the offset to its ``axes`` columns."""
    offsets_sql = ", ".join(f"array{offset}" for offset in offsets)
    shifted_cols = {
        axis: col(axis) + col("_shift")[index] for index, axis in enumerate(axes)
    }
    return (
        df.selectExpr("*", f"explode(array({offsets_sql})) AS _shift")
        .withColumns(shifted_cols)
        .drop("_shift")
    )


def _find_adjacent_pairs(
    nodes: DataFrame, group_col: str, axes: Sequence[str]
) -> DataFrame:
    """Return each pair of adjacent grid nodes in a group once, with ``here`` before ``there`` in ``axes`` order."""
    forward_offsets = [
        offset
        for offset in product((-1, 0, 1), repeat=len(axes))
        if offset > (0,) * len(axes)
    ]
    return (
        _explode_offsets(nodes, axes, forward_offsets)
        .alias("here")
        .join(nodes.alias("there"), [group_col, *axes])
    )


def build_heat_map(
    described: DataFrame, cells_per_degree: int = MAP_CELLS_PER_DEGREE
) -> DataFrame:
    """Return complaint counts, the top category and the 3x3 neighbourhood total for each grid cell."""
    cells = (
        add_grid_cell(described.filter("has_geolocation"), cells_per_degree)
        .groupBy(*CELL_COLUMNS, "category")
        .agg(
            count("*").alias("complaints"), count_if("is_open").alias("open_complaints")
        )
        .groupBy(CELL_COLUMNS)
        .agg(
            struct(
                *CELL_COLUMNS,
                F.sum("complaints").alias("complaints"),
                F.sum("open_complaints").alias("open_complaints"),
                F.min(struct(-col("complaints"), "category"))["category"].alias(
                    "top_category"
                ),
            ).alias("origin")
        )
    )
    return (
        _explode_offsets(cells, CELL_COLUMNS, product((-1, 0, 1), repeat=2))
        .withColumn(
            "nearby_complaints",
            F.sum("origin.complaints").over(Window.partitionBy(*CELL_COLUMNS)),
        )
        .filter("cell_y = origin.cell_y AND cell_x = origin.cell_x")
        .select("origin.*", "nearby_complaints")
    )


def find_hotspots(
    described: DataFrame, cells_per_degree: int = MAP_CELLS_PER_DEGREE
) -> DataFrame:
    """Find connected components of cells above their category's median count, each identified by its first cell."""
    cells = (
        add_grid_cell(described.filter("has_geolocation"), cells_per_degree)
        .groupBy("category", *CELL_COLUMNS)
        .count()
    )
    medians = exact_percentiles(cells, ["category"], "count", {"median": 0.5})
    dense_cells = assign_node_ids(
        cells.join(medians, "category").filter("count > median"),
        "category",
        *CELL_COLUMNS,
    )
    edges = _find_adjacent_pairs(dense_cells, "category", CELL_COLUMNS).selectExpr(
        "here.node AS here", "there.node AS there"
    )
    return (
        with_components(dense_cells, edges)
        .groupBy("category", "component")
        .agg(
            *(min_by(axis, "node").alias(axis) for axis in CELL_COLUMNS),
            count("*").alias("cells"),
            F.sum("count").alias("complaints"),
            F.max("count").alias("peak_complaints"),
        )
        .drop("component")
    )


def cluster_incidents(
    staged: DataFrame,
    cells_per_degree: int = INCIDENT_CELLS_PER_DEGREE,
    gap_seconds: int = INCIDENT_GAP_SECONDS,
) -> DataFrame:
    """Assign each complaint to an incident: a connected component of same-type complaints close in space and time.

    To avoid pairwise comparisons, complaints with the same type, cell and time bucket are merged into one node.
    Adjacent nodes share an edge if the later one starts within ``gap_seconds`` of the earlier one's end.
    """
    axes = ["slot", *CELL_COLUMNS]
    node_key = ["complaint_type", *axes]
    complaints = add_grid_cell(staged, cells_per_degree).selectExpr(
        "complaint_id",
        "created_at",
        "complaint_type",
        f"{time_bucket('created_at', gap_seconds)} AS slot",
        *CELL_COLUMNS,
    )
    has_node_key = " AND ".join(f"{column} IS NOT NULL" for column in node_key)
    eligible = complaints.filter(has_node_key)
    nodes = assign_node_ids(
        eligible.groupBy(node_key).agg(
            F.min(struct("created_at", "complaint_id")).alias("first"),
            F.max("created_at").alias("last_at"),
            count("*").alias("size"),
        ),
        *node_key,
    )
    edges = (
        _find_adjacent_pairs(
            nodes.selectExpr("*", "first.created_at AS first_at"),
            "complaint_type",
            axes,
        )
        .filter(f"there.first_at <= here.last_at + INTERVAL {gap_seconds} SECONDS")
        .selectExpr("here.node AS here", "there.node AS there")
    )
    # One incident can contain a large fraction of all nodes, so salt the aggregation and join to limit skew.
    salted_nodes = with_components(nodes, edges).withColumn(
        "share", pmod("node", lit(NUM_SALTS))
    )
    incident_window = Window.partitionBy("component")
    totals = (
        salted_nodes.groupBy("component", "share")
        .agg(F.min("first").alias("first"), F.sum("size").alias("size"))
        .withColumns(
            {
                "first": F.min("first").over(incident_window),
                "size": F.sum("size").over(incident_window),
            }
        )
    )
    node_incidents = salted_nodes.select(*node_key, "component", "share").join(
        totals, ["component", "share"]
    )
    clustered = eligible.join(node_incidents, node_key).selectExpr(
        "complaint_id",
        "first.complaint_id AS incident_id",
        "size AS incident_size",
        "first.created_at AS incident_started_at",
    )
    singletons = complaints.filter(f"NOT ({has_node_key})").selectExpr(
        "complaint_id", "complaint_id", "1L", "created_at"
    )
    return clustered.union(singletons)
