"""Cluster complaint locations into compact crew zones."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, floor, struct

from civicmill.runtime.scratch import materialize, materialized

KM_PER_DEGREE_LATITUDE = 111.2
KM_PER_DEGREE_LONGITUDE = 84.3

_SEEDING_CELL_KM = 0.1
_CONVERGENCE_TOLERANCE_KM = 0.08

Point = tuple[float, float]


def _assign_nearest_centroid(
    points: DataFrame, centroids: Sequence[Point]
) -> DataFrame:
    """Add a ``zone`` struct with the nearest centroid's ``distance``, ``id``, ``north`` and ``east``."""
    candidates_sql = ", ".join(
        f"named_struct('distance', sqrt(pow(north - {north!r}D, 2) + pow(east - {east!r}D, 2)), "
        f"'id', {zone_id}, 'north', {north!r}D, 'east', {east!r}D)"
        for zone_id, (north, east) in enumerate(centroids)
    )
    return points.selectExpr("*", f"array_min(array({candidates_sql})) AS zone")


def _init_centroids(points: DataFrame, num_zones: int, seed: int) -> list[Point]:
    """Seed centroids with k-means over weighted grid cells, whose count is bounded regardless of input size."""
    cells = (
        points.groupBy(
            *(floor(col(axis) / _SEEDING_CELL_KM) for axis in ("north", "east"))
        )
        .agg(
            array(avg("north"), avg("east")).alias("position"),
            count("*").alias("weight"),
        )
        .select(array_to_vector(col("position")).alias("features"), "weight")
    )
    kmeans = KMeans(
        k=num_zones,
        weightCol="weight",
        seed=seed,
        maxIter=100,
        tol=_CONVERGENCE_TOLERANCE_KM / 2,
        solver="row",
    )
    with materialized(points.sparkSession, cells) as train_df:
        if num_zones == 1 or train_df.isEmpty():
            return [(0.0, 0.0)]
        return [
            (float(north), float(east))
            for north, east in kmeans.fit(train_df).clusterCenters()
        ]


def _compute_zone_extents(points: DataFrame, centroids: Sequence[Point]) -> list[Row]:
    """Return the mean, minimum and maximum position of each non-empty zone, by descending complaint count."""
    position = struct("north", "east")
    by_zone = _assign_nearest_centroid(points, centroids).groupBy("zone.id")
    extents = by_zone.agg(
        struct(avg("north"), avg("east")).alias("mean"),
        F.min(position).alias("low"),
        F.max(position).alias("high"),
        count("*").alias("complaints"),
    )
    return sorted(extents.collect(), key=lambda zone: (-zone.complaints, zone.id))


def _refine_centroids(
    points: DataFrame, centroids: list[Point], num_zones: int
) -> list[Point]:
    """Run Lloyd's algorithm on all points until convergence. Replace empty zones by splitting the largest ones."""
    while extents := _compute_zone_extents(points, centroids):
        to_split = [zone for zone in extents if zone.low != zone.high][
            : num_zones - len(extents)
        ]
        converged = all(
            math.dist(zone.mean, centroids[zone.id]) <= _CONVERGENCE_TOLERANCE_KM
            for zone in extents
        )
        if converged and not to_split:
            return [
                centroids[zone_id] for zone_id in sorted(zone.id for zone in extents)
            ]
        centroids = [
            tuple(c)
            for zone in extents
            for c in ((zone.low, zone.high) if zone in to_split else (zone.mean,))
        ]
    return centroids


def assign_crew_zones(
    complaints: DataFrame, num_zones: int = 12, seed: int = 0
) -> DataFrame:
    """Return the zone, zone centroid and distance to that centroid for each complaint with coordinates.

    Each complaint is assigned to its nearest centroid, and each centroid is the mean position of its complaints.
    Fewer than ``num_zones`` zones are returned only if there are fewer distinct positions.
    """
    points = materialize(
        complaints.dropna(subset=["latitude", "longitude"]).select(
            "complaint_id",
            (col("latitude") * KM_PER_DEGREE_LATITUDE).alias("north"),
            (col("longitude") * KM_PER_DEGREE_LONGITUDE).alias("east"),
        )
    )
    return _assign_nearest_centroid(
        points,
        _refine_centroids(points, _init_centroids(points, num_zones, seed), num_zones),
    ).select(
        "complaint_id",
        col("zone.id").alias("zone_id"),
        (col("zone.north") / KM_PER_DEGREE_LATITUDE).alias("zone_latitude"),
        (col("zone.east") / KM_PER_DEGREE_LONGITUDE).alias("zone_longitude"),
        col("zone.distance").alias("distance_km"),
    )
