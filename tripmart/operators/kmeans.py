"""Lloyd's k-means with custom initialization, which Spark's estimator does not support."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit, posexplode

Centroid = Sequence[float]

# Centroids closer than this are treated as equal; rounding error from summation order is smaller.
_TOLERANCE = 1e-9
MAX_ITERATIONS = 1000


def k_means(
    points: DataFrame, features_col: str, initial_cluster: Column, k: int
) -> DataFrame:
    """Add each point's zero-based ``cluster`` and its ``centre_distance``.

    ``initial_cluster`` assigns the points to at most ``k`` starting clusters, and no iteration
    increases the sum of squared distances. The algorithm converges when every point is closest to
    its own centroid. All ``k`` clusters are used if there are at least ``k`` distinct points. Each
    iteration scans ``points``, so materialize them first; only the centroids are collected.
    """
    assigned = points.withColumns(
        {"cluster": initial_cluster, "centre_distance": lit(0.0)}
    )
    centroids: list[Centroid] = []
    for _ in range(MAX_ITERATIONS):
        updated = _reseed_empty_clusters(
            points, features_col, _compute_centroids(assigned, features_col), k
        )
        if len(updated) == len(centroids) and all(
            d < _TOLERANCE for d in map(math.dist, updated, centroids)
        ):
            return assigned
        centroids = updated
        assigned = _assign_clusters(points, features_col, centroids)
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} steps")


def _compute_centroids(assigned: DataFrame, features_col: str) -> list[Centroid]:
    coordinates = assigned.select("cluster", posexplode(features_col)).groupBy(
        "cluster", "pos"
    )
    centroids: dict[int, list[float]] = {}
    for cluster, _, mean in sorted(coordinates.avg("col").collect()):
        centroids.setdefault(cluster, []).append(mean)
    return list(centroids.values())


def _reseed_empty_clusters(
    points: DataFrame, features_col: str, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    while 0 < len(centroids) < k:
        by_distance = _assign_clusters(points, features_col, centroids).orderBy(
            desc("centre_distance"), features_col
        )
        farthest = by_distance.first()
        if farthest.centre_distance < _TOLERANCE:
            break
        centroids = [*centroids, farthest[features_col]]
    return centroids


def _assign_clusters(
    points: DataFrame, features_col: str, centroids: Sequence[Centroid]
) -> DataFrame:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    squared_diffs_sql = f"zip_with({features_col}, centre, (a, b) -> (a - b) * (a - b))"
    distance_sql = (
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square))"
    )
    distances = points.selectExpr(
        "*", f"transform(array({centroids_sql}), centre -> {distance_sql}) AS _away"
    )
    return distances.selectExpr(
        *points.columns,
        "int(array_position(_away, array_min(_away))) - 1 AS cluster",
        "array_min(_away) AS centre_distance",
    )
