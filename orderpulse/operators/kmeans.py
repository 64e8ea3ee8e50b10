"""K-means clustering of geographic positions, using planar distances in degrees.

MLlib's ``KMeans`` uses a single initialization, which can converge to a cost far above the optimum. This module
tries many initializations on a fixed-size histogram, then refines the best with Lloyd iterations over all
positions in Spark.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.domain import Position
from orderpulse.storage.scratch import materialize

_HISTOGRAM_BINS_PER_AXIS = 128
_NUM_INITS = 16
_MAX_ITERATIONS = 300


def cluster_positions(points_df: DataFrame, count: int, tolerance: float) -> DataFrame:
    """Group points (``lat``, ``lon``) into ``count`` clusters, or one per distinct position if there are fewer.

    Returns ``cluster_no`` (1-based, ordered by latitude then longitude), ``lat``, ``lon`` and ``point_count``.
    Each point is assigned to the nearest centroid, with ties going to the lower cluster number. No cluster is
    empty, and every centroid is within ``tolerance`` of the mean of its points.
    """
    if count < 1:
        raise ValueError("at least one cluster is needed")
    positions_df = materialize(
        points_df.groupBy("lat", "lon").agg(F.count("*").alias("weight")), "positions"
    )
    centroids = _select_initial_centroids(positions_df, count)
    for _ in range(_MAX_ITERATIONS):
        centroids.sort()
        clusters_df = _aggregate_clusters(positions_df, centroids)
        clusters = clusters_df.collect()
        means = [Position(cluster.mean_lat, cluster.mean_lon) for cluster in clusters]
        # Reseed empty clusters from the positions farthest from their centroids.
        outliers = sorted(
            (cluster.farthest for cluster in clusters if cluster.spot_count > 1),
            reverse=True,
        )
        reseeded = [
            Position(outlier.lat, outlier.lon)
            for outlier in outliers[: count - len(clusters)]
        ]
        converged = all(
            math.dist(mean, (c.lat, c.lon)) <= tolerance
            for mean, c in zip(means, clusters)
        )
        if not clusters or (
            converged and not reseeded and len(clusters) == len(centroids)
        ):
            return clusters_df.select("cluster_no", "lat", "lon", "point_count")
        centroids = means + reseeded
    raise RuntimeError(
        f"k-means has not settled to {tolerance} degrees after {_MAX_ITERATIONS} passes"
    )


def _aggregate_clusters(
    positions_df: DataFrame, centroids: list[Position]
) -> DataFrame:
    squared_distances = ", ".join(
        f"pow(lat - {c.lat}D, 2) + pow(lon - {c.lon}D, 2)" for c in centroids
    )
    return (
        positions_df.selectExpr("*", f"array({squared_distances}) AS distances")
        .selectExpr("*", "array_min(distances) AS distance")
        .groupBy(F.expr("int(array_position(distances, distance)) AS cluster_no"))
        .agg(
            F.expr("count(*) AS spot_count"),
            F.expr("sum(weight) AS point_count"),
            F.expr("sum(lat * weight) / sum(weight) AS mean_lat"),
            F.expr("sum(lon * weight) / sum(weight) AS mean_lon"),
            F.expr(
                "struct(max(distance), max_by(lat, distance) AS lat, max_by(lon, distance) AS lon) AS farthest"
            ),
        )
        .selectExpr(
            "*",
            f"element_at(array({', '.join(f'{c.lat}D' for c in centroids)}), cluster_no) AS lat",
            f"element_at(array({', '.join(f'{c.lon}D' for c in centroids)}), cluster_no) AS lon",
        )
    )


def _select_initial_centroids(positions_df: DataFrame, count: int) -> list[Position]:
    ((extent,),) = positions_df.selectExpr(
        "greatest(max(lat) - min(lat), max(lon) - min(lon), 1e-9)"
    ).collect()
    bin_width = extent / _HISTOGRAM_BINS_PER_AXIS
    histogram_df = (
        positions_df.groupBy(
            F.expr(f"floor(lat / {bin_width}D)"), F.expr(f"floor(lon / {bin_width}D)")
        )
        .agg(F.expr("array(sum(lat * weight), sum(lon * weight), sum(weight)) AS sums"))
        .select("sums")
    )
    sums = np.array(sorted(row.sums for row in histogram_df.collect())).reshape(-1, 3)
    if not len(sums):
        # Any centroid works for empty input: no points are assigned to it, so the result is empty.
        return [Position(0.0, 0.0)]
    weights = sums[:, 2]
    points = (sums[:, 0] + 1j * sums[:, 1]) / weights
    fits = (
        _fit(points, weights, min(count, len(points)), np.random.default_rng(seed))
        for seed in range(_NUM_INITS)
    )
    _, best_centroids = min(fits, key=lambda fit: fit[0])
    return [
        Position(float(centroid.real), float(centroid.imag))
        for centroid in best_centroids
    ]


def _fit(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ once on weighted points in the complex plane and return the cost and centroids."""
    centroids = rng.choice(points, 1, p=weights / weights.sum())
    while len(centroids) < count:
        sampling_weights = (
            weights * np.abs(points[:, None] - centroids).min(axis=1) ** 2
        )
        centroids = np.append(
            centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
    for _ in range(_MAX_ITERATIONS):
        labels = np.abs(points[:, None] - centroids).argmin(axis=1)
        membership = (labels == np.arange(count)[:, None]) * weights
        total_weights = membership.sum(axis=1)
        means = np.where(
            total_weights > 0,
            (membership * points).sum(axis=1) / np.maximum(total_weights, 1),
            centroids,
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return float(weights @ np.abs(points - centroids[labels]) ** 2), centroids
