"""Deterministic k-means clustering, independent of input partitioning.

Spark ML seeds its centroids per partition and may return empty clusters. Here the initial centroids are
derived from hashes of the row keys, and empty clusters are reseeded. Each iteration is one
aggregation; only the centroids are collected to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    log,
    pmod,
    sqrt,
    xxhash64,
)

Vector = list[float]

# Vectors within this squared distance are considered equal up to floating-point summation error.
_SAME_VECTOR_TOLERANCE = 1e-18
# A row is misplaced if another centroid is closer than its assigned one by more than this.
_EPSILON = 1e-9


class Cluster(NamedTuple):
    centre: Vector
    n_members: int


def squared_distances(vector_col: str, centroids: list[Vector]) -> Column:
    """Return an array of the squared Euclidean distances from the vector to each centroid."""
    diffs = (
        [f"({vector_col}[{dim}] - {value!r}D)" for dim, value in enumerate(centroid)]
        for centroid in centroids
    )
    sums = (
        " + ".join(f"{diff} * {diff}" for diff in centroid_diffs)
        for centroid_diffs in diffs
    )
    return expr(f"CAST(array({', '.join(sums)}) AS ARRAY<DOUBLE>)")


def _seed_centres(
    df: DataFrame, key: str, vector_col: str, centroids: list[Vector], k: int
) -> list[Vector]:
    """Extend to at most ``k`` centroids using k-means++, weighting rows by squared distance to the nearest centroid."""
    centroids = list(centroids)
    while len(centroids) < k:
        weight = coalesce(array_min(squared_distances(vector_col, centroids)), lit(1.0))
        uniform = (pmod(xxhash64(key, lit(len(centroids))), lit(2**52)) + 0.5) / 2**52
        candidates = df.withColumn("_weight", weight).filter(
            col("_weight") > _SAME_VECTOR_TOLERANCE
        )
        sampled_row = (
            candidates.orderBy(-log(uniform) / col("_weight"), key)
            .select(vector_col)
            .first()
        )
        if sampled_row is None:
            break
        centroids.append(sampled_row[0])
    return centroids


def _assign_clusters(
    df: DataFrame,
    vector_col: str,
    centroids: list[Vector],
    output_col: str = "cluster_id",
) -> DataFrame:
    """Add the index of the nearest centroid, and ``_gaps``, the squared distances to all centroids."""
    with_distances = df.withColumn("_gaps", squared_distances(vector_col, centroids))
    return with_distances.withColumn(
        output_col, expr("int(array_position(_gaps, array_min(_gaps)) - 1)")
    )


def fit_k_means(
    df: DataFrame, key: str, vector_col: str, k: int, misplaced_share: float = 0.005
) -> tuple[DataFrame, list[Cluster]]:
    """Fit k-means and return ``df`` with ``cluster_id`` and centroid ``distance`` columns, along with the clusters.

    Produces ``k`` non-empty clusters, or one per distinct vector if there are fewer. Each centroid is the mean
    of its members, and at most ``misplaced_share`` of the rows are closer to another centroid than their own:
    each iteration measures that fraction for the previous one. ``df`` is scanned once per iteration, so checkpoint it.
    """
    centroids = _seed_centres(df, key, vector_col, [], k)
    k, prev_centroids, clusters = len(centroids), [], []
    means = expr(
        f"array({', '.join(f'avg({vector_col}[{i}])' for i in range(len(centroids[0]) if centroids else 0))})"
    )
    is_misplaced = sqrt(get("_gaps", "_earlier")) > sqrt(array_min("_gaps")) + _EPSILON
    while True:
        assigned = _assign_clusters(
            _assign_clusters(df, vector_col, prev_centroids, "_earlier"),
            vector_col,
            centroids,
        )
        cluster_stats = sorted(
            assigned.groupBy("cluster_id")
            .agg(means, count("*"), count_if(is_misplaced))
            .collect()
        )
        n_misplaced, n_rows = (
            sum(row[index] for row in cluster_stats) for index in (3, 2)
        )
        if len(clusters) == k and n_misplaced <= misplaced_share * n_rows:
            break
        prev_centroids, clusters = centroids, [
            Cluster(centroid, size) for _, centroid, size, _ in cluster_stats
        ]
        centroids = _seed_centres(
            df, key, vector_col, [cluster.centre for cluster in clusters], k
        )
    sq_distance = get(squared_distances(vector_col, centroids), "cluster_id")
    return (
        _assign_clusters(df, vector_col, prev_centroids)
        .drop("_gaps")
        .withColumn("distance", sqrt(sq_distance)),
        clusters,
    )
