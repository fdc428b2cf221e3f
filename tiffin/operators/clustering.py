"""K-means clustering for many groups of points in parallel.

Each group's initial centroids are fitted in a single task on a bounded-size grid summary. Lloyd's
iterations over all points then run as Spark aggregations, only for groups that have not converged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    array_sort,
    asinh,
    col,
    collect_list,
    collect_set,
    concat,
    cos,
    count,
    element_at,
    get,
    max_by,
    posexplode,
    radians,
    rint,
    size,
    struct,
    when,
    xxhash64,
)

from tiffin.functions.measures import clamp
from tiffin.operators.joins import lookup_join
from tiffin.operators.rows import union_by_name
from tiffin.storage import materialize_as_table, materialize

# Grid cells are 0.001 degrees wide at a group's mean location and widen with distance, so that
# fewer than 700 of them span the globe along either axis.
_GRID_CORE_DEGREES = 0.032
_GRID_CELLS = 32
# Coordinates are summed in integer units of about a metre. Integer sums do not depend on the
# order of addition, so the centroids are deterministic.
_UNITS_PER_DEGREE = 100_000
_MAX_ITERATIONS = 200


def cluster_points(
    points: DataFrame, key: str, k: int, tolerance: float = 0.0004
) -> DataFrame:
    """Find ``k`` clusters of ``lat`` and ``lon`` per ``key``, or one per distinct point if fewer.

    The result has ``cluster``, numbered from 1 in ``centre_lat`` and ``centre_lon`` order, and its
    ``point_count``. Longitude is scaled by the cosine of the group's mean latitude. Each point is
    assigned to its nearest centroid, and each centroid is within ``tolerance`` of its points' mean.
    """
    weighted_points = materialize(
        points.groupBy(key, "lat", "lon").agg(count("*").alias("weight"))
    )
    unconverged = _init_centroids(weighted_points, key, k)
    converged = []
    for _ in range(_MAX_ITERATIONS):
        clusters = _assign_to_centroids(
            lookup_join(weighted_points, unconverged, key, "inner"), key, k
        )
        groups = materialize_as_table(
            _check_convergence(clusters, key, k, tolerance), "clusters"
        )
        converged.append(groups.filter("settled").select(key, posexplode("clusters")))
        unconverged = groups.filter(~col("settled")).select(key, "scale", "centres")
        if unconverged.isEmpty():
            return union_by_name(converged).select(
                key,
                (col("pos") + 1).alias("cluster"),
                col("col.centre.lat").alias("centre_lat"),
                col("col.centre.lon").alias("centre_lon"),
                "col.point_count",
            )
    raise RuntimeError(f"the clusters have not settled after {_MAX_ITERATIONS} steps")


def _mean(coordinate: str) -> Column:
    weighted_sum = F.sum(rint(col(coordinate) * _UNITS_PER_DEGREE) * col("weight"))
    mean = weighted_sum / F.sum("weight") / _UNITS_PER_DEGREE
    return clamp(mean, F.min(coordinate), F.max(coordinate)).alias(coordinate)


def _squared_distance(point_a: Column, point_b: Column) -> Column:
    dy = point_a["lat"] - point_b["lat"]
    dx = (point_a["lon"] - point_b["lon"]) * col("scale")
    return dy * dy + dx * dx


def _init_centroids(weighted_points: DataFrame, key: str, k: int) -> DataFrame:
    mean_lat = F.round(F.sum(col("lat") * col("weight")) / F.sum("weight"), 9)
    group_means = weighted_points.groupBy(key).agg(
        struct(_mean("lat"), _mean("lon")).alias("middle"),
        cos(radians(mean_lat)).alias("scale"),
    )
    cell_indices = [
        rint(
            asinh((col(name) - col("middle")[name]) / _GRID_CORE_DEGREES) * _GRID_CELLS
        )
        for name in ("lat", "lon")
    ]
    summary = (
        lookup_join(weighted_points, group_means, key, "inner")
        .groupBy(key, "scale", *cell_indices)
        .agg(_mean("lat"), _mean("lon"), F.sum("weight").alias("weight"))
        .select(key, "scale", "lat", "lon", "weight")
    )

    def fit_group(cells: pa.Table) -> pa.Table:
        return _fit_weighted_kmeans(cells, k)

    centroids = summary.groupBy(key).applyInArrow(
        fit_group, summary.drop("weight").schema
    )
    return centroids.groupBy(key, "scale").agg(
        array_sort(collect_set(struct("lat", "lon"))).alias("centres")
    )


def _fit_weighted_kmeans(cells: pa.Table, k: int) -> pa.Table:
    """Run weighted k-means on one group's grid summary, with weighted farthest-first seeding."""
    lat, lon, weights = (cells[name].to_numpy() for name in ("lat", "lon", "weight"))
    order = np.lexsort((lon, lat))
    points, weights = np.column_stack([lat, lon])[order], weights[order].astype(float)
    scale = cells["scale"][0].as_py()

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        dy = points[:, 0] - centroids[:, :1]
        dx = (points[:, 1] - centroids[:, 1:]) * scale
        return dy * dy + dx * dx

    centroids = points[[weights.argmax()]]
    while len(centroids) < min(k, len(points)):
        seed_scores = weights * squared_distances(centroids).min(axis=0)
        centroids = np.vstack([centroids, points[seed_scores.argmax()]])
    labels = None
    for _ in range(_MAX_ITERATIONS):
        previous_labels, labels = labels, squared_distances(centroids).argmin(axis=0)
        if np.array_equal(previous_labels, labels):
            break
        cluster_weights, *weighted_sums = (
            np.bincount(labels, values) for values in (weights, *(points.T * weights))
        )
        centroids = (
            np.column_stack(weighted_sums)[cluster_weights > 0]
            / cluster_weights[cluster_weights > 0, None]
        )
    group = cells.drop_columns(["lat", "lon", "weight"]).slice(0, len(centroids))
    return group.append_column("lat", [centroids[:, 0]]).append_column(
        "lon", [centroids[:, 1]]
    )


def _assign_to_centroids(weighted_points: DataFrame, key: str, k: int) -> DataFrame:
    """Assign points to their nearest centroid and aggregate each non-empty cluster.

    Each cluster has its ``point_count``, ``mean`` and a sampled off-centroid point (``stray``).
    """
    point = struct("lat", "lon")
    distances = array(*(_squared_distance(point, get("centres", n)) for n in range(k)))
    nearest_index = array_position("distances", array_min("distances")).cast("int")
    centroid = element_at("centres", nearest_index)
    sample_hash = when(array_min("distances") > 0, xxhash64("lat", "lon"))
    seed_candidate = struct(
        max_by("lat", sample_hash).alias("lat"), max_by("lon", sample_hash).alias("lon")
    )
    return (
        weighted_points.withColumn("distances", distances)
        .groupBy(key, "scale", centroid.alias("centre"))
        .agg(
            F.sum("weight").alias("point_count"),
            struct(_mean("lat"), _mean("lon")).alias("mean"),
            when(count(sample_hash) > 0, seed_candidate).alias("stray"),
        )
    )


def _check_convergence(
    clusters: DataFrame, key: str, k: int, tolerance: float
) -> DataFrame:
    """Return each group's clusters, convergence flag and centroids for the next iteration."""
    groups = clusters.groupBy(key, "scale").agg(
        array_sort(
            collect_list(struct("centre", "point_count", "mean", "stray"))
        ).alias("clusters"),
        F.max(_squared_distance(col("centre"), col("mean"))).alias("squared_shift"),
    )
    seed_candidates = array_compact("clusters.stray")
    needs_reseeding = (size("clusters") < k) & (size(seed_candidates) > 0)
    reseeded = F.slice(concat("clusters.centre", seed_candidates), 1, k)
    next_centroids = when(needs_reseeding, reseeded).otherwise(col("clusters.mean"))
    has_converged = ~needs_reseeding & (col("squared_shift") <= tolerance**2)
    return groups.withColumns(
        {"settled": has_converged, "centres": array_sort(next_centroids)}
    )
