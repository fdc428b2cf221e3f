"""Exact geospatial k-nearest-neighbour search that avoids an all-pairs join in dense areas.

Sites are indexed in a hierarchical grid of cubes covering the Earth's surface. Each query point
starts with the top-level cubes covering its search radius and descends level by level, pruning
cubes that cannot contain any of its k nearest sites. The densest cube determines the depth.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from tiffin.functions.geo import cartesian_km, distance_km
from tiffin.operators.joins import lookup_join
from tiffin.operators.ranking import top_k
from tiffin.session import shuffle_partitions
from tiffin.storage import materialize

_AXES = ("x", "y", "z")
# Each level divides the edge length by four, so ten levels go from kilometres to millimetres.
_SPLIT_FACTOR = 4
_MAX_DEPTH = 10
# Pad every bound so that floating-point error cannot exclude a valid site.
_TOLERANCE_KM = 1e-6


def find_nearest_sites(
    query_points: DataFrame,
    sites: DataFrame,
    k: int,
    radius_km: float,
    cube_capacity: int = 64,
) -> DataFrame:
    """Find each query point's ``k`` nearest sites within ``radius_km``, breaking ties by lowest id.

    Both inputs must have one row per ``id`` with a valid ``point``. The result has the columns
    ``seeker`` (the query point's id), ``rank``, ``site`` and ``distance_km``.
    """
    top_level_edge_km = 2 * (radius_km + _TOLERANCE_KM)
    # Among sites with identical coordinates, only the first k by id can appear in the result.
    sites = materialize(
        top_k(sites, ["point"], ["id"], k)
        .select(col("id").alias("site"), col("point").alias("site_point"))
        .withColumns(cartesian_km("site_point"))
    )
    # Each query point fans out into many candidates, so AQE must not coalesce these partitions.
    query_points = (
        query_points.select(col("id").alias("seeker"), "point")
        .repartition(shuffle_partitions(query_points.sparkSession), "seeker")
        .withColumns(cartesian_km("point"))
    )

    edge_km = top_level_edge_km
    candidates = _explode_neighbour_cubes(query_points, edge_km)
    for _ in range(_MAX_DEPTH):
        if (
            sites.groupBy(_cube_index(edge_km))
            .count()
            .filter(col("count") > cube_capacity)
            .isEmpty()
        ):
            break
        subcubes = lookup_join(
            candidates, _summarize_subcubes(sites, edge_km), "cube", "inner"
        )
        candidates = _prune_subcubes(subcubes, k, radius_km).select(
            *query_points.columns, col("part").alias("cube")
        )
        edge_km /= _SPLIT_FACTOR

    indexed_sites = sites.select(
        _cube_index(edge_km).alias("cube"), "site", "site_point"
    )
    within_radius = (
        lookup_join(candidates, indexed_sites, "cube", "inner")
        .select(
            "seeker", "site", distance_km("point", "site_point").alias("distance_km")
        )
        .filter(col("distance_km") <= radius_km)
    )
    return top_k(within_radius, ["seeker"], ["distance_km", "site"], k).select(
        "seeker", "rank", "site", "distance_km"
    )


def _cube_index(edge_km: float) -> Column:
    return struct(*(floor(col(axis) / edge_km).alias(axis) for axis in _AXES))


def _explode_neighbour_cubes(query_points: DataFrame, edge_km: float) -> DataFrame:
    """Explode each query point into the eight cubes that cover half an edge in every direction."""
    for axis in _AXES:
        lower_index = floor(col(axis) / edge_km - 0.5)
        query_points = query_points.withColumn(
            f"cube_{axis}", explode(array(lower_index, lower_index + 1))
        )
    cube = struct(*(col(f"cube_{axis}").alias(axis) for axis in _AXES))
    return query_points.withColumn("cube", cube)


def _summarize_subcubes(sites: DataFrame, edge_km: float) -> DataFrame:
    """Compute the count and bounding box of the sites in each non-empty subcube."""
    return sites.groupBy(
        _cube_index(edge_km).alias("cube"),
        _cube_index(edge_km / _SPLIT_FACTOR).alias("part"),
    ).agg(
        count("*").alias("site_count"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )


def _prune_subcubes(subcubes: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Drop subcubes beyond the search radius or the upper bound on the k-th nearest distance.

    Uses chord distances, which have the same order as great-circle distances and never exceed them.
    """
    gaps = [
        (col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"))
        for axis in _AXES
    ]
    min_distance = sqrt(
        sum(greatest(below, above, lit(0.0)) ** 2 for below, above in gaps)
    )
    max_distance = sqrt(sum(least(below, above) ** 2 for below, above in gaps))
    distance_window = Window.partitionBy("seeker").orderBy("farthest")
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    kth_distance_bound = F.min(when(col("certain") >= k, col("farthest"))).over(
        full_window
    )
    return (
        subcubes.withColumns(
            {"nearest": min_distance - _TOLERANCE_KM, "farthest": max_distance}
        )
        .filter(col("nearest") <= radius_km)
        .withColumn("certain", F.sum("site_count").over(distance_window))
        .withColumn("enough_within", coalesce(kth_distance_bound, lit(radius_km)))
        .filter(col("nearest") <= col("enough_within"))
    )
