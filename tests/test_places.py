"""Tests for nearest neighbours, connected areas and zone clustering against brute-force results."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, make_df, run_sql
from tiffin.operators.areas import label_connected_areas
from tiffin.operators.clustering import cluster_points
from tiffin.operators.nearest import find_nearest_sites
from tiffin.plans.definitions import prepend_shared_ctes
from tiffin.plans.places import delivery_zones


def great_circle_km(point_a, point_b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*point_a, *point_b))
    h = math.sin((lat2 - lat1) / 2) ** 2
    h += math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def random_clustered_points(rng, count):
    """Yield points in clusters of varying density, including at a pole and on the antimeridian."""
    for _ in range(count):
        lat, lon = rng.choice(
            [(51.5, 0.0), (-17.0, 180.0), (89.99, rng.uniform(-180, 180))]
        )
        stddev = rng.choice([1e-5, 1e-3, 0.02, 0.3])
        lon = (lon + rng.gauss(0, stddev) + 180) % 360 - 180
        yield lat - abs(rng.gauss(0, stddev)), lon


def test_nearest_sites_match_brute_force(spark):
    rng = random.Random(8)
    sites = dict(enumerate([*random_clustered_points(rng, 400), *[(51.5, 0.0)] * 200]))
    query_points = dict(
        enumerate([*random_clustered_points(rng, 300), (51.5, 0.0), (10.0, 10.0)])
    )

    def make_points_df(points):
        rows = [
            (point_id, {"lat": lat, "lon": lon})
            for point_id, (lat, lon) in points.items()
        ]
        return make_df(spark, "id int, point struct<lat: double, lon: double>", rows)

    expected = []
    for query_id, query_point in query_points.items():
        ranked = sorted(
            (great_circle_km(query_point, point), site_id)
            for site_id, point in sites.items()
        )
        expected += [
            (query_id, rank, site_id)
            for rank, (km, site_id) in enumerate(ranked[:3], 1)
            if km <= 5
        ]
    nearest_df = find_nearest_sites(
        make_points_df(query_points), make_points_df(sites), 3, 5.0, cube_capacity=8
    )
    assert_same_rows(nearest_df.drop("distance_km"), expected)


def test_connected_areas_merge_across_tiles_of_every_size(spark):
    rng = random.Random(6)
    cells = {(-3000 + n, 2000 - n) for n in range(6000)}
    cells |= {(rng.randrange(440, 520), rng.randrange(440, 520)) for _ in range(3000)}
    cells |= {(9000, 18000), (9000, -18000), (8999, -18000), (-9000, 17999)}

    root_by_cell = {}
    for root in sorted(cells):
        frontier = [root]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in cells and cell not in root_by_cell:
                root_by_cell[cell] = root
                frontier += [(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    areas_df = label_connected_areas(make_df(spark, "cell_y int, cell_x int", cells))
    assert_same_rows(areas_df, [(*cell, *root) for cell, root in root_by_cell.items()])


def assert_zones_converged(points: pd.DataFrame, zones: pd.DataFrame):
    assert set(zones.town) == set(points.town)
    for town, town_points in points.groupby("town"):
        town_zones = zones[zones.town == town].sort_values(["centre_lat", "centre_lon"])
        scale = np.array([1, math.cos(math.radians(town_points.lat.mean()))])
        xy = town_points[["lat", "lon"]].to_numpy()
        centroids = town_zones[["centre_lat", "centre_lon"]].to_numpy()
        assert town_zones.zone.tolist() == list(
            range(1, min(4, len(np.unique(xy, axis=0))) + 1)
        )
        labels = (((xy[:, None] - centroids) * scale) ** 2).sum(axis=2).argmin(axis=1)
        assert town_zones.order_count.tolist() == np.bincount(labels).tolist()
        for n, centroid in enumerate(centroids):
            assert (
                np.hypot(*((xy[labels == n].mean(axis=0) - centroid) * scale)) <= 0.0005
            )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_delivery_zones_converge(spark, request, tables):
    tables_root = request.getfixturevalue(tables)
    points = run_sql(
        tables_root,
        prepend_shared_ctes("""
        SELECT town, deliveryAddress.lat AS lat, deliveryAddress.lon AS lon
        FROM order_placed_events JOIN restaurant_towns USING (restaurantId)
        WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
    """),
    ).to_pandas()
    zones = delivery_zones(spark, tables_root).toPandas()
    assert_zones_converged(points, zones)
    assert (
        dict(zip(zones.town, zones.town_orders)) == points.town.value_counts().to_dict()
    )


def test_clustering_degenerate_inputs_yields_max_possible_zones_deterministically(
    spark,
):
    rng = random.Random(9)
    rows = [("one spot", 10.123456789, 20.1)] * 50
    rows += [("two spots", 1.0, 1.0), ("two spots", 1.0, 2.0)]
    rows += [("one house", 5.0 + n * 1e-7, 5.0) for n in range(6)]
    rows += [("lopsided", 7.0, 7.0)] * 999 + [
        ("lopsided", 7.0, 7.0 + n * 1e-4) for n in (1, 2, 3)
    ]
    rows += [
        ("continent", rng.uniform(30, 60), rng.uniform(-20, 40)) for _ in range(2000)
    ]
    points_df = make_df(spark, "town string, lat double, lon double", rows)
    clusters_df = cluster_points(points_df, "town", 4)
    zones = clusters_df.toDF(
        "town", "zone", "centre_lat", "centre_lon", "order_count"
    ).toPandas()
    assert_zones_converged(points_df.toPandas(), zones)
    reclustered_df = cluster_points(points_df.repartition(7), "town", 4)
    assert sorted(reclustered_df.collect()) == sorted(clusters_df.collect())
