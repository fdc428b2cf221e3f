"""Geospatial analysis of customers, restaurants and demand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from tiffin import catalog
from tiffin.entities import get_latest_locations, get_restaurant_towns
from tiffin.functions.geo import is_valid_point
from tiffin.operators.areas import label_connected_areas
from tiffin.operators.clustering import cluster_points
from tiffin.operators.joins import lookup_join
from tiffin.operators.nearest import find_nearest_sites
from tiffin.sources.tables import read_events

_CELLS_PER_DEGREE = 100


def _read_delivery_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    placed = read_events(spark, data_dir, catalog.PLACED)
    return placed.filter(is_valid_point("deliveryAddress")).select(
        "restaurantId", "deliveryAddress.*"
    )


def nearest_restaurants(
    spark: SparkSession, data_dir: str, size: int = 3, reach_km: float = 5.0
) -> DataFrame:
    """Find the ``size`` nearest restaurants within ``reach_km`` of each customer."""
    customers, restaurants = (
        get_latest_locations(read_events(spark, data_dir, topic), "id").toDF(
            "id", "point"
        )
        for topic in (catalog.USERS, catalog.RESTAURANTS)
    )
    nearest = find_nearest_sites(customers, restaurants, size, reach_km)
    return nearest.withColumnsRenamed({"seeker": "customerId", "site": "restaurantId"})


def demand_hotspots(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Return grid cells with at least ``min_orders`` orders, labelled by connected area."""
    cell_columns = [
        floor(col(coordinate) * _CELLS_PER_DEGREE).cast("int").alias(alias)
        for coordinate, alias in (("lat", "cell_y"), ("lon", "cell_x"))
    ]
    addresses = _read_delivery_addresses(spark, data_dir)
    cells = addresses.groupBy(*cell_columns).agg(count("*").alias("order_count"))
    hotspots = label_connected_areas(cells.filter(col("order_count") >= min_orders))
    areas = hotspots.groupBy("area_y", "area_x").agg(
        count("*").alias("area_cells"), F.sum("order_count").alias("area_orders")
    )
    return lookup_join(hotspots, areas, ["area_y", "area_x"], "inner")


def delivery_zones(spark: SparkSession, data_dir: str, zones: int = 4) -> DataFrame:
    """Cluster each town's delivery addresses into zones. Centroids suggest courier waiting spots."""
    towns = get_restaurant_towns(read_events(spark, data_dir, catalog.RESTAURANTS))
    addresses = lookup_join(
        _read_delivery_addresses(spark, data_dir), towns, "restaurantId", "inner"
    )
    return (
        cluster_points(addresses, "town", zones)
        .withColumnsRenamed({"cluster": "zone", "point_count": "order_count"})
        .withColumn(
            "town_orders", F.sum("order_count").over(Window.partitionBy("town"))
        )
    )
