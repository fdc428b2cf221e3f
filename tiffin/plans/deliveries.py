"""Delivery duration and ETA accuracy metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from tiffin import catalog
from tiffin.entities import (
    delivery_minutes,
    get_latest_locations,
    aggregate_per_order,
    valid_wait_or_null,
    get_restaurant_towns,
)
from tiffin.functions.geo import distance_km, is_valid_point
from tiffin.functions.measures import clamp, finite
from tiffin.functions.times import SECOND, clock_minutes, elapsed, utc_hour
from tiffin.maintenance import sketches
from tiffin.operators import quantiles
from tiffin.operators.decoding import decode
from tiffin.operators.distribution import bin_index
from tiffin.operators.joins import lookup_join
from tiffin.operators.ordered import lag, with_window_columns
from tiffin.operators.rows import replicate_rows
from tiffin.sources.tables import read_events, read_log

_MAX_DISTANCE_BUCKET_KM = 10
_REVISION_SECONDS = 60
# Lateness is reported in five-minute bands; the first and last are open-ended.
_BAND_MINUTES = 5
_FIRST_BAND = -10
_LAST_BAND = 30


def delivery_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery event with its ``delivery_time`` in minutes, as used in the reports."""
    minutes = delivery_minutes().alias("delivery_time")
    deliveries = read_events(spark, data_dir, catalog.DELIVERIES)
    return deliveries.select("orderId", "timestamp", "actualDeliveryTime", minutes)


def door_to_door_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-to-delivery time statistics by the UTC hour of day the order was placed."""
    orders = aggregate_per_order(
        read_events(spark, data_dir, catalog.PLACED).select("orderId", "timestamp"),
        read_events(spark, data_dir, catalog.DELIVERIES).select(
            "orderId", "actualDeliveryTime"
        ),
    )
    delivered_orders = orders.dropna().withColumn("hour", utc_hour("timestamp"))
    wait_minutes = valid_wait_or_null(clock_minutes("timestamp", "actualDeliveryTime"))
    return (
        quantiles.rank_values(delivered_orders, ["hour"], wait_minutes)
        .groupBy("hour")
        .agg(
            quantiles.value_count().alias("order_count"),
            (quantiles.row_count() - quantiles.value_count()).alias(
                "implausible_count"
            ),
            quantiles.mean().alias("mean_minutes"),
            quantiles.percentile(0.5).alias("p50_minutes"),
            quantiles.percentile(0.9).alias("p90_minutes"),
        )
    )


def delivery_histogram_by_town(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Build a histogram of delivery minutes per town, using the same bins for all towns."""
    durations = (
        read_events(spark, data_dir, catalog.DELIVERIES)
        .select("restaurantId", delivery_minutes().alias("minutes"))
        .dropna(subset="minutes")
    )
    bounds = durations.agg(F.min("minutes"), F.max("minutes")).first()
    low, high = (lit(bound).cast("double") for bound in bounds)
    bin_count = when(low < high, bins).otherwise(1)
    counts_by_restaurant = durations.groupBy(
        "restaurantId", bin_index(col("minutes"), low, high, bin_count).alias("bin")
    ).count()
    towns = get_restaurant_towns(read_events(spark, data_dir, catalog.RESTAURANTS))
    histograms = (
        lookup_join(counts_by_restaurant, towns, "restaurantId")
        .groupBy("town", "bin")
        .agg(F.sum("count").alias("count"))
        .groupBy("town")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )
    count = coalesce(col("counts")[col("bin")], lit(0))
    town_window = Window.partitionBy("town")
    cumulative_share = F.sum(count).over(town_window.orderBy("bin")) / F.sum(
        count
    ).over(town_window)
    return replicate_rows(histograms, "bin", bin_count).select(
        "town",
        col("bin").cast("int"),
        low.alias("lo"),
        high.alias("hi"),
        count.alias("delivery_count"),
        cumulative_share.alias("cumulative_share"),
    )


def delivery_time_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery time and cost by restaurant-to-customer distance, in 1 km buckets."""
    placed = read_events(spark, data_dir, catalog.PLACED).filter(
        is_valid_point("deliveryAddress")
    )
    locations = get_latest_locations(
        read_events(spark, data_dir, catalog.RESTAURANTS), "restaurantId"
    )
    deliveries = read_events(spark, data_dir, catalog.DELIVERIES)
    durations = aggregate_per_order(
        deliveries.select("orderId", delivery_minutes().alias("minutes")).dropna()
    )
    distance_bucket = least(
        floor(distance_km("location", "deliveryAddress")), lit(_MAX_DISTANCE_BUCKET_KM)
    )
    bucketed_orders = lookup_join(placed, locations, "restaurantId", "inner").select(
        "orderId",
        distance_bucket.cast("int").alias("km_band"),
        finite("deliveryCost").alias("cost"),
    )
    ranked = quantiles.rank_values(
        lookup_join(bucketed_orders, durations, "orderId", "inner"),
        ["km_band"],
        "minutes",
        cost_total=F.sum("cost"),
        cost_count=F.count("cost"),
    )
    return ranked.groupBy("km_band").agg(
        quantiles.value_count().alias("order_count"),
        quantiles.mean().alias("mean_minutes"),
        quantiles.percentile(0.9).alias("p90_minutes"),
        try_divide(F.sum("cost_total"), F.sum("cost_count")).alias("mean_cost"),
    )


def delivery_percentiles_approx(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Store daily sketches of delivery minutes and estimate weekly percentiles.

    An incremental run on the same ``store`` only needs to read dates from ``since`` onwards.
    """
    daily_sketches = sketches.DELIVERY_MINUTES.refresh(spark, data_dir, store, since)
    return sketches.weekly_delivery_percentiles(daily_sketches)


def eta_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the changes to each order's ETA while it is in transit."""
    topics = (catalog.PICKUPS, catalog.IN_TRANSIT, catalog.STATUS_CHECKS)
    estimates = (
        decode(
            read_log(spark, data_dir),
            topics,
            ["orderId", "timestamp", "estimatedDeliveryTime"],
        )
        .dropna()
        .groupBy("orderId", "timestamp")
        .agg(F.max("estimatedDeliveryTime").alias("estimate"))
    )
    with_previous = with_window_columns(
        estimates, ["orderId"], ["timestamp"], before=lag("estimate")
    )
    shift_seconds = elapsed("before", "estimate", SECOND)
    return with_previous.groupBy("orderId").agg(
        F.count("*").alias("estimate_count"),
        min_by("estimate", "timestamp").alias("first_estimate"),
        max_by("estimate", "timestamp").alias("last_estimate"),
        count_if(F.abs(shift_seconds) >= _REVISION_SECONDS).alias("revision_count"),
        F.max(shift_seconds).alias("largest_shift"),
    )


def rating_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ratings by lateness band, in minutes. The band is null if lateness is unknown."""
    time_columns = ("estimatedDeliveryTime", "actualDeliveryTime")
    band = floor(clock_minutes(*time_columns) / _BAND_MINUTES) * _BAND_MINUTES
    deliveries = read_events(spark, data_dir, catalog.DELIVERIES)
    order_bands = aggregate_per_order(
        deliveries.select("orderId", *time_columns)
    ).select("orderId", clamp(band, _FIRST_BAND, _LAST_BAND).cast("int").alias("band"))
    ratings = dict(
        zip(("food", "delivery", "overall"), map(finite, catalog.RATING_COLUMNS))
    )
    review_totals = (
        read_events(spark, data_dir, catalog.REVIEWS)
        .groupBy("orderId")
        .agg(
            F.count("*").alias("reviews"),
            *(F.sum(rating).alias(f"{name}_total") for name, rating in ratings.items()),
            *(
                F.count(rating).alias(f"{name}_count")
                for name, rating in ratings.items()
            ),
        )
    )
    means = [
        try_divide(F.sum(f"{name}_total"), F.sum(f"{name}_count")).alias(f"mean_{name}")
        for name in ratings
    ]
    return (
        review_totals.join(order_bands, "orderId", "left")
        .groupBy("band")
        .agg(F.sum("reviews").alias("review_count"), *means)
    )
