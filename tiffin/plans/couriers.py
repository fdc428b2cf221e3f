"""Courier trip and on-time performance metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tiffin import catalog
from tiffin.entities import aggregate_per_order
from tiffin.functions.geo import distance_km, is_valid_point
from tiffin.functions.times import HOUR, MINUTE, elapsed
from tiffin.operators import quantiles
from tiffin.operators.distribution import unpivot_measures
from tiffin.operators.ordered import lag, with_window_columns
from tiffin.operators.rows import union_by_name
from tiffin.sources.tables import read_events

# A trip segment faster than this indicates a bad location reading.
_MAX_PLAUSIBLE_SPEED_KMH = 150


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each courier's trip count, median ride time and accuracy of the ETA given at pickup."""
    pickups = read_events(spark, data_dir, catalog.PICKUPS).withColumnRenamed(
        "deliveryPartnerId", "partnerId"
    )
    trips = aggregate_per_order(
        pickups.select("orderId", "partnerId", "pickupTime", "estimatedDeliveryTime"),
        read_events(spark, data_dir, catalog.DELIVERIES).select(
            "orderId", "actualDeliveryTime"
        ),
    ).dropna()
    delay_minutes = elapsed("estimatedDeliveryTime", "actualDeliveryTime", MINUTE)
    trip_metrics = trips.withColumns(
        {
            "ride": elapsed("pickupTime", "actualDeliveryTime", MINUTE),
            "error": F.abs(delay_minutes),
            "is_on_time": delay_minutes <= 0,
        }
    )
    group_keys = ["partnerId", "measure"]
    unpivoted = unpivot_measures(
        trip_metrics, ["ride", "error"], ["partnerId", "is_on_time"]
    )
    ranked = quantiles.rank_values(
        unpivoted, group_keys, "value", on_time=count_if("is_on_time")
    )
    medians = ranked.groupBy(*group_keys).agg(
        quantiles.value_count().alias("trips"),
        quantiles.percentile(0.5).alias("median"),
        F.sum("on_time").alias("on_time"),
    )
    profiles = (
        read_events(spark, data_dir, catalog.COURIERS)
        .dropna(subset="id")
        .select(col("id").alias("partnerId"), lit(True).alias("is_profile"))
    )
    return (
        union_by_name([medians, profiles])
        .groupBy("partnerId")
        .agg(
            (count("is_profile") > 0).alias("has_profile"),
            coalesce(F.max("trips"), lit(0)).alias("trip_count"),
            *(
                F.max(when(col("measure") == name, col("median"))).alias(
                    f"median_{name}_minutes"
                )
                for name in ("ride", "error")
            ),
            F.max(col("on_time") / col("trips")).alias("on_time_share"),
        )
    )


def courier_trip_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's time range, distance and implausible jump count from location pings."""
    trip_keys = ["partnerId", "orderId"]
    pings = (
        read_events(spark, data_dir, catalog.LOCATIONS)
        .dropna(subset=[*trip_keys, "timestamp"])
        .filter(is_valid_point("newLocation"))
        .groupBy(*trip_keys, "timestamp")
        .agg(F.min("newLocation").alias("point"))
    )
    segments = with_window_columns(
        pings, trip_keys, ["timestamp"], before=lag(struct("timestamp", "point"))
    )
    is_jump = (
        col("km") / elapsed("before.timestamp", "timestamp", HOUR)
        > _MAX_PLAUSIBLE_SPEED_KMH
    )
    return (
        segments.withColumn("km", distance_km("before.point", "point"))
        .groupBy(*trip_keys)
        .agg(
            count("*").alias("ping_count"),
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.sum(when(~is_jump, col("km")).otherwise(0.0)).alias("distance_km"),
            count_if(is_jump).alias("jump_count"),
        )
    )
