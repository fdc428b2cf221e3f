"""Customer order frequency and retention metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    datediff,
    explode,
    floor,
    struct,
    when,
)

from tiffin import catalog
from tiffin.entities import aggregate_per_order
from tiffin.functions.measures import finite, sum_amounts
from tiffin.functions.times import HOUR, elapsed, truncate_to_week, utc_date
from tiffin.maintenance import sketches
from tiffin.operators import quantiles
from tiffin.operators.joins import lookup_join
from tiffin.operators.ordered import lag, with_window_columns
from tiffin.sources.tables import read_events
from tiffin.storage import materialize

_FREQUENCY_TIERS = 5


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first order."""
    cohort_week = array_min("weeks")
    active_counts = (
        read_events(spark, data_dir, catalog.PLACED)
        .dropna(subset=["customerId", "timestamp"])
        .groupBy("customerId")
        # The set size is bounded by the number of weeks, regardless of order volume.
        .agg(collect_set(truncate_to_week(utc_date("timestamp"))).alias("weeks"))
        .select(cohort_week.alias("cohort_week"), explode("weeks").alias("week"))
        .withColumn("week_no", (datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_no")
        .agg(count("*").alias("active_count"))
    )
    # Every member is active in week 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active_count").over(Window.partitionBy("cohort_week"))
    return active_counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_count") / cohort_size}
    )


def customer_order_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency, spend, median order gap and favourite restaurant."""
    placed = read_events(spark, data_dir, catalog.PLACED).select(
        "orderId",
        "customerId",
        "restaurantId",
        "timestamp",
        finite("totalAmount").alias("amount"),
    )
    orders = with_window_columns(
        aggregate_per_order(placed).dropna(subset=["customerId", "timestamp"]),
        ["customerId"],
        ["timestamp", "orderId"],
        order_before=lag("timestamp"),
    )
    gaps = quantiles.rank_values(
        orders, ["customerId"], elapsed("order_before", "timestamp", HOUR)
    )
    median_gaps = gaps.groupBy("customerId").agg(
        quantiles.percentile(0.5).alias("median_gap_hours")
    )
    customers = materialize(_aggregate_customer_totals(orders))
    return lookup_join(
        customers.join(median_gaps, "customerId"),
        _compute_frequency_tiers(customers),
        "order_count",
    ).select(
        "customerId",
        "order_count",
        "last_order",
        "spend",
        "median_gap_hours",
        "favourite",
        "frequency_tier",
    )


def _aggregate_customer_totals(orders: DataFrame) -> DataFrame:
    customer_restaurant_totals = orders.groupBy("customerId", "restaurantId").agg(
        count("*").alias("orders"),
        F.max("timestamp").alias("last_order"),
        F.sum("amount").alias("amount"),
    )
    has_restaurant_id = col("restaurantId").isNotNull()
    favourite_sort_key = when(has_restaurant_id, struct(-col("orders"), "restaurantId"))
    return customer_restaurant_totals.groupBy("customerId").agg(
        F.sum("orders").alias("order_count"),
        F.max("last_order").alias("last_order"),
        sum_amounts("amount").alias("spend"),
        F.min(favourite_sort_key)["restaurantId"].alias("favourite"),
    )


def _compute_frequency_tiers(customers: DataFrame) -> DataFrame:
    """Map each order count to a tier based on the share of customers with fewer orders."""
    customers_below = col("last_rank") - col("weight")
    tier = 1 + floor(_FREQUENCY_TIERS * customers_below / col("group_size"))
    return quantiles.rank_values(customers, [], "order_count").select(
        col("value").alias("order_count"), tier.cast("int").alias("frequency_tier")
    )


def active_customers_approx(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Store daily customer sketches and estimate weekly and all-time distinct counts.

    An incremental run on the same ``store`` only needs to read dates from ``since`` onwards.
    """
    return sketches.estimate_active_customers(
        sketches.CUSTOMERS.refresh(spark, data_dir, store, since)
    )
