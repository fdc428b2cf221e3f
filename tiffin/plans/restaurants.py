"""Restaurant performance, kitchen load and rating jobs."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    unix_date,
)

from tiffin import catalog
from tiffin.entities import aggregate_per_order, get_restaurant_towns
from tiffin.functions import named_struct
from tiffin.functions.measures import finite, sum_amounts, pair_count, pearson
from tiffin.functions.times import utc_date
from tiffin.operators import quantiles
from tiffin.operators.effects import compute_adjusted_means
from tiffin.operators.ordered import forward_fill, running_sum, with_window_columns
from tiffin.operators.ranking import top_k
from tiffin.operators.rows import union_by_name
from tiffin.reports import OrderReport
from tiffin.sources.tables import read_events


def restaurant_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and exact order amount statistics per restaurant."""
    placed = read_events(spark, data_dir, catalog.PLACED)
    amounts = quantiles.rank_values(placed, ["restaurantId"], finite("totalAmount"))
    return amounts.groupBy("restaurantId").agg(
        quantiles.row_count().alias("order_count"),
        quantiles.value_count().alias("amount_count"),
        *quantiles.summary_columns(),
    )


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, customers, revenue, cancellations, late deliveries and rating per restaurant."""

    def read_columns(topic: str, *columns) -> DataFrame:
        return read_events(spark, data_dir, topic).select("orderId", *columns)

    orders = aggregate_per_order(
        read_columns(
            catalog.PLACED,
            "restaurantId",
            "customerId",
            finite("totalAmount").alias("amount"),
        ),
        read_columns(catalog.CANCELLATIONS, lit(True).alias("cancelled")),
        read_columns(catalog.DELIVERIES, "estimatedDeliveryTime", "actualDeliveryTime"),
        read_columns(catalog.REVIEWS, finite("foodRating").alias("foodRating")),
    )
    is_late = col("actualDeliveryTime") > col("estimatedDeliveryTime")
    return (
        orders.dropna(subset="restaurantId")
        .groupBy("restaurantId")
        .agg(
            F.count("*").alias("order_count"),
            count_distinct("customerId").alias("customer_count"),
            sum_amounts("amount").alias("revenue"),
            (F.count("cancelled") / F.count("*")).alias("cancel_rate"),
            F.count("actualDeliveryTime").alias("delivered_count"),
            count_if(is_late).alias("late_count"),
            avg("foodRating").alias("food_rating"),
        )
    )


def top_restaurants_per_town(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return each town's top restaurants by order count, with their share of the town's orders."""
    towns = get_restaurant_towns(read_events(spark, data_dir, catalog.RESTAURANTS))
    counts = (
        OrderReport.load(spark, data_dir).by_restaurant().join(towns, "restaurantId")
    )
    totals = counts.groupBy("town").agg(F.sum("order_count").alias("town_orders"))
    share = col("order_count") / col("town_orders")
    return (
        top_k(counts, ["town"], [desc("order_count"), "restaurantId"], size)
        .join(totals, "town")
        .select("town", "rank", "restaurantId", "order_count", share.alias("share"))
    )


def kitchen_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a kitchen's open order count with its capacity at the time each order is placed.

    An order is open from its placement until it is picked up or cancelled. Open, close and
    capacity events are unioned into one timeline, which avoids a self-join of orders by restaurant.
    """

    def read_close_events(topic: str, field: str) -> DataFrame:
        events = read_events(spark, data_dir, topic)
        return events.select("orderId", col(field).alias("closed_at"))

    orders = aggregate_per_order(
        read_events(spark, data_dir, catalog.PLACED).select(
            "orderId", "restaurantId", "timestamp"
        ),
        read_close_events(catalog.PICKUPS, "pickupTime"),
        read_close_events(catalog.CANCELLATIONS, "cancellationTime"),
    ).filter(col("restaurantId").isNotNull() & (col("closed_at") > col("timestamp")))
    # The is_reading row sorts after all changes with the same timestamp, so it includes them all.
    order_events = [
        named_struct(time=col("timestamp"), change=1, is_reading=False),
        named_struct(time=col("timestamp"), change=0, is_reading=True),
        named_struct(time=col("closed_at"), change=-1, is_reading=False),
    ]
    capacities = (
        read_events(spark, data_dir, catalog.RESTAURANT_STATUS)
        .dropna(subset=["restaurantId", "timestamp", "capacity"])
        .groupBy("restaurantId", col("timestamp").alias("time"))
        .agg(F.max("capacity").alias("reported"), lit(False).alias("is_reading"))
    )
    timeline = with_window_columns(
        union_by_name(
            [
                orders.select("orderId", "restaurantId", inline(array(*order_events))),
                capacities,
            ]
        ),
        ["restaurantId"],
        ["time", "is_reading", "orderId"],
        open_orders=running_sum("change"),
        capacity=forward_fill("reported"),
    )
    is_overloaded = col("open_orders") > col("capacity")
    return timeline.filter("is_reading").select(
        "orderId",
        "restaurantId",
        "open_orders",
        "capacity",
        is_overloaded.alias("overloaded"),
    )


def rating_correlation_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between food, delivery and overall ratings per restaurant."""
    pairs = [
        named_struct(x=x, y=y, pair_count=pair_count(x, y), r=pearson(x, y))
        for x, y in combinations(catalog.RATING_COLUMNS, 2)
    ]
    reviews = read_events(spark, data_dir, catalog.REVIEWS).dropna(
        subset="restaurantId"
    )
    correlations = reviews.groupBy("restaurantId").agg(array(*pairs).alias("pairs"))
    return correlations.select("restaurantId", inline("pairs"))


def restaurant_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's daily, rolling seven-day and cumulative mean rating."""
    daily_ratings = (
        read_events(spark, data_dir, catalog.REVIEWS)
        .select("restaurantId", "timestamp", finite("overallRating").alias("rating"))
        .dropna()
        .groupBy("restaurantId", utc_date("timestamp").alias("review_date"))
        .agg(F.count("*").alias("day_count"), F.sum("rating").alias("day_total"))
    )
    # Each window partition has only one row per date, regardless of review volume.
    date_window = Window.partitionBy("restaurantId").orderBy(unix_date("review_date"))
    week_window = date_window.rangeBetween(-6, Window.currentRow)
    total = F.sum("day_total")
    count = F.sum("day_count")
    return daily_ratings.select(
        "restaurantId",
        "review_date",
        "day_count",
        (col("day_total") / col("day_count")).alias("day_mean"),
        count.over(week_window).alias("week_count"),
        (total.over(week_window) / count.over(week_window)).alias("week_mean"),
        (total.over(date_window) / count.over(date_window)).alias("running_mean"),
    )


def adjusted_restaurant_ratings(
    spark: SparkSession, data_dir: str, penalty: float = 5.0
) -> DataFrame:
    """Compute food ratings adjusted for rater bias and regularized for low review counts."""
    scores = (
        read_events(spark, data_dir, catalog.REVIEWS)
        .select("reviewId", "restaurantId", "customerId", finite("foodRating"))
        .toDF("reviewId", "subject", "rater", "score")
        .dropna(subset=["subject", "rater", "score"])
        .distinct()
    )
    adjusted = compute_adjusted_means(scores, penalty)
    return adjusted.withColumnsRenamed(
        {"subject": "restaurantId", "score_count": "review_count"}
    )
