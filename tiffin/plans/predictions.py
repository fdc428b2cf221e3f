"""Model backtests: each trains on data before a cutoff and predicts the period after it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tiffin import catalog
from tiffin.entities import (
    aggregate_per_order,
    valid_wait_or_null,
    get_restaurant_towns,
)
from tiffin.functions.measures import is_finite
from tiffin.functions.times import HOUR, MINUTE, elapsed, period_start
from tiffin.models.comment_rating import CommentRatingModel
from tiffin.models.demand_forecast import forecast_orders
from tiffin.models.order_outcomes import (
    CancellationModel,
    DeliveryTimeModel,
    select_order_fields,
    with_features,
)
from tiffin.models.recommendations import recommend
from tiffin.operators.joins import lookup_join
from tiffin.operators.ranking import min_row_per_group
from tiffin.sources.tables import read_events, read_time_range
from tiffin.storage import materialize

CUTOFF = datetime(2024, 12, 24, tzinfo=UTC)


def _split_at_cutoff(rows: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Materialize the rows once and split them into (before cutoff, at or after cutoff)."""
    rows = materialize(rows)
    return rows.filter(col("timestamp") < cutoff), rows.filter(
        col("timestamp") >= cutoff
    )


def _build_train_test_sets(
    spark: SparkSession, data_dir: str, outcomes: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split orders into training and test sets and add their features.

    To avoid leakage, training features use only restaurant profiles from before the cutoff.
    """
    orders = aggregate_per_order(
        select_order_fields(read_events(spark, data_dir, catalog.PLACED)), outcomes
    )
    train, test = _split_at_cutoff(orders, cutoff)
    profiles = read_events(spark, data_dir, catalog.RESTAURANTS)
    train_profiles = profiles.filter(col("timestamp") < cutoff)
    return materialize(with_features(train, train_profiles)), with_features(
        test, profiles
    )


def predict_delivery_time(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return predicted and actual minutes from placement to delivery for each test set order."""
    deliveries = read_events(spark, data_dir, catalog.DELIVERIES)
    delivery_times = deliveries.select("orderId", "actualDeliveryTime")
    wait_minutes = valid_wait_or_null(
        elapsed("timestamp", "actualDeliveryTime", MINUTE)
    )
    splits = _build_train_test_sets(spark, data_dir, delivery_times, cutoff)
    train, test = (df.withColumn("actual_minutes", wait_minutes) for df in splits)
    scored = DeliveryTimeModel.fit(train).predict(test)
    return scored.select("orderId", "actual_minutes", "predicted_minutes")


def predict_cancellation(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the predicted cancellation risk and actual outcome for each test set order."""
    cancellations = read_events(spark, data_dir, catalog.CANCELLATIONS)
    labels = cancellations.select("orderId", lit(True).alias("cancelled"))
    splits = _build_train_test_sets(spark, data_dir, labels, cutoff)
    train, test = (df.fillna({"cancelled": False}) for df in splits)
    return (
        CancellationModel.fit(train)
        .predict(test)
        .select("orderId", "cancelled", "risk")
    )


def predict_rating_from_comment(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each test set review's actual rating and the rating predicted from its comment."""
    valid_reviews = (
        read_events(spark, data_dir, catalog.REVIEWS)
        .select("reviewId", "timestamp", "overallRating", "comment")
        .dropna()
        .filter(is_finite("overallRating") & (col("comment") != ""))
    )
    reviews = min_row_per_group(
        valid_reviews, ["reviewId"], ["timestamp", "overallRating", "comment"]
    )
    train, test = _split_at_cutoff(reviews, cutoff)
    scored = CommentRatingModel.fit(train).predict(test)
    return scored.select("reviewId", "overallRating", "predicted")


def recommend_restaurants(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend five restaurants per customer that they had not ordered from before the cutoff."""
    return recommend(read_time_range(spark, data_dir, catalog.PLACED, end=cutoff))


def forecast_hourly_orders(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return predicted and actual hourly order counts per town for the week after the cutoff."""
    placed = read_events(spark, data_dir, catalog.PLACED).dropna(subset="timestamp")
    towns = get_restaurant_towns(read_events(spark, data_dir, catalog.RESTAURANTS))
    hourly = materialize(
        lookup_join(placed, towns, "restaurantId", "inner")
        .groupBy("town", period_start("timestamp", HOUR).alias("hour_start"))
        .agg(count("*").alias("orders"))
    )
    actual = coalesce("orders", lit(0)).alias("actual_orders")
    comparison = forecast_orders(hourly, cutoff).join(
        hourly, ["town", "hour_start"], "left"
    )
    return comparison.select("town", "hour_start", actual, "predicted_orders")
