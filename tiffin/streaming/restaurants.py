"""Streaming jobs for restaurant demand, rankings, ratings and profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, window

from tiffin import catalog
from tiffin.functions.measures import sum_amounts, sample_stddev
from tiffin.functions.times import utc_date
from tiffin.operators.decoding import decode
from tiffin.operators.distribution import unpivot_measures
from tiffin.operators.ranking import max_row_per_group, top_k
from tiffin.sinks.keyed import KeyedTable, TableSpec, date_section_expr
from tiffin.streaming.runtime import (
    QueryIterator,
    StreamConfig,
    cached,
    deduplicate_events,
)

RESTAURANT_DEMAND = TableSpec(
    "restaurant_demand",
    "restaurantId string, window_start timestamp, order_count long, revenue double",
    ("restaurantId", "window_start"),
    section=date_section_expr("window_start"),
)
LEADERBOARD = TableSpec(
    "leaderboard",
    "order_date date, rank int, restaurantId string, order_count long",
    ("order_date", "rank"),
    section="order_date",
)
RATING_SUMMARY = TableSpec(
    "rating_summary",
    "restaurantId string, measure string, rating_count long, mean double, stddev double, "
    "minimum double, maximum double",
    ("restaurantId", "measure"),
)
RESTAURANT_PROFILES = TableSpec(
    "restaurant_profiles",
    ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in catalog.get_schema(catalog.RESTAURANTS)
    ),
    ("id",),
)

# The latest profile version is selected by timestamp, with the other columns as tie-breakers.
_PROFILE_ORDERING_COLUMNS = ("timestamp", "capacity", "rating", "name", "town")


def start_restaurant_demand(
    spark: SparkSession,
    setup: StreamConfig,
    length: str = "30 minutes",
    step: str = "10 minutes",
) -> QueryIterator:
    """Maintain sliding-window order counts and revenue per restaurant to detect demand spikes."""
    messages = setup.messages(spark, RESTAURANT_DEMAND.name, catalog.PLACED)
    demand = (
        decode(messages, catalog.PLACED, ["restaurantId", "timestamp", "totalAmount"])
        .dropna(subset=["restaurantId", "timestamp"])
        .groupBy("restaurantId", window("timestamp", length, step))
        .agg(
            count("*").alias("order_count"), sum_amounts("totalAmount").alias("revenue")
        )
        .withColumn("window_start", col("window.start"))
    )
    yield setup.keep_current(RESTAURANT_DEMAND, demand)


def start_leaderboard(
    spark: SparkSession, setup: StreamConfig, size: int = 10
) -> QueryIterator:
    """Update each date's top ``size`` restaurants by distinct order count after every batch.

    Counts only increase, so only the current leaders and the restaurants updated by the batch need
    to be re-ranked. All other counts remain in the state store.
    """
    table = setup.table(spark, LEADERBOARD)
    order_by = [desc("order_count"), "restaurantId"]

    def update_leaderboard(updates: DataFrame) -> None:
        with cached(top_k(updates, ["order_date"], order_by, size)) as batch_top_k:
            candidates = (
                table.read()
                .join(batch_top_k, "order_date", "left_semi")
                .unionByName(batch_top_k)
                .groupBy("order_date", "restaurantId")
                .agg(F.max("order_count").alias("order_count"))
            )
            table.upsert(top_k(candidates, ["order_date"], order_by, size))

    messages = setup.messages(spark, LEADERBOARD.name, catalog.PLACED)
    orders = (
        decode(messages, catalog.PLACED, ["orderId", "restaurantId", "timestamp"])
        .dropna()
        .withColumn("order_date", utc_date("timestamp"))
    )
    counts = (
        deduplicate_events(orders, ["order_date", "restaurantId", "orderId"])
        .groupBy("order_date", "restaurantId")
        .agg(count("*").alias("order_count"))
    )
    yield setup.on_updates(LEADERBOARD.name, counts, update_leaderboard)


def start_rating_summary(spark: SparkSession, setup: StreamConfig) -> QueryIterator:
    """Maintain summary statistics for each restaurant's three ratings."""
    messages = setup.messages(spark, RATING_SUMMARY.name, catalog.REVIEWS)
    reviews = decode(
        messages, catalog.REVIEWS, ["restaurantId", *catalog.RATING_COLUMNS]
    )
    ratings = unpivot_measures(
        reviews.dropna(subset="restaurantId"), catalog.RATING_COLUMNS, ["restaurantId"]
    )
    summary = ratings.groupBy("restaurantId", "measure").agg(
        count("*").alias("rating_count"),
        avg("value").alias("mean"),
        sample_stddev("value").alias("stddev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    yield setup.keep_current(RATING_SUMMARY, summary)


def upsert_profiles(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert each restaurant's latest profile as a full row, ignoring stale or duplicate updates."""
    with cached(
        max_row_per_group(
            updates.dropna(subset="id"), ["id"], _PROFILE_ORDERING_COLUMNS
        )
    ) as latest:
        existing = table.read().join(latest, "id", "left_semi")
        table.upsert(
            max_row_per_group(
                existing.unionByName(latest), ["id"], _PROFILE_ORDERING_COLUMNS
            )
        )


def start_restaurant_profiles(
    spark: SparkSession, setup: StreamConfig
) -> QueryIterator:
    """Maintain a table with the latest profile for each restaurant."""
    table = setup.table(spark, RESTAURANT_PROFILES)
    messages = setup.messages(spark, RESTAURANT_PROFILES.name, catalog.RESTAURANTS)
    writer = decode(messages, catalog.RESTAURANTS).writeStream.foreachBatch(
        lambda updates, batch_id: upsert_profiles(table, updates)
    )
    yield setup.start(spark, RESTAURANT_PROFILES.name, writer)
