"""Streaming jobs replayed over the full message log. Each job returns its output table."""

import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, when

from tiffin import catalog
from tiffin.functions.times import HOUR
from tiffin.operators.decoding import decode
from tiffin.operators.mending import PayloadFix, keys_in_any_case, quoted_epochs
from tiffin.operators.rows import union_by_name
from tiffin.sources.tables import read_events
from tiffin.streaming import active_orders, couriers, orders, restaurants, validation
from tiffin.streaming.replay import replay, create_replay_setup
from tiffin.streaming.runtime import supervise_queries


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail catalog validation and return them with the failure reason."""
    setup = replay(spark, data_dir, validation.start_validation)
    payload_bytes = octet_length("value").alias("payload_bytes")
    quarantine = validation.read_quarantine(spark, setup.output_root)
    return quarantine.select(
        "topic", "partition_no", "offset_no", "reason", payload_bytes
    )


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    fixes: Sequence[PayloadFix] = (keys_in_any_case, quoted_epochs),
) -> DataFrame:
    """Reprocess quarantined messages with ``fixes`` and return the outcome of every message.

    Messages that remain quarantined report the failure reason after the fixes are applied.
    """
    output_root = replay(spark, data_dir, validation.start_validation).output_root
    validation.recover_quarantined(spark, output_root, fixes)
    message_id_columns = ["topic", "partition_no", "offset_no"]
    accepted = validation.read_accepted(spark, output_root)

    def get_accepted_outcomes(topic: str) -> DataFrame:
        field_names = catalog.get_schema(topic).names
        return decode(accepted, topic, keep=[*message_id_columns, "replayed"]).select(
            *message_id_columns,
            when(col("replayed"), "replayed").otherwise("accepted").alias("outcome"),
            "timestamp",
            col("orderId") if "orderId" in field_names else lit(None).alias("orderId"),
            sum(col(name).isNotNull().cast("int") for name in field_names).alias(
                "filled_fields"
            ),
        )

    still_quarantined = validation.apply_fixes(
        validation.read_quarantine(spark, output_root), fixes
    )
    rejected = still_quarantined.select(
        *message_id_columns, lit("quarantined").alias("outcome"), "reason"
    )
    return union_by_name([rejected, *map(get_accepted_outcomes, catalog.TOPICS)])


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and revenue per clock hour, excluding late messages."""
    setup = replay(spark, data_dir, orders.start_hourly_orders)
    return setup.table(spark, orders.HOURLY_ORDERS).read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order messages redelivered by the broker."""
    setup = replay(spark, data_dir, orders.start_unique_orders)
    return orders.read_unique_orders(spark, setup.output_root).select(
        "orderId", "timestamp", "restaurantId", "customerId", "totalAmount"
    )


def stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order message with fields from the landed restaurant and customer profiles."""
    setup = replay(spark, data_dir, orders.start_enriched_orders, profile_root=data_dir)
    return orders.read_enriched_orders(spark, setup.output_root).select(
        "partition_no",
        "offset_no",
        "orderId",
        "restaurantId",
        "customerId",
        "totalAmount",
        "town",
        "cuisines",
        "dietRestrictions",
    )


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's furthest lifecycle stage and latest courier."""
    setup = replay(spark, data_dir, orders.start_order_status)
    return setup.table(spark, orders.ORDER_STATUS).read()


def stream_state_expiry(
    spark: SparkSession, data_dir: str, horizon: timedelta = HOUR
) -> DataFrame:
    """Return each order's active and expired sessions, using ``horizon`` as the inactivity timeout.

    Archive files may be out of order, so they are read as a single batch to avoid late messages.
    """
    setup = create_replay_setup(spark, data_dir)
    setup = replace(setup, source=replace(setup.source, batch_bytes=sys.maxsize))
    supervise_queries(active_orders.start_active_orders(spark, setup, horizon))
    return active_orders.read_order_entries(spark, setup.output_root)


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that were still open an hour after they were placed."""
    setup = replay(spark, data_dir, orders.start_overdue_orders)
    return orders.read_overdue_orders(spark, setup.output_root)


def stream_restaurant_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders and revenue per restaurant in 30-minute windows sliding every 10 minutes."""
    setup = replay(spark, data_dir, restaurants.start_restaurant_demand)
    return setup.table(spark, restaurants.RESTAURANT_DEMAND).read()


def stream_top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten restaurants per date by distinct order count."""
    setup = replay(spark, data_dir, restaurants.start_leaderboard)
    return setup.table(spark, restaurants.LEADERBOARD).read()


def stream_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each restaurant's food, delivery and overall ratings."""
    setup = replay(spark, data_dir, restaurants.start_rating_summary)
    return setup.table(spark, restaurants.RATING_SUMMARY).read()


def upsert_restaurant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current restaurant profiles, seeded from the landed table and upserted from the stream."""
    setup = create_replay_setup(spark, data_dir)
    profiles = setup.table(spark, restaurants.RESTAURANT_PROFILES)
    restaurants.upsert_profiles(
        profiles, read_events(spark, data_dir, catalog.RESTAURANTS)
    )
    supervise_queries(restaurants.start_restaurant_profiles(spark, setup))
    return profiles.read().select(
        "id", "timestamp", "name", "town", "rating", "capacity"
    )


def stream_courier_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier's last known position."""
    setup = replay(spark, data_dir, couriers.start_courier_positions)
    return setup.table(spark, couriers.COURIER_POSITIONS).read()


def stream_courier_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each courier's pings into sessions with a maximum gap of ten minutes."""
    setup = replay(spark, data_dir, couriers.start_courier_sessions)
    return setup.table(spark, couriers.COURIER_SESSIONS).read()
