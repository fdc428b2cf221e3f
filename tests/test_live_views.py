"""Tests that live view results are independent of micro-batch boundaries and restarts."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    at_minute,
    collect_rows,
    run_sql,
    undo_commit,
)
from tiffin import catalog
from tiffin.plans.definitions import load_job_sql
from tiffin.sinks.keyed import KeyedTable, TableSpec
from tiffin.sources.tables import read_events
from tiffin.streaming import active_orders, couriers, orders, restaurants
from tiffin.streaming.runtime import supervise_queries


def table(spec):
    return lambda spark, root: KeyedTable(spark, root, spec).read()


VIEWS = {
    "stream_hourly_orders": (orders.start_hourly_orders, table(orders.HOURLY_ORDERS)),
    "stream_drop_redeliveries": (orders.start_unique_orders, orders.read_unique_orders),
    "stream_enrich_orders": (orders.start_enriched_orders, orders.read_enriched_orders),
    "stream_order_status": (orders.start_order_status, table(orders.ORDER_STATUS)),
    "stream_overdue_orders": (orders.start_overdue_orders, orders.read_overdue_orders),
    "stream_restaurant_demand": (
        restaurants.start_restaurant_demand,
        table(restaurants.RESTAURANT_DEMAND),
    ),
    "stream_top_restaurants": (
        restaurants.start_leaderboard,
        table(restaurants.LEADERBOARD),
    ),
    "stream_rating_summary": (
        restaurants.start_rating_summary,
        table(restaurants.RATING_SUMMARY),
    ),
    "upsert_restaurant_profiles": (
        restaurants.start_restaurant_profiles,
        table(restaurants.RESTAURANT_PROFILES),
    ),
    "stream_courier_positions": (
        couriers.start_courier_positions,
        table(couriers.COURIER_POSITIONS),
    ),
    "stream_courier_sessions": (
        couriers.start_courier_sessions,
        table(couriers.COURIER_SESSIONS),
    ),
}


@pytest.mark.parametrize("job", VIEWS)
def test_view_matches_reference_sql_after_incremental_runs_and_crash(
    spark, archive, setup, awkward_tables, job
):
    start_view, read_view = VIEWS[job]
    options = {"profile_root": awkward_tables} if job == "stream_enrich_orders" else {}
    if job == "upsert_restaurant_profiles":
        landed_df = read_events(spark, awkward_tables, catalog.RESTAURANTS)
        restaurants.upsert_profiles(
            setup.table(spark, restaurants.RESTAURANT_PROFILES), landed_df
        )

    messages = pq.read_table(f"{awkward_tables}/topic_messages.parquet").to_pylist()
    for run_index in range(3):
        archive.add(messages[run_index::3])
        supervise_queries(start_view(spark, setup, **options))
        if run_index == 1:
            for commits_dir in Path(setup.checkpoint_root).glob("*/commits"):
                undo_commit(commits_dir)

    expected = run_sql(awkward_tables, load_job_sql(job))
    actual_df = read_view(spark, setup.output_root).select(*expected.schema.names)
    assert_same_rows(actual_df, collect_rows(expected))


def test_backlog_is_split_into_batches_and_totals_persist_across_snapshots(
    spark, archive, setup
):
    for topic in ("a", "b", "a", "c", "a"):
        archive.deliver(topic, None)
    setup = replace(setup, source=replace(setup.source, batch_bytes=1))
    spec = TableSpec(
        "volumes", "topic string, count long", ("topic",), snapshot_every=2
    )
    supervise_queries(
        [
            setup.keep_current(
                spec, setup.messages(spark, spec.name).groupBy("topic").count()
            )
        ]
    )

    volumes_table = setup.table(spark, spec)
    assert volumes_table.upsert_count() == 5
    assert_same_rows(volumes_table.read(), [("a", 3), ("b", 1), ("c", 1)])


def test_orders_with_null_or_out_of_range_timestamps_go_to_side_table(
    spark, archive, setup
):
    event_times = [
        at_minute(20),
        at_minute(40),
        at_minute(19.99),
        at_minute(40.01),
        None,
    ]
    archive.deliver(
        catalog.PLACED,
        *({"timestamp": time} for time in event_times),
        sent=at_minute(30),
    )
    supervise_queries(orders.start_hourly_orders(spark, setup))
    assert collect_rows(setup.table(spark, orders.HOURLY_ORDERS).read()) == [
        (at_minute(0), 2, 0.0)
    ]
    rejected_df = spark.read.parquet(setup.output(orders.UNTIMELY_ORDERS))
    assert_same_rows(rejected_df.select("offset_no"), [(2,), (3,), (4,)])


def test_overdue_alert_is_raised_by_broker_time_and_retracted_by_late_delivery_event(
    spark, archive, setup
):
    def process_and_get_alerts(topic, payload, minute):
        archive.deliver(topic, payload, sent=at_minute(minute))
        supervise_queries(orders.start_overdue_orders(spark, setup))
        alerts_df = orders.read_overdue_orders(spark, setup.output_root)
        return {row.orderId for row in alerts_df.collect()}

    assert (
        process_and_get_alerts(
            catalog.PLACED, {"orderId": "a", "timestamp": at_minute(0)}, 60
        )
        == set()
    )
    assert process_and_get_alerts(catalog.CANCELLATIONS, None, 90) == {"a"}
    assert process_and_get_alerts("heartbeat", None, 95) == {"a"}
    assert process_and_get_alerts(
        catalog.PLACED, {"orderId": "b", "timestamp": at_minute(1)}, 2
    ) == {"a", "b"}
    delivery_event = {"orderId": "a", "actualDeliveryTime": at_minute(60)}
    assert process_and_get_alerts(catalog.DELIVERIES, delivery_event, 200) == {"b"}


def test_late_ping_merges_two_sessions(spark, archive, setup):
    def process_and_get_sessions(*minutes):
        pings = [
            {"partnerId": "p", "timestamp": at_minute(minute)} for minute in minutes
        ]
        archive.deliver(catalog.LOCATIONS, *pings)
        supervise_queries(couriers.start_courier_sessions(spark, setup))
        return sorted(
            collect_rows(setup.table(spark, couriers.COURIER_SESSIONS).read())
        )

    assert len(process_and_get_sessions(0, 30, 50)) == 3
    assert len(process_and_get_sessions()) == 3
    assert process_and_get_sessions(40) == [
        ("p", at_minute(0), at_minute(0), 1, 0),
        ("p", at_minute(30), at_minute(50), 3, 0),
    ]

    new_checkpoint_setup = replace(
        setup, checkpoint_root=f"{setup.checkpoint_root}-new"
    )
    with pytest.raises(
        StreamingQueryException, match="not written from this checkpoint"
    ):
        supervise_queries(couriers.start_courier_sessions(spark, new_checkpoint_setup))


def test_leaderboard_retains_counts_for_unranked_restaurants(spark, archive, setup):
    def process_and_get_leaderboard(**order_ids_by_restaurant):
        placed_events = [
            {
                "restaurantId": restaurant_id,
                "orderId": order_id,
                "timestamp": at_minute(0),
            }
            for restaurant_id, order_ids in order_ids_by_restaurant.items()
            for order_id in order_ids
        ]
        archive.deliver(catalog.PLACED, *placed_events)
        supervise_queries(restaurants.start_leaderboard(spark, setup, size=1))
        leaderboard_df = setup.table(spark, restaurants.LEADERBOARD).read()
        return leaderboard_df.select("restaurantId", "order_count").collect()

    assert process_and_get_leaderboard(x="abb", y="cde") == [("y", 3)]
    assert process_and_get_leaderboard() == [("y", 3)]
    assert process_and_get_leaderboard(x="af") == [("x", 3)]


def test_inactive_orders_are_evicted_from_state_and_replay_is_idempotent(
    spark, archive, setup
):
    active_table = setup.table(spark, active_orders.ACTIVE_ORDERS)

    def process_and_get_entries(*messages):
        for order_id, topic, minute in messages:
            archive.deliver(topic, {"orderId": order_id}, sent=at_minute(minute))
        supervise_queries(active_orders.start_active_orders(spark, setup))
        return sorted(
            collect_rows(active_orders.read_order_entries(spark, setup.output_root))
        )

    separate_entries = process_and_get_entries(
        ("a", catalog.ORDER_READY, 0), ("a", catalog.PLACED, 65)
    )
    assert separate_entries == [
        ("a", at_minute(0), at_minute(0), 4, 1, False),
        ("a", at_minute(65), at_minute(65), 1, 1, False),
    ]

    # Replay the first batch after it has updated both tables.
    undo_commit(Path(setup.checkpoint(active_orders.ACTIVE_ORDERS.name), "commits"))
    merged_entries = process_and_get_entries(
        ("a", catalog.PLACED, 60), (None, catalog.PLACED, 999)
    )
    assert merged_entries == [("a", at_minute(0), at_minute(65), 4, 3, False)]
    assert not any(
        entry[-1] for entry in process_and_get_entries(("b", catalog.DELIVERIES, 135))
    )

    # Replay the last batch after it has updated only the history table.
    process_and_get_entries(("a", catalog.PICKUPS, 136))
    undo_commit(Path(setup.checkpoint(active_orders.ACTIVE_ORDERS.name), "commits"))
    max(Path(active_table.path).glob("*/_SUCCESS")).unlink()
    assert process_and_get_entries() == [
        ("a", at_minute(0), at_minute(65), 4, 3, True),
        ("a", at_minute(136), at_minute(136), 5, 1, False),
        ("b", at_minute(135), at_minute(135), 8, 1, False),
    ]
    assert active_table.read().count() == 2
