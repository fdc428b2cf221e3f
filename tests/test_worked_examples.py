"""Test jobs against small hand-computed examples that cover ties, nulls and boundary values."""

import math
from datetime import date

import pytest

from tests.support import assert_same_rows, at_minute, make_message, write_table
from tiffin import catalog
from tiffin.plans import (
    couriers,
    customers,
    deliveries,
    menus,
    orders,
    quality,
    reports,
    restaurants,
)
from tiffin.sources.tables import LOG_TABLE

MINUTES_PER_DAY = 24 * 60
NAN, INFINITY = math.nan, math.inf
KM_PER_DEGREE = 6371 * math.pi / 180


def point(lat: float, lon: float = 10.0) -> dict:
    return {"lat": lat, "lon": lon}


def make_log_rows(*messages: tuple) -> list[dict]:
    """Build message log rows from ``(topic, payload[, broker_time])`` tuples."""
    return [
        make_message(topic, offset, *rest)
        for offset, (topic, *rest) in enumerate(messages)
    ]


@pytest.fixture
def given(tmp_path):
    """Provide a function that writes a topic table or the log and returns the root directory."""

    def write(table: str, columns: str, *rows) -> str:
        if table == LOG_TABLE:
            write_table(tmp_path / f"{table}.parquet", catalog.MESSAGE_SCHEMA, rows)
        else:
            records = [dict(zip(columns.split(), row)) for row in rows]
            write_table(
                tmp_path / f"{table}.parquet", catalog.get_schema(table), records
            )
        return str(tmp_path)

    return write


def test_kitchen_load(spark, given):
    given(
        catalog.PLACED,
        "orderId restaurantId timestamp",
        ("a", "r", at_minute(0)),
        ("a", "r", at_minute(3)),
        ("b", "r", at_minute(5)),
        ("c", "r", at_minute(5)),
        ("d", "r", at_minute(10)),
        ("instant", "r", at_minute(5)),
        ("endless", "r", at_minute(0)),
        ("lost", None, at_minute(0)),
    )
    pickups = [
        ("a", at_minute(10)),
        ("b", at_minute(30)),
        ("d", at_minute(20)),
        ("instant", at_minute(5)),
        ("lost", at_minute(9)),
    ]
    given(catalog.PICKUPS, "orderId pickupTime", *pickups)
    given(
        catalog.CANCELLATIONS,
        "orderId cancellationTime",
        ("b", at_minute(6)),
        ("c", at_minute(11)),
    )
    capacities = [
        ("r", at_minute(5), 1),
        ("r", at_minute(5), 2),
        ("r", at_minute(9), None),
        ("r", at_minute(11), 0),
    ]
    root = given(
        catalog.RESTAURANT_STATUS, "restaurantId timestamp capacity", *capacities
    )
    assert_same_rows(
        restaurants.kitchen_load(spark, root),
        [
            ("a", "r", 1, None, None),
            ("b", "r", 3, 2, True),
            ("c", "r", 3, 2, True),
            ("d", "r", 2, 2, False),
        ],
    )


def test_order_price_check(spark, given):
    given(
        catalog.MENU_ITEMS,
        "id timestamp price",
        ("soup", at_minute(0), 4.0),
        ("soup", at_minute(10), 5.0),
        ("soup", at_minute(10), 6.0),
        ("tea", at_minute(10), 1.5),
        ("tea", at_minute(11), float("nan")),
    )
    root = given(
        catalog.PLACED,
        "orderId timestamp itemIds totalAmount deliveryCost",
        ("old price", at_minute(9), '["soup","soup"]', 9.004, 1.0),
        ("early", at_minute(9), "soup, tea", 5.5, 0.0),
        ("tie", at_minute(10), "soup,,tea", 7.51, 0.0),
        ("no cost", at_minute(12), "tea", 1.5, None),
        ("nothing", at_minute(12), "[]", 0.0, 0.0),
        ("untimed", None, "tea", 1.5, 0.0),
    )
    assert_same_rows(
        menus.order_price_check(spark, root),
        [
            ("old price", 2, 0, 8.0, True),
            ("early", 2, 1, None, None),
            ("tie", 2, 0, 7.5, False),
            ("no cost", 1, 0, 1.5, None),
        ],
    )


def test_order_stage_funnel(spark, given):
    stages = (
        catalog.PLACED,
        catalog.PREPARATIONS,
        catalog.ORDER_READY,
        catalog.PICKUPS,
        catalog.DELIVERIES,
    )
    stage_minutes = {"whole": (0, 0, 10, 12.5, 30), "reversed": (0, 4, 3, 9, 20)}
    stage_minutes |= {
        "gap": (0, None, 5, 6, 7),
        "unplaced": (None, 1, 2, 3, 4),
        "slow": (0, 9),
    }
    log_rows = []
    for order_id, minutes in stage_minutes.items():
        for topic, minute in zip(stages, minutes):
            time_field = (
                "actualDeliveryTime" if topic == catalog.DELIVERIES else "timestamp"
            )
            event_time = None if minute is None else at_minute(minute)
            log_rows.append(
                make_message(
                    topic, len(log_rows), {"orderId": order_id, time_field: event_time}
                )
            )
    assert_same_rows(
        orders.order_stage_funnel(spark, given(LOG_TABLE, "", *log_rows)).drop("topic"),
        [
            (1, 4, 1.0, None, None),
            (2, 3, 0.75, 4.0, 9.0),
            (3, 1, 0.25, 10.0, 10.0),
            (4, 1, 0.25, 2.5, 2.5),
            (5, 1, 0.25, 17.5, 17.5),
        ],
    )


def test_arrival_lag_profile(spark, given):
    event_and_broker_minutes = [(30, 29), (20, 30), (19, 30), (None, 30)]
    log_rows = [
        make_message(
            catalog.PLACED,
            offset,
            {"timestamp": event_minute and at_minute(event_minute)},
            at_minute(broker_minute),
        )
        for offset, (event_minute, broker_minute) in enumerate(event_and_broker_minutes)
    ]
    log_rows.append(
        make_message(
            catalog.PLACED, 9, {"timestamp": at_minute(0)}, at_minute(0.5), partition=1
        )
    )
    log_rows.append(make_message("heartbeat", 0, {"timestamp": at_minute(0)}))
    profile = quality.arrival_lag_profile(spark, given(LOG_TABLE, "", *log_rows))
    assert_same_rows(profile, [(catalog.PLACED, 4, 1, 1, 30.0, 660.0, 660.0)])


def test_order_lifecycle(spark, given):
    given(
        catalog.PLACED,
        "orderId restaurantId customerId totalAmount timestamp",
        ("a", "s", "c", NAN, at_minute(1)),
        ("a", "r", None, 9.0, at_minute(2)),
        ("b", "r", "c", -INFINITY, at_minute(3)),
        (None, "r", "c", 1.0, at_minute(0)),
    )
    given(
        catalog.PICKUPS, "orderId pickupTime", ("c", at_minute(5)), ("d", at_minute(6))
    )
    given(
        catalog.DELIVERIES,
        "orderId actualDeliveryTime",
        ("a", at_minute(0)),
        ("d", None),
    )
    given(
        catalog.CANCELLATIONS,
        "orderId cancellationTime",
        ("a", at_minute(7)),
        ("c", at_minute(4)),
    )
    root = given(
        catalog.REVIEWS, "orderId overallRating", ("A", 4.5), ("A", 2.0), ("b", NAN)
    )
    assert_same_rows(
        orders.order_lifecycle(spark, root),
        [
            (
                "a",
                "r",
                "c",
                9.0,
                at_minute(1),
                None,
                at_minute(0),
                at_minute(7),
                None,
                "delivered",
            ),
            ("b", "r", "c", None, at_minute(3), None, None, None, None, "placed"),
            (
                "c",
                None,
                None,
                None,
                None,
                at_minute(5),
                None,
                at_minute(4),
                None,
                "cancelled",
            ),
            ("d", None, None, None, None, at_minute(6), None, None, None, "picked_up"),
            ("A", None, None, None, None, None, None, None, 2.0, "unknown"),
        ],
    )


def test_order_stage_transitions(spark, given):
    placed = catalog.PLACED
    ready = catalog.ORDER_READY
    delivered = catalog.DELIVERIES
    events = [("a", placed, 0), ("a", placed, 0), ("a", placed, 1), ("a", ready, 4)]
    events += [("b", ready, 2), ("b", placed, 2), (None, placed, 0), (None, ready, 1)]
    log_rows = make_log_rows(
        *(
            (topic, {"orderId": order_id, "timestamp": at_minute(minute)})
            for order_id, topic, minute in events
        ),
        (
            delivered,
            {
                "orderId": "b",
                "timestamp": at_minute(0),
                "actualDeliveryTime": at_minute(2.125),
            },
        ),
        (delivered, {"orderId": "a", "timestamp": at_minute(9)}),
    )
    assert_same_rows(
        orders.order_stage_transitions(spark, given(LOG_TABLE, "", *log_rows)),
        [
            (placed, placed, 1, 1, 1 / 3, 60.0),
            (placed, ready, 2, 2, 2 / 3, 0.0),
            (ready, delivered, 1, 1, 1.0, 7.5),
        ],
    )


def test_revenue_rollup(spark, given):
    root = given(
        catalog.PLACED,
        "timestamp paymentMethod customerId totalAmount",
        (at_minute(0), " CARD ", "c", 10.004),
        (at_minute(MINUTES_PER_DAY), "card", "c", -4.0),
        (None, " ", None, NAN),
        (None, "\tÉ", "d", 1.0),
    )
    daily_totals = [("2025-01-01", 1, 1, 10.0), ("2025-01-02", 1, 1, -4.0)]
    period_totals = [*daily_totals, ("2025-01", 2, 1, 6.0), ("2025", 2, 1, 6.0)]
    assert_same_rows(
        orders.revenue_rollup(spark, root),
        [
            *(
                (period, payment, *metrics)
                for period, *metrics in period_totals
                for payment in ("card", None)
            ),
            ("all", "card", 2, 1, 6.0),
            ("all", "unknown", 1, 0, 0.0),
            ("all", "\tÉ", 1, 1, 1.0),
            ("all", None, 4, 2, 7.0),
        ],
    )


def test_weekday_hour_demand(spark, given):
    root = given(
        catalog.PLACED,
        "timestamp customerId totalAmount",
        (at_minute(0), "c", 2.0),
        (at_minute(59.99), "c", NAN),
        (at_minute(7 * MINUTES_PER_DAY), "C", 4.0),
        (at_minute(-0.01), None, None),
        (None, "c", 9.0),
    )
    demand = orders.weekday_hour_demand(spark, root)
    assert_same_rows(
        demand.filter("order_count > 0"), [(4, 0, 3, 2, 2, 3.0), (3, 23, 1, 0, 1, None)]
    )
    assert_same_rows(
        demand.filter("order_count = 0").drop("weekday", "hour"),
        [(0, 0, 0, None)] * 166,
    )


def test_order_amount_outliers(spark, given):
    amounts = [
        6.9,
        7.0,
        10.0,
        11.0,
        11.0,
        11.0,
        11.0,
        11.0,
        12.0,
        15.0,
        15.1,
        15.1,
        INFINITY,
    ]
    rows = [
        (restaurant_id, amount) for restaurant_id in ("r", None) for amount in amounts
    ]
    root = given(catalog.PLACED, "restaurantId totalAmount", *rows, ("alone", 1e9))
    high_outlier = (None, "r", 15.1, 10.0, 12.0, "high")
    expected = [(None, "r", 6.9, 10.0, 12.0, "low"), high_outlier, high_outlier]
    assert_same_rows(orders.order_amount_outliers(spark, root), expected)


def test_courier_scorecard(spark, given):
    given(catalog.COURIERS, "id", ("idle",), ("p",), ("p",), (None,))
    given(
        catalog.PICKUPS,
        "orderId deliveryPartnerId pickupTime estimatedDeliveryTime",
        ("a", "z", at_minute(0), None),
        ("a", "p", at_minute(1), at_minute(10)),
        ("b", "p", at_minute(0), at_minute(3)),
        ("c", "stranger", at_minute(9), at_minute(9)),
        ("d", "idle", at_minute(0), None),
    )
    delivery_rows = [
        ("a", at_minute(10)),
        ("a", at_minute(11)),
        ("b", at_minute(4.5)),
        ("c", at_minute(7)),
        ("d", at_minute(5)),
    ]
    root = given(catalog.DELIVERIES, "orderId actualDeliveryTime", *delivery_rows)
    assert_same_rows(
        couriers.courier_scorecard(spark, root),
        [
            ("idle", True, 0, None, None, None),
            ("p", True, 2, 4.5, 0.0, 0.5),
            ("stranger", False, 1, -2.0, 2.0, 1.0),
        ],
    )


def test_courier_trip_tracks(spark, given):
    # Travelling one degree of latitude takes 44.5 minutes at 150 km/h.
    route = [(0, 50.0), (45, 60.0), (45, 51.0), (50, 91.0), (89, 52.0)]
    root = given(
        catalog.LOCATIONS,
        "partnerId orderId timestamp newLocation",
        *(("p", "a", at_minute(minute), point(lat)) for minute, lat in route),
        ("p", "b", at_minute(1), point(50.0)),
        ("p", "b", None, point(51.0)),
        ("p", None, at_minute(2), point(50.0)),
    )
    assert_same_rows(
        couriers.courier_trip_tracks(spark, root),
        [
            ("p", "a", 3, at_minute(0), at_minute(89), KM_PER_DEGREE, 1),
            ("p", "b", 1, at_minute(1), at_minute(1), 0.0, 0),
        ],
    )


def test_field_quality_profile(spark, given):
    topic = catalog.RESTAURANT_STATUS
    payloads = [{"capacity": value} for value in (3, 3, None, "3", 2.5, 2**31)]
    payloads += [
        {"Capacity": 1, "more": {"capacity": 1}, "restaurantId": ""},
        b"[]",
        None,
    ]
    log_rows = make_log_rows(*((topic, payload) for payload in payloads))
    profile = quality.field_quality_profile(spark, given(LOG_TABLE, "", *log_rows))
    assert profile.count() == sum(map(len, catalog.SCHEMAS.values()))
    assert_same_rows(
        profile.filter("missing_count + valid_count > 0"),
        [
            (topic, "capacity", 1, 1, 3, 2),
            (topic, "restaurantId", 6, 0, 0, 1),
            *(
                (topic, field, 7, 0, 0, 0)
                for field in ("timestamp", "eventType", "prepTime")
            ),
        ],
    )


def test_schema_drift_keys(spark, given):
    topic = catalog.ORDER_READY
    log_rows = make_log_rows(
        (topic, {"orderID": None, "orderId": "o", "extra": {"inner": 1}}, at_minute(5)),
        (topic, {"orderID": "o", "pic\N{KELVIN SIGN}upTime": 0}, at_minute(2)),
        (topic, b'[{"listed": 1}]'),
        ("heartbeat", {"node": 1}),
    )
    assert_same_rows(
        quality.schema_drift_keys(spark, given(LOG_TABLE, "", *log_rows)),
        [
            (topic, "orderID", 2, at_minute(2), at_minute(5), "orderId"),
            (topic, "extra", 1, at_minute(5), at_minute(5), None),
            (topic, "pic\N{KELVIN SIGN}upTime", 1, at_minute(2), at_minute(2), None),
        ],
    )


def test_offset_gaps(spark, given):
    minute_by_offset = {5: 9, 7: 1, 65_535: 2, 65_536: 3, 200_000: 4}
    log_rows = [
        make_message("t", offset, None, at_minute(minute))
        for offset, minute in minute_by_offset.items()
    ]
    log_rows += [make_message("t", 6, None, partition=1), make_message("T", 6, None)]
    assert_same_rows(
        quality.offset_gaps(spark, given(LOG_TABLE, "", *log_rows)),
        [
            ("t", 0, 6, 6, 1, at_minute(9), at_minute(1)),
            ("t", 0, 8, 65_534, 65_527, at_minute(1), at_minute(2)),
            ("t", 0, 65_537, 199_999, 134_463, at_minute(3), at_minute(4)),
        ],
    )


def test_redelivery_profile(spark, given):
    log_rows = make_log_rows(
        ("t", b"x", at_minute(3)),
        ("t", b"x", at_minute(0.5)),
        ("t", b"x", at_minute(1)),
        ("t", b"x ", at_minute(9)),
        ("t", None),
        ("t", None),
        ("u", b"x"),
    )
    profile = quality.redelivery_profile(spark, given(LOG_TABLE, "", *log_rows))
    assert_same_rows(profile, [("t", 2, 2, 3, 150.0), ("u", 1, 0, 1, None)])


def test_partition_load_profile(spark, given):
    keys = [None, None, "b", "a"]
    log_rows = [
        make_message("t", offset, b"xyz") | {"message_key": key}
        for offset, key in enumerate(keys)
    ]
    root = given(LOG_TABLE, "", *log_rows, make_message("t", 0, None, partition=1))
    assert_same_rows(
        quality.partition_load_profile(spark, root),
        [
            ("t", 0, 4, 12, "a", 1, 0.8),
            ("t", 1, 1, 0, None, None, 0.2),
        ],
    )


def test_orphan_references(spark, given):
    given(catalog.USERS, "id", ("c",), ("c",), (None,))
    given(catalog.RESTAURANTS, "id", ("r",))
    given(catalog.COURIERS, "id")
    given(catalog.MENU_ITEMS, "restaurantID", ("r ",))
    given(catalog.LOCATIONS, "partnerId", ("p",), ("q",))
    given(catalog.DELIVERIES, "orderId", ("a",), (None,))
    given(catalog.REVIEWS, "orderId")
    root = given(
        catalog.PLACED,
        "orderId customerId restaurantId",
        ("a", "c", "r"),
        ("a", "C", "r"),
        (None, "C", "r"),
        ("b", None, "r"),
    )
    assert_same_rows(
        quality.orphan_references(spark, root),
        [
            (f"{catalog.PLACED}.customerId", 4, 1, 2, 1),
            (f"{catalog.PLACED}.restaurantId", 4, 0, 0, 0),
            (f"{catalog.MENU_ITEMS}.restaurantID", 1, 0, 1, 1),
            (f"{catalog.REVIEWS}.orderId", 0, 0, 0, 0),
            (f"{catalog.LOCATIONS}.partnerId", 2, 0, 2, 2),
            (f"{catalog.DELIVERIES}.orderId", 2, 1, 0, 0),
        ],
    )


def test_restaurant_order_summary(spark, given):
    amounts = {
        "r": [-2.0, 0.0, 0.0, 6.0, NAN],
        "even": [0.1] * 3,
        None: [5.0],
        "none": [INFINITY],
    }
    rows = [
        (restaurant_id, amount)
        for restaurant_id, values in amounts.items()
        for amount in values
    ]
    root = given(catalog.PLACED, "restaurantId totalAmount", *rows)
    assert_same_rows(
        restaurants.restaurant_order_summary(spark, root),
        [
            ("r", 5, 4, 1.0, math.sqrt(12), -2.0, -2.0, 0.0, 0.0, 6.0),
            ("none", 1, 0, *[None] * 7),
            ("even", 3, 3, 0.1, 0.0, *[0.1] * 5),
            (None, 1, 1, 5.0, None, *[5.0] * 5),
        ],
    )


def test_restaurant_scorecard(spark, given):
    given(
        catalog.PLACED,
        "orderId restaurantId customerId totalAmount",
        ("a", "r", "c", 3.0),
        ("a", "z", "d", 2.0),
        ("b", "r", "c", 1.004),
        ("c", "s", None, NAN),
    )
    given(
        catalog.CANCELLATIONS,
        "orderId restaurantId",
        ("a", "s"),
        ("a", "s"),
        ("unplaced", "r"),
    )
    given(
        catalog.DELIVERIES,
        "orderId estimatedDeliveryTime actualDeliveryTime",
        ("a", at_minute(5), at_minute(5)),
        ("b", at_minute(4), None),
        ("b", at_minute(9), at_minute(5)),
        ("c", at_minute(1), None),
    )
    root = given(
        catalog.REVIEWS, "orderId foodRating", ("a", 5.0), ("a", 1.0), ("b", 4.0)
    )
    assert_same_rows(
        restaurants.restaurant_scorecard(spark, root),
        [
            ("r", 2, 1, 3.0, 0.5, 2, 1, 2.5),
            ("s", 1, 0, 0.0, 0.0, 0, 0, None),
        ],
    )


def test_top_restaurants_per_town(spark, given):
    given(
        catalog.RESTAURANTS,
        "id timestamp town",
        ("a", None, "z"),
        ("a", at_minute(0), "s"),
        ("a", at_minute(0), "t"),
        ("a", at_minute(1), None),
        ("B", None, "t"),
        ("c", at_minute(0), "t"),
        ("nowhere", at_minute(0), None),
    )
    restaurant_ids = ["a", "B", "c", "c", "nowhere", None]
    root = given(catalog.PLACED, "restaurantId", *zip(restaurant_ids))
    top_restaurants = restaurants.top_restaurants_per_town(spark, root, size=2)
    assert_same_rows(top_restaurants, [("t", 1, "c", 2, 0.5), ("t", 2, "B", 1, 0.25)])


def test_rating_correlation_by_restaurant(spark, given):
    food, delivery, overall = catalog.RATING_COLUMNS
    root = given(
        catalog.REVIEWS,
        f"restaurantId {food} {delivery} {overall}",
        ("r", 1.0, 1.0, 4.1),
        ("r", 2.0, 3.0, 4.1),
        ("r", 3.0, 2.0, NAN),
        ("r", None, 2.0, 1.0),
        (None, 1.0, 1.0, 1.0),
    )
    assert_same_rows(
        restaurants.rating_correlation_by_restaurant(spark, root),
        [
            ("r", food, delivery, 3, 0.5),
            ("r", food, overall, 2, None),
            ("r", delivery, overall, 3, 0.0),
        ],
    )


def test_restaurant_rating_trend(spark, given):
    root = given(
        catalog.REVIEWS,
        "restaurantId timestamp overallRating",
        ("r", at_minute(0), 1.0),
        ("r", at_minute(MINUTES_PER_DAY - 1), 1.0),
        ("r", at_minute(6 * MINUTES_PER_DAY), 4.0),
        ("r", at_minute(7 * MINUTES_PER_DAY), 5.0),
        ("r", at_minute(MINUTES_PER_DAY), NAN),
        ("r", None, 3.0),
        (None, at_minute(0), 3.0),
    )
    assert_same_rows(
        restaurants.restaurant_rating_trend(spark, root),
        [
            ("r", date(2025, 1, 1), 2, 1.0, 2, 1.0, 1.0),
            ("r", date(2025, 1, 7), 1, 4.0, 3, 2.0, 2.0),
            ("r", date(2025, 1, 8), 1, 5.0, 2, 4.5, 2.75),
        ],
    )


def test_door_to_door_by_hour(spark, given):
    trips = {
        "instant": (0.01, 0),
        "a day": (MINUTES_PER_DAY, 2 * MINUTES_PER_DAY),
        "half": (0, 0.5),
    }
    trips |= {"too long": (0, MINUTES_PER_DAY + 0.05), "reversed": (60, 59)}
    order_rows = [
        (order_id, at_minute(start)) for order_id, (start, _) in trips.items()
    ]
    given(
        catalog.PLACED,
        "orderId timestamp",
        *order_rows,
        ("half", at_minute(70)),
        ("lost", at_minute(180)),
    )
    delivery_rows = [(order_id, at_minute(end)) for order_id, (_, end) in trips.items()]
    root = given(
        catalog.DELIVERIES, "orderId actualDeliveryTime", *delivery_rows, *delivery_rows
    )
    assert_same_rows(
        deliveries.door_to_door_by_hour(spark, root),
        [
            (0, 3, 1, 1440.5 / 3, 0.5, 1440.0),
            (1, 0, 1, None, None, None),
        ],
    )


def test_delivery_histogram_by_town(spark, given):
    columns = "restaurantId timestamp actualDeliveryTime"
    given(catalog.RESTAURANTS, "id town", ("r", "t"))
    delivery_rows = [
        ("r", at_minute(3), at_minute(0)),
        ("r", at_minute(0), at_minute(6)),
        ("r", at_minute(0), at_minute(6)),
        ("r", None, at_minute(0)),
    ]
    root = given(
        catalog.DELIVERIES,
        columns,
        *delivery_rows,
        ("unknown", at_minute(0), at_minute(0)),
    )
    histograms = deliveries.delivery_histogram_by_town(spark, root, bins=3)
    assert_same_rows(
        histograms.filter("lo = -3 AND hi = 6").drop("lo", "hi"),
        [
            ("t", 0, 1, 1 / 3),
            ("t", 1, 0, 1 / 3),
            ("t", 2, 2, 1.0),
            (None, 0, 0, 0.0),
            (None, 1, 1, 1.0),
            (None, 2, 0, 1.0),
        ],
    )
    given(catalog.DELIVERIES, columns, *delivery_rows[1:])
    single_bin_histogram = deliveries.delivery_histogram_by_town(spark, root)
    assert_same_rows(single_bin_histogram, [("t", 0, 6.0, 6.0, 2, 1.0)])


def test_delivery_time_by_distance(spark, given):
    given(
        catalog.RESTAURANTS,
        "id timestamp location",
        ("r", at_minute(0), point(40.0)),
        ("r", at_minute(0), point(50.0)),
        ("r", at_minute(1), point(91.0)),
    )
    under_1km, over_1km, far = (
        point(50 + km / KM_PER_DEGREE) for km in (0.99, 1.01, 500)
    )
    given(
        catalog.PLACED,
        "orderId restaurantId deliveryAddress deliveryCost",
        ("a", "r", under_1km, 1.0),
        ("a", "r", under_1km, 2.0),
        ("b", "r", under_1km, NAN),
        ("b", "r", far, 7.0),
        ("a", "r", over_1km, None),
        (None, "r", under_1km, 9.0),
        ("a", "unknown", under_1km, 9.0),
    )
    root = given(
        catalog.DELIVERIES,
        "orderId timestamp actualDeliveryTime",
        ("a", at_minute(0), at_minute(9)),
        ("a", at_minute(20), at_minute(25)),
        ("b", at_minute(1), at_minute(0)),
        (None, at_minute(0), at_minute(1)),
    )
    assert_same_rows(
        deliveries.delivery_time_by_distance(spark, root),
        [
            (0, 3, 3.0, 5.0, 1.5),
            (1, 1, 5.0, 5.0, None),
            (10, 1, -1.0, -1.0, 7.0),
        ],
    )


def test_eta_revisions(spark, given):
    eta_events = [
        (catalog.STATUS_CHECKS, "a", 2, 28.5),
        (catalog.PICKUPS, "a", 0, 30),
        (catalog.IN_TRANSIT, "a", 1, 10),
        (catalog.STATUS_CHECKS, "a", 1, 29),
        (catalog.DELIVERIES, "a", 3, 99),
        (catalog.PICKUPS, "b", 0, 5),
        (catalog.PICKUPS, None, 0, 5),
    ]
    log_rows = make_log_rows(
        *(
            (
                topic,
                {
                    "orderId": order_id,
                    "timestamp": at_minute(event_minute),
                    "estimatedDeliveryTime": at_minute(eta_minute),
                },
            )
            for topic, order_id, event_minute, eta_minute in eta_events
        )
    )
    assert_same_rows(
        deliveries.eta_revisions(spark, given(LOG_TABLE, "", *log_rows)),
        [
            ("a", 3, at_minute(30), at_minute(28.5), 1, -30.0),
            ("b", 1, at_minute(5), at_minute(5), 0, None),
        ],
    )


def test_rating_by_lateness(spark, given):
    lateness = {
        "early": -60,
        "just early": -0.05,
        "almost": 4.99,
        "five": 5,
        "late": 300,
    }
    delivery_rows = [
        (order_id, at_minute(0), at_minute(minutes))
        for order_id, minutes in lateness.items()
    ]
    given(
        catalog.DELIVERIES,
        "orderId estimatedDeliveryTime actualDeliveryTime",
        *delivery_rows * 2,
    )
    root = given(
        catalog.REVIEWS,
        "orderId foodRating deliveryRating overallRating",
        *((order_id, 4.0, NAN, 3.0) for order_id in (*lateness, "unknown", None)),
        ("late", 1.0, 2.0, None),
    )
    assert_same_rows(
        deliveries.rating_by_lateness(spark, root),
        [
            *((bucket, 1, 4.0, None, 3.0) for bucket in (-10, -5, 0, 5)),
            (30, 2, 2.5, 2.0, 3.0),
            (None, 2, 4.0, None, 3.0),
        ],
    )


def test_top_menu_items(spark, given):
    menu_rows = [
        ("a", None, "Ziti"),
        ("a", at_minute(0), "Dal"),
        ("a", at_minute(0), "Dosa"),
        ("a", at_minute(1), None),
    ]
    given(catalog.MENU_ITEMS, "id timestamp name", *menu_rows)
    root = given(
        catalog.PLACED,
        "orderId restaurantId itemIds",
        ("1", "r", '["a", "c","a"]'),
        ("1", "s", "z,z,z,z"),
        ("2", "r", "b,,a, Z"),
        (None, "r", "c,c"),
        ("3", None, "c,c"),
    )
    assert_same_rows(
        menus.top_menu_items(spark, root),
        [
            ("r", 1, "a", "Dosa", 3, 2),
            ("r", 2, "Z", None, 1, 1),
            ("r", 3, "b", None, 1, 1),
        ],
    )


def test_customer_cohort_retention(spark, given):
    monday = 5 * MINUTES_PER_DAY
    root = given(
        catalog.PLACED,
        "customerId timestamp",
        ("a", at_minute(monday - 0.01)),
        ("a", at_minute(monday + 7 * MINUTES_PER_DAY)),
        ("b", at_minute(0)),
        ("b", at_minute(1)),
        ("c", at_minute(monday)),
        ("c", None),
        (None, at_minute(0)),
    )
    assert_same_rows(
        customers.customer_cohort_retention(spark, root),
        [
            (date(2024, 12, 30), 0, 2, 2, 1.0),
            (date(2024, 12, 30), 2, 1, 2, 0.5),
            (date(2025, 1, 6), 0, 1, 1, 1.0),
        ],
    )


def test_customer_order_habits(spark, given):
    root = given(
        catalog.PLACED,
        "orderId customerId restaurantId timestamp totalAmount",
        ("1", "a", None, at_minute(0), 1.0),
        ("1", "a", None, at_minute(999), 5.0),
        ("2", "a", None, at_minute(0), 2.004),
        ("3", "a", "s", at_minute(30), NAN),
        ("4", "a", "r", at_minute(150), 0.0),
        ("5", "b", None, at_minute(1), None),
        ("6", "c", "r", at_minute(2), 4.0),
        ("7", "untimed", "r", None, 4.0),
    )
    assert_same_rows(
        customers.customer_order_habits(spark, root),
        [
            ("a", 4, at_minute(150), 3.0, 0.5, "r", 4),
            ("b", 1, at_minute(1), 0.0, None, None, 1),
            ("c", 1, at_minute(2), 4.0, None, "r", 1),
        ],
    )


def test_active_customers_approx_updates_incrementally(spark, given, tmp_path):
    store_path = str(tmp_path / "store")
    columns = "customerId timestamp"
    root = given(catalog.PLACED, columns, ("a", at_minute(-9)), ("b", at_minute(-5)))
    customers.active_customers_approx(spark, root, store_path)
    given(
        catalog.PLACED,
        columns,
        ("b", at_minute(0)),
        ("c", at_minute(5)),
        ("too old", at_minute(-1)),
    )
    counts = customers.active_customers_approx(
        spark, root, store_path, since=date(2025, 1, 1)
    )
    assert_same_rows(
        counts, [(date(2024, 12, 31), 2, 2, 2, 2), (date(2025, 1, 1), 2, 2, 3, 3)]
    )


def test_explore_any_column_matches_order_report(spark, sample_tables):
    profile_rows = (
        reports.explore_any_column(spark, sample_tables).toArrow().to_pylist()
    )
    amount_stats = [
        tuple(row.values())[2:]
        for row in profile_rows
        if row["column_name"] == "totalAmount"
    ]
    report = reports.order_report(spark, sample_tables)
    assert_same_rows(
        report.filter("section IN ('summary', 'histogram', 'density')"), amount_stats
    )
    assert len({row["table_name"] for row in profile_rows}) == 8
