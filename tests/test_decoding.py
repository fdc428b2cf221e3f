"""Test raw message decoding. The malformed payloads are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from tests.support import BASE_TIME, make_df, make_message
from tiffin import catalog
from tiffin.operators.decoding import (
    decode,
    flatten_points,
    with_calendar,
    with_payload_fields,
)

SAMPLE_VALUES = {
    catalog.STRING: "é",
    catalog.TIMESTAMP: datetime(2024, 12, 31, 23, 59, 59, 123456, tzinfo=UTC),
    catalog.INT: -7,
    catalog.LONG: 2**40,
    catalog.FLOAT: 4.5,
    catalog.DOUBLE: 0.1,
    catalog.BOOLEAN: True,
    catalog.POINT: {"lat": 51.1, "lon": -0.1},
    catalog.FLOAT_POINT: {"lat": 51.5, "lon": -0.25},
}


def make_message_log_df(spark, topic, payloads):
    rows = [
        make_message(topic, offset, payload) for offset, payload in enumerate(payloads)
    ]
    return make_df(spark, catalog.MESSAGE_SCHEMA, rows)


def decode_non_null_fields(spark, payloads, topic=catalog.PLACED):
    rows = (
        decode(make_message_log_df(spark, topic, payloads), topic).toArrow().to_pylist()
    )
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


@pytest.mark.parametrize("topic", catalog.TOPICS)
def test_all_topic_fields_round_trip(spark, topic):
    event = {
        field.name: SAMPLE_VALUES[field.dataType] for field in catalog.get_schema(topic)
    }
    assert decode_non_null_fields(spark, [event], topic) == [event]


def test_non_object_payload_decodes_to_nulls(spark):
    payloads = [
        None,
        b"",
        b"oops",
        b"42",
        b"null",
        b'[{"orderId":"o"}]',
        b'{"orderId":"\xfe"}',
    ]
    assert decode_non_null_fields(spark, payloads) == [{}] * len(payloads)


def test_truncated_payload_decodes_to_nulls(spark):
    payload = json.dumps(
        {
            "orderId": "o",
            "itemIds": ["a", {"b": 1}],
            "totalAmount": [1],
            "extra": {"c": None},
            "deliveryAddress": {"lat": -1.5, "lon": None},
        }
    ).encode()
    truncated_payloads = [payload[:length] for length in range(len(payload))]
    assert decode_non_null_fields(spark, truncated_payloads) == [{}] * len(
        truncated_payloads
    )


@pytest.mark.parametrize(
    ("field", "values"),
    [
        (
            "timestamp",
            ["2024", "1735689600", "soon", "", True, 1.5, 1735689600000, [1]],
        ),
        ("totalAmount", ["12.5", "NaN", "Infinity", "", False, {"orderId": "inner"}]),
        ("orderPlacedAt", [1.5, "1", 2**63]),
        ("reviewGenerated", [1, "true"]),
        ("deliveryAddress", ["unknown", 3, [{"lat": 1}]]),
    ],
)
def test_type_mismatch_nulls_only_the_affected_field(spark, field, values):
    payloads = [{"orderId": "o", field: value, "customerId": "c"} for value in values]
    assert decode_non_null_fields(spark, payloads) == [
        {"orderId": "o", "customerId": "c"}
    ] * len(values)


def test_keys_are_case_sensitive_and_top_level(spark):
    payload = {
        "orderID": "a",
        "restaurantID": "r",
        "trace": {"orderId": "b"},
        "customerId": "c",
    }
    assert decode_non_null_fields(spark, [payload]) == [{"customerId": "c"}]


def test_non_string_values_in_string_fields_become_compact_json(spark):
    payload = {
        "itemIds": ["a", "b"],
        "orderId": 7,
        "eventType": False,
        "customerId": " c ",
    }
    expected = {
        "itemIds": '["a","b"]',
        "orderId": "7",
        "eventType": "false",
        "customerId": " c ",
    }
    assert decode_non_null_fields(spark, [payload]) == [expected]


def test_numbers_and_emoji_in_string_fields_are_preserved_verbatim(spark):
    literals = [
        "12345678.5",
        "1e400",
        "-0.10",
        '["🙂","é"]',
        r'{"a":"\\🙂\"\n\\uD83D"}',
    ]
    payloads = [f'{{"itemIds": {text}}}'.encode() for text in literals]
    assert decode_non_null_fields(spark, payloads) == [
        {"itemIds": text} for text in literals
    ]
    embedded_json = {"itemIds": r'["\uD83D\uDE42"]', "orderId": '{"orderId": 1.50}'}
    assert decode_non_null_fields(spark, [embedded_json]) == [embedded_json]


def test_nested_decimals_are_preserved_verbatim(spark):
    literals = [
        "[12345678.5,1.50,-0.0,1e400,7]",
        r'{"1.0":[2E-3,"3.10 \"4.0\\"],"🙂":{"b":0.10}}',
        f"[{','.join(['1.10'] * 20_000)}]",
        f"[{'true,' * 20_000}1.10]",
    ]
    payloads = [
        f'{{"trace": {{"itemIds": 2.0}}, "itemIds": {text}, "orderId": "1.50", "totalAmount": 2.50}}'
        for text in literals
    ]
    expected = [
        {"itemIds": text, "orderId": "1.50", "totalAmount": 2.5} for text in literals
    ]
    assert (
        decode_non_null_fields(spark, [payload.encode() for payload in payloads])
        == expected
    )


def test_decoding_rules_apply_to_nested_struct_fields(spark):
    schema = StructType.fromDDL("trace struct<`$id`: string, seen: timestamp>")
    payload = b'{"trace": {"$id": 12345678.5, "seen": 1729382256910270464}}'
    events = with_payload_fields(
        make_message_log_df(spark, "heartbeat", [payload]), schema
    )
    assert events.first().trace == ("12345678.5", None)


def test_nanosecond_epochs_do_not_overflow_into_valid_timestamps(spark):
    payloads = [
        {"timestamp": 1735689600 * 10**9 + n * 4_000_000_007} for n in range(4600)
    ]
    assert not any(decode_non_null_fields(spark, payloads))


def test_timestamp_formats_decode_to_same_instant(spark):
    timestamps = [
        1735689600,
        "2025-01-01T00:00:00Z",
        "2025-01-01T05:30:00.000+05:30",
        "2024-12-31T19:00:00-0500",
        "2025-01-01 00:00:00",
    ]
    payloads = [{"timestamp": timestamp} for timestamp in timestamps]
    assert decode_non_null_fields(spark, payloads) == [{"timestamp": BASE_TIME}] * len(
        timestamps
    )


def test_calendar_columns_are_utc_and_null_without_timestamp(spark):
    payloads = [{"timestamp": "2024-01-01T01:00:00+02:00"}, {"timestamp": -1}, {}]
    events = decode(
        make_message_log_df(spark, catalog.PLACED, payloads),
        catalog.PLACED,
        ["timestamp"],
    )
    calendar = with_calendar(events).drop("timestamp").collect()
    assert calendar == [(2023, 12, 31, 23), (1969, 12, 31, 23), (None,) * 4]


def test_field_missing_from_topic_schema_is_null(spark):
    topics = [catalog.PLACED, catalog.DELIVERIES]
    rows = [
        make_message(topic, 0, {"orderId": "o", "userId": "u"})
        for topic in (*topics, "heartbeat")
    ]
    events = decode(
        make_df(spark, catalog.MESSAGE_SCHEMA, rows),
        topics,
        ["orderId", "userId"],
        ["topic"],
    )
    assert events.collect() == [
        (catalog.PLACED, "o", None),
        (catalog.DELIVERIES, "o", "u"),
    ]


def test_rejects_unknown_topics_and_conflicting_field_types(spark):
    log_df = make_df(spark, catalog.MESSAGE_SCHEMA, [])
    with pytest.raises(ValueError, match="unknown topic"):
        decode(log_df, "heartbeat")
    with pytest.raises(ValueError, match="one type"):
        decode(log_df, [catalog.RESTAURANTS, catalog.RESTAURANT_STATUS], ["prepTime"])


def test_flatten_points_preserves_column_order(spark):
    users = decode(
        make_message_log_df(spark, catalog.USERS, [{"location": {"lat": 1}}]),
        catalog.USERS,
    )
    result = flatten_points(users.select("id", "location", "name"))
    assert result.columns == ["id", "location_lat", "location_lon", "name"]
    assert result.collect() == [(None, 1.0, None, None)]
