"""A small edge-case dataset. All of it is synthetic, including the corrupted payloads.

Values have low cardinality, so ties, duplicates, boundary cases and hot keys are common.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from tests.support import make_message, write_table
from tiffin import catalog

_BASE_TIMESTAMPS = [
    datetime(2023, 11, 30, 12, tzinfo=UTC),
    datetime(2024, 11, 29, 17, tzinfo=UTC),
    datetime(2024, 12, 2, 5, 15, tzinfo=UTC),
    datetime(2024, 12, 23, 23, tzinfo=UTC),
    *[datetime(2024, 12, 31, 23, tzinfo=UTC)] * 30,
]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "card",
    " Card ",
    "CASH",
    "\tcash",
    "Ünknown",
    "unknown",
    "a,b",
    'say "hi"',
    "null",
    "two\nlines",
    "back\\slash\\",
    "\r\n",
    "～",
    "🙂",
]
_BASE_COORDINATES = [
    (51.5, -0.001),
    (51.5, -0.001),
    (-33.9, 179.985),
    (-33.9, -179.995),
    (89.97, 10.0),
]
_INVALID_COORDINATES = [
    (0.0, 0.0),
    (91.0, 5.0),
    (5.0, -181.0),
    (None, 3.0),
    (math.nan, 3.0),
]
_WRONG_TYPE_VALUES = [
    "n/a",
    "12",
    "2024",
    "NaN",
    "",
    True,
    1.5,
    3_000_000_000,
    [1, "x"],
    {"lat": "x"},
]
_NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b" ",
    b"[]",
    b'[{"orderId":"o1"}]',
    b"42",
    b"null",
    b"oops",
    b"\xfe\x9c",
]


def write_edge_case_tables(
    output_dir: Path, seed: int = 7, num_rows: int = 300
) -> None:
    """Write the message log and a landing table for every topic."""
    rng = random.Random(seed)
    messages = []
    for topic, schema in catalog.SCHEMAS.items():
        rows = [_random_event(rng, schema) for _ in range(num_rows)]
        duplicates = rows[:20] + [rows[0]] * 30
        write_table(
            output_dir / f"{topic}.parquet", schema, rows + duplicates + [{}] * 3
        )
        payloads = [
            _make_payload(rng, _random_event(rng, schema)) for _ in range(num_rows)
        ]
        payloads += (
            [_make_payload(rng, row) for row in rows[:20]]
            + payloads[:20]
            + _NON_OBJECT_PAYLOADS
        )
        messages += _make_messages(rng, topic, payloads)
    for topic in ("heartbeat", "", catalog.PLACED.upper()):
        messages += _make_messages(
            rng, topic, [b'{"orderId":"o1","timestamp":1}', None, b"{}"]
        )
    rng.shuffle(messages)
    write_table(output_dir / "topic_messages.parquet", catalog.MESSAGE_SCHEMA, messages)


def write_empty_tables(output_dir: Path) -> None:
    """Write every table with its schema and no rows."""
    for name, schema in (
        *catalog.SCHEMAS.items(),
        ("topic_messages", catalog.MESSAGE_SCHEMA),
    ):
        write_table(output_dir / f"{name}.parquet", schema, [])


def _random_event(rng: random.Random, schema: StructType) -> dict:
    return {
        field.name: None if rng.random() < 0.08 else _random_value(rng, field)
        for field in schema
    }


def _random_value(rng: random.Random, field: StructField):
    match field.dataType:
        case TimestampType():
            return _random_timestamp(rng)
        case BooleanType():
            return rng.random() < 0.5
        case IntegerType() | LongType():
            return rng.randrange(4)
        case FloatType() | DoubleType():
            edge_cases = [math.nan, math.inf, -math.inf, 0.0, -7.25, 900.0]
            return rng.choice(
                edge_cases if rng.random() < 0.1 else [1.0, 2.0, 3.0, 3.7, 4.5]
            )
        case StructType():
            return _random_point(rng)
    if field.name == "itemIds":
        item_ids = [_random_id(rng, 40) for _ in range(rng.choice([0, 1, 1, 2, 3, 60]))]
        return rng.choice(
            [json.dumps(item_ids), ",".join(item_ids), ", ".join(item_ids) + ","]
        )
    if field.name.lower().endswith("id"):
        return _random_id(rng, 120 if field.name in ("orderId", "reviewId") else 30)
    return rng.choice(
        _EDGE_CASE_STRINGS[:3] if field.name == "town" else _EDGE_CASE_STRINGS
    )


def _random_id(rng: random.Random, cardinality: int) -> str:
    if rng.random() < 0.33:
        return "hot"
    return rng.choice(
        ["", "HOT", "hot ", "🙂", "～", *(f"k{n}" for n in range(cardinality))]
    )


def _random_timestamp(rng: random.Random) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 900_000]))
    return (
        rng.choice(_BASE_TIMESTAMPS) + timedelta(minutes=5 * rng.randrange(30)) + jitter
    )


def _random_point(rng: random.Random) -> dict:
    if rng.random() < 0.1:
        return dict(zip(("lat", "lon"), rng.choice(_INVALID_COORDINATES)))
    lat, lon = rng.choice(_BASE_COORDINATES)
    spread = rng.choice([0, 0.01, 0.01, 0.05])
    return {
        "lat": lat + rng.uniform(-spread, spread),
        "lon": lon + rng.uniform(-spread, spread),
    }


def _make_payload(rng: random.Random, event: dict) -> bytes:
    fields = {}
    for name, value in event.items():
        random_draw = rng.random()
        if random_draw < 0.02:
            fields[name.swapcase()] = 1
        elif random_draw < 0.07:
            fields[name] = rng.choice(_WRONG_TYPE_VALUES)
        else:
            fields[name] = _to_json_value(rng, value)
    if rng.random() < 0.1:
        fields[rng.choice(["trace", "", "a.b", "actualDeliveryTime"])] = rng.choice(
            [None, {"orderId": "inner"}, 1_700_000_000]
        )
    payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
    if rng.random() < 0.03:
        return payload[: rng.randrange(len(payload))]
    return rng.choice([payload, payload, b" " + payload + b"\n"])


def _to_json_value(rng: random.Random, value):
    if isinstance(value, dict):
        return {
            name: _to_json_value(rng, nested_value)
            for name, nested_value in value.items()
        }
    if isinstance(value, float) and not math.isfinite(value):
        return None
    if not isinstance(value, datetime):
        return value
    if not value.microsecond and rng.random() < 0.5:
        return int(value.timestamp())
    tz = timezone(timedelta(minutes=rng.choice([0, 330, -300])))
    return value.astimezone(tz).isoformat().replace("+00:00", "Z")


def _make_messages(rng: random.Random, topic: str, payloads: list) -> list[dict]:
    offsets = [65_500, 0, 9_000_000_000]
    rows = []
    for payload in payloads:
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 12 + [2, 200_000])
        rows.append(
            make_message(
                topic, offsets[partition], payload, _random_timestamp(rng), partition
            )
        )
    return rows
