"""Decode raw messages into typed events, with the same logic for batch and streaming.

Decoding never drops a message and never fails. A payload that is not a JSON object produces a row
of nulls. A missing or wrongly typed field becomes null without affecting the other fields.
"""

import operator
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get_json_object,
    inline,
    lit,
    map_filter,
    regexp_replace,
    replace,
    rlike,
    transform_values,
    try_validate_utf8,
    unix_seconds,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tiffin import catalog
from tiffin.functions.times import calendar_columns

_CORRUPT_RECORD_COLUMN = "_flawed_payload"
_RAW_TEXT_COLUMN = "_texts_as_sent"
_ENTRIES_TYPE = MapType(catalog.STRING, catalog.STRING)
_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?"
_NUMBER_PREFIX_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+'
# Matches text Spark may have reserialized: a decimal, or a nested value with a decimal or an emoji.
_RESERIALIZED_PATTERN = (
    r'^(?s:-?\d++\.\d|"-?Infinity|[\[{].*?(?:\.\d|Infinity|\\uD[89AB]))'
)
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    # ISO-8601. Without a pattern, Spark would parse the quoted number "2024" as a year.
    "timestampFormat": "yyyy-MM-dd[['T'][ ]HH:mm[:ss[.SSSSSSSSS]][XXX][X]]",
    "timeZone": "UTC",
    "allowNonNumericNumbers": "false",
}

# Timestamps outside this range come from producers that use milliseconds or finer units. Keeping
# them would create a separate partition directory for almost every such event.
_MIN_EPOCH_SECONDS = int(datetime(1900, 1, 1, tzinfo=UTC).timestamp())
_MAX_EPOCH_SECONDS = int(datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp())


def _payload() -> Column:
    return try_validate_utf8(col("value").cast("string"))


def parse_payload(schema: StructType) -> Column:
    """Parse the ``value`` column as a UTF-8 JSON object with the given schema."""
    return from_json(_quote_unsafe_numbers(_payload(), schema), schema, _JSON_OPTIONS)


def _quote_unsafe_numbers(payload: Column, schema: StructType) -> Column:
    """Quote the JSON numbers that Spark would irreversibly corrupt while parsing.

    A very large number in a timestamp field would overflow, possibly into a plausible year; quoted,
    it is a type mismatch and becomes null. A number in a nested string field would be reformatted.
    Each pattern starts with a literal key, which lets the regex skip most of the payload.
    """
    types_by_name = defaultdict(set)
    for field in _iter_nested_fields(schema):
        types_by_name[field.name].add(field.dataType)
    nested_names = {
        subfield.name
        for field in schema
        for subfield in _iter_nested_fields(field.dataType)
    }
    for name, types in types_by_name.items():
        is_timestamp = types == {catalog.TIMESTAMP}
        if is_timestamp or (name in nested_names and types == {catalog.STRING}):
            key = re.escape(f'"{name}"')
            overflow_lookahead = r"(?=-?\d{13})" if is_timestamp else ""
            payload = regexp_replace(
                payload,
                rf"{key}\s*:\s*{overflow_lookahead}({_JSON_NUMBER})",
                f'{key}:"$1"',
            )
    return payload


def _iter_nested_fields(data_type: DataType) -> Iterator[StructField]:
    if isinstance(data_type, ArrayType):
        yield from _iter_nested_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field
            yield from _iter_nested_fields(field.dataType)


def _extract_raw_text_fields(parsed: Column, field_names: Sequence[str]) -> Column:
    """Return a map of the string fields' raw text, or null if ``parsed`` already preserves it.

    Spark reserializes a number, array or object found in a string field. The few payloads that may
    be affected are parsed again, with every number wrapped in an object that preserves its digits.
    """
    reserialization_checks = (
        parsed[name].rlike(_RESERIALIZED_PATTERN) for name in field_names
    )
    wrapped_payload = regexp_replace(
        _payload(),
        rf"\G({_NUMBER_PREFIX_PATTERN})({_JSON_NUMBER})",
        f'$1{{"{_RAW_TEXT_COLUMN}":"$2"}}',
    )

    def restore_raw_text(name: Column, text: Column) -> Column:
        text = regexp_replace(
            text, rf'\{{"{_RAW_TEXT_COLUMN}":"({_JSON_NUMBER})"\}}', "$1"
        )
        is_nested = rlike(
            _payload(), concat(lit(r'"\Q'), name, lit(r'\E"\s*:\s*[\[{]'))
        )
        return when(is_nested, _unescape_surrogates(text)).otherwise(text)

    entries = from_json(wrapped_payload, _ENTRIES_TYPE, _JSON_OPTIONS)
    raw_values = transform_values(
        map_filter(entries, lambda name, _: name.isin(field_names)), restore_raw_text
    )
    return when(reduce(operator.or_, reserialization_checks, lit(False)), raw_values)


def _unescape_surrogates(text: Column) -> Column:
    """Decode the surrogate escapes that Spark writes when serializing an array or object.

    All other quotes and backslashes are escaped again, then the result is parsed as a JSON string.
    """
    text = regexp_replace(text, r"\\\\|\\(?!uD[89A-F])", "$0$0")
    text = replace(text, lit('"'), lit(r"\""))
    return get_json_object(concat(lit('["'), text, lit('"]')), "$[0]")


def payload_entries() -> Column:
    """Parse the payload's top-level entries as a string map; null if it is not a JSON object."""
    return from_json(_payload(), _ENTRIES_TYPE, _JSON_OPTIONS)


def null_invalid_timestamp(field: StructField, parsed: Column) -> Column:
    """Return the field's parsed value, or null if it is an out-of-range timestamp."""
    if field.dataType != catalog.TIMESTAMP:
        return parsed
    return when(
        unix_seconds(parsed).between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), parsed
    )


def with_payload_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the payload's fields as columns, replacing existing columns of the same name."""
    parsed = parse_payload(
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, catalog.STRING)])
    )
    # Spark reports a payload truncated inside a nested value the same way as a type mismatch, and
    # keeps the partial result. The few corrupt records are parsed again to distinguish the two.
    is_valid_json = (
        col("_parsed")[_CORRUPT_RECORD_COLUMN].isNull() | payload_entries().isNotNull()
    )
    string_fields = [field.name for field in schema if field.dataType == catalog.STRING]
    parsed_with_raw = col("_parsed").withField(
        _RAW_TEXT_COLUMN, _extract_raw_text_fields(col("_parsed"), string_fields)
    )
    # A generator blocks predicate pushdown, so a downstream filter on a field does not parse the
    # payload a second time.
    fields = inline(array(when(is_valid_json, parsed_with_raw)))
    passthrough_columns = [
        name for name in messages.columns if name not in schema.names
    ]
    events = messages.withColumn("_parsed", parsed).select(*passthrough_columns, fields)
    corrected_columns = {
        name: coalesce(col(_RAW_TEXT_COLUMN)[name], f"`{name}`")
        for name in string_fields
    }
    for field in schema:
        if field.dataType == catalog.TIMESTAMP:
            corrected_columns[field.name] = null_invalid_timestamp(
                field, col(field.name)
            )
    return events.withColumns(corrected_columns).drop(
        _CORRUPT_RECORD_COLUMN, _RAW_TEXT_COLUMN
    )


def decode(
    messages: DataFrame,
    topics: str | Sequence[str],
    fields: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode each message from ``topics`` into a typed row, in a single pass.

    Only ``fields`` are parsed (all by default). A field is null for topics that do not declare it.
    ``keep`` lists the message columns to pass through, such as ``topic`` or ``broker_time``.
    """
    topics = [topics] if isinstance(topics, str) else list(topics)
    schema = _common_schema(topics, fields)

    def null_if_undeclared(name: str) -> Column | str:
        declaring_topics = [
            topic for topic in topics if name in catalog.get_schema(topic).names
        ]
        if declaring_topics == topics:
            return name
        return when(col("topic").isin(declaring_topics), col(name)).alias(name)

    events = with_payload_fields(messages.filter(col("topic").isin(topics)), schema)
    return events.select(*keep, *map(null_if_undeclared, schema.names))


def _common_schema(
    topics: Sequence[str], field_names: Sequence[str] | None
) -> StructType:
    declared_fields = [field for topic in topics for field in catalog.get_schema(topic)]
    fields = []
    for name in field_names or dict.fromkeys(field.name for field in declared_fields):
        types = {field.dataType for field in declared_fields if field.name == name}
        if len(types) != 1:
            raise ValueError(
                f"{name!r} must be declared, with one type, in {', '.join(topics)}"
            )
        fields.append(StructField(name, types.pop()))
    return StructType(fields)


def with_calendar(events: DataFrame) -> DataFrame:
    """Add the UTC year, month, day and hour of the event time."""
    return events.withColumns(calendar_columns("timestamp"))


def flatten_points(events: DataFrame, prefixed: bool = True) -> DataFrame:
    """Flatten point structs to ``<name>_lat`` and ``<name>_lon``, or plain ``lat`` and ``lon``."""
    columns = []
    for field in events.schema:
        if isinstance(field.dataType, StructType):
            prefix = f"{field.name}_" if prefixed else ""
            columns += [
                events[field.name][coord].alias(prefix + coord)
                for coord in ("lat", "lon")
            ]
        else:
            columns.append(field.name)
    return events.select(*columns)
