"""Fixes for known producer bugs, applied to the raw payload.

A repaired payload decodes like any other, so downstream readers need no special handling. Each fix
takes a mapping of the payload's top-level keys to their raw JSON values, and the topic's schema.
Unchanged values are preserved verbatim, whereas Spark's JSON writer would reformat them.
"""

import json
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, StructType

from tiffin import catalog

JsonMembers = dict[str, str]
PayloadFix = Callable[[JsonMembers, StructType], JsonMembers]

_KEY_PATTERN = re.compile(r'\s*[{,]\s*("(?:[^"\\]|\\.)*")\s*:\s*')


def keys_in_any_case(members: JsonMembers, schema: StructType) -> JsonMembers:
    """Fill each missing field from the first case-insensitive ASCII key match in sort order."""
    keys_by_lowercase = {
        key.lower(): key for key in sorted(members, reverse=True) if key.isascii()
    }
    matched_fields = [
        name for name in schema.names if name.lower() in keys_by_lowercase
    ]
    return {
        name: members[keys_by_lowercase[name.lower()]] for name in matched_fields
    } | members


def quoted_epochs(members: JsonMembers, schema: StructType) -> JsonMembers:
    """Convert strings of exactly ten digits in timestamp fields to numeric epoch seconds."""
    repaired = dict(members)
    for field in schema:
        if field.dataType == catalog.TIMESTAMP and members.get(
            field.name, ""
        ).startswith('"'):
            if epoch_match := re.fullmatch(
                "[0-9]{10}", json.loads(members[field.name])
            ):
                repaired[field.name] = str(int(epoch_match[0]))
    return repaired


FIXES: dict[str, PayloadFix] = {
    fix.__name__: fix for fix in (keys_in_any_case, quoted_epochs)
}


def repair_payload(fixes: Sequence[PayloadFix]) -> Column:
    """Return the message ``value`` with ``fixes`` applied in order.

    A payload that is not a JSON object, or whose topic is not in the catalog, is left unchanged.
    """

    @arrow_udf(BinaryType())
    def repair_batch(topics: pa.Array, payloads: pa.Array) -> pa.Array:
        messages = zip(topics.to_pylist(), payloads.to_pylist())
        return pa.array(
            [_apply_fixes(*message, fixes) for message in messages], pa.binary()
        )

    return repair_batch("topic", "value")


def _apply_fixes(
    topic: str, payload: bytes | None, fixes: Sequence[PayloadFix]
) -> bytes | None:
    members = (
        _parse_json_members(payload) if payload and topic in catalog.SCHEMAS else None
    )
    if members is None:
        return payload
    for fix in fixes:
        members = fix(members, catalog.get_schema(topic))
    pairs = ",".join(f"{json.dumps(key)}:{value}" for key, value in members.items())
    return f"{{{pairs}}}".encode()


def _parse_json_members(payload: bytes) -> JsonMembers | None:
    decoder = json.JSONDecoder(parse_int=str)
    members = {}
    position = 0
    try:
        text = payload.decode()
        while key_match := _KEY_PATTERN.match(text, position):
            _, position = decoder.raw_decode(text, key_match.end())
            members[json.loads(key_match[1])] = text[key_match.end() : position]
    except (ValueError, RecursionError):
        return None
    return (
        members if text[position:].strip() == "}" and text.lstrip()[0] == "{" else None
    )
