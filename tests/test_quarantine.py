"""Tests for replaying quarantined messages. The malformed payloads are synthetic."""

from pathlib import Path

from tests.support import BASE_TIME, assert_same_rows
from tiffin import catalog
from tiffin.operators.decoding import decode
from tiffin.operators.mending import keys_in_any_case, quoted_epochs
from tiffin.streaming import validation
from tiffin.streaming.runtime import supervise_queries

FIXES = (keys_in_any_case, quoted_epochs)


def test_only_missing_keys_are_filled_from_first_sorted_ascii_case_variant():
    fields = {"orderid": "1", "ORDERID": "2", "status": "null", "Status": "3"}
    fields["pic\N{KELVIN SIGN}upTime"] = "4"
    assert keys_in_any_case(
        fields, catalog.get_schema(catalog.ORDER_READY)
    ) == fields | {"orderId": "2"}


def test_only_ten_ascii_digits_in_timestamp_fields_parse_as_epoch_seconds():
    schema = catalog.get_schema(catalog.ORDER_READY)
    fields = {
        "timestamp": '"0000000060"',
        "pickupTime": '"173568960"',
        "orderId": '"1735689600"',
    }
    assert quoted_epochs(fields, schema) == fields | {"timestamp": "60"}
    for text in ('"1735689600\\n"', '"١٧٣٥٦٨٩٦٠٠"', '"17356896000"'):
        assert quoted_epochs({"timestamp": text}, schema) == {"timestamp": text}


def test_replay_recovers_messages_once_and_preserves_unrecoverable_payloads(
    spark, archive, setup
):
    root = setup.output_root
    unrecoverable = [b'{ "orderID": "d" }', b'{"orderID": "e', None]
    archive.deliver(
        catalog.PLACED,
        {"orderId": "a", "timestamp": BASE_TIME},
        '{"orderID": "b", "timestamp": 1735689600, "itemIds": {"orderID": "🙂,}"}}'.encode(),
        b'{"OrderId": "c", "TIMESTAMP": "1735689600", "itemIds": 1.50}',
        *unrecoverable,
    )
    supervise_queries(validation.start_validation(spark, setup))

    validation.recover_quarantined(spark, root, [keys_in_any_case])
    validation.recover_quarantined(spark, root, FIXES)
    # Simulate the second replay failing just before it commits.
    max(Path(root, validation.RECOVERED_MESSAGES).rglob("_SUCCESS")).unlink()
    assert validation.read_accepted(spark, root).count() == 2
    assert validation.read_quarantine(spark, root).count() == 4

    for _ in range(2):
        validation.recover_quarantined(spark, root, FIXES)
    accepted = validation.read_accepted(spark, root, catalog.PLACED)
    decoded = decode(
        accepted, catalog.PLACED, ["orderId", "timestamp", "itemIds"], ["replayed"]
    )
    assert_same_rows(
        decoded,
        [
            (False, "a", BASE_TIME, None),
            (True, "b", BASE_TIME, '{"orderID":"🙂,}"}'),
            (True, "c", BASE_TIME, "1.50"),
        ],
    )
    assert_same_rows(
        validation.read_quarantine(spark, root).select("value"), zip(unrecoverable)
    )
