"""Test location ping retention and inactive customer erasure. All personal data is synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import assert_same_rows, at_minute, data_files, events, collect_rows
from tiffin import catalog
from tiffin.functions.times import CALENDAR_COLUMNS
from tiffin.maintenance.erasure import CUSTOMER_COLUMNS, erase_inactive_customers
from tiffin.maintenance.retention import PingRetention
from tiffin.operators.decoding import with_calendar
from tiffin.sinks.events import append_batch
from tiffin.sinks.own_files import WrittenFileTracker
from tiffin.sources.tables import read_events
from tiffin.storage import get_checkpoint_dir

WEEK = timedelta(days=7)
NEW_YEAR = date(2025, 1, 1)


def make_pings_df(spark, *orders_and_times):
    rows = [
        dict(partnerId="p", orderId=order, timestamp=time)
        for order, time in orders_and_times
    ]
    return with_calendar(events(spark, catalog.LOCATIONS, rows))


def test_pings_are_counted_exactly_once_after_interrupted_runs(spark, tmp_path):
    table = str(tmp_path / "the pings")
    summary = tmp_path / "days"
    tracker = WrittenFileTracker(spark)
    tracker.write(
        make_pings_df(
            spark,
            ("a", at_minute(0)),
            ("a", at_minute(59)),
            ("b", at_minute(60)),
            ("c", None),
        ),
        table,
        CALENDAR_COLUMNS,
    )
    unexpired_files = {
        file for file in data_files(table) if file.parent.name != "hour=0"
    }
    retention = PingRetention(spark, table, str(summary))
    expected = [
        (NEW_YEAR, "p", False, 3, 2, at_minute(0), at_minute(60)),
        (None, "p", False, 1, 1, None, None),
    ]

    # Simulate one run crashing before its commit and the next before it deletes any files.
    retention.retire(at_minute(90) + WEEK)
    next(summary.rglob("_SUCCESS")).unlink()
    expired_files = retention.retire(at_minute(90) + WEEK)
    assert_same_rows(retention.daily_activity(), expected)

    assert retention.retire(at_minute(90) + WEEK) == expired_files
    assert tracker.remove(expired_files) == [] and data_files(table) == unexpired_files
    assert_same_rows(retention.daily_activity(), expected)


def test_late_pings_merge_into_expired_date_and_untracked_files_are_kept(
    spark, tmp_path
):
    table = str(tmp_path / "pings")
    tracker = WrittenFileTracker(spark)
    tracker.write(make_pings_df(spark, ("a", at_minute(5))), table, CALENDAR_COLUMNS)
    retention = PingRetention(spark, table, str(tmp_path / "days"))
    tracker.remove(retention.retire(at_minute(0) + 2 * WEEK))

    append_batch(
        make_pings_df(spark, ("a", at_minute(1)), ("b", at_minute(9))),
        table,
        CALENDAR_COLUMNS,
    )
    untracked_files = tracker.remove(retention.retire(at_minute(0) + 2 * WEEK))
    assert len(untracked_files) == len(data_files(table)) > 0
    assert_same_rows(
        retention.daily_activity(),
        [(NEW_YEAR, "p", True, 3, 2, at_minute(1), at_minute(9))],
    )


def test_retention_rejects_tables_not_partitioned_by_year(spark, tmp_path):
    append_batch(
        make_pings_df(spark, ("a", at_minute(0))),
        str(tmp_path / "pings"),
        CALENDAR_COLUMNS[1:],
    )
    with pytest.raises(ValueError, match="compact"):
        PingRetention(spark, str(tmp_path / "pings"), str(tmp_path / "days"))


def test_erasure_removes_personal_data_and_is_idempotent(spark, tmp_path):
    address = {"lat": 1.0, "lon": 2.0}
    tracker = WrittenFileTracker(spark)
    tables = {
        catalog.USERS: [{"id": "gone"}, {"id": "here", "timestamp": at_minute(-9)}, {}],
        catalog.PLACED: [
            dict(
                customerId="gone", orderId="a", totalAmount=5.0, deliveryAddress=address
            )
        ],
        catalog.DELIVERIES: [
            dict(userId="gone", orderId="b", timestamp=at_minute(-0.01))
        ],
        catalog.CANCELLATIONS: [
            dict(userId="here", timestamp=at_minute(0)),
            dict(userId="gone"),
        ],
        catalog.REVIEWS: [
            dict(orderId="b", comment="theirs", overallRating=2.0),
            dict(comment="nobody's"),
            dict(customerId="here", orderId="a", comment="another's"),
        ],
    }
    for topic, rows in tables.items():
        tracker.write(
            with_calendar(events(spark, topic, rows)),
            f"{tmp_path}/0/{topic}",
            CALENDAR_COLUMNS,
        )
    assert (
        tracker.remove(
            erase_inactive_customers(
                spark, f"{tmp_path}/0", f"{tmp_path}/1", at_minute(0)
            )
        )
        == []
    )
    assert not data_files(tmp_path / "0")
    assert not any(map(data_files, Path(get_checkpoint_dir(spark)).glob("dormant-*")))
    assert all(
        file.parent.name.startswith("hour=") for file in data_files(tmp_path / "1")
    )

    def read_output(topic, *columns):
        return read_events(spark, f"{tmp_path}/1", topic).select(*columns)

    assert_same_rows(read_output(catalog.USERS, "id"), [("here",), (None,)])
    orders_df = read_output(
        catalog.PLACED, "customerId", "deliveryAddress", "totalAmount"
    )
    assert_same_rows(orders_df, [(None, None, 5.0)])
    assert_same_rows(
        read_output(catalog.REVIEWS, "comment", "overallRating"),
        [
            (None, 2.0),
            ("nobody's", None),
            ("another's", None),
        ],
    )

    erase_inactive_customers(spark, f"{tmp_path}/1", f"{tmp_path}/2", at_minute(0))
    for topic in CUSTOMER_COLUMNS:
        assert_same_rows(
            read_events(spark, f"{tmp_path}/2", topic),
            collect_rows(read_output(topic, "*")),
        )
