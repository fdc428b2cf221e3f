"""Tests for incremental, idempotent table maintenance."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tests.support import (
    BASE_TIME,
    assert_same_rows,
    at_minute,
    data_files,
    events,
    make_df,
    make_message,
    collect_rows,
    write_table,
)
from tiffin import catalog
from tiffin.functions.times import CALENDAR_COLUMNS
from tiffin.maintenance.compaction import compact, summarize_partitions
from tiffin.maintenance.daily_revenue import DailyRevenue
from tiffin.maintenance.price_history import PriceHistory
from tiffin.maintenance.replay import backfill_orders, iter_daily_batches
from tiffin.operators.decoding import with_calendar
from tiffin.sinks.events import append_batch
from tiffin.sinks.keyed import KeyedTable
from tiffin.sources.tables import read_landed, read_time_range

ORDER_PLACED = catalog.PLACED


def orders(spark, *rows):
    columns = ("orderId", "timestamp", "totalAmount")
    return events(spark, ORDER_PLACED, [dict(zip(columns, row)) for row in rows])


def make_price_events(spark, *rows):
    payloads = [
        dict(id=item_id, timestamp=at_minute(minute), price=price)
        for item_id, minute, price in rows
    ]
    return events(spark, catalog.MENU_ITEMS, payloads)


def fail_after_first_write(monkeypatch, operation):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise OSError("the job was killed")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        operation()


def test_daily_batches_are_grouped_by_broker_date(spark):
    broker_times = [at_minute(0), at_minute(-0.01), at_minute(1439.9), at_minute(3000)]
    rows = [
        make_message(ORDER_PLACED, offset, None, time)
        for offset, time in enumerate(broker_times)
    ]
    log_df = make_df(spark, catalog.MESSAGE_SCHEMA, rows)
    assert [batch.count() for batch in iter_daily_batches(log_df, ORDER_PLACED)] == [
        1,
        2,
        1,
    ]


def test_daily_batches_read_the_log_only_once(spark, archive):
    archive.add(
        [
            make_message(ORDER_PLACED, day, None, at_minute(1440 * day))
            for day in range(30)
        ]
    )
    batches = iter_daily_batches(spark.read.parquet(str(archive.path)), ORDER_PLACED)
    first_batch = next(batches)
    for file in archive.path.iterdir():
        file.write_bytes(b"spoilt on purpose, so that opening it again fails")
    assert [batch.count() for batch in (first_batch, *batches)] == [1] * 30


def test_time_range_compaction_writes_one_file_each_for_small_files_and_duplicate_rows(
    spark, tmp_path
):
    source_path = str(tmp_path / "old")
    target_path = str(tmp_path / "new")
    append_batch(
        orders(
            spark, ("early", at_minute(-1)), *[("same", at_minute(60), 1.0)] * 50_000
        ),
        source_path,
    )
    for n in range(300):
        small_file_rows = [{"orderId": f"order {n}", "timestamp": at_minute(n / 10)}]
        write_table(
            tmp_path / f"old/part-{n}.parquet",
            catalog.get_schema(ORDER_PLACED),
            small_file_rows,
        )
    assert (
        compact(
            spark,
            ORDER_PLACED,
            source_path,
            target_path,
            start=at_minute(0),
            file_bytes=128 * 2**10,
        )
        == 50_300
    )
    partitions_df = summarize_partitions(read_landed(spark, target_path, ORDER_PLACED))
    assert_same_rows(
        partitions_df.select("row_count", "file_count"), [(300, 1), (50_000, 1)]
    )


@pytest.mark.parametrize("folders", [(), CALENDAR_COLUMNS])
def test_backfill_inserts_each_missing_order_once(spark, tmp_path, folders):
    path = str(tmp_path / "orders")
    append_batch(
        with_calendar(orders(spark, ("old", at_minute(0), 1.0), (None,))), path, folders
    )
    files_before = data_files(path)
    logged_orders = [("old", 9, 0), ("new", 3, 5), ("new", 2, 4), (None, 7, 0)]
    log_df = make_df(
        spark,
        catalog.MESSAGE_SCHEMA,
        [
            make_message(
                ORDER_PLACED,
                offset,
                {"orderId": order_id, "totalAmount": amount},
                at_minute(minute),
            )
            for offset, (order_id, amount, minute) in enumerate(logged_orders)
        ],
    )
    for _ in range(2):
        backfill_orders(log_df, path)
        stored_df = spark.read.parquet(path).select("orderId", "totalAmount")
        assert_same_rows(stored_df, [("old", 1.0), (None, None), ("new", 2.0)])
    assert files_before < data_files(path)


def test_compaction_partitions_by_year_merges_small_files_and_splits_large_ones(
    spark, tmp_path
):
    source_path = str(tmp_path / "old")
    target_path = str(tmp_path / "new")
    last_year = BASE_TIME.replace(year=2024)
    large_partition_rows = [
        (f"order {n**7:x}", at_minute(90), float(n)) for n in range(3000)
    ]
    rows = [("a", BASE_TIME), ("b", last_year), (None,), *large_partition_rows]
    for _ in range(3):
        append_batch(
            with_calendar(orders(spark, *rows)).coalesce(1),
            source_path,
            CALENDAR_COLUMNS[1:],
        )

    assert compact(
        spark, ORDER_PLACED, source_path, target_path, file_bytes=30_000
    ) == 3 * len(rows)

    compacted_df = read_landed(spark, target_path, ORDER_PLACED)
    assert Counter(collect_rows(compacted_df)) == Counter(
        collect_rows(read_landed(spark, source_path, ORDER_PLACED))
    )
    file_counts = {
        (row.year, row.hour): row.file_count
        for row in summarize_partitions(compacted_df).collect()
    }
    assert file_counts.pop((2025, 1)) > 1
    assert file_counts == {(2025, 0): 1, (2024, 0): 1, (None, None): 1}
    with pytest.raises(Exception, match="already exists"):
        compact(spark, ORDER_PLACED, source_path, target_path)


@pytest.mark.parametrize("folders", [(), CALENDAR_COLUMNS, CALENDAR_COLUMNS[1:]])
def test_time_range_read_prunes_partitions(spark, tmp_path, folders):
    minutes = [-200, -31, -30, 0, 59.99, 60, 200]
    rows = [(str(m), at_minute(m)) for m in minutes] + [
        ("old", at_minute(0) - timedelta(days=366)),
        ("never",),
    ]
    append_batch(
        with_calendar(orders(spark, *rows)), str(tmp_path / ORDER_PLACED), folders
    )

    def read_order_ids(start, end):
        range_df = read_time_range(spark, str(tmp_path), ORDER_PLACED, start, end)
        return {row.orderId for row in range_df.collect()}

    assert read_order_ids(at_minute(60), None) == {"60", "200"}
    assert read_order_ids(None, at_minute(-31)) == {"old", "-200"}
    assert len(read_order_ids(None, None)) == len(rows)
    for file in data_files(tmp_path):
        if folders and file.parent.name not in ("hour=23", "hour=0"):
            file.write_bytes(b"spoilt on purpose, so that opening it fails")
    assert read_order_ids(at_minute(-30), at_minute(60)) == {"-30", "0", "59.99"}
    assert read_order_ids(at_minute(0), at_minute(1)) == {"0"}


def test_late_price_events_split_and_merge_price_versions(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path))
    history.merge(make_price_events(spark, ("soup", 0, 5.0), ("soup", 20, 5.0)))
    history.merge(make_price_events(spark, ("soup", 10, 4.0), ("tea", 0, 2.0)))
    tea_version = ("tea", 1, 2.0, at_minute(0), None)
    assert_same_rows(
        history.read(),
        [
            ("soup", 1, 5.0, at_minute(0), at_minute(10)),
            ("soup", 2, 4.0, at_minute(10), at_minute(20)),
            ("soup", 3, 5.0, at_minute(20), None),
            tea_version,
        ],
    )
    history.merge(make_price_events(spark, ("soup", 10, 5.0)))
    assert_same_rows(
        history.read(), [("soup", 1, 5.0, at_minute(0), None), tea_version]
    )

    files_before = data_files(tmp_path)
    history.merge(make_price_events(spark, ("soup", 10, 4.0), ("tea", 0, 2.0)))
    assert data_files(tmp_path) == files_before


def test_rerun_completes_interrupted_price_merge(spark, tmp_path, monkeypatch):
    history = PriceHistory(spark, str(tmp_path))
    updates_df = make_price_events(spark, ("soup", 0, 5.0))
    fail_after_first_write(monkeypatch, lambda: history.merge(updates_df))
    history.merge(updates_df)
    history.merge(make_price_events(spark, ("soup", 9, 6.0)))
    assert history.read().count() == 2


def test_revenue_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    revenue = DailyRevenue(spark, str(tmp_path))
    revenue.merge(orders(spark, ("a", at_minute(-5), 1.0), ("b", at_minute(5), None)))
    files_before = data_files(tmp_path)

    increment_df = orders(
        spark,
        ("late", at_minute(-9), 2.5),
        ("late", at_minute(-9), 2.5),
        ("b", at_minute(5), None),
    )
    fail_after_first_write(monkeypatch, lambda: revenue.merge(increment_df))
    revenue.merge(increment_df)
    assert {file.parent.name for file in data_files(tmp_path) - files_before} == {
        "order_date=2024-12-31"
    }

    files_before = data_files(tmp_path)
    revenue.merge(increment_df)
    assert data_files(tmp_path) == files_before
    expected = [(date(2024, 12, 31), None, 2, 3.5), (date(2025, 1, 1), None, 1, 0.0)]
    assert_same_rows(revenue.read(), expected)
