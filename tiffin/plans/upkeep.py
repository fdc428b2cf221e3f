"""Table maintenance jobs. Each writes to its own working table and reads back the result."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tiffin import catalog
from tiffin.functions.times import CALENDAR_COLUMNS, utc_date
from tiffin.maintenance.daily_revenue import DailyRevenue
from tiffin.maintenance.erasure import CUSTOMER_COLUMNS, erase_inactive_customers
from tiffin.maintenance.price_history import PriceHistory
from tiffin.maintenance.replay import backfill_orders, iter_daily_batches
from tiffin.maintenance.retention import RETENTION, PingRetention
from tiffin.operators.decoding import decode, flatten_points, with_calendar
from tiffin.operators.rows import union_by_name
from tiffin.sinks.events import append_batch
from tiffin.sinks.own_files import WrittenFileTracker
from tiffin.sources.tables import read_events, read_log, read_time_range
from tiffin.storage import new_work_dir

_RETENTION_RUNS = (
    datetime(2024, 12, 24, tzinfo=UTC),
    datetime(2024, 12, 31, tzinfo=UTC),
)


def scan_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 11, 29, 17, 30, tzinfo=UTC),
    end: datetime = datetime(2024, 12, 2, 6, 15, tzinfo=UTC),
) -> DataFrame:
    """Write all orders partitioned by hour, then read a time range using partition pruning."""
    topic = catalog.PLACED
    root = new_work_dir(spark, "by_hour")
    append_batch(
        with_calendar(read_events(spark, data_dir, topic)),
        f"{root}/{topic}",
        CALENDAR_COLUMNS,
    )
    return read_time_range(spark, root, topic, start, end).select(
        "timestamp", "orderId", "restaurantId", "totalAmount", *CALENDAR_COLUMNS
    )


def append_delivery_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily batches from the log to the landed deliveries, then summarize by date."""
    topic = catalog.DELIVERIES
    root = new_work_dir(spark, "appended")
    append_batch(read_events(spark, data_dir, topic), f"{root}/{topic}")
    for batch in iter_daily_batches(read_log(spark, data_dir), topic):
        append_batch(batch, f"{root}/{topic}")
    return (
        read_events(spark, root, topic)
        .groupBy(utc_date("timestamp").alias("event_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("orderId").alias("order_count"),
            F.max("actualDeliveryTime").alias("last_delivery"),
        )
    )


def backfill_missing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed orders, backfilled with orders that exist only in the log."""
    topic = catalog.PLACED
    root = new_work_dir(spark, "backfilled")
    append_batch(read_events(spark, data_dir, topic), f"{root}/{topic}")
    backfill_orders(read_log(spark, data_dir), f"{root}/{topic}")
    return read_events(spark, root, topic).select(
        "orderId", "timestamp", "restaurantId", "customerId", "totalAmount"
    )


def menu_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each menu item's price history from landed events, then merge in events from the log."""
    history = PriceHistory(spark, new_work_dir(spark, "prices"))
    history.merge(read_events(spark, data_dir, catalog.MENU_ITEMS))
    log = read_log(spark, data_dir)
    history.merge(decode(log, catalog.MENU_ITEMS, ["id", "timestamp", "price"]))
    return history.read()


def refresh_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily revenue per restaurant from landed orders, then merge in daily log batches."""
    revenue = DailyRevenue(spark, new_work_dir(spark, "revenue"))
    revenue.merge(read_events(spark, data_dir, catalog.PLACED))
    for batch in iter_daily_batches(read_log(spark, data_dir), catalog.PLACED):
        revenue.merge(batch)
    return revenue.read()


def retire_old_positions(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[datetime] = _RETENTION_RUNS,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Roll up and delete expired location pings, then return daily activity per courier."""
    tracker = WrittenFileTracker(spark)
    root = new_work_dir(spark, "retention")
    table_path = f"{root}/{catalog.LOCATIONS}"
    tracker.write(
        with_calendar(read_events(spark, data_dir, catalog.LOCATIONS)),
        table_path,
        CALENDAR_COLUMNS,
    )
    ping_retention = PingRetention(spark, table_path, f"{root}/daily_pings")
    for as_of in runs:
        tracker.remove(ping_retention.retire(as_of, retention))
    return ping_retention.daily_activity()


def erase_dormant_customers(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 12, 10, tzinfo=UTC),
) -> DataFrame:
    """Erase inactive customers from the tables that reference them and return the resulting rows."""
    tracker = WrittenFileTracker(spark)
    root = new_work_dir(spark, "erasure")
    for topic in CUSTOMER_COLUMNS:
        tracker.write(read_events(spark, data_dir, topic), f"{root}/before/{topic}")
    tracker.remove(
        erase_inactive_customers(spark, f"{root}/before", f"{root}/after", cutoff)
    )
    remaining = union_by_name(
        flatten_points(
            read_events(spark, f"{root}/after", topic), prefixed=False
        ).withColumns({"table_name": lit(topic), "customer": col(customer_column)})
        for topic, customer_column in CUSTOMER_COLUMNS.items()
    )
    return remaining.select(
        "table_name",
        "customer",
        "timestamp",
        "orderId",
        "email",
        "totalAmount",
        "overallRating",
        "comment",
        "lat",
        "lon",
    )
