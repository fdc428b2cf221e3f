"""Streaming jobs that aggregate, deduplicate, enrich and monitor orders."""

import time
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    sha2,
    struct,
    timestamp_micros,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType, StructField, StructType

from tiffin import catalog
from tiffin.entities import get_latest_profiles
from tiffin.functions.measures import sum_amounts
from tiffin.functions.times import HOUR, MINUTE, period_start, shift_timestamp, utc_date
from tiffin.operators.decoding import decode
from tiffin.operators.joins import lookup_join
from tiffin.sinks.events import build_file_sink
from tiffin.sinks.instalments import AppendOnlyTable
from tiffin.sinks.keyed import KeyedTable, TableSpec
from tiffin.sinks.own_files import WrittenFileTracker
from tiffin.sources.tables import read_events
from tiffin.storage import new_work_dir
from tiffin.streaming.runtime import (
    WATERMARK_DELAY,
    QueryIterator,
    StreamConfig,
    cached,
    deduplicate_events,
)

HOURLY_ORDERS = TableSpec(
    "hourly_orders",
    "window_start timestamp, order_count long, revenue double",
    ("window_start",),
)
ORDER_STATUS = TableSpec(
    "order_status",
    "orderId string, stage_no int, message_count long, last_event timestamp, courier string",
    ("orderId",),
    section="pmod(xxhash64(orderId), 16)",
)
WATCHED_ORDERS = TableSpec(
    "watched_orders",
    "orderId string, restaurantId string, placed_at timestamp, closed_at timestamp, state string",
    ("orderId",),
    partition_by=("state",),
)
UNTIMELY_ORDERS = "untimely_orders"
UNIQUE_ORDERS = "unique_orders"
ENRICHED_ORDERS = "enriched_orders"

# Maps each join key on an order to its profile topic and the fields to look up.
_ENRICHMENT_LOOKUPS = {
    "customerId": (catalog.USERS, "dietRestrictions"),
    "restaurantId": (catalog.RESTAURANTS, "town", "cuisines"),
}

# Order lifecycle stages, first to last. A delivery takes precedence over a late cancellation.
STAGES = (
    catalog.PLACED,
    catalog.PREPARATIONS,
    catalog.ASSIGNMENTS,
    catalog.ORDER_READY,
    catalog.PICKUPS,
    catalog.IN_TRANSIT,
    catalog.CANCELLATIONS,
    catalog.DELIVERIES,
)


def start_hourly_orders(spark: SparkSession, setup: StreamConfig) -> QueryIterator:
    """Maintain order counts and revenue per clock hour.

    A message is included if its event time is within ``WATERMARK_DELAY`` of its broker time. Unlike
    a watermark, this does not depend on other messages. Excluded messages go to a side table.
    """
    bounds = shift_timestamp("broker_time", -WATERMARK_DELAY), shift_timestamp(
        "broker_time", WATERMARK_DELAY
    )
    is_on_time = coalesce(col("timestamp").between(*bounds), lit(False))

    def read_orders(query_name: str) -> DataFrame:
        messages = setup.messages(spark, query_name, catalog.PLACED)
        return decode(
            messages,
            catalog.PLACED,
            ["timestamp", "totalAmount"],
            catalog.MESSAGE_SCHEMA.names,
        )

    hourly_totals = (
        read_orders(HOURLY_ORDERS.name)
        .filter(is_on_time)
        .groupBy(period_start("timestamp", HOUR).alias("window_start"))
        .agg(
            count("*").alias("order_count"), sum_amounts("totalAmount").alias("revenue")
        )
    )
    yield setup.keep_current(HOURLY_ORDERS, hourly_totals)
    excluded = read_orders(UNTIMELY_ORDERS).filter(~is_on_time)
    yield setup.start(
        spark, UNTIMELY_ORDERS, build_file_sink(excluded, setup.output(UNTIMELY_ORDERS))
    )


def start_unique_orders(spark: SparkSession, setup: StreamConfig) -> QueryIterator:
    """Ingest order messages, deduplicating broker redeliveries by payload hash."""
    messages = setup.messages(spark, UNIQUE_ORDERS, catalog.PLACED).withColumn(
        "fingerprint", unhex(sha2("value", 256))
    )
    orders = decode(messages, catalog.PLACED, keep=["fingerprint"])
    deduplicated = deduplicate_events(orders.dropna(subset="orderId"), ["fingerprint"])
    orders_with_date = _with_order_date(deduplicated.drop("fingerprint"))
    sink = build_file_sink(
        orders_with_date, setup.output(UNIQUE_ORDERS), ["order_date"]
    )
    yield setup.start(spark, UNIQUE_ORDERS, sink)


def read_unique_orders(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the orders written by ``start_unique_orders``."""
    schema = catalog.get_schema(catalog.PLACED)
    return spark.read.schema(schema).parquet(f"{output_root}/{UNIQUE_ORDERS}")


def start_enriched_orders(
    spark: SparkSession,
    setup: StreamConfig,
    profile_root: str | None = None,
    refresh_every: timedelta = 15 * MINUTE,
) -> QueryIterator:
    """Enrich each order with restaurant town and cuisines and customer dietary restrictions.

    Lookup tables are built from the profile tables under ``profile_root`` (default: the output
    root). They are rebuilt once they are ``refresh_every`` old, rather than in every micro-batch.
    """
    profiles = _ProfileLookupTables(
        spark, profile_root or setup.output_root, refresh_every
    )
    table = _get_enriched_orders_table(spark, setup.output_root)

    def write_enriched_batch(orders: DataFrame, batch_id: int) -> None:
        for join_key, lookup in profiles.current().items():
            orders = lookup_join(orders, lookup, join_key)
        table.add(orders, batch_id)

    messages = setup.messages(spark, ENRICHED_ORDERS, catalog.PLACED)
    placed = _with_order_date(
        decode(messages, catalog.PLACED, keep=["partition_no", "offset_no"])
    )
    yield setup.start(
        spark, ENRICHED_ORDERS, placed.writeStream.foreachBatch(write_enriched_batch)
    )


def read_enriched_orders(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the orders written by ``start_enriched_orders``."""
    return _get_enriched_orders_table(spark, output_root).read()


def _get_enriched_orders_table(
    spark: SparkSession, output_root: str
) -> AppendOnlyTable:
    position_fields = [
        catalog.MESSAGE_SCHEMA[name] for name in ("partition_no", "offset_no")
    ]
    lookup_columns = [
        name for _, *fields in _ENRICHMENT_LOOKUPS.values() for name in fields
    ]
    lookup_fields = [StructField(name, catalog.STRING) for name in lookup_columns]
    date_field = StructField("order_date", DateType())
    schema = StructType(
        [
            *position_fields,
            *catalog.get_schema(catalog.PLACED),
            *lookup_fields,
            date_field,
        ]
    )
    return AppendOnlyTable(
        spark, f"{output_root}/{ENRICHED_ORDERS}", schema, (date_field.name,)
    )


class _ProfileLookupTables:
    """Latest customer and restaurant profiles, materialized for accurate planner size estimates."""

    def __init__(self, spark: SparkSession, root: str, ttl: timedelta):
        self._spark = spark
        self._root = root
        self._lifetime = ttl
        self._files = WrittenFileTracker(spark)
        self._tables: dict[str, DataFrame] = {}
        self._stale_at = time.monotonic()

    def current(self) -> dict[str, DataFrame]:
        """Return the lookup tables by join key, rebuilding them if they have expired."""
        if time.monotonic() >= self._stale_at:
            for stale_table in self._tables.values():
                self._files.remove(stale_table.inputFiles())
            self._tables = {
                key: self._condensed(key, *source)
                for key, source in _ENRICHMENT_LOOKUPS.items()
            }
            self._stale_at = time.monotonic() + self._lifetime.total_seconds()
        return self._tables

    def _condensed(self, join_key: str, topic: str, *fields: str) -> DataFrame:
        latest = get_latest_profiles(
            read_events(self._spark, self._root, topic), join_key, *fields
        )
        return self._files.write(latest, new_work_dir(self._spark, "profiles"))


def _with_order_date(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_date", utc_date("timestamp"))


def stage_number() -> Column:
    """Return the 1-based index of a message's topic in ``STAGES``."""
    return array_position(lit(list(STAGES)), col("topic"))


def start_order_status(spark: SparkSession, setup: StreamConfig) -> QueryIterator:
    """Maintain each order's furthest lifecycle stage and most recently assigned courier."""
    messages = setup.messages(spark, ORDER_STATUS.name, *STAGES)
    events = decode(
        messages, STAGES, ["orderId", "timestamp", "deliveryPartnerId"], ["topic"]
    )
    is_assignment = (col("topic") == catalog.ASSIGNMENTS) & col(
        "deliveryPartnerId"
    ).isNotNull()
    latest_assignment = F.max(
        when(is_assignment, struct("timestamp", "deliveryPartnerId"))
    )
    orders = (
        events.dropna(subset="orderId")
        .groupBy("orderId")
        .agg(
            F.max(stage_number()).alias("stage_no"),
            count("*").alias("message_count"),
            F.max("timestamp").alias("last_event"),
            latest_assignment["deliveryPartnerId"].alias("courier"),
        )
    )
    yield setup.keep_current(ORDER_STATUS, orders)


def start_overdue_orders(
    spark: SparkSession, setup: StreamConfig, patience: timedelta = HOUR
) -> QueryIterator:
    """Track orders that were neither delivered nor cancelled within the ``patience`` timeout.

    The table holds ``waiting`` and ``overdue`` orders. Deadlines are checked against the maximum
    broker time seen, so a replay produces the same alerts as a live run. Each batch re-evaluates
    updated and waiting orders, and retracts an alert if late data shows that the order was
    closed on time.
    """
    table = setup.table(spark, WATCHED_ORDERS)
    deadline = shift_timestamp("placed_at", patience)

    def update_alerts(updates: DataFrame) -> None:
        with cached(updates):
            max_broker_time = updates.agg(unix_micros(F.max("last_heard"))).first()[0]
            if max_broker_time is None:
                return
            is_past_due = deadline < timestamp_micros(lit(max_broker_time))
            orders = updates.dropna(subset=["orderId", "placed_at"]).drop("last_heard")
            expired = (
                table.read()
                .filter((col("state") == "waiting") & is_past_due)
                .drop("state")
            )
            is_open = col("closed_at").isNull()
            is_overdue = (col("closed_at") > deadline) | (is_open & is_past_due)
            order_states = (
                expired.join(orders, "orderId", "left_anti")
                .unionByName(orders)
                .withColumn(
                    "state", when(is_overdue, "overdue").when(is_open, "waiting")
                )
            )
            table.upsert(
                order_states.dropna(subset="state"),
                orders.filter(~is_open & ~is_overdue),
            )

    topics = (catalog.PLACED, catalog.DELIVERIES, catalog.CANCELLATIONS)
    fields = [
        "orderId",
        "restaurantId",
        "timestamp",
        "actualDeliveryTime",
        "cancellationTime",
    ]
    messages = setup.messages(spark, WATCHED_ORDERS.name, *topics)
    events = decode(messages, topics, fields, ["topic", "broker_time"])
    is_placement = col("topic") == catalog.PLACED
    # The rollup's grand total row is updated in every batch and provides the maximum broker time.
    order_progress = events.rollup("orderId").agg(
        F.min(when(is_placement, col("restaurantId"))).alias("restaurantId"),
        F.min(when(is_placement, col("timestamp"))).alias("placed_at"),
        F.min(coalesce("actualDeliveryTime", "cancellationTime")).alias("closed_at"),
        F.max("broker_time").alias("last_heard"),
    )
    yield setup.on_updates(WATCHED_ORDERS.name, order_progress, update_alerts)


def read_overdue_orders(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the orders currently flagged as overdue by ``start_overdue_orders``."""
    watched_orders = KeyedTable(spark, output_root, WATCHED_ORDERS).read()
    return watched_orders.filter(col("state") == "overdue").drop("state")
