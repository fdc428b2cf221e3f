"""A live view of active orders that expires inactive ones to keep its state bounded."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, unix_micros

from tiffin.functions.times import HOUR, period_start, shift_timestamp
from tiffin.operators.decoding import decode
from tiffin.operators.rows import union_by_name
from tiffin.sinks.keyed import KeyedTable, TableSpec, date_section_expr
from tiffin.streaming.orders import STAGES, stage_number
from tiffin.streaming.runtime import (
    WATERMARK_DELAY,
    QueryIterator,
    StreamConfig,
    cached,
)

_ENTRY_SCHEMA = """
    orderId string, first_seen timestamp, last_seen timestamp, stage_no int, message_count long
"""
_ENTRY_KEY = ("orderId", "first_seen")

ACTIVE_ORDERS = TableSpec("active_orders", _ENTRY_SCHEMA, _ENTRY_KEY, snapshot_every=8)
# The key includes batch_id so a message behind the watermark never overwrites an earlier session.
EXPIRED_ORDERS = TableSpec(
    "expired_orders",
    f"{_ENTRY_SCHEMA}, batch_id long",
    (*_ENTRY_KEY, "batch_id"),
    section=date_section_expr("first_seen"),
)


def start_active_orders(
    spark: SparkSession, setup: StreamConfig, horizon: timedelta = HOUR
) -> QueryIterator:
    """Sessionize each order's messages, with ``horizon`` as the maximum gap within a session.

    The watermark is the maximum broker time seen minus the allowed delay. Once it is more than
    ``horizon`` past a session, no on-time message can extend the session, so it moves to the history
    table. A message behind the watermark is still counted, but may start a separate session.

    The active sessions table is the only state. Each batch updates it last and exactly once, so
    replays are idempotent: a retried batch is either skipped or recomputed from the same state.
    """
    active_table = setup.table(spark, ACTIVE_ORDERS)
    history_table = setup.table(spark, EXPIRED_ORDERS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_batches = active_table.upsert_count()
        if committed_batches == batch_id + 1:
            return
        if committed_batches != batch_id:
            raise RuntimeError(
                f"{active_table.path} was not written from this checkpoint"
            )
        previous_df = active_table.read()
        partial_sessions = union_by_name(
            [
                previous_df.withColumn("is_changed", lit(False)),
                _build_partial_sessions(batch_df, horizon),
            ]
        )
        with cached(_merge_partial_sessions(partial_sessions, horizon)) as sessions:
            max_seen_micros = sessions.agg(unix_micros(F.max("last_seen"))).first()[0]
            is_expired = unix_micros(
                shift_timestamp("last_seen", horizon + WATERMARK_DELAY)
            ) < lit(max_seen_micros)
            history_table.upsert(
                sessions.filter(is_expired).withColumn("batch_id", lit(batch_id))
            )
            active_df = sessions.filter(~is_expired)
            active_table.upsert(
                active_df.filter("is_changed"),
                previous_df.join(active_df, [*_ENTRY_KEY], "left_anti"),
            )

    messages = setup.messages(spark, ACTIVE_ORDERS.name, *STAGES)
    events = decode(messages, STAGES, ["orderId"], ["topic", "broker_time"])
    writer = events.dropna(subset="orderId").writeStream.foreachBatch(process_batch)
    yield setup.start(spark, ACTIVE_ORDERS.name, writer)


def read_order_entries(spark: SparkSession, output_root: str) -> DataFrame:
    """Read all sessions written by ``start_active_orders``, with an ``expired`` flag."""
    active_df, history_df = (
        KeyedTable(spark, output_root, spec).read()
        for spec in (ACTIVE_ORDERS, EXPIRED_ORDERS)
    )
    return union_by_name(
        [
            active_df.withColumn("expired", lit(False)),
            history_df.drop("batch_id").withColumn("expired", lit(True)),
        ]
    )


def _build_partial_sessions(events: DataFrame, horizon: timedelta) -> DataFrame:
    """Pre-aggregate events to one row per order and tumbling window of length ``horizon``."""
    partial_sessions = events.groupBy(
        "orderId", period_start("broker_time", horizon).alias("period")
    ).agg(
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
        F.max(stage_number()).alias("stage_no"),
        count("*").alias("message_count"),
    )
    return partial_sessions.drop("period").withColumn("is_changed", lit(True))


def _merge_partial_sessions(
    partial_sessions: DataFrame, horizon: timedelta
) -> DataFrame:
    """Merge an order's partial sessions that overlap or are at most ``horizon`` apart."""
    sessionized_df = partial_sessions.withColumn("entry_no", _session_number(horizon))
    return sessionized_df.groupBy("orderId", "entry_no").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("stage_no").alias("stage_no"),
        F.sum("message_count").alias("message_count"),
        bool_or("is_changed").alias("is_changed"),
    )


def _session_number(horizon: timedelta) -> Column:
    order_window = Window.partitionBy("orderId").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return count_if(col("first_seen") > shift_timestamp(previous_end, horizon)).over(
        order_window
    )
