"""Streaming jobs for courier positions and sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from tiffin import catalog
from tiffin.functions.geo import is_valid_point
from tiffin.functions.times import period_start, shift_timestamp
from tiffin.operators.decoding import decode
from tiffin.operators.ranking import max_row_per_group
from tiffin.sinks.keyed import KeyedTable, TableSpec, date_section_expr
from tiffin.streaming.runtime import (
    WATERMARK_DELAY,
    QueryIterator,
    StreamConfig,
    cached,
)

COURIER_POSITIONS = TableSpec(
    "courier_positions",
    "partnerId string, seen_at timestamp, lat float, lon float, orderId string, status string, "
    "speed float",
    ("partnerId",),
)
COURIER_SESSIONS = TableSpec(
    "courier_sessions",
    "partnerId string, started_at timestamp, ended_at timestamp, ping_count long, busy_count long",
    ("partnerId", "started_at"),
    section=date_section_expr("started_at"),
)

SESSION_GAP = timedelta(minutes=10)


def start_courier_positions(spark: SparkSession, setup: StreamConfig) -> QueryIterator:
    """Maintain each courier's last known position for a live map.

    Future-dated pings are dropped, since a fast device clock would otherwise block later updates.
    """
    messages = setup.messages(spark, COURIER_POSITIONS.name, catalog.LOCATIONS)
    fields = ["partnerId", "timestamp", "newLocation", "orderId", "status", "speed"]
    pings = (
        decode(
            messages,
            catalog.LOCATIONS,
            fields,
            ["partition_no", "offset_no", "broker_time"],
        )
        .dropna(subset="partnerId")
        .filter(is_valid_point("newLocation"))
        .filter(col("timestamp") <= shift_timestamp("broker_time", WATERMARK_DELAY))
        .withColumnRenamed("timestamp", "seen_at")
        .drop("broker_time")
    )
    latest = max_row_per_group(
        pings, ["partnerId"], ["seen_at", "partition_no", "offset_no"]
    )
    yield setup.keep_current(COURIER_POSITIONS, latest.select("*", "newLocation.*"))


def start_courier_sessions(
    spark: SparkSession, setup: StreamConfig, gap: timedelta = SESSION_GAP
) -> QueryIterator:
    """Sessionize each courier's pings, grouping consecutive pings at most ``gap`` apart.

    Spark's session windows would either drop late pings or emit all sessions in every batch. This
    job uses the output table as state, and a batch rewrites only the sessions its pings can affect.
    """
    table = setup.table(spark, COURIER_SESSIONS)

    def upsert_batch(pings: DataFrame, batch_id: int) -> None:
        # Counts are added to the stored values, so each batch must be upserted exactly once.
        applied_batches = table.upsert_count()
        if applied_batches == batch_id:
            _upsert_sessions(table, pings, gap)
        elif applied_batches != batch_id + 1:
            raise RuntimeError(f"{table.path} was not written from this checkpoint")

    messages = setup.messages(spark, COURIER_SESSIONS.name, catalog.LOCATIONS)
    pings = decode(messages, catalog.LOCATIONS, ["partnerId", "timestamp", "orderId"])
    writer = pings.dropna(subset=["partnerId", "timestamp"]).writeStream.foreachBatch(
        upsert_batch
    )
    yield setup.start(spark, COURIER_SESSIONS.name, writer)


def _upsert_sessions(table: KeyedTable, pings: DataFrame, gap: timedelta) -> None:
    # Pings in the same gap-sized time bucket always share a session. Pre-aggregating before the
    # shuffle limits skew: one row per courier and bucket, even if many riders share an ID.
    buckets = pings.groupBy(
        "partnerId", period_start("timestamp", gap).alias("slot")
    ).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        count("*").alias("ping_count"),
        count("orderId").alias("busy_count"),
    )
    with cached(buckets.drop("slot")) as intervals:
        cutoffs = intervals.groupBy("partnerId").agg(
            shift_timestamp(F.min("started_at"), -gap).alias("since")
        )
        # Filter on the earliest cutoff as a literal so the scan can skip files of older sessions.
        min_cutoff = cutoffs.agg(unix_micros(F.min("since"))).first()[0]
        affected = (
            table.read()
            .filter(col("ended_at") >= timestamp_micros(lit(min_cutoff).cast("long")))
            .join(cutoffs, "partnerId")
            .filter(col("ended_at") >= col("since"))
            .drop("since")
        )
        table.upsert(
            _merge_intervals(affected.unionByName(intervals), gap), deleted=affected
        )


def _merge_intervals(intervals: DataFrame, gap: timedelta) -> DataFrame:
    window = Window.partitionBy("partnerId").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", col("started_at") > shift_timestamp(prev_max_end, gap)
        )
        .withColumn("session_no", count_if("opens").over(window))
        .groupBy("partnerId", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("ping_count").alias("ping_count"),
            F.sum("busy_count").alias("busy_count"),
        )
    )
