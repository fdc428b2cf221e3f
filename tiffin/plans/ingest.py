"""Streaming ingestion of the message log. Jobs return results read back from the landed tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
)
from pyspark.sql.types import StructType

from tiffin import catalog
from tiffin.functions import named_struct
from tiffin.functions.measures import finite
from tiffin.functions.times import CALENDAR_COLUMNS
from tiffin.operators.decoding import decode, flatten_points, with_calendar
from tiffin.operators.rows import union_by_name
from tiffin.reports import (
    DeliveryReport,
    OrderReport,
    Report,
    ReviewReport,
    to_report_section,
)
from tiffin.sources.messages import StartPosition
from tiffin.sources.tables import read_landed, read_log
from tiffin.streaming.ingest import start_ingest, start_preview
from tiffin.streaming.replay import replay, create_replay_setup
from tiffin.streaming.runtime import (
    QueryIterator,
    StreamConfig,
    catch_up,
    supervise_queries,
)


def _ingest_topics(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str],
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    setup = replay(
        spark, data_dir, start_ingest, topics=topics, file_format=file_format
    )
    return _read_landed_tables(spark, setup, topics, file_format)


def _read_landed_tables(
    spark: SparkSession,
    setup: StreamConfig,
    topics: Sequence[str],
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    return {
        topic: read_landed(spark, setup.output(topic), topic, file_format)
        for topic in topics
    }


def _ingest_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return flatten_points(_ingest_topics(spark, data_dir, [topic])[topic])


def _union_topic_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return union_by_name(
        flatten_points(table, prefixed=False).select(lit(topic).alias("topic"), "*")
        for topic, table in tables.items()
    )


def parse_events(
    spark: SparkSession, data_dir: str, topic: str = catalog.PLACED
) -> DataFrame:
    """Dry-run ingestion by decoding a topic in batch mode without writing any output."""
    return flatten_points(with_calendar(decode(read_log(spark, data_dir), topic)))


def ingest_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all 17 topics and count rows and non-null fields per topic and hour.

    This is one pass of ``tiffin ingest``, which reads its source and paths from the environment.
    """

    def count_non_null_fields(topic: str, table: DataFrame) -> DataFrame:
        count_expr = " + ".join(
            f"int({name} IS NOT NULL)" for name in catalog.get_schema(topic).names
        )
        return table.selectExpr(
            f"'{topic}' AS topic", *CALENDAR_COLUMNS, f"{count_expr} AS filled"
        )

    field_counts = union_by_name(
        count_non_null_fields(*item)
        for item in _ingest_topics(spark, data_dir, catalog.TOPICS).items()
    )
    return field_counts.groupBy("topic", *CALENDAR_COLUMNS).agg(
        count("*").alias("row_count"), F.sum("filled").alias("filled_fields")
    )


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer profiles."""
    return _ingest_topic(spark, data_dir, catalog.USERS)


def ingest_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest restaurant profiles."""
    return _ingest_topic(spark, data_dir, catalog.RESTAURANTS)


def ingest_delivery_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest courier profiles."""
    return _ingest_topic(spark, data_dir, catalog.COURIERS)


def ingest_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest menu items."""
    return _ingest_topic(spark, data_dir, catalog.MENU_ITEMS)


def ingest_placed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest placed orders."""
    return _ingest_topic(spark, data_dir, catalog.PLACED)


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reviews, preserving the full comment text."""
    return _ingest_topic(spark, data_dir, catalog.REVIEWS)


def ingest_order_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the six order lifecycle topics, from preparation to delivery or cancellation."""
    topics = (
        catalog.PREPARATIONS,
        catalog.ORDER_READY,
        catalog.ASSIGNMENTS,
        catalog.PICKUPS,
        catalog.DELIVERIES,
        catalog.CANCELLATIONS,
    )
    return _union_topic_tables(_ingest_topics(spark, data_dir, topics)).select(
        "topic",
        "timestamp",
        "eventType",
        "orderId",
        "restaurantId",
        "deliveryPartnerId",
        "userId",
        "status",
        "prepStartTime",
        "estimatedPickupTime",
        "pickupTime",
        "estimatedDeliveryTime",
        "actualDeliveryTime",
        "cancellationTime",
        *CALENDAR_COLUMNS,
    )


def ingest_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three location tracking topics."""
    topics = (catalog.LOCATIONS, catalog.IN_TRANSIT, catalog.STATUS_CHECKS)
    return _union_topic_tables(_ingest_topics(spark, data_dir, topics)).select(
        "topic",
        "timestamp",
        "eventType",
        "orderId",
        "partnerId",
        "deliveryPartnerId",
        "restaurantId",
        "customerId",
        "userId",
        "currentOrder",
        "status",
        "lat",
        "lon",
        "speed",
        "updateTime",
        "pickupTime",
        "estimatedDeliveryTime",
        "nextCheckTime",
        *CALENDAR_COLUMNS,
    )


def ingest_state_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer behaviour and restaurant capacity updates."""
    topics = (catalog.USER_BEHAVIOUR, catalog.RESTAURANT_STATUS)
    return _union_topic_tables(_ingest_topics(spark, data_dir, topics)).select(
        "topic",
        "timestamp",
        "eventType",
        "userId",
        "orderFrequency",
        "lastOrderTime",
        "restaurantId",
        "capacity",
        "prepTime",
        *CALENDAR_COLUMNS,
    )


def ingest_to_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the locations of in-transit orders as ORC."""
    return _union_topic_tables(
        _ingest_topics(spark, data_dir, [catalog.IN_TRANSIT], "orc")
    ).drop("topic")


def ingest_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orders and reviews as CSV that round-trips losslessly."""
    return _union_topic_tables(
        _ingest_topics(spark, data_dir, (catalog.PLACED, catalog.REVIEWS), "csv")
    ).select(
        "topic",
        "timestamp",
        "orderId",
        "itemIds",
        "totalAmount",
        "paymentMethod",
        "lat",
        "lon",
        "reviewId",
        "overallRating",
        "comment",
    )


def ingest_from_latest(
    spark: SparkSession,
    data_dir: str,
    subscribed_at: datetime = datetime(2025, 1, 1, tzinfo=UTC),
    start: StartPosition = StartPosition.LATEST,
) -> DataFrame:
    """Ingest courier locations as a new consumer that skips the backlog, and count them by hour."""
    topic = catalog.LOCATIONS
    setup = create_replay_setup(spark, data_dir)
    setup = replace(
        setup, source=replace(setup.source, start=start, subscribed_at=subscribed_at)
    )
    supervise_queries(start_ingest(spark, setup, [topic]))
    return (
        read_landed(spark, setup.output(topic), topic)
        .groupBy(*CALENDAR_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("partnerId").alias("partner_count"),
        )
    )


def ingest_with_own_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use custom schemas to ingest heartbeats (not in the catalog) and orders with nested fields."""
    ddl_by_topic = {
        "heartbeat": "timestamp timestamp, node string",
        catalog.PLACED: (
            "timestamp timestamp, orderId string, itemIds array<string>, "
            "trace struct<orderId: string>"
        ),
    }
    schemas = {topic: StructType.fromDDL(ddl) for topic, ddl in ddl_by_topic.items()}
    setup = replay(spark, data_dir, start_ingest, topics=list(schemas), schemas=schemas)
    events = union_by_name(
        read_landed(spark, setup.output(topic), schema).withColumn("topic", lit(topic))
        for topic, schema in schemas.items()
    )
    return events.select(
        "topic",
        "timestamp",
        "node",
        "orderId",
        array_size("itemIds").alias("item_count"),
        col("trace.orderId").alias("trace_orderId"),
        *CALENDAR_COLUMNS,
    )


def ingest_from_live_broker(
    spark: SparkSession, data_dir: str, setup: StreamConfig | None = None
) -> DataFrame:
    """Run ingestion as a long-running service and summarise each topic's table when it stops.

    Given a ``setup``, such as a broker config from ``settings.load_stream_setup``, the service
    runs until it is stopped. Without one, the same service polls the archived log as a test run
    and is stopped once it has caught up.
    """
    if setup:
        supervise_queries(start_ingest(spark, setup))
    else:
        setup = replace(create_replay_setup(spark, data_dir), trigger="1 second")
        catch_up(start_ingest(spark, setup))
    event_times = union_by_name(
        table.select(lit(topic).alias("topic"), "timestamp")
        for topic, table in _read_landed_tables(spark, setup, catalog.TOPICS).items()
    )
    return event_times.groupBy("topic").agg(
        count("*").alias("row_count"), F.max("timestamp").alias("last_event")
    )


def stream_preview(
    spark: SparkSession, data_dir: str, topic: str = catalog.PLACED
) -> DataFrame:
    """Ingest a topic while printing the first rows of each micro-batch."""

    def start_queries(spark: SparkSession, setup: StreamConfig) -> QueryIterator:
        yield from start_ingest(spark, setup, [topic])
        yield from start_preview(spark, setup, [topic])

    return flatten_points(
        read_landed(spark, replay(spark, data_dir, start_queries).output(topic), topic)
    )


def ingest_then_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orders, deliveries and reviews, and return the summary metrics from their reports."""
    report_classes = (OrderReport, DeliveryReport, ReviewReport)
    tables = _ingest_topics(
        spark, data_dir, [report_cls.topic for report_cls in report_classes]
    )
    orders, deliveries, reviews = (
        report_cls(tables[report_cls.topic]) for report_cls in report_classes
    )
    return union_by_name(
        [
            *map(_totals, (orders, deliveries, reviews)),
            to_report_section(
                orders.hourly_counts(), "orders_by_hour", "hour", "order_count"
            ),
            to_report_section(
                deliveries.hourly_means(), "delivery_by_hour", "hour", "mean_minutes"
            ),
            to_report_section(
                orders.top_restaurants(),
                "top_restaurants",
                "restaurantId",
                "order_count",
            ),
        ]
    )


def _totals(report: Report) -> DataFrame:
    metrics = [
        named_struct(
            section="rows", label=report.topic, value=count("*").cast("double")
        )
    ]
    for name in report.measures:
        metrics.append(
            named_struct(section="mean", label=name, value=avg(finite(name)))
        )
    return report.events.agg(array(*metrics).alias("rows")).select(inline("rows"))
