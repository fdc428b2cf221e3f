"""Batch replay and backfill of retained messages into stored tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tiffin import catalog
from tiffin.functions.times import utc_date
from tiffin.operators.decoding import decode
from tiffin.operators.ranking import min_row_per_group
from tiffin.sinks.events import append_events
from tiffin.sources.tables import read_parquet_table
from tiffin.storage import new_work_dir, list_partition_dirs

_ARRIVAL_ORDER = ("broker_time", "partition_no", "offset_no")


def iter_daily_batches(messages: DataFrame, topic: str) -> Iterator[DataFrame]:
    """Yield a topic's decoded messages, one batch per UTC broker date that has messages.

    The log is scanned once and staged in date partitions. Each batch reads only its own partition.
    """
    spark = messages.sparkSession
    schema = catalog.get_schema(topic)
    path = new_work_dir(spark, "by_date")
    events = decode(messages, topic, keep=["topic", "broker_time"])
    events_with_date = events.withColumn("sent_on", utc_date("broker_time")).drop(
        "broker_time"
    )
    events_with_date.write.partitionBy("topic", "sent_on").parquet(path)
    for partition_dirs in list_partition_dirs(spark, path):
        yield spark.read.schema(schema).parquet("/".join([path, *partition_dirs]))


def backfill_orders(messages: DataFrame, path: str) -> None:
    """Append the earliest message of each order that is missing from the table at ``path``.

    Missing orders are found by an anti-join against the table itself, so reruns are idempotent.
    New rows follow the table's existing calendar partitioning, if any.
    """
    schema = catalog.get_schema(catalog.PLACED)
    existing = read_parquet_table(messages.sparkSession, path, schema)
    decoded = decode(messages, catalog.PLACED, keep=_ARRIVAL_ORDER).dropna(
        subset="orderId"
    )
    missing = min_row_per_group(decoded, ["orderId"], _ARRIVAL_ORDER).join(
        existing.select("orderId").distinct(), "orderId", "left_anti"
    )
    append_events(missing.select(*schema.names), path)
