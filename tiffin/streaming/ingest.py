"""Ingest topics into typed, time-partitioned tables."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiffin import catalog
from tiffin.functions.times import CALENDAR_COLUMNS, MINUTE, calendar_columns
from tiffin.operators.decoding import decode, with_calendar, with_payload_fields
from tiffin.sinks.events import build_file_sink
from tiffin.sources.messages import ArchiveSource, StartPosition
from tiffin.sources.tables import LOG_TABLE
from tiffin.storage import hadoop_path
from tiffin.streaming.runtime import WATERMARK_DELAY, QueryIterator, StreamConfig

_SPLIT_LOG_NAME = "split_log"


def start_ingest(
    spark: SparkSession,
    setup: StreamConfig,
    topics: Sequence[str] = catalog.TOPICS,
    file_format: str = "parquet",
    partition_by: Sequence[str] = CALENDAR_COLUMNS,
    schemas: Mapping[str, StructType] | None = None,
) -> QueryIterator:
    """Ingest each topic into its own table, with a separate query and checkpoint.

    Every message becomes exactly one row, partitioned by event time. The watermark only reports
    progress: the queries are stateless, so late rows are still written. ``schemas`` adds topics
    missing from the catalog or overrides their catalog schemas; each schema needs a ``timestamp``
    field. Between runs, a schema may evolve by adding fields or widening numeric types.
    """
    topic_schemas = {
        topic: (schemas or {}).get(topic) or catalog.get_schema(topic)
        for topic in topics
    }
    topic_setups = dict.fromkeys(topics, setup)
    calendar_exprs = calendar_columns()
    if fan_out_topics := _get_fan_out_topics(spark, setup, topics):
        fan_out_setup = replace(setup, output_root=setup.checkpoint(_SPLIT_LOG_NAME))
        fan_out_setup = replace(
            fan_out_setup, checkpoint_root=fan_out_setup.output("progress")
        )
        (query,) = start_archive(spark, fan_out_setup)
        yield query
        query.processAllAvailable()
        partitioned_source = ArchiveSource(
            fan_out_setup.output(LOG_TABLE), StartPosition.EARLIEST
        )
        topic_setups |= dict.fromkeys(
            fan_out_topics, replace(setup, source=partitioned_source)
        )
    for topic, schema in topic_schemas.items():
        events = with_payload_fields(
            topic_setups[topic].messages(spark, topic, topic), schema
        )
        events = events.select(*schema.names).withColumns(calendar_exprs)
        events = events.withWatermark(
            "timestamp", f"{WATERMARK_DELAY // MINUTE} minutes"
        )
        sink = build_file_sink(events, setup.output(topic), partition_by, file_format)
        yield setup.start(spark, topic, sink)


def _get_fan_out_topics(
    spark: SparkSession, setup: StreamConfig, topics: Sequence[str]
) -> list[str]:
    """Return the topics that should read from a shared, topic-partitioned copy of the log.

    Files in a mixed log contain all topics, so each topic's query would scan the whole log. A
    checkpoint tracks the files already read, so a marker is created in it to pin the topic's source.
    """
    source = setup.source
    should_fan_out = (
        len(topics) > 2 and isinstance(source, ArchiveSource) and source.is_mixed(spark)
    )
    fan_out_topics = []
    for topic in topics:
        file_system, marker_path = hadoop_path(
            spark, f"{setup.checkpoint(topic)}/{_SPLIT_LOG_NAME}"
        )
        if should_fan_out and not file_system.exists(marker_path.getParent()):
            file_system.mkdirs(marker_path)
        if file_system.exists(marker_path):
            fan_out_topics.append(topic)
    return fan_out_topics


def start_archive(spark: SparkSession, setup: StreamConfig) -> QueryIterator:
    """Archive raw messages from all topics for audits and replays beyond broker retention.

    The archive is partitioned by topic, so single-topic reads benefit from partition pruning.
    """
    sink = build_file_sink(
        setup.messages(spark, LOG_TABLE), setup.output(LOG_TABLE), ["topic"]
    )
    yield setup.start(spark, LOG_TABLE, sink)


def start_preview(
    spark: SparkSession, setup: StreamConfig, topics: Sequence[str], rows: int = 20
) -> QueryIterator:
    """Print the first decoded rows of each micro-batch for manual inspection.

    Spark's console sink would collect the whole batch; this reads only the rows that it shows.
    """
    for topic in topics:

        def show_batch(batch: DataFrame, batch_id: int, topic: str = topic) -> None:
            print(f"{topic}, batch {batch_id}")
            batch.show(rows)

        name = f"{topic}_preview"
        events = with_calendar(decode(setup.messages(spark, name, topic), topic))
        yield setup.start(spark, name, events.writeStream.foreachBatch(show_batch))
