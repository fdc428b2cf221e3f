"""Streaming sources for raw messages. Both return the columns of ``catalog.MESSAGE_SCHEMA``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from tiffin import catalog
from tiffin.sinks.keyed import KeyedTable, TableSpec
from tiffin.storage import exists, hadoop_path, to_stream_path

_START_POSITIONS = TableSpec(
    "start_positions",
    "topic string, partition_no int, position long",
    ("topic", "partition_no"),
)


class StartPosition(StrEnum):
    """Starting offsets for a new consumer. An existing checkpoint always takes precedence."""

    EARLIEST = "earliest"
    LATEST = "latest"


class MessageSource(Protocol):
    """Interface for streaming message sources."""

    def stream(
        self, spark: SparkSession, topics: Sequence[str], checkpoint_dir: str
    ) -> DataFrame:
        """Stream ``topics`` (all topics if empty) for the consumer that uses ``checkpoint_dir``."""


@dataclass(frozen=True)
class BrokerSource:
    """A live Kafka source. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    ``options`` are passed to the connector as is. They may hold credentials, so ``repr`` omits them.
    """

    servers: str
    start: StartPosition = StartPosition.LATEST
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, topics: Sequence[str]) -> dict[str, str]:
        """Build the connector options. Expired offsets are skipped instead of failing the job."""
        # Exclude Kafka's internal topics, which start with an underscore.
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            **subscription,
            "startingOffsets": str(self.start),
            "failOnDataLoss": "false",
            # Keyed messages can cause skew, so split hot partitions across multiple tasks.
            "maxRecordsPerPartition": "500000",
            **self.options,
        }

    def stream(
        self, spark: SparkSession, topics: Sequence[str], checkpoint_dir: str
    ) -> DataFrame:
        records = (
            spark.readStream.format("kafka")
            .options(**self.reader_options(topics))
            .load()
        )
        return kafka_records_to_messages(records)


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to this library's message schema."""
    return records.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("broker_time"),
        col("key").cast("string").alias("message_key"),
        "value",
    )


def sasl_options(
    username: str, password: str, mechanism: str = "PLAIN"
) -> dict[str, str]:
    """Build the connector options for SASL password authentication over TLS."""
    login_module = (
        "scram.ScramLoginModule"
        if mechanism.startswith("SCRAM")
        else "plain.PlainLoginModule"
    )

    def quote(text: str) -> str:
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'

    login_config = f"required username={quote(username)} password={quote(password)};"
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": mechanism,
        "kafka.sasl.jaas.config": f"org.apache.kafka.common.security.{login_module} {login_config}",
    }


@dataclass(frozen=True)
class ArchiveSource:
    """A Parquet message log: one file or a growing directory, optionally partitioned by topic.

    A partition's latest position is its maximum offset before ``subscribed_at``, or its overall
    maximum if that is unset. ``batch_bytes`` splits a large backlog into micro-batches.
    """

    path: str
    start: StartPosition = StartPosition.LATEST
    subscribed_at: datetime | None = None
    batch_bytes: int = 256 * 2**30

    def stream(
        self, spark: SparkSession, topics: Sequence[str], checkpoint_dir: str
    ) -> DataFrame:
        reader = spark.readStream.option("maxBytesPerTrigger", self.batch_bytes)
        # Put topic last to keep the column order stable if its partitions appear after startup.
        schema = StructType(
            sorted(catalog.MESSAGE_SCHEMA, key=lambda column: column.name == "topic")
        )
        messages = reader.schema(schema).parquet(to_stream_path(spark, self.path))
        messages = _filter_topics(
            messages.select(*catalog.MESSAGE_SCHEMA.names), topics
        )
        return self._from_start(messages, topics, checkpoint_dir)

    def is_mixed(self, spark: SparkSession) -> bool:
        """Return whether the archive has no ``topic=`` partition directories."""
        fs, pattern = hadoop_path(spark, f"{self.path}/topic=*")
        return not fs.globStatus(pattern)

    def _from_start(
        self, messages: DataFrame, topics: Sequence[str], checkpoint_dir: str
    ) -> DataFrame:
        """Skip the backlog if the consumer started at the latest offsets, which are persisted."""
        spark = messages.sparkSession
        start_offsets = KeyedTable(spark, checkpoint_dir, _START_POSITIONS)
        is_first_run = not start_offsets.exists() and not exists(
            spark, f"{checkpoint_dir}/metadata"
        )
        if is_first_run and self.start == StartPosition.LATEST:
            start_offsets.upsert(self._latest_positions(spark, topics))
        if not start_offsets.exists():
            return messages
        # The offsets table has one row per Kafka partition, so it is small enough to broadcast.
        return (
            messages.join(
                broadcast(start_offsets.read()), ["topic", "partition_no"], "left"
            )
            .filter(col("position").isNull() | (col("offset_no") > col("position")))
            .drop("position")
        )

    def _latest_positions(
        self, spark: SparkSession, topics: Sequence[str]
    ) -> DataFrame:
        backlog = _filter_topics(
            spark.read.schema(catalog.MESSAGE_SCHEMA).parquet(self.path), topics
        )
        if self.subscribed_at is not None:
            backlog = backlog.filter(col("broker_time") < self.subscribed_at)
        return backlog.groupBy("topic", "partition_no").agg(
            F.max("offset_no").alias("position")
        )


def _filter_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    return messages.filter(col("topic").isin(*topics)) if topics else messages
