"""Start, monitor and stop streaming queries."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiffin.session import default_settings, is_local, shuffle_partitions
from tiffin.sinks.keyed import KeyedTable, TableSpec
from tiffin.sources.messages import MessageSource

# Maximum allowed difference between event time and broker time.
WATERMARK_DELAY = timedelta(minutes=10)

# Trigger that processes all available data and then stops.
AVAILABLE_NOW = "available-now"

_POLL_INTERVAL_SECONDS = 0.5

# Arbitrarily late messages are accepted, so state is never evicted. RocksDB keeps it on disk
# instead of on the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A query copies the session config at startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()

QueryIterator = Iterator[StreamingQuery]


@dataclass(frozen=True)
class StreamConfig:
    """Source, output, checkpoint and trigger settings for streaming jobs.

    A query called NAME writes to ``output_root/NAME`` and checkpoints to ``checkpoint_root/NAME``.
    ``trigger`` is a processing-time interval or ``AVAILABLE_NOW``.
    """

    source: MessageSource
    output_root: str
    checkpoint_root: str
    trigger: str = "1 minute"

    def output(self, name: str) -> str:
        """Return the output path for the query ``name``."""
        return f"{self.output_root}/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the query ``name``."""
        return f"{self.checkpoint_root}/{name}"

    def table(self, spark: SparkSession, spec: TableSpec) -> KeyedTable:
        """Return the keyed table for ``spec`` under the output root."""
        return KeyedTable(spark, self.output_root, spec)

    def messages(self, spark: SparkSession, name: str, *topics: str) -> DataFrame:
        """Return a stream of ``topics`` (default: all topics) for the query ``name``."""
        return self.source.stream(spark, topics, self.checkpoint(name))

    def start(
        self, spark: SparkSession, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start the query ``name``, resuming from its checkpoint if one exists."""
        named_writer = writer.queryName(self.output(name))
        return start_query(spark, named_writer, self.checkpoint(name), self.trigger)

    def on_updates(
        self, name: str, aggregate: DataFrame, handler: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Start a query that passes the updated rows of a streaming aggregate to ``handler``."""
        writer = aggregate.writeStream.outputMode("update")
        writer = writer.foreachBatch(lambda updates, batch_id: handler(updates))
        return self.start(aggregate.sparkSession, name, writer)

    def keep_current(self, spec: TableSpec, aggregate: DataFrame) -> StreamingQuery:
        """Start a query that upserts a streaming aggregate into a keyed table.

        Updated rows contain totals rather than deltas, so replaying a batch is idempotent.
        """
        table = self.table(aggregate.sparkSession, spec)
        return self.on_updates(spec.name, aggregate, table.upsert)


def start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    """Start a query with RocksDB-backed state. ``trigger`` is an interval or ``AVAILABLE_NOW``."""
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    with _QUERY_START_LOCK, default_settings(
        spark, _STATE_STORE_CONFIG | _get_state_partition_config(spark)
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def _get_state_partition_config(spark: SparkSession) -> dict[str, str]:
    """Return a config with one state partition per core, allowing more on a cluster.

    The partition count is fixed when a query first starts, so clusters need headroom to scale out.
    """
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local(spark) else max(cores, shuffle_partitions(spark))
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Start the queries, and stop them all when the context exits or one fails to start."""
    with ExitStack() as stack:
        started = []
        for query in queries:
            stack.callback(query.stop)
            started.append(query)
        yield started


def supervise_queries(queries: Iterable[StreamingQuery]) -> None:
    """Run queries until all terminate. If one fails, stop the others and raise its error."""
    with running(queries) as started:
        while True:
            active = [query for query in started if query.isActive]
            for query in started:
                if (error := query.exception()) is not None:
                    raise error
            if not active:
                return
            active[0].awaitTermination(_POLL_INTERVAL_SECONDS)


def catch_up(queries: Iterable[StreamingQuery]) -> None:
    """Start long-running queries, wait for them to process all available data, then stop them."""
    with running(queries) as started, ThreadPoolExecutor() as pool:
        list(pool.map(StreamingQuery.processAllAvailable, started))


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the context, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def splitting_hot_keys(batch_session: SparkSession) -> Iterator[None]:
    """Temporarily enable adaptive query execution (AQE) to handle skewed joins in a micro-batch.

    Spark disables AQE in a stateful stream's session, including for the batch jobs in its sink.
    Partition coalescing is turned off so that no task gets more rows than it would without AQE.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.callback(batch_session.conf.set, key, batch_session.conf.get(key))
            batch_session.conf.set(key, value)
        yield


def deduplicate_events(events: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate on ``key_columns``, keeping the first row however late its duplicates arrive.

    Streaming deduplication has no partial aggregation, so all rows for a hot key would reach one
    task. A stateless map-side pass therefore deduplicates each Arrow batch before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_columns)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = keys.group_by(key_columns, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return events.mapInArrow(deduplicate_batches, events.schema).dropDuplicates(
        key_columns
    )
