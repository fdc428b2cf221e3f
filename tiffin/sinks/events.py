"""Writers for append-only event tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from tiffin.formats import get_file_format
from tiffin.functions.times import CALENDAR_COLUMNS, calendar_columns
from tiffin.session import shuffle_partitions
from tiffin.sources.tables import APPENDED_DIR, is_streaming_table, read_parquet_table


def build_file_sink(
    stream_df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataStreamWriter:
    """Build an exactly-once, append-mode stream writer without starting it.

    Rows are not shuffled by partition column: most of a live micro-batch falls in one hour and
    would be skewed onto a single task. Compaction merges the small files later.
    """
    sink_format = get_file_format(file_format)
    writer = (
        sink_format.storable(stream_df)
        .writeStream.format(sink_format.name)
        .outputMode("append")
    )
    return writer.options(path=path, **sink_format.options).partitionBy(*partition_by)


def append_batch(
    events: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a Parquet table, creating it if needed. Existing files are not modified.

    Only the streaming query may write a streaming table's metadata log. Batch appends to such a
    table go to a subdirectory, which readers in ``sources.tables`` union with the streamed files.
    """
    if is_streaming_table(events.sparkSession, path):
        path = f"{path}/{APPENDED_DIR}"
    if partition_by:
        events = rebalance_for_write(events, partition_by)
    events.write.mode("append").partitionBy(*partition_by).parquet(path)


def append_events(events: DataFrame, path: str) -> None:
    """Append typed events to an existing table, matching its calendar partitioning."""
    spark = events.sparkSession
    partition_cols = [
        name
        for name in read_parquet_table(spark, path, events.schema).columns
        if name in CALENDAR_COLUMNS
    ]
    if is_streaming_table(spark, path):
        partition_cols = partition_cols or CALENDAR_COLUMNS
    calendar_exprs = calendar_columns()
    append_batch(
        events.withColumns({name: calendar_exprs[name] for name in partition_cols}),
        path,
        partition_cols,
    )


def rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by output partition, splitting large partitions across multiple tasks."""
    num_partitions = shuffle_partitions(df.sparkSession)
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.repartitionByRange(
        num_partitions, *partition_cols, "_origin"
    ).drop("_origin")
