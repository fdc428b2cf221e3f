"""Batch readers for landed tables and the archived message log."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from tiffin import catalog
from tiffin.formats import get_file_format
from tiffin.functions.times import CALENDAR_COLUMNS, calendar_columns
from tiffin.storage import exists

LOG_TABLE = "topic_messages"
# Subdirectory for batch appends to a table written by a streaming query.
APPENDED_DIR = "appended"


def resolve_table_path(spark: SparkSession, root: str, name: str) -> str:
    """Return ``root/name.parquet`` if it exists, otherwise the landed path ``root/name``."""
    export_path = f"{root}/{name}.parquet"
    return export_path if exists(spark, export_path) else f"{root}/{name}"


def read_events(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Read a topic's Parquet table under ``root``, with exactly the fields in its schema."""
    return _read_with_partition_columns(spark, root, topic).drop(*CALENDAR_COLUMNS)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """Read the archived raw messages under ``root``."""
    path = resolve_table_path(spark, root, LOG_TABLE)
    return (
        spark.read.schema(catalog.MESSAGE_SCHEMA)
        .parquet(path)
        .select(*catalog.MESSAGE_SCHEMA.names)
    )


def is_streaming_table(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` is written by a streaming file sink."""
    return exists(spark, f"{path}/_spark_metadata")


def read_parquet_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table with its partition columns, including streamed and appended rows."""
    reader = spark.read.schema(schema) if schema else spark.read
    return _union_appended_rows(reader.parquet(path), path, schema)


def read_landed(
    spark: SparkSession,
    path: str,
    topic_or_schema: str | StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a time-partitioned table with its calendar columns, given a catalog topic or a schema.

    For streaming output, only files from committed batches are read. Parquet files written before
    a field was added or widened are read with the given schema.
    """
    fields = (
        catalog.get_schema(topic_or_schema)
        if isinstance(topic_or_schema, str)
        else topic_or_schema
    )
    schema = StructType(
        [*fields, *(StructField(name, catalog.INT) for name in CALENDAR_COLUMNS)]
    )
    return _union_appended_rows(
        get_file_format(file_format).read(spark, path, schema), path, schema
    )


def _union_appended_rows(
    df: DataFrame, path: str, schema: StructType | None
) -> DataFrame:
    spark = df.sparkSession
    appended_path = f"{path}/{APPENDED_DIR}"
    if not (exists(spark, appended_path) and is_streaming_table(spark, path)):
        return df
    return df.unionByName(
        read_parquet_table(spark, appended_path, schema), allowMissingColumns=True
    )


def read_time_range(
    spark: SparkSession,
    root: str,
    topic: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read a topic's events in the range ``[start, end)``, with their calendar columns."""
    return filter_time_range(
        _read_with_partition_columns(spark, root, topic), start, end
    )


def filter_time_range(
    events: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter a stored table's events to the range ``[start, end)`` and add calendar columns.

    A timestamp filter alone would scan every partition, so the calendar partitions are pruned too,
    whether or not the table is partitioned by year.
    """
    if any(bound is not None and bound.tzinfo is None for bound in (start, end)):
        raise ValueError("start and end need a time zone")
    partition_cols = {
        name: col(name).cast("int")
        for name in CALENDAR_COLUMNS
        if name in events.columns
    }
    events = events.withColumns(calendar_columns() | partition_cols)
    min_ts = max_ts = None
    if start is not None:
        min_ts = start.astimezone(UTC)
        events = events.filter(col("timestamp") >= min_ts)
    if end is not None:
        max_ts = end.astimezone(UTC) - timedelta.resolution
        events = events.filter(col("timestamp") <= max_ts)
    return events.filter(
        _partition_range_predicate(list(partition_cols), min_ts, max_ts)
    )


def _partition_range_predicate(
    partition_cols: list[str], min_ts: datetime | None, max_ts: datetime | None
) -> Column:
    """Build a predicate matching the partitions that may hold rows in ``[min_ts, max_ts]``."""
    lower_bound = (
        _compare_partition_to_time(partition_cols, min_ts) >= 0 if min_ts else lit(True)
    )
    upper_bound = (
        _compare_partition_to_time(partition_cols, max_ts) <= 0 if max_ts else lit(True)
    )
    # Without a year column, partition values repeat, so a range may wrap around the year boundary.
    year_diff = max_ts.year - min_ts.year if min_ts and max_ts else None
    if "year" in partition_cols or year_diff == 0:
        return lower_bound & upper_bound
    return lower_bound | upper_bound if year_diff == 1 else lit(True)


def _read_with_partition_columns(
    spark: SparkSession, root: str, topic: str
) -> DataFrame:
    return read_parquet_table(
        spark, resolve_table_path(spark, root, topic), catalog.get_schema(topic)
    )


def _compare_partition_to_time(partition_cols: list[str], ts: datetime) -> Column:
    """Compare a row's partition to that of ``ts``: negative if before, 0 if same, else positive."""
    diff = lit(0).cast("long")
    for name in partition_cols:
        diff = diff * 100 + col(name) - getattr(ts, name)
    return diff
