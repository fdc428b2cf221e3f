"""Rollup of location pings past their retention period into daily summaries."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    grouping,
    input_file_name,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tiffin import catalog
from tiffin.functions.times import CALENDAR_COLUMNS, utc_date
from tiffin.operators.joins import lookup_join
from tiffin.operators.rows import union_by_name
from tiffin.sinks.instalments import AppendOnlyTable
from tiffin.sources.tables import is_streaming_table, read_landed, filter_time_range
from tiffin.storage import list_partition_dirs

RETENTION = timedelta(days=7)

_TRIP_KEY = ("ping_date", "partnerId", "orderId")
_SUMMARY_SCHEMA = """
    ping_date date, partnerId string, orderId string, ping_count long, first_seen timestamp,
    last_seen timestamp, file string, summed_by string
"""
# Files are identified by partition path and file name, independent of the table location.
_NAME_PARTS = len(CALENDAR_COLUMNS) + 1


class PingRetention:
    """Rolls up expired pings from the table at ``table`` into the summary table at ``summary``.

    The summary's grain is date, courier and order, so distinct order counts stay exact when
    late-arriving pings are rolled up in a later run. Each run commits its aggregates together with
    their source file names. Those files are then ignored, whether or not they have been deleted.

    The table must have the layout that ``compact`` produces: partitioned by year, month, day and
    hour, and not written by a streaming query.
    """

    def __init__(self, spark: SparkSession, table: str, summary: str):
        has_year_partitions = all(
            top_dir.startswith("year=")
            for top_dir, _ in list_partition_dirs(spark, table)
        )
        if is_streaming_table(spark, table) or not has_year_partitions:
            raise ValueError(
                f"compact {table} first: it is streamed or has no year folders"
            )
        self._spark = spark
        self._table = table
        self._summary = AppendOnlyTable(
            spark, summary, StructType.fromDDL(_SUMMARY_SCHEMA), ("summed_by",)
        )

    def retire(self, as_of: datetime, retention: timedelta = RETENTION) -> list[str]:
        """Roll up the hourly partitions that are entirely older than ``as_of - retention``.

        Only those partitions are scanned. Returns the rolled-up files that still need deleting.
        """
        if as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        cutoff = (as_of.astimezone(UTC) - retention).replace(
            minute=0, second=0, microsecond=0
        )
        pings = self._stored()
        expired = self._unretired(filter_time_range(pings, None, cutoff))
        aggregates = expired.groupingSets(
            [_TRIP_KEY, ["file"]], *_TRIP_KEY, "file"
        ).agg(
            count("*").alias("ping_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            when(grouping("file") == 0, "file").otherwise("trip").alias("summed_by"),
        )
        self._summary.add(aggregates)
        existing_files = {
            "/".join(file.split("/")[-_NAME_PARTS:]): file
            for file in pings.inputFiles()
        }
        rolled_up_files = self._summed_by("file").select("file").toLocalIterator()
        return [
            existing_files[name]
            for (name,) in rolled_up_files
            if name in existing_files
        ]

    def daily_activity(self) -> DataFrame:
        """Return daily ping and order counts per courier, from the summary and the remaining pings."""
        event_time = col("timestamp")
        remaining = self._unretired(self._stored()).withColumns(
            {"ping_count": lit(1), "first_seen": event_time, "last_seen": event_time}
        )
        columns = [*_TRIP_KEY, "ping_count", "first_seen", "last_seen"]
        combined = union_by_name(
            [
                self._summed_by("trip").select(*columns, lit(True).alias("retired")),
                remaining.select(*columns, lit(False).alias("retired")),
            ]
        )
        return combined.groupBy("ping_date", "partnerId").agg(
            bool_and("retired").alias("retired"),
            F.sum("ping_count").alias("ping_count"),
            count_distinct("orderId").alias("order_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )

    def _stored(self) -> DataFrame:
        return read_landed(self._spark, self._table, catalog.LOCATIONS)

    def _summed_by(self, grain: str) -> DataFrame:
        return self._summary.read().filter(col("summed_by") == grain)

    def _unretired(self, pings: DataFrame) -> DataFrame:
        relative_path = substring_index(input_file_name(), "/", -_NAME_PARTS)
        with_file = pings.withColumns(
            {"ping_date": utc_date("timestamp"), "file": relative_path}
        )
        return lookup_join(
            with_file, self._summed_by("file").select("file"), "file", "left_anti"
        )
