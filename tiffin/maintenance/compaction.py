"""Small-file compaction for landed tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    input_file_name,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from tiffin import catalog
from tiffin.functions.times import CALENDAR_COLUMNS
from tiffin.operators.decoding import with_calendar
from tiffin.operators.joins import lookup_join
from tiffin.operators.rows import replicate_rows, union_by_name
from tiffin.session import shuffle_partitions
from tiffin.sources.tables import read_parquet_table, filter_time_range
from tiffin.storage import materialize_as_table

_SAMPLE_ROWS = 100_000
_HEAVY_DUPLICATE_THRESHOLD = 4


def compact(
    spark: SparkSession,
    topic: str,
    source: str,
    target: str,
    start: datetime | None = None,
    end: datetime | None = None,
    file_bytes: int = 128 * 2**20,
) -> int:
    """Compact a topic's table, or a time range of it, into hourly partitions at ``target``.

    The year, month, day and hour partitions are derived from each row's timestamp, regardless of
    the source layout. A partition gets one file per ``file_bytes`` of estimated output, so small
    partitions get a single file and large ones are written by many tasks. Returns the row count,
    after validating it against the source.
    """
    schema = catalog.get_schema(topic)
    df = with_calendar(
        filter_time_range(read_parquet_table(spark, source, schema), start, end)
    )
    row_hash = xxhash64(*schema.names)
    row_bytes = _estimate_compacted_row_bytes(df.drop(*CALENDAR_COLUMNS))
    sizes = df.groupBy(*CALENDAR_COLUMNS).agg(
        count("*").alias("row_count"),
        ceil(approx_count_distinct(row_hash) * (row_bytes / file_bytes)).alias("files"),
        (
            count("*") > _HEAVY_DUPLICATE_THRESHOLD * approx_count_distinct(row_hash)
        ).alias("flooded"),
    )
    partition_stats = materialize_as_table(sizes, "folder_sizes")
    totals = F.sum("row_count"), F.sum(col("files") - 1), count_if("flooded")
    expected_count, extra_files, duplicate_heavy_count = (
        partition_stats.agg(*totals).fillna(0).first()
    )

    bucketed = lookup_join(
        df, partition_stats.drop("row_count"), CALENDAR_COLUMNS
    ).withColumn("copies", lit(1))
    bucketed = bucketed.withColumn("file_no", pmod(row_hash, greatest("files", lit(1))))
    if duplicate_heavy_count:
        # Duplicates compress to almost nothing on disk. Pre-aggregate them to shrink the shuffle too.
        group_cols = [name for name in bucketed.columns if name != "copies"]
        aggregated = (
            bucketed.filter("flooded")
            .groupBy(*group_cols)
            .agg(count("*").alias("copies"))
        )
        bucketed = union_by_name([bucketed.filter("NOT flooded"), aggregated])
    repartitioned = bucketed.repartition(
        max(shuffle_partitions(spark), extra_files), *CALENDAR_COLUMNS, "file_no"
    )
    (
        replicate_rows(repartitioned, "copy", col("copies"))
        .select(*schema.names, *CALENDAR_COLUMNS)
        .sortWithinPartitions(*CALENDAR_COLUMNS, "timestamp")
        .write.partitionBy(*CALENDAR_COLUMNS)
        .parquet(target)
    )

    written_count = spark.read.schema(schema).parquet(target).count()
    if written_count != expected_count:
        raise RuntimeError(
            f"{source} has {expected_count} rows, but its copy {target} has {written_count}"
        )
    return written_count


def summarize_partitions(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``row_count``, ``extra_aggs``, ``last_event`` and ``file_count`` per hourly partition."""
    return (
        df.withColumn("file", input_file_name())
        .groupBy(*CALENDAR_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            *extra_aggs,
            F.max("timestamp").alias("last_event"),
            count_distinct("file").alias("file_count"),
        )
    )


def _estimate_compacted_row_bytes(df: DataFrame) -> float:
    """Estimate bytes per distinct row by writing a sample, as small source files are mostly footer."""
    sample = materialize_as_table(
        df.limit(_SAMPLE_ROWS).distinct().coalesce(1), "trial"
    )
    file_sizes = sample.select(col("_metadata.file_size").alias("bytes"))
    return file_sizes.agg(try_divide(F.max("bytes"), count("*"))).first()[0] or 1.0
