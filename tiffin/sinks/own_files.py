"""Tracking of the files written by a run, so that it only deletes its own output."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tiffin.sinks.events import rebalance_for_write
from tiffin.storage import hadoop_path


class WrittenFileTracker:
    """Tracks the data files written through this instance. Untracked files are never deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: set[str] = set()

    def write(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table to ``path``, which must not exist yet, and read it back."""
        output_df = rebalance_for_write(df, partition_by) if partition_by else df
        output_df.write.partitionBy(*partition_by).parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._written.update(table.inputFiles())
        return table

    def remove(self, files: Iterable[str]) -> list[str]:
        """Delete the tracked ``files`` and return the untracked ones for their owner to delete."""
        requested_files = set(files)
        untracked_files = requested_files - self._written
        for file_uri in self._written & requested_files:
            fs, fs_path = hadoop_path(self._spark, unquote(file_uri))
            fs.delete(fs_path, False)
            self._written.remove(file_uri)
        return sorted(map(unquote, untracked_files))
