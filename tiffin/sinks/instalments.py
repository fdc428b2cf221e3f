"""Atomic appends for batch jobs that may fail and be retried."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tiffin.storage import hadoop_path

_APPEND_PARTITION_FIELDS = [
    StructField(name, StringType()) for name in ("instalment", "attempt")
]


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table with one directory per append. Supports many readers but only one writer.

    A directory is committed once it has a ``_SUCCESS`` marker, so partial output is never read.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def count(self) -> int:
        """Return the number of committed batches."""
        return len(self._complete("*"))

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write batch ``batch_id`` (by default the next one), unless it is already committed."""
        batch_id = self.count() if batch_id is None else batch_id
        if self._complete(str(batch_id)):
            return
        writer = df.select(*self.schema.names).write.partitionBy(*self.partition_by)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/instalment={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        )

    def read(self) -> DataFrame:
        """Read all committed batches. Return an empty DataFrame if the table does not exist."""
        reader = self.spark.read.schema(
            StructType([*self.schema, *_APPEND_PARTITION_FIELDS])
        )
        if committed_dirs := self._complete("*"):
            reader = reader.option("basePath", self.path)
        return reader.parquet(*committed_dirs).select(*self.schema.names)

    def _complete(self, batch_glob: str) -> list[str]:
        marker_glob = f"{self.path}/instalment={batch_glob}/attempt=*/_SUCCESS"
        fs, pattern = hadoop_path(self.spark, marker_glob)
        markers = fs.globStatus(pattern) or []
        return [marker.getPath().getParent().toString() for marker in markers]
