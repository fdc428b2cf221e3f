"""File formats for storing ingested events. Each format round-trips data losslessly."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class FileFormat:
    """A file format that natively supports every data type in the catalog."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def storable(self, events: DataFrame) -> DataFrame:
        """Return the events in a representation this format can write."""
        return events

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the events at ``path``, selecting only the columns in ``schema``."""
        reader = spark.read.format(self.name).options(**self.options)
        return reader.schema(schema).load(path).select(*schema.names)


class _CsvFormat(FileFormat):
    """CSV does not support nested types, so struct columns are stored as JSON strings."""

    def storable(self, events: DataFrame) -> DataFrame:
        return events.withColumns(
            {name: to_json(name) for name in _get_struct_columns(events.schema)}
        )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        struct_columns = _get_struct_columns(schema)
        flat_schema = StructType(
            [
                (
                    StructField(column.name, StringType())
                    if column.name in struct_columns
                    else column
                )
                for column in schema
            ]
        )
        # Null is written as an empty field and an empty string as "". Spark reads any string equal
        # to nullValue as null, so use a sentinel that never occurs in the data to distinguish them.
        reader = spark.read.options(
            **self.options, multiLine=True, nullValue=uuid.uuid4().hex
        )
        raw_df = reader.schema(flat_schema).csv(path)
        parsed_structs = {
            name: from_json(name, schema[name].dataType) for name in struct_columns
        }
        return raw_df.withColumns(parsed_structs).select(*schema.names)


def _get_struct_columns(schema: StructType) -> list[str]:
    return [column.name for column in schema if isinstance(column.dataType, StructType)]


# Follow RFC 4180 and disable Spark's default trimming and normalisation.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

FILE_FORMATS = {
    "parquet": FileFormat("parquet"),
    "orc": FileFormat("orc"),
    "csv": _CsvFormat("csv", _CSV_OPTIONS),
}


def get_file_format(name: str) -> FileFormat:
    """Look up a file format by name."""
    if name not in FILE_FORMATS:
        raise ValueError(
            f"unknown file format {name!r}; choose from {', '.join(FILE_FORMATS)}"
        )
    return FILE_FORMATS[name]
