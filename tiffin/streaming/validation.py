"""Validate messages against the catalog and quarantine invalid ones with a rejection reason.

A single sink writes both outcomes, to ``verdict=accepted/filed_under=<topic>`` and to
``verdict=quarantined/filed_under=<reason>``. They commit atomically, so each message is always in
exactly one of them. Both retain the raw payload, partition and offset for replay.

A replay appends recovered messages to a separate table. This module's readers treat those as
accepted rather than quarantined, so recovery is also a single atomic commit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructField, StructType

from tiffin import catalog
from tiffin.operators.decoding import payload_entries, with_payload_fields
from tiffin.operators.mending import PayloadFix, repair_payload
from tiffin.operators.rows import union_by_name
from tiffin.sinks.events import build_file_sink
from tiffin.sinks.instalments import AppendOnlyTable
from tiffin.streaming.runtime import QueryIterator, StreamConfig

VALIDATED_MESSAGES = "validated_messages"
RECOVERED_MESSAGES = "recovered_messages"

_PARTITION_COLUMNS = ("verdict", "filed_under")
_MESSAGE_POSITION_COLUMNS = ["topic", "partition_no", "offset_no"]
# Messages rejected for other reasons have no fields that a fix could repair.
_RECOVERABLE_REASONS = ("missing_id", "missing_time")


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first failed validation check, or null if valid."""
    id_fields = [
        StructField(name, catalog.STRING)
        for name in sorted(set(catalog.REQUIRED_ID_COLUMNS.values()))
    ]
    schema = StructType([*id_fields, StructField("timestamp", catalog.TIMESTAMP)])
    # Any non-null field implies the payload is an object, so only the few all-null rows are reparsed.
    all_fields_null = coalesce(
        *(col(name).cast("string") for name in schema.names)
    ).isNull()
    reason = (
        when(~col("topic").isin(*catalog.TOPICS), "unknown_topic")
        .when(col("value").isNull(), "null_payload")
        .when(all_fields_null & payload_entries().isNull(), "malformed")
    )
    for topic, name in catalog.REQUIRED_ID_COLUMNS.items():
        reason = reason.when((col("topic") == topic) & col(name).isNull(), "missing_id")
    reason = reason.when(col("timestamp").isNull(), "missing_time")
    return with_payload_fields(messages, schema).select(
        *messages.columns, reason.alias("reason")
    )


def start_validation(spark: SparkSession, setup: StreamConfig) -> QueryIterator:
    """Route messages from all topics, including unknown ones, to accepted or quarantined."""
    validated = with_rejection_reason(
        setup.messages(spark, VALIDATED_MESSAGES)
    ).withColumns(
        {
            "verdict": when(col("reason").isNull(), "accepted").otherwise(
                "quarantined"
            ),
            "filed_under": coalesce("reason", "topic"),
        }
    )
    sink = build_file_sink(
        validated, setup.output(VALIDATED_MESSAGES), _PARTITION_COLUMNS
    )
    yield setup.start(spark, VALIDATED_MESSAGES, sink)


def recover_quarantined(
    spark: SparkSession, output_root: str, fixes: Sequence[PayloadFix]
) -> None:
    """Recover quarantined messages that are valid after ``fixes``, storing the repaired payloads.

    Other messages stay quarantined, unchanged. A replay can be rerun with any fixes and can run
    concurrently with the stream, but only one replay may run at a time.
    """
    recoverable = read_quarantine(spark, output_root).filter(
        col("reason").isin(*_RECOVERABLE_REASONS)
    )
    recovered = apply_fixes(recoverable, fixes).filter(col("reason").isNull())
    _get_recovered_table(spark, output_root).add(recovered)


def apply_fixes(quarantined: DataFrame, fixes: Sequence[PayloadFix]) -> DataFrame:
    """Apply ``fixes`` to recoverable payloads and recompute ``reason``. Other rows pass through."""
    is_recoverable = col("reason").isin(*_RECOVERABLE_REASONS)
    repaired = quarantined.filter(is_recoverable).withColumn(
        "value", repair_payload(fixes)
    )
    return with_rejection_reason(repaired.drop("reason")).unionByName(
        quarantined.filter(~is_recoverable)
    )


def read_quarantine(spark: SparkSession, output_root: str) -> DataFrame:
    """Read rejected messages that have not been recovered, each with its ``reason``."""
    rejected = _read_validated_messages(spark, output_root, "quarantined").select(
        *catalog.MESSAGE_SCHEMA.names, col("filed_under").alias("reason")
    )
    recovered = _get_recovered_table(spark, output_root)
    return (
        rejected.join(recovered.read(), _MESSAGE_POSITION_COLUMNS, "anti")
        if recovered.count()
        else rejected
    )


def read_accepted(
    spark: SparkSession, output_root: str, topic: str | None = None
) -> DataFrame:
    """Read accepted messages for one or all topics, flagging recovered ones as ``replayed``."""
    initially_accepted = _read_validated_messages(
        spark, output_root, "accepted"
    ).withColumn("topic", col("filed_under"))
    accepted = union_by_name(
        [
            initially_accepted.select(
                *catalog.MESSAGE_SCHEMA.names, lit(False).alias("replayed")
            ),
            _get_recovered_table(spark, output_root)
            .read()
            .withColumn("replayed", lit(True)),
        ]
    )
    return accepted if topic is None else accepted.filter(col("topic") == topic)


def _get_recovered_table(spark: SparkSession, output_root: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, f"{output_root}/{RECOVERED_MESSAGES}", catalog.MESSAGE_SCHEMA, ("topic",)
    )


def _read_validated_messages(
    spark: SparkSession, output_root: str, verdict: str
) -> DataFrame:
    validation_fields = [
        StructField(name, catalog.STRING) for name in ("reason", *_PARTITION_COLUMNS)
    ]
    reader = spark.read.schema(
        StructType([*catalog.MESSAGE_SCHEMA, *validation_fields])
    )
    return reader.parquet(f"{output_root}/{VALIDATED_MESSAGES}").filter(
        col("verdict") == verdict
    )
