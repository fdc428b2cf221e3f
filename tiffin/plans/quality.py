"""Data quality checks for the message log and landed tables, and repair of corrupted text."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    get,
    inline,
    isnull,
    lead,
    lit,
    map_contains_key,
    map_keys,
    octet_length,
    posexplode,
    sha2,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from tiffin import catalog
from tiffin.functions.text import ascii_lower
from tiffin.functions.times import SECOND, elapsed, shift_timestamp
from tiffin.operators import quantiles
from tiffin.operators.decoding import (
    null_invalid_timestamp,
    decode,
    parse_payload,
    payload_entries,
)
from tiffin.operators.ordered import max_before, lag, with_window_columns
from tiffin.operators.repair import repair_columns
from tiffin.operators.rows import create_literal_df, union_by_name
from tiffin.sources.tables import read_events, read_log
from tiffin.streaming.runtime import WATERMARK_DELAY

_PARTITION_KEY = ["topic", "partition_no"]
_OFFSETS_PER_BLOCK = 65_536

# Maps each referenced (table, column) to the foreign keys that reference it.
_FOREIGN_KEYS = {
    (catalog.USERS, "id"): [(catalog.PLACED, "customerId")],
    (catalog.RESTAURANTS, "id"): [
        (catalog.PLACED, "restaurantId"),
        (catalog.MENU_ITEMS, "restaurantID"),
    ],
    (catalog.COURIERS, "id"): [(catalog.LOCATIONS, "partnerId")],
    (catalog.PLACED, "orderId"): [
        (catalog.DELIVERIES, "orderId"),
        (catalog.REVIEWS, "orderId"),
    ],
}
# Maps each free-text source to its (table, id column, text column).
_FREE_TEXT_FIELDS = {
    "review": (catalog.REVIEWS, "reviewId", "comment"),
    "restaurant": (catalog.RESTAURANTS, "id", "name"),
    "menu_item": (catalog.MENU_ITEMS, "id", "description"),
}


def _declared_fields() -> Column:
    """Return an array column of the schema field names for each message's topic."""
    entries = (
        (lit(topic), lit(schema.names)) for topic, schema in catalog.SCHEMAS.items()
    )
    return create_map(*(part for entry in entries for part in entry))[col("topic")]


def _read_catalog_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir).filter(col("topic").isin(*catalog.TOPICS))


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, wrongly typed and valid values per topic and field.

    The first three all decode to null. Only payloads that are JSON objects are counted.
    """

    def build_decodable_flags(topic: str) -> Column:
        schema = catalog.get_schema(topic)
        flags = transform(
            array(parse_payload(schema)),
            lambda row: array(
                *(
                    null_invalid_timestamp(field, row[field.name]).isNotNull()
                    for field in schema
                )
            ),
        )
        return when(col("topic") == topic, flags[0])

    def classify_field(name: Column, is_decodable: Column) -> Column:
        return (
            when(is_decodable, "valid")
            .when(col("entries")[name].isNotNull(), "wrong_type")
            .when(map_contains_key("entries", name), "null")
            .otherwise("missing")
        )

    # Most messages decode fully and skip the second parse. The rest share a few status patterns,
    # so aggregate by pattern before exploding into fields.
    is_complete = ~array_contains("decodable", False)
    statuses = zip_with(_declared_fields(), "decodable", classify_field)
    patterns = (
        _read_catalog_messages(spark, data_dir)
        .withColumn("decodable", coalesce(*map(build_decodable_flags, catalog.TOPICS)))
        .withColumn("entries", when(~is_complete, payload_entries()))
        .groupBy(
            "topic",
            is_complete.alias("is_complete"),
            when(col("entries").isNotNull(), statuses).alias("classes"),
        )
        .count()
    )
    all_topics = create_literal_df(
        spark, ["topic"], [[topic] for topic in catalog.TOPICS]
    )
    fields = union_by_name([patterns, all_topics]).select(
        "*", posexplode(_declared_fields()).alias("position", "field")
    )
    field_status = when(col("is_complete"), "valid").otherwise(
        get("classes", "position")
    )
    return fields.groupBy("topic", "field").agg(
        *(
            F.sum(when(field_status == status, col("count")).otherwise(0)).alias(
                f"{status}_count"
            )
            for status in ("missing", "null", "wrong_type", "valid")
        )
    )


def schema_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload keys not declared in the catalog, and when they were first and last seen.

    ``declared_as`` is the declared field that matches the key case-insensitively, if any.
    """
    undeclared = array_except(map_keys(payload_entries()), _declared_fields())
    lowercase_key = ascii_lower("json_key")
    matching_fields = F.filter(
        _declared_fields(), lambda name: ascii_lower(name) == lowercase_key
    )
    return (
        _read_catalog_messages(spark, data_dir)
        .select("topic", "broker_time", explode(undeclared).alias("json_key"))
        .groupBy("topic", "json_key")
        .agg(
            count("*").alias("message_count"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("declared_as", get(matching_fields, 0))
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing offsets (lost messages), which ingestion silently skips."""
    offset = col("offset_no")
    # Only the boundaries of a run of consecutive offsets can be adjacent to a gap. Offsets are
    # unique, so finding those boundaries per offset block bounds the window partition size.
    block_window = Window.partitionBy(
        *_PARTITION_KEY, floor(offset / _OFFSETS_PER_BLOCK)
    ).orderBy(offset)
    run_boundaries = (
        read_log(spark, data_dir)
        .select(
            *_PARTITION_KEY,
            "offset_no",
            "broker_time",
            (~F.lag(offset).over(block_window).eqNullSafe(offset - 1)).alias(
                "starts_run"
            ),
            (~(lead(offset).over(block_window) - 1).eqNullSafe(offset)).alias(
                "ends_run"
            ),
        )
        .filter(col("starts_run") | col("ends_run"))
    )
    previous = lag(struct("offset_no", "broker_time"))
    missing_count = offset - col("before.offset_no") - 1
    return (
        with_window_columns(
            run_boundaries, _PARTITION_KEY, ["offset_no"], before=previous
        )
        .filter(col("starts_run") & (missing_count > 0))
        .select(
            *_PARTITION_KEY,
            (col("before.offset_no") + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            missing_count.alias("missing_count"),
            col("before.broker_time").alias("paused_at"),
            col("broker_time").alias("resumed_at"),
        )
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag and out-of-order events per topic.

    A message is late if its broker time exceeds its event time by more than the watermark delay.
    It is behind if its event time is older than a per-partition watermark with that delay.
    """
    metadata_columns = [*_PARTITION_KEY, "offset_no", "broker_time"]
    events = decode(
        read_log(spark, data_dir), catalog.TOPICS, ["timestamp"], metadata_columns
    )
    timestamped = events.dropna(subset="timestamp")
    lags = quantiles.rank_values(
        with_window_columns(
            timestamped, _PARTITION_KEY, ["offset_no"], newest=max_before("timestamp")
        ),
        ["topic"],
        elapsed("timestamp", "broker_time", SECOND),
        behind=count_if(shift_timestamp("timestamp", WATERMARK_DELAY) < col("newest")),
    )
    is_late = col("value") > WATERMARK_DELAY.total_seconds()
    return lags.groupBy("topic").agg(
        quantiles.value_count().alias("timed_count"),
        F.sum(when(is_late, col("weight")).otherwise(0)).alias("late_count"),
        F.sum("behind").alias("behind_count"),
        quantiles.percentile(0.5).alias("p50_lag"),
        quantiles.percentile(0.99).alias("p99_lag"),
        F.max("value").alias("max_lag"),
    )


def redelivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate payloads and find the maximum redelivery delay per topic.

    ``longest_delay`` is the deduplication window, in seconds, that a consumer would need.
    """
    payloads = (
        read_log(spark, data_dir)
        .dropna(subset="value")
        .groupBy("topic", unhex(sha2("value", 256)).alias("fingerprint"))
        .agg(
            count("*").alias("copies"),
            elapsed(F.min("broker_time"), F.max("broker_time"), SECOND).alias("delay"),
        )
    )
    return payloads.groupBy("topic").agg(
        count("*").alias("payload_count"),
        F.sum(col("copies") - 1).alias("redelivery_count"),
        F.max("copies").alias("most_copies"),
        F.max(when(col("copies") > 1, col("delay"))).alias("longest_delay"),
    )


def partition_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile partition skew per topic, including the most frequent key in each partition."""
    key_stats = (
        read_log(spark, data_dir)
        .groupBy(*_PARTITION_KEY, "message_key")
        .agg(count("*").alias("messages"), F.sum(octet_length("value")).alias("bytes"))
    )
    sort_key = struct((-col("messages")).alias("falling"), "message_key")
    top_key = F.min(when(col("message_key").isNotNull(), sort_key))
    partitions = key_stats.groupBy(*_PARTITION_KEY).agg(
        F.sum("messages").alias("message_count"),
        coalesce(F.sum("bytes"), lit(0)).alias("payload_bytes"),
        top_key["message_key"].alias("top_key"),
        (-top_key["falling"]).alias("top_key_count"),
    )
    topic_total = F.sum("message_count").over(Window.partitionBy("topic"))
    return partitions.withColumn("topic_share", col("message_count") / topic_total)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned references for each foreign key in the landed tables."""
    return union_by_name(
        _check_foreign_keys(spark, data_dir, *entry) for entry in _FOREIGN_KEYS.items()
    )


def _check_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    target: tuple[str, str],
    sources: list[tuple[str, str]],
) -> DataFrame:
    """Check all foreign keys referencing ``target`` by counting each id's occurrences per column."""
    columns = [target, *sources]
    ids = union_by_name(
        read_events(spark, data_dir, topic).select(
            col(name).alias("id"), lit(n).alias("n")
        )
        for n, (topic, name) in enumerate(columns)
    )
    id_counts = ids.groupBy("id").agg(
        *(count_if(col("n") == n).alias(f"uses_{n}") for n in range(len(columns)))
    )
    is_orphan = col("id").isNotNull() & (col("uses_0") == 0)

    def build_audit(n: int) -> Column:
        ref_count = col(f"uses_{n}")
        conditions = dict(
            row_count=ref_count > 0, null_count=isnull("id"), orphan_rows=is_orphan
        )
        row_counts = [
            coalesce(F.sum(when(condition, ref_count)), lit(0)).alias(name)
            for name, condition in conditions.items()
        ]
        orphan_ids = count_if(is_orphan & (ref_count > 0)).alias("orphan_ids")
        return struct(
            lit(".".join(columns[n])).alias("reference"), *row_counts, orphan_ids
        )

    audits = array(*map(build_audit, range(1, len(columns))))
    return id_counts.agg(audits.alias("audits")).select(inline("audits"))


def repair_text(
    spark: SparkSession, data_dir: str, encoding: str = "utf-8", strict: bool = False
) -> DataFrame:
    """Return original and repaired review comments, restaurant names and menu item descriptions."""
    texts = union_by_name(
        read_events(spark, data_dir, topic).select(
            lit(source).alias("source"),
            col(key).alias("id"),
            col(text).alias("original"),
        )
        for source, (topic, key, text) in _FREE_TEXT_FIELDS.items()
    )
    to_repair = texts.withColumn("repaired", col("original"))
    repaired = repair_columns(to_repair, ["repaired"], encoding, strict)
    return repaired.withColumnRenamed("repaired_failed", "failed")
