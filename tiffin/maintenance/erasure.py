"""Erasure of personally identifiable information (PII) for long-inactive customers."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, when

from tiffin import catalog
from tiffin.functions.times import CALENDAR_COLUMNS
from tiffin.operators.joins import lookup_join
from tiffin.operators.rows import union_by_name
from tiffin.sinks.own_files import WrittenFileTracker
from tiffin.sources.tables import read_parquet_table, resolve_table_path
from tiffin.storage import new_work_dir

# The customer ID column of each table that references customers.
CUSTOMER_COLUMNS = {
    catalog.USERS: "id",
    catalog.PLACED: "customerId",
    catalog.DELIVERIES: "userId",
    catalog.CANCELLATIONS: "userId",
    catalog.REVIEWS: "customerId",
}
_PERSONAL_FIELDS = ("deliveryAddress", "comment")


def erase_inactive_customers(
    spark: SparkSession, source: str, target: str, cutoff: datetime
) -> list[str]:
    """Copy the customer tables from ``source`` to ``target``, removing inactive customers' PII.

    A customer is inactive if they have no rows at or after ``cutoff``. Their profiles are dropped.
    Their other rows are kept to preserve counts, revenue and ratings, with the customer ID, address
    and comment set to null. Rows for their orders that lack a customer ID are anonymised too.

    Each table keeps its partitioning scheme. The source tables are never modified, so a failed run
    loses no data. Returns the source files, which must be deleted to complete the erasure.
    """
    if cutoff.tzinfo is None:
        raise ValueError("cutoff needs a time zone")
    tables = {
        topic: read_parquet_table(
            spark, resolve_table_path(spark, source, topic), catalog.get_schema(topic)
        )
        for topic in CUSTOMER_COLUMNS
    }
    file_tracker = WrittenFileTracker(spark)
    work_dir = new_work_dir(spark, "dormant")
    customers = file_tracker.write(
        _find_inactive_customers(tables, cutoff), f"{work_dir}/customers"
    )
    orders = file_tracker.write(
        _find_orders_with_null_customer(tables, customers), f"{work_dir}/orders"
    )
    for topic, df in tables.items():
        anonymized = _anonymize_rows(df, topic, customers, orders)
        if partition_cols := [name for name in df.columns if name in CALENDAR_COLUMNS]:
            # Spark cannot infer partition column types when all rows have null timestamps.
            typed = anonymized.withColumns(
                {name: col(name).cast("int") for name in partition_cols}
            )
            anonymized = typed.hint("rebalance", *partition_cols)
        anonymized.write.partitionBy(*partition_cols).parquet(f"{target}/{topic}")
    # The intermediate files identify the erased customers, so they must be deleted too.
    file_tracker.remove([*customers.inputFiles(), *orders.inputFiles()])
    return [file for df in tables.values() for file in df.inputFiles()]


def _get_customer_references(tables: Mapping[str, DataFrame], field: str) -> DataFrame:
    """Union the ``customer`` and ``field`` columns of all tables that contain ``field``."""
    return union_by_name(
        df.select(col(CUSTOMER_COLUMNS[topic]).alias("customer"), field)
        for topic, df in tables.items()
        if field in df.columns
    )


def _find_inactive_customers(
    tables: Mapping[str, DataFrame], cutoff: datetime
) -> DataFrame:
    activity = _get_customer_references(tables, "timestamp").dropna(subset="customer")
    recent_count = count_if(col("timestamp") >= cutoff)
    return (
        activity.groupBy("customer")
        .agg((recent_count == 0).alias("is_dormant"))
        .filter("is_dormant")
    )


def _find_orders_with_null_customer(
    tables: Mapping[str, DataFrame], customers: DataFrame
) -> DataFrame:
    """Return the few orders of inactive ``customers`` that also have a row with a null customer ID."""
    references = lookup_join(
        _get_customer_references(tables, "orderId").dropna(subset="orderId"),
        customers,
        "customer",
    )
    needs_erasure = bool_or("is_dormant") & bool_or(col("customer").isNull())
    return (
        references.groupBy("orderId")
        .agg(needs_erasure.alias("is_theirs"))
        .filter("is_theirs")
    )


def _anonymize_rows(
    df: DataFrame, topic: str, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    join_key = CUSTOMER_COLUMNS[topic]
    inactive = customers.withColumnRenamed("customer", join_key)
    if topic == catalog.USERS:
        return lookup_join(df, inactive, join_key, "left_anti")
    flagged = lookup_join(lookup_join(df, inactive, join_key), orders, "orderId")
    needs_erasure = col("is_dormant") | (col(join_key).isNull() & col("is_theirs"))
    pii_cols = [name for name in (join_key, *_PERSONAL_FIELDS) if name in df.columns]
    redacted_cols = {
        name: when(needs_erasure, None).otherwise(col(name)) for name in pii_cols
    }
    return flagged.withColumns(redacted_cols).select(*df.columns)
