"""Mergeable daily sketches, a few kilobytes each, for estimating metrics over longer periods."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    xxhash64,
)

from tiffin import catalog
from tiffin.entities import delivery_minutes
from tiffin.functions.times import truncate_to_week, utc_date
from tiffin.operators.ordered import running_aggregate, with_window_columns
from tiffin.sinks.keyed import KeyedTable, TableSpec
from tiffin.sources.tables import read_time_range
from tiffin.storage import new_work_dir

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size has a normalised rank error of about 0.2%.
_KLL_SIZE = 1600


def customer_sketches(placed: DataFrame) -> DataFrame:
    """Return the ``order_count`` and an HLL ``sketch`` of distinct customers per ``order_date``."""
    valid_orders = placed.dropna(subset=["customerId", "timestamp"])
    # Hash the IDs first because the sketch ignores empty strings.
    return valid_orders.groupBy(utc_date("timestamp").alias("order_date")).agg(
        count("*").alias("order_count"),
        hll_sketch_agg(xxhash64("customerId"), _HLL_BITS).alias("sketch"),
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct customers for each date."""
    window_ends = array(*(date_add("order_date", offset) for offset in range(7)))
    weekly = (
        sketches.withColumn("order_date", explode(window_ends))
        .groupBy("order_date")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_customers"))
    )
    cumulative_sketch = running_aggregate("sketch", hll_union_agg, hll_union)
    daily = with_window_columns(sketches, [], ["order_date"], so_far=cumulative_sketch)
    return daily.join(weekly, "order_date").select(
        "order_date",
        "order_count",
        hll_sketch_estimate("sketch").alias("daily_customers"),
        "weekly_customers",
        hll_sketch_estimate("so_far").alias("total_customers"),
    )


def delivery_sketches(deliveries: DataFrame) -> DataFrame:
    """Return the ``delivery_count`` and a KLL ``sketch`` of delivery minutes per ``delivery_date``."""
    durations = deliveries.select(
        "timestamp", delivery_minutes().alias("minutes")
    ).dropna()
    return durations.groupBy(utc_date("timestamp").alias("delivery_date")).agg(
        count("*").alias("delivery_count"),
        kll_sketch_agg_double("minutes", _KLL_SIZE).alias("sketch"),
    )


def weekly_delivery_percentiles(sketches: DataFrame) -> DataFrame:
    """Return the exact delivery count and approximate percentiles of delivery minutes per week."""
    weekly = sketches.groupBy(
        truncate_to_week("delivery_date").alias("week_start")
    ).agg(
        F.sum("delivery_count").alias("delivery_count"),
        kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    percentiles = [
        kll_sketch_get_quantile_double("sketch", lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in (50, 90, 95)
    ]
    return weekly.select("week_start", "delivery_count", *percentiles)


@dataclass(frozen=True)
class DailySketches:
    """A table of daily sketches of a topic's events, keyed by the ``day`` column."""

    name: str
    topic: str
    day: str
    summarise: Callable[[DataFrame], DataFrame]

    def refresh(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        since: date | None,
    ) -> DataFrame:
        """Recompute sketches from ``since`` onwards and return the full table under ``store_dir``."""
        start = since and datetime.combine(since, time(), UTC)
        sketches = self.summarise(read_time_range(spark, data_dir, self.topic, start))
        spec = TableSpec(
            self.name, ", ".join(map(" ".join, sketches.dtypes)), (self.day,)
        )
        table = KeyedTable(spark, store_dir or new_work_dir(spark, "sketches"), spec)
        table.upsert(sketches)
        return table.read()


CUSTOMERS = DailySketches(
    "customer_sketches", catalog.PLACED, "order_date", customer_sketches
)
DELIVERY_MINUTES = DailySketches(
    "delivery_sketches", catalog.DELIVERIES, "delivery_date", delivery_sketches
)
