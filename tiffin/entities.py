"""From events to the things they describe.

Events repeat, arrive out of order and contradict each other. These are the rules by which all
jobs settle on one version of an order or a profile, whatever the order of the rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tiffin.functions.geo import is_valid_point
from tiffin.functions.times import clock_minutes
from tiffin.operators.ranking import max_row_per_group
from tiffin.operators.rows import union_by_name

MAX_WAIT_MINUTES = 24 * 60


def aggregate_per_order(*events: DataFrame) -> DataFrame:
    """One row per ``orderId``, with the smallest non-null value of every other column.

    Several kinds of events are stacked rather than joined, which takes one shuffle in all and
    reduces an order with many events before it.
    """
    stacked = union_by_name(events).filter(col("orderId").isNotNull())
    fields = [name for name in stacked.columns if name != "orderId"]
    return stacked.groupBy("orderId").agg(*(F.min(name).alias(name) for name in fields))


def get_latest_profiles(profiles: DataFrame, key: str, *fields: str) -> DataFrame:
    """``fields`` of each id's latest row, with the id named ``key``. Ties go to the greatest."""
    known = profiles.select(col("id").alias(key), "timestamp", *fields).dropna(
        subset=key
    )
    return max_row_per_group(known, [key], ["timestamp", *fields]).drop("timestamp")


def get_latest_non_null(profiles: DataFrame, key: str, field: str) -> DataFrame:
    """The latest non-null ``field`` of each id that has one."""
    return get_latest_profiles(profiles.filter(col(field).isNotNull()), key, field)


def get_latest_locations(profiles: DataFrame, key: str) -> DataFrame:
    """The latest usable ``location`` of each id that has one."""
    return get_latest_profiles(
        profiles.filter(is_valid_point("location")), key, "location"
    )


def get_restaurant_towns(restaurants: DataFrame) -> DataFrame:
    """The ``town`` of each ``restaurantId`` that has one."""
    return get_latest_non_null(restaurants, "restaurantId", "town")


def delivery_minutes(
    start: str = "timestamp", end: str = "actualDeliveryTime"
) -> Column:
    """The length of a ride: from a delivery event's own time, by default, to the hand-over."""
    return clock_minutes(start, end)


def valid_wait_or_null(minutes: Column) -> Column:
    """The minutes from placement to hand-over, or null if only a wrong clock explains them."""
    return when(minutes.between(0, MAX_WAIT_MINUTES), minutes)
