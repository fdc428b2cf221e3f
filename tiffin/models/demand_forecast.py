"""Hourly order demand forecasting per town.

The forecast is a town's volume for the weekday multiplied by the hour's share of daily orders. Both
are estimated from all of the town's orders since its first active day and blended with market-wide
seasonality, so small or new towns shrink toward the market while large towns keep their own pattern.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    timestamp_seconds,
    try_divide,
    when,
)

from tiffin.functions import named_struct
from tiffin.functions.times import DAY, HOUR, SECOND, elapsed, utc_hour, utc_weekday
from tiffin.operators.rows import replicate_rows
from tiffin.storage import materialize

# Weight of the market-wide prior, as an equivalent number of a town's own orders.
_MARKET_WEIGHT = 1000


def forecast_orders(
    hourly_orders: DataFrame,
    cutoff: datetime,
    history_days: int = 29,
    horizon_hours: int = 168,
) -> DataFrame:
    """Return ``predicted_orders`` per ``hour_start`` from ``cutoff`` for each town with history.

    ``hourly_orders`` has ``orders`` per ``town`` and ``hour_start``. Rows at or after ``cutoff``
    are ignored.
    """
    if history_days < 7:
        raise ValueError("the history must cover every day of the week")
    cutoff = cutoff.astimezone(UTC)
    start = cutoff - history_days * DAY
    hour = utc_hour("hour_start")
    weekday = utc_weekday("hour_start") - 1

    def sum_orders_by(bucket: Column, num_buckets: int) -> Column:
        counts = (
            when(bucket == n, col("orders")).otherwise(0) for n in range(num_buckets)
        )
        return array(*map(F.sum, counts))

    # Count each weekday's occurrences from each day of the history to the cutoff. Sunday is day 0.
    weekdays = [(start + n * HOUR).isoweekday() % 7 for n in range(history_days * 24)]
    day_count_lookup = [
        [weekdays[24 * day :].count(n) / 24 for n in range(7)]
        for day in range(history_days)
    ]
    first_day = floor(elapsed(lit(start), F.min("hour_start"), DAY)).cast("int")
    town_stats = materialize(
        hourly_orders.filter(
            (col("hour_start") >= start) & (col("hour_start") < cutoff)
        )
        .groupBy("town")
        .agg(
            F.sum("orders").alias("orders"),
            sum_orders_by(weekday, 7).alias("days"),
            sum_orders_by(hour, 24).alias("hours"),
            get(
                from_json(lit(str(day_count_lookup)), "array<array<double>>"), first_day
            ).alias("seen"),
        )
    )
    orders, day_totals, hour_totals, day_counts = map(
        col, ("orders", "days", "hours", "seen")
    )
    daily_avg = orders / sum(day_counts[n] for n in range(7))
    weekday_factors = [
        try_divide(F.sum(day_totals[n]), F.sum(daily_avg * day_counts[n]))
        for n in range(7)
    ]
    market_stats = town_stats.agg(
        named_struct(
            days=array(*(coalesce(factor, lit(1.0)) for factor in weekday_factors)),
            hours=array(*(F.sum(hour_totals[n]) / F.sum(orders) for n in range(24))),
        )
    )

    def blend_with_prior(estimate: Column, prior: Column) -> Column:
        weight = orders / (orders + _MARKET_WEIGHT)
        return weight * coalesce(estimate, prior) + (1 - weight) * prior

    level = orders / sum(day_counts[n] * col("market.days")[n] for n in range(7))
    weekday_avg = try_divide(get(day_totals, weekday), get(day_counts, weekday))
    daily_forecast = blend_with_prior(weekday_avg, level * get("market.days", weekday))
    hour_share = blend_with_prior(
        get(hour_totals, hour) / orders, get("market.hours", hour)
    )
    hour_start = timestamp_seconds(
        int(cutoff.timestamp()) + col("ahead") * (HOUR // SECOND)
    )
    return (
        replicate_rows(
            town_stats.withColumn("market", market_stats.scalar()),
            "ahead",
            lit(horizon_hours),
        )
        .withColumn("hour_start", hour_start)
        .select(
            "town",
            "hour_start",
            (daily_forecast * hour_share).alias("predicted_orders"),
        )
    )
