"""Order lifecycle, demand and revenue jobs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    struct,
    substring_index,
    try_divide,
    when,
)

from tiffin import catalog
from tiffin.entities import aggregate_per_order
from tiffin.functions.measures import finite, is_finite, sum_amounts
from tiffin.functions.text import normalize_payment_method
from tiffin.functions.times import (
    MINUTE,
    SECOND,
    elapsed,
    utc_date,
    utc_hour,
    utc_weekday,
)
from tiffin.operators import quantiles
from tiffin.operators.decoding import decode
from tiffin.operators.joins import lookup_join
from tiffin.operators.ordered import lag, with_window_columns
from tiffin.operators.rows import create_literal_df, union_by_name
from tiffin.sources.tables import read_events, read_log
from tiffin.storage import materialize, new_work_dir

_FUNNEL_STAGES = (
    catalog.PLACED,
    catalog.PREPARATIONS,
    catalog.ORDER_READY,
    catalog.PICKUPS,
    catalog.DELIVERIES,
)
# Tukey's fences lie this many interquartile ranges outside the quartiles.
_IQR_MULTIPLIER = 1.5


def order_lifecycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a fact table with one row per order, holding its milestones and its outcome.

    The table is written to ``output``, which must not exist yet, or to a work directory by default.
    """

    def read_milestone(topic: str, field: str, alias: str) -> DataFrame:
        return read_events(spark, data_dir, topic).select(
            "orderId", col(field).alias(alias)
        )

    placed = read_events(spark, data_dir, catalog.PLACED).select(
        "orderId",
        "restaurantId",
        "customerId",
        finite("totalAmount").alias("totalAmount"),
        col("timestamp").alias("placed_at"),
    )
    reviews = read_events(spark, data_dir, catalog.REVIEWS)
    orders = aggregate_per_order(
        placed,
        read_milestone(catalog.PICKUPS, "pickupTime", "picked_up_at"),
        read_milestone(catalog.DELIVERIES, "actualDeliveryTime", "delivered_at"),
        read_milestone(catalog.CANCELLATIONS, "cancellationTime", "cancelled_at"),
        reviews.select(
            "orderId", finite("overallRating").cast("float").alias("overallRating")
        ),
    )
    outcomes = [
        when(col(f"{outcome}_at").isNotNull(), outcome)
        for outcome in ("delivered", "cancelled", "picked_up", "placed")
    ]
    facts = orders.withColumn("outcome", coalesce(*outcomes, lit("unknown")))
    output = output or new_work_dir(spark, "order_lifecycle")
    facts.write.parquet(output)
    return spark.read.schema(facts.schema).parquet(output)


def _read_stage_events(
    spark: SparkSession, data_dir: str, topics: tuple[str, ...]
) -> DataFrame:
    """Read ``orderId``, ``topic`` and ``time`` from the log.

    For deliveries, ``time`` is the actual delivery time rather than the event timestamp.
    """
    fields = ["orderId", "timestamp", "actualDeliveryTime"]
    is_delivery = col("topic") == catalog.DELIVERIES
    time = when(is_delivery, col("actualDeliveryTime")).otherwise(col("timestamp"))
    events = decode(read_log(spark, data_dir), topics, fields, ["topic"])
    return events.select("orderId", "topic", time.alias("time")).dropna()


def order_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts and durations for each funnel stage from placement to delivery.

    An order reaches a stage if it has timestamps for that stage and all earlier ones, in
    chronological order.
    """
    stage_times = [col(topic) for topic in _FUNNEL_STAGES]
    orders = (
        _read_stage_events(spark, data_dir, _FUNNEL_STAGES)
        .groupBy("orderId")
        .agg(
            *(
                F.min(when(col("topic") == topic, col("time"))).alias(topic)
                for topic in _FUNNEL_STAGES
            )
        )
    )
    reached = stage_times[0].isNotNull()
    steps = [when(reached, struct(lit(None).cast("double").alias("minutes")))]
    for start, end in zip(stage_times, stage_times[1:]):
        reached &= start <= end
        steps.append(
            when(reached, struct(elapsed(start, end, MINUTE).alias("minutes")))
        )
    completed_steps = orders.select(
        posexplode(array(*steps)).alias("index", "step")
    ).dropna()
    all_stages = create_literal_df(
        spark, ["index"], [[index] for index in range(len(_FUNNEL_STAGES))]
    )
    ranked = quantiles.rank_values(
        union_by_name([completed_steps, all_stages]),
        ["index"],
        "step.minutes",
        orders=count("step"),
    )
    stages = materialize(
        ranked.groupBy("index").agg(
            F.sum("orders").alias("order_count"),
            quantiles.percentile(0.5).alias("p50_minutes"),
            quantiles.percentile(0.9).alias("p90_minutes"),
        )
    )
    return stages.select(
        (col("index") + 1).alias("stage_no"),
        get(lit(list(_FUNNEL_STAGES)), "index").alias("topic"),
        "order_count",
        try_divide("order_count", stages.agg(F.max("order_count")).scalar()).alias(
            "share"
        ),
        "p50_minutes",
        "p90_minutes",
    )


def order_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize consecutive event transitions to expose skipped, repeated and reversed stages."""
    topics = (*_FUNNEL_STAGES, catalog.ASSIGNMENTS, catalog.CANCELLATIONS)
    events = _read_stage_events(spark, data_dir, topics).distinct()
    group_keys = ["from_topic", "to_topic"]
    transitions = (
        with_window_columns(
            events, ["orderId"], ["time", "topic"], before=lag(struct("topic", "time"))
        )
        .dropna(subset="before")
        .select(
            "orderId",
            col("before.topic").alias("from_topic"),
            col("topic").alias("to_topic"),
            elapsed("before.time", "time", SECOND).alias("seconds"),
        )
    )
    durations = (
        quantiles.rank_values(transitions, group_keys, "seconds")
        .groupBy(*group_keys)
        .agg(
            quantiles.value_count().alias("transition_count"),
            quantiles.percentile(0.5).alias("median_seconds"),
        )
    )
    order_counts = transitions.groupBy(*group_keys).agg(
        count_distinct("orderId").alias("order_count")
    )
    outgoing_count = F.sum("transition_count").over(Window.partitionBy("from_topic"))
    return durations.join(order_counts, group_keys).select(
        *group_keys,
        "transition_count",
        "order_count",
        (col("transition_count") / outgoing_count).alias("share"),
        "median_seconds",
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, customers and revenue by day, month, year and overall, per payment method.

    A null ``payment`` marks the total across all methods.
    """
    daily = read_events(spark, data_dir, catalog.PLACED).groupBy(
        utc_date("timestamp").cast("string").alias("date"),
        normalize_payment_method("paymentMethod").alias("method"),
        "customerId",
    )
    periods = [substring_index("date", "-", parts) for parts in (3, 2, 1)]
    return (
        daily.agg(
            count("*").alias("orders"), F.sum(finite("totalAmount")).alias("amount")
        )
        # Each (customer, date, method) row explodes into eight rollup groups. Partitioning by
        # customer first lets the distinct count deduplicate without shuffling all eight copies.
        .repartition("customerId")
        .withColumn("period", explode(array(*periods, lit("all"))))
        .dropna(subset="period")
        .withColumn("payment", explode(array("method", lit(None))))
        .groupBy("period", "payment")
        .agg(
            F.sum("orders").alias("order_count"),
            count_distinct("customerId").alias("customer_count"),
            sum_amounts("amount").alias("revenue"),
        )
    )


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand for all 168 hours of the week, for shift planning. Weekday 1 is Sunday."""
    group_keys = ["weekday", "hour"]
    orders = (
        read_events(spark, data_dir, catalog.PLACED)
        .dropna(subset="timestamp")
        .withColumns(
            {"weekday": utc_weekday("timestamp"), "hour": utc_hour("timestamp")}
        )
    )
    totals = orders.groupBy(*group_keys).agg(
        count("*").alias("order_count"),
        count_distinct("customerId").alias("customer_count"),
        avg(finite("totalAmount")).alias("mean_amount"),
    )
    counts_by_date = orders.groupBy(
        *group_keys, utc_date("timestamp").alias("date")
    ).agg(count("*").alias("peak_count"))
    hour_of_week = col("id").cast("int")
    all_hours = spark.range(0, 7 * 24, 1, 1).select(
        (floor(hour_of_week / 24) + 1).cast("int").alias("weekday"),
        pmod(hour_of_week, 24).alias("hour"),
    )

    def max_or_zero(name: str) -> Column:
        return coalesce(F.max(name), lit(0)).alias(name)

    return (
        union_by_name([totals, counts_by_date, all_hours])
        .groupBy(*group_keys)
        .agg(
            *map(max_or_zero, ("order_count", "customer_count", "peak_count")),
            F.max("mean_amount").alias("mean_amount"),
        )
    )


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount is an outlier for their restaurant, using Tukey's fences."""
    amount = col("totalAmount")
    q1 = col("q1")
    q3 = col("q3")
    orders = (
        read_events(spark, data_dir, catalog.PLACED)
        .filter(col("restaurantId").isNotNull() & is_finite(amount))
        .select("orderId", "restaurantId", amount)
    )
    quartiles = (
        quantiles.rank_values(orders, ["restaurantId"], amount)
        .groupBy("restaurantId")
        .agg(
            quantiles.percentile(0.25).alias("q1"),
            quantiles.percentile(0.75).alias("q3"),
        )
    )
    margin = _IQR_MULTIPLIER * (q3 - q1)
    side = when(amount < q1 - margin, "low").when(amount > q3 + margin, "high")
    flagged = lookup_join(orders, quartiles, "restaurantId", "inner").withColumn(
        "side", side
    )
    return flagged.dropna(subset="side")
