"""Exploratory reports on the landed tables, in full or as single sections with typed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from tiffin import catalog
from tiffin.entities import delivery_minutes
from tiffin.functions.measures import is_finite
from tiffin.functions.times import utc_hour
from tiffin.operators.distribution import Distribution, approximate_summary
from tiffin.operators.rows import union_by_name
from tiffin.operators.sampling import sample_per_group
from tiffin.reports import ColumnReport, DeliveryReport, OrderReport, ReviewReport
from tiffin.sources.tables import read_events


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order amounts, orders by hour of day and the top ten restaurants in one table."""
    return OrderReport.load(spark, data_dir).flat()


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery minutes and their mean by hour of day in one table."""
    return DeliveryReport.load(spark, data_dir).flat()


def review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three ratings and their correlations in one table."""
    return ReviewReport.load(spark, data_dir).flat()


def explore_any_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary, histogram and density curve of each numeric column in the landed tables.

    ``tiffin explore`` does the same for any directory and set of columns.
    """
    topics = (
        catalog.USERS,
        catalog.RESTAURANTS,
        catalog.COURIERS,
        catalog.MENU_ITEMS,
        catalog.PLACED,
        catalog.LOCATIONS,
        catalog.RESTAURANT_STATUS,
        catalog.REVIEWS,
    )

    def profile_table(topic: str) -> DataFrame:
        table = read_events(spark, data_dir, topic)
        numeric_columns = [
            field.name
            for field in table.schema
            if isinstance(field.dataType, NumericType)
        ]
        report = (
            ColumnReport(table, numeric_columns)
            .flat()
            .withColumnRenamed("measure", "column_name")
        )
        return report.select(lit(topic).alias("table_name"), "*")

    return union_by_name(map(profile_table, topics))


def order_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles of order amounts."""
    return OrderReport.load(spark, data_dir).summary()


def order_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of order amounts, with bin edges."""
    return OrderReport.load(spark, data_dir).histogram()


def order_amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density curve of order amounts, with the amount at each point."""
    return OrderReport.load(spark, data_dir).density()


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per hour of day, sorted by hour."""
    return OrderReport.load(spark, data_dir).by_hour()


def orders_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per restaurant."""
    return OrderReport.load(spark, data_dir).by_restaurant()


def top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten restaurants by order count, in descending order."""
    return OrderReport.load(spark, data_dir).top_restaurants()


def delivery_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles of delivery minutes."""
    return DeliveryReport.load(spark, data_dir).summary()


def delivery_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of delivery minutes, with bin edges."""
    return DeliveryReport.load(spark, data_dir).histogram()


def delivery_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density curve of delivery minutes, with the minutes at each point."""
    return DeliveryReport.load(spark, data_dir).density()


def delivery_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delivery minutes per hour of day, sorted by hour."""
    return DeliveryReport.load(spark, data_dir).by_hour()


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles of each rating."""
    return ReviewReport.load(spark, data_dir).summary()


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of each rating, with bin edges."""
    return ReviewReport.load(spark, data_dir).histogram()


def rating_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density curve of each rating, with the rating at each point."""
    return ReviewReport.load(spark, data_dir).density()


def rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the three ratings."""
    return ReviewReport.load(spark, data_dir).correlation()


def measure_summaries_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every measure in a single pass over each table, with approximate quartiles."""
    placed = read_events(spark, data_dir, catalog.PLACED)
    reviews = read_events(spark, data_dir, catalog.REVIEWS)
    deliveries = read_events(spark, data_dir, catalog.DELIVERIES)
    durations = deliveries.select(delivery_minutes().alias("delivery_minutes"))
    return union_by_name(
        [
            approximate_summary(placed, ["totalAmount", "deliveryCost"]),
            approximate_summary(
                reviews, [*catalog.RATING_COLUMNS, "orderTotal", "deliveryTime"]
            ),
            approximate_summary(durations, ["delivery_minutes"]),
        ]
    )


def delivery_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curve of delivery minutes per hour of day, for plotting."""
    deliveries = read_events(spark, data_dir, catalog.DELIVERIES)
    with_hour = deliveries.withColumn("hour", utc_hour("timestamp"))
    distribution = Distribution(with_hour, "hour", delivery_minutes())
    return distribution.density(exact=False).drop("x")


def sample_orders_for_plots(
    spark: SparkSession, data_dir: str, per_hour: int = 100
) -> DataFrame:
    """Return a deterministic, weighted sample of orders, stratified by hour of day."""
    orders = (
        read_events(spark, data_dir, catalog.PLACED)
        .filter(col("timestamp").isNotNull() & is_finite("totalAmount"))
        .select(
            utc_hour("timestamp").alias("hour"), "orderId", "timestamp", "totalAmount"
        )
    )
    return sample_per_group(orders, ["hour"], per_hour)
