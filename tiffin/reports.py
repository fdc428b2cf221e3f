"""Exploratory data analysis reports for orders, delivery times and reviews.

Each section is a small DataFrame that is ready to print or plot. Events are not deduplicated.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc, lit

from tiffin import catalog
from tiffin.entities import delivery_minutes
from tiffin.functions.times import utc_hour
from tiffin.operators.distribution import (
    CURVE_POINTS,
    SUMMARY_STATISTICS,
    Distribution,
    approximate_summary,
    correlation_matrix,
)
from tiffin.operators.rows import union_by_name
from tiffin.sources.tables import read_events

# Display labels for the summary statistics in a flattened report.
_SUMMARY_LABELS = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")


def to_report_section(
    df: DataFrame, section: str, label_col: str, value_col: str, *extra_cols: str
) -> DataFrame:
    """Project a DataFrame to ``extra_cols`` plus ``section``, ``label`` and ``value`` columns."""
    return df.select(
        *extra_cols,
        lit(section).alias("section"),
        col(label_col).cast("string").alias("label"),
        col(value_col).cast("double").alias("value"),
    )


class Report:
    """Base report with summary statistics, a histogram and a density curve for each measure."""

    topic: str
    measures: Sequence[str]

    def __init__(self, events: DataFrame):
        self.events = events

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> Self:
        """Build the report from its topic's full landed table under ``root``."""
        return cls(read_events(spark, root, cls.topic))

    @cached_property
    def _distribution(self) -> Distribution:
        return Distribution.of_columns(self.events, self.measures)

    def summary(self, exact: bool = True) -> DataFrame:
        """Return the count, mean, standard deviation, min, max and quartiles of each measure.

        If ``exact`` is false, quartiles are approximate and the summary runs in a single stage.
        """
        if exact:
            return self._distribution.summary()
        return approximate_summary(self.events, self.measures)

    def histogram(self, bins: int | None = None) -> DataFrame:
        """Return each measure's histogram. By default, the bin count is derived from the data."""
        return self._distribution.histogram(bins)

    def density(self, num_points: int = CURVE_POINTS) -> DataFrame:
        """Return each measure's smoothed probability density."""
        return self._distribution.density(num_points).select(
            "measure", "point_no", "x", "density"
        )

    def sections(self) -> dict[str, DataFrame]:
        """Return all sections by name, each sorted for display."""
        return {
            "summary": self.summary().orderBy("measure"),
            "histogram": self.histogram().orderBy("measure", "bin"),
            "density": self.density().orderBy("measure", "point_no"),
        }

    def flat(self) -> DataFrame:
        """Return the report in long format, with a ``value`` per ``section`` and ``label``."""
        stat_cols = [
            col(name).cast("double").alias(label)
            for name, label in zip(SUMMARY_STATISTICS, _SUMMARY_LABELS)
        ]
        wide_summary = self.summary().select("measure", *stat_cols)
        summary = wide_summary.unpivot("measure", None, "name", "value")
        return union_by_name(
            [
                to_report_section(summary, "summary", "name", "value", "measure"),
                to_report_section(
                    self.histogram(), "histogram", "bin", "value_count", "measure"
                ),
                to_report_section(
                    self.density(), "density", "point_no", "density", "measure"
                ),
            ]
        )


class ColumnReport(Report):
    """Distribution report for the given numeric columns of any DataFrame."""

    def __init__(self, events: DataFrame, columns: Sequence[str]):
        super().__init__(events)
        self.measures = columns


class OrderReport(Report):
    """Report on order amounts, hourly order volume and top restaurants."""

    topic = catalog.PLACED
    measures = ("totalAmount",)

    def hourly_counts(self) -> DataFrame:
        """Count orders per UTC hour of day across all dates. The result is unsorted."""
        grouped = self.events.groupBy(utc_hour("timestamp").alias("hour"))
        return grouped.agg(count("*").alias("order_count"))

    def by_hour(self) -> DataFrame:
        """Return the hourly counts sorted by hour, nulls last."""
        return self.hourly_counts().orderBy(asc_nulls_last("hour"))

    def by_restaurant(self) -> DataFrame:
        """Count orders per restaurant. Null restaurant IDs form their own group."""
        return self.events.groupBy("restaurantId").agg(count("*").alias("order_count"))

    def top_restaurants(self, limit: int = 10) -> DataFrame:
        """Return the top restaurants by descending order count, breaking ties by ascending ID."""
        sort_cols = desc("order_count"), asc_nulls_last("restaurantId")
        return self.by_restaurant().orderBy(*sort_cols).limit(limit)

    def sections(self) -> dict[str, DataFrame]:
        order_sections = {
            "by_hour": self.by_hour(),
            "top_restaurants": self.top_restaurants(),
        }
        return super().sections() | order_sections

    def flat(self) -> DataFrame:
        return union_by_name(
            [
                super().flat().drop("measure"),
                to_report_section(
                    self.hourly_counts(), "by_hour", "hour", "order_count"
                ),
                to_report_section(
                    self.top_restaurants(),
                    "top_restaurants",
                    "restaurantId",
                    "order_count",
                ),
            ]
        )


class DeliveryReport(Report):
    """Report on delivery time in minutes from ``start`` to ``end``, overall and by hour of day."""

    topic = catalog.DELIVERIES
    measures = ("delivery_time",)

    def __init__(
        self,
        events: DataFrame,
        start: str = "timestamp",
        end: str = "actualDeliveryTime",
    ):
        super().__init__(
            events.withColumn("delivery_time", delivery_minutes(start, end))
        )

    def hourly_means(self) -> DataFrame:
        """Average delivery minutes per UTC hour of day across all dates. The result is unsorted."""
        grouped = self.events.groupBy(utc_hour("timestamp").alias("hour"))
        return grouped.agg(avg("delivery_time").alias("mean_minutes"))

    def by_hour(self) -> DataFrame:
        """Return the hourly means sorted by hour, nulls last."""
        return self.hourly_means().orderBy(asc_nulls_last("hour"))

    def sections(self) -> dict[str, DataFrame]:
        return super().sections() | {"by_hour": self.by_hour()}

    def flat(self) -> DataFrame:
        hourly = to_report_section(
            self.hourly_means(), "by_hour", "hour", "mean_minutes"
        )
        return union_by_name([super().flat().drop("measure"), hourly])


class ReviewReport(Report):
    """Report on food, delivery and overall ratings and their correlations."""

    topic = catalog.REVIEWS
    measures = catalog.RATING_COLUMNS

    def correlation(self) -> DataFrame:
        """Return pairwise rating correlations, using reviews where both ratings are present."""
        return correlation_matrix(self.events, self.measures)

    def sections(self) -> dict[str, DataFrame]:
        return super().sections() | {"correlation": self.correlation()}

    def flat(self) -> DataFrame:
        matrix = self.correlation().withColumnRenamed("x", "measure")
        return union_by_name(
            [
                super().flat(),
                to_report_section(matrix, "correlation", "y", "r", "measure"),
            ]
        )


REPORTS = {"orders": OrderReport, "deliveries": DeliveryReport, "reviews": ReviewReport}
