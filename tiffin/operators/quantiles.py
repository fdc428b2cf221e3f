"""Exact percentiles for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Instead,
``rank_values`` counts and ranks the distinct values across the cluster, and the other functions
are regular aggregates over its result::

    rank_values(orders, ["town"], "amount").groupBy("town").agg(mean(), percentile(0.9))
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, lit, sqrt, when

from tiffin.functions import ColumnOrName, as_column
from tiffin.operators.ordered import group_sum, running_sum, with_window_columns


def rank_values(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, **partial_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its row count (``weight``) and rank.

    Null values are kept but not ranked. ``partial_aggs`` are additional aggregates computed per
    distinct value, so callers can derive other metrics in the same pass.
    """
    value_counts = df.groupBy(*keys, as_column(value).alias("value")).agg(
        count("*").alias("weight"),
        *(column.alias(name) for name, column in partial_aggs.items()),
    )
    return with_window_columns(
        value_counts,
        keys,
        ["value"],
        last_rank=running_sum(_non_null_weight()),
        group_size=group_sum(_non_null_weight()),
        group_total=group_sum(col("value") * col("weight")),
    )


def _non_null_weight() -> Column:
    return when(col("value").isNotNull(), col("weight"))


def row_count() -> Column:
    """Count all rows, including those with a null value."""
    return coalesce(F.sum("weight"), lit(0))


def value_count() -> Column:
    """Count the rows with a non-null value."""
    return coalesce(F.sum(_non_null_weight()), lit(0))


def mean() -> Column:
    """Return the mean of the non-null values."""
    return F.max(col("group_total") / col("group_size"))


def stddev() -> Column:
    """Return the sample standard deviation: null for n < 2, exactly 0 if all values are equal."""
    deviation = col("value") - col("group_total") / col("group_size")
    has_variance = F.min("value") < F.max("value")
    sum_of_squares = when(
        has_variance, F.sum(col("weight") * deviation * deviation)
    ).otherwise(0.0)
    return when(value_count() > 1, sqrt(sum_of_squares / (value_count() - 1)))


def percentile(p: float) -> Column:
    """Return the nearest-rank percentile: the value at ascending rank ``ceil(p * n)`` out of n."""
    # Use integer arithmetic: in floating point, a product such as 0.07 * 100 is slightly above 7.
    fraction = Fraction(p).limit_denominator(10_000)
    reaches_rank = (
        col("last_rank") * fraction.denominator
        >= col("group_size") * fraction.numerator
    )
    return F.min(when(reaches_rank, col("value")))


def interpolated_percentile(p: float) -> Column:
    """Return the percentile using linear interpolation between the two closest ranks."""
    rank = (col("group_size") - 1) * p + 1
    lower = F.min(when(col("last_rank") >= floor(rank), col("value")))
    upper = F.min(when(col("last_rank") >= ceil(rank), col("value")))
    return lower + (upper - lower) * F.max(rank - floor(rank))


def summary_columns() -> list[Column]:
    """Return aliased aggregates for the mean, standard deviation, min, max and quartiles."""
    return [
        mean().alias("mean"),
        stddev().alias("stddev"),
        F.min("value").alias("minimum"),
        percentile(0.25).alias("p25"),
        percentile(0.5).alias("p50"),
        percentile(0.75).alias("p75"),
        F.max("value").alias("maximum"),
    ]
