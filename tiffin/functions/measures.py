"""Numeric column helpers and aggregates that handle degenerate groups safely."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    covar_pop,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from tiffin.functions import ColumnOrName, as_column

# A correlation this close to zero is floating-point noise.
_CORRELATION_EPSILON = 1e-9


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a number is finite. Spark orders NaN above infinity, so one test covers both."""
    return F.abs(as_column(number).cast("double")) < math.inf


def finite(number: ColumnOrName) -> Column:
    """Cast a number to double, returning null if it is NaN or infinite."""
    return when(is_finite(number), as_column(number).cast("double"))


def clamp(number: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a number between ``low`` and ``high``, preserving nulls."""
    number = as_column(number)
    return when(number < low, low).when(number > high, high).otherwise(number)


def sum_amounts(amount: ColumnOrName) -> Column:
    """Sum a group's finite amounts and round to two decimals. Returns 0 if there are none."""
    return F.round(coalesce(F.sum(finite(amount)), lit(0.0)), 2)


def sample_stddev(number: ColumnOrName) -> Column:
    """Compute a group's sample standard deviation, exactly 0 for two or more identical values."""
    is_constant = (count(number) > 1) & (F.min(number) == F.max(number))
    return when(is_constant, 0.0).otherwise(stddev_samp(number))


def pair_count(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Count the rows in a group where both values are finite."""
    return count_if(is_finite(x) & is_finite(y))


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation over the rows in a group where both values are finite.

    Returns null if either column is constant in those rows, where Spark's ``corr`` would fail in
    ANSI mode.
    """
    both_finite = is_finite(x) & is_finite(y)
    x, y = (when(both_finite, as_column(number).cast("double")) for number in (x, y))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = when(has_variance, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))))
    return when(F.abs(r) <= _CORRELATION_EPSILON, 0.0).otherwise(clamp(r, -1.0, 1.0))
