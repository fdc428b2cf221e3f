"""Skew-tolerant window functions: running totals, lags and leads over groups of any size.

A window function processes a whole group in one task. ``with_window_columns`` samples the input to
detect oversized groups and range-partitions them into slices. The window then runs within each
slice, and its result is combined with a value carried over from the group's other slices. There
are at most about four slices per shuffle partition, which bounds the broadcast size. If no group
is oversized, a regular window is used.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from tiffin.functions import ColumnOrName, as_column
from tiffin.operators.joins import lookup_join
from tiffin.operators.rows import union_by_name
from tiffin.session import shuffle_partitions
from tiffin.storage import materialize_as_table

# Session config key for the row count below which a group is not worth splitting.
MIN_SLICE_ROWS = "spark.tiffin.minSliceRows"

_SLICE_COLUMN = "_slice"
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation split into three phases so that it can be evaluated per slice.

    ``summarise`` computes a slice's partial aggregate, given the rows' sort key. ``carry`` combines
    the partial aggregates over a window of the group's slices. ``finish`` computes each row's
    result from the carried value (null if there is none) and a window over the slice's rows.
    """

    summarise: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_aggregate(
    value: ColumnOrName,
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
) -> WindowCalculation:
    """Apply ``aggregate`` up to and including the current row; ``combine`` merges partial results."""

    def carry(partial: Column, slices: WindowSpec) -> Column:
        preceding = slices.rowsBetween(*_PRECEDING_FRAME)
        return when(
            count(partial).over(preceding) > 0, aggregate(partial).over(preceding)
        )

    def finish(carried: Column, rows: WindowSpec) -> Column:
        local_result = aggregate(value).over(rows.rowsBetween(*_CUMULATIVE_FRAME))
        return coalesce(combine(carried, local_result), carried, local_result)

    return WindowCalculation(lambda position: aggregate(value), carry, finish)


def running_sum(value: ColumnOrName) -> WindowCalculation:
    """Sum ``value`` up to and including the current row."""
    return running_aggregate(value, F.sum, operator.add)


def group_sum(value: ColumnOrName) -> WindowCalculation:
    """Sum ``value`` over the current row's entire group."""
    return WindowCalculation(
        lambda position: F.sum(value),
        lambda slice_sum, slices: F.sum(slice_sum).over(
            slices.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda carried, rows: coalesce(
            carried, F.sum(value).over(rows.rowsBetween(*_UNBOUNDED_FRAME))
        ),
    )


def max_before(value: ColumnOrName) -> WindowCalculation:
    """Compute the maximum over all preceding rows, excluding the current row."""
    return WindowCalculation(
        lambda position: F.max(value),
        lambda slice_max, slices: F.max(slice_max).over(
            slices.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carried, rows: greatest(
            carried, F.max(value).over(rows.rowsBetween(*_PRECEDING_FRAME))
        ),
    )


def lag(value: ColumnOrName) -> WindowCalculation:
    """Get the previous row's value, or null for the first row of a group."""
    value_struct = struct(as_column(value).alias("value"))
    return WindowCalculation(
        lambda position: max_by(value_struct, position),
        lambda last, slices: F.lag(last).over(slices),
        lambda carried, rows: coalesce(F.lag(value_struct).over(rows), carried)[
            "value"
        ],
    )


def lead(value: ColumnOrName) -> WindowCalculation:
    """Get the next row's value, or null for the last row of a group."""
    value_struct = struct(as_column(value).alias("value"))
    return WindowCalculation(
        lambda position: min_by(value_struct, position),
        lambda first, slices: F.lead(first).over(slices),
        lambda carried, rows: coalesce(F.lead(value_struct).over(rows), carried)[
            "value"
        ],
    )


def forward_fill(value: ColumnOrName) -> WindowCalculation:
    """Get the last non-null value up to and including the current row."""
    return WindowCalculation(
        lambda position: max_by(value, when(as_column(value).isNotNull(), position)),
        lambda last, slices: F.last(last, ignorenulls=True).over(
            slices.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carried, rows: coalesce(
            F.last(value, ignorenulls=True).over(rows.rowsBetween(*_CUMULATIVE_FRAME)),
            carried,
        ),
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **calculations: WindowCalculation
) -> DataFrame:
    """Add a column per calculation, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within a group: tied rows cannot be split across slices.
    """
    if not keys:
        single_group = df.withColumn("_all", lit(True))
        return with_window_columns(
            single_group, ["_all"], order_by, **calculations
        ).drop("_all")
    rows = materialize_as_table(df, "ordered")
    position = struct(*order_by)
    boundaries = _compute_slice_boundaries(rows, keys, position)
    if boundaries is None:
        window = Window.partitionBy(*keys)
        carried = dict.fromkeys(calculations, lit(None))
    else:
        window = Window.partitionBy(*keys, _SLICE_COLUMN)
        carried = {name: col(name) for name in calculations}
        carries = _compute_slice_carries(
            boundaries.slice(rows, "inner"), keys, position, calculations
        )
        rows = lookup_join(
            boundaries.slice(rows, "left"), broadcast(carries), [*keys, _SLICE_COLUMN]
        )
    result_columns = [
        calculation.finish(carried[name], window.orderBy(*order_by)).alias(name)
        for name, calculation in calculations.items()
    ]
    return rows.select(*df.columns, *result_columns)


@dataclass(frozen=True)
class _SliceBoundaries:
    """The sorted upper bounds of the slices in each oversized group."""

    table: DataFrame
    longest: int
    keys: Sequence[str]
    position: Column

    def slice(self, rows: DataFrame, how: str) -> DataFrame:
        """Add each row's slice index: the number of boundaries before it, found by binary search.

        Do not filter on the slice index. Spark would push the predicate down through every step
        of the search, doubling the expression size each time.
        """
        rows = lookup_join(rows, broadcast(self.table), self.keys, how).withColumn(
            _SLICE_COLUMN, lit(0)
        )
        for power in reversed(range(self.longest.bit_length())):
            is_past_boundary = (
                get("_cuts", col(_SLICE_COLUMN) + (2**power - 1)) < self.position
            )
            rows = rows.withColumn(
                _SLICE_COLUMN,
                col(_SLICE_COLUMN) + when(is_past_boundary, 2**power).otherwise(0),
            )
        return rows.drop("_cuts")


def _compute_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], position: Column
) -> _SliceBoundaries | None:
    """Sample slice boundaries for oversized groups, or return None if there are no such groups."""
    spark, row_count = rows.sparkSession, rows.count()
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS, "20000"))
    slice_rows = max(
        row_count / (shuffle_partitions(spark) * _SLICES_PER_TASK), min_slice_rows
    )
    if row_count <= slice_rows:
        return None
    sample = rows.sample(min(_SAMPLES_PER_SLICE / slice_rows, 1.0), seed=0)
    upper_bounds = F.filter(
        sort_array("sampled"), lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0
    )
    # The choice of boundaries does not affect the result, but every task must see the same ones.
    boundaries_df = materialize_as_table(
        sample.groupBy(*keys)
        .agg(collect_list(position).alias("sampled"))
        .filter(size("sampled") > _SAMPLES_PER_SLICE)
        .select(*keys, upper_bounds.alias("_cuts")),
        "cuts",
    )
    max_boundary_count = boundaries_df.agg(F.max(size("_cuts"))).first()[0]
    return (
        _SliceBoundaries(boundaries_df, max_boundary_count, keys, position)
        if max_boundary_count
        else None
    )


def _compute_slice_carries(
    sliced_df: DataFrame,
    keys: Sequence[str],
    position: Column,
    calculations: dict[str, WindowCalculation],
) -> DataFrame:
    """Compute the values carried into each slice from its group's partial aggregates."""
    partials = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
        *(
            calculation.summarise(position).alias(name)
            for name, calculation in calculations.items()
        )
    )
    slices = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    return partials.withColumns(
        {
            name: calculation.carry(col(name), slices)
            for name, calculation in calculations.items()
        }
    )


def as_of_join(
    facts: DataFrame,
    changes: DataFrame,
    key: str,
    time: str,
    value: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Join each fact to the ``value`` of its key's latest change at or before its ``time``.

    ``changes`` must have one row per key and time. ``tiebreakers`` must distinguish facts with the
    same key and time. The inputs are unioned and forward-filled to avoid a many-to-many join.
    """
    timeline = union_by_name(
        [
            changes.select(
                key, time, col(value).alias("_change"), lit(False).alias("_is_fact")
            ),
            facts.withColumn("_is_fact", lit(True)),
        ]
    )
    filled = with_window_columns(
        timeline,
        [key],
        [time, "_is_fact", *tiebreakers],
        **{value: forward_fill("_change")}
    )
    return filled.filter("_is_fact").select(*facts.columns, value)
