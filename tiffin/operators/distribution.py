"""Summary statistics, histograms, kernel density estimates and correlations for plotting."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    exp,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    log2,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from tiffin.functions import named_struct
from tiffin.functions.measures import finite, pearson, sample_stddev
from tiffin.operators import quantiles
from tiffin.operators.joins import lookup_join
from tiffin.operators.rows import create_literal_df, replicate_rows, union_by_name
from tiffin.session import shuffle_partitions
from tiffin.storage import materialize

SUMMARY_STATISTICS = (
    "value_count",
    "mean",
    "stddev",
    "minimum",
    "p25",
    "p50",
    "p75",
    "maximum",
)
CURVE_POINTS = 200

# A Gaussian kernel underflows to 0 in double precision this many bandwidths from its centre.
_KERNEL_RADIUS = 39
# Binning values at 1/64 of a bandwidth changes the density by less than 0.2% of its peak.
_CELLS_PER_BANDWIDTH = 64
_DENSITY_EPSILON = 1e-12
_BINS_PER_BLOCK = 65_536


class Distribution:
    """The distribution of a numeric value per group, such as per measure or hour of day.

    The input is scanned once. The summary, histogram and density are computed from the distinct
    value counts and one row of statistics per group. The statistics are broadcast, so ``key`` must
    have a low, bounded cardinality.
    """

    def __init__(self, df: DataFrame, key: str, value: Column):
        self._key = key
        ranked = quantiles.rank_values(df, [key], finite(value))
        iqr = quantiles.interpolated_percentile(
            0.75
        ) - quantiles.interpolated_percentile(0.25)
        self._values = ranked.select(key, "value", "weight").filter(
            col("value").isNotNull()
        )
        self._figures = materialize(
            ranked.groupBy(key).agg(
                quantiles.value_count().alias("value_count"),
                *quantiles.summary_columns(),
                iqr.alias("iqr"),
            )
        )

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str]) -> "Distribution":
        """Build the distributions of several columns, keyed by ``measure``."""
        all_measures = create_literal_df(
            df.sparkSession, ["measure"], [[name] for name in columns]
        )
        return cls(
            union_by_name([unpivot_measures(df, columns), all_measures]),
            "measure",
            col("value"),
        )

    def summary(self) -> DataFrame:
        """Return each group's count, mean, sample stddev, min, max and exact quartiles."""
        return self._figures.select(self._key, *SUMMARY_STATISTICS)

    def histogram(self, bins: int | None = None) -> DataFrame:
        """Count values in equal-width bins from each group's min to max, including empty bins.

        If ``bins`` is omitted, each group uses the larger of the Sturges and Freedman-Diaconis
        bin counts. A constant group has one bin.
        """
        if bins is not None and bins < 1:
            raise ValueError("a histogram needs at least one bin")
        low = col("minimum")
        high = col("maximum")
        bin_count = col("bins")
        target_bins = _suggested_bin_count() if bins is None else lit(bins)
        group_params = self._figures.filter(col("value_count") > 0).select(
            self._key,
            low,
            high,
            when(low < high, target_bins).otherwise(1).alias("bins"),
        )
        binned = self._with(group_params).withColumn(
            "bin", bin_index(col("value"), low, high, bin_count)
        )
        blocks = replicate_rows(group_params, "bin", ceil(bin_count / _BINS_PER_BLOCK))
        block_starts = blocks.withColumns(
            {"bin": col("bin") * _BINS_PER_BLOCK, "weight": lit(0)}
        )
        by_bin = union_by_name([binned, block_starts]).groupBy(
            *group_params.columns, col("bin").alias("counted")
        )
        # An extreme outlier can produce a huge number of empty bins. To avoid shuffling them,
        # partition the range into blocks, then fill the gaps between counted bins in each block.
        block_window = Window.partitionBy(self._key, "block").orderBy("counted")
        next_bin = lead("counted").over(block_window)
        end = least(next_bin, (col("block") + 1) * _BINS_PER_BLOCK, bin_count)
        width = (high - low) / bin_count
        return (
            by_bin.agg(F.sum("weight").alias("weight"))
            .withColumn("block", floor(col("counted") / _BINS_PER_BLOCK))
            .repartition(
                shuffle_partitions(group_params.sparkSession), self._key, "block"
            )
            .withColumn("end", end)
            .withColumn("bin", explode(sequence("counted", col("end") - 1)))
            .withColumn("value_count", expr("if(bin = counted, weight, 0)"))
            .select(
                self._key,
                "bin",
                (low + col("bin") * width).alias("bin_start"),
                (low + (col("bin") + 1) * width).alias("bin_end"),
                "value_count",
            )
        )

    def density(self, points: int = CURVE_POINTS, exact: bool = True) -> DataFrame:
        """Evaluate the Gaussian kernel density estimate at evenly spaced points from min to max.

        The bandwidth follows Scott's rule; constant groups are omitted. With ``exact=False``,
        nearby values are binned first, which keeps the error within 1% of the peak density and
        makes the cost independent of the number of distinct values.
        """
        if points < 2:
            raise ValueError("a curve needs at least two points")
        group_params = self._figures.filter(col("minimum") < col("maximum")).select(
            self._key,
            "value_count",
            col("minimum").alias("lo"),
            col("maximum").alias("hi"),
            (col("stddev") * F.pow("value_count", -0.2)).alias("bandwidth"),
        )
        value = col("value")
        weight = col("weight")
        point_no = col("point_no")
        low, bandwidth = col("lo"), col("bandwidth")
        values = self._with(group_params)
        if not exact:
            cell = floor((value - low) / bandwidth * _CELLS_PER_BANDWIDTH)
            values = values.groupBy(*group_params.columns, cell.alias("cell")).agg(
                (F.sum(value * weight) / F.sum(weight)).alias("value"),
                F.sum(weight).alias("weight"),
            )

        step = (col("hi") - low) / (points - 1)
        x = low + point_no * step
        first_point = floor(
            greatest((value - _KERNEL_RADIUS * bandwidth - low) / step, lit(0))
        )
        last_point = ceil(
            least((value + _KERNEL_RADIUS * bandwidth - low) / step, lit(points - 1))
        )
        z = (x - value) / bandwidth
        kernels = values.withColumn(
            "point_no", explode(sequence(first_point, last_point))
        ).withColumn("height", weight * exp(-z * z / 2))
        density = col("height") / (col("value_count") * bandwidth * math.sqrt(math.tau))
        return (
            union_by_name(
                [kernels, replicate_rows(group_params, "point_no", lit(points))]
            )
            .groupBy(*group_params.columns, "point_no")
            .agg(F.sum("height").alias("height"))
            .select(
                self._key,
                point_no.cast("int"),
                x.alias("x"),
                "lo",
                "hi",
                "bandwidth",
                when(density >= _DENSITY_EPSILON, density)
                .otherwise(0.0)
                .alias("density"),
            )
        )

    def _with(self, group_params: DataFrame) -> DataFrame:
        return lookup_join(self._values, broadcast(group_params), self._key, "inner")


def bin_index(value: Column, low: Column, high: Column, bins: Column) -> Column:
    """Return the zero-based index of a value's equal-width bin. The last bin includes ``high``."""
    index = least(floor((value - low) * bins / (high - low)), bins - 1)
    return when(low < high, index).otherwise(0)


def _suggested_bin_count() -> Column:
    count = col("value_count")
    value_range = col("maximum") - col("minimum")
    sturges = log2(count) + 1
    freedman_diaconis = try_divide(value_range * F.pow(count, 1 / 3), 2 * col("iqr"))
    return ceil(greatest(sturges, freedman_diaconis))


def unpivot_measures(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``measure`` and ``value`` rows, keeping only finite values."""
    finite_df = df.select(*id_columns, *(finite(name).alias(name) for name in columns))
    return finite_df.unpivot(
        list(id_columns), list(columns), "measure", "value"
    ).dropna(subset="value")


def approximate_summary(
    df: DataFrame, columns: Sequence[str], accuracy: int = 40_000
) -> DataFrame:
    """Compute summary statistics for each column in a single pass, one row per ``measure``.

    Only the quartiles are approximate: each is an input value with a relative rank error of at
    most about ``1 / accuracy``.
    """

    def build_summary_struct(name: str) -> Column:
        quartiles = percentile_approx(name, [0.25, 0.5, 0.75], accuracy)
        stats = (
            F.count(name),
            avg(name),
            sample_stddev(name),
            F.min(name),
            quartiles[0],
            quartiles[1],
            quartiles[2],
            F.max(name),
        )
        return named_struct(measure=name, **dict(zip(SUMMARY_STATISTICS, stats)))

    finite_df = df.select(*(finite(name).alias(name) for name in columns))
    return finite_df.agg(
        array(*map(build_summary_struct, columns)).alias("rows")
    ).select(inline("rows"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every pair (``x``, ``y``) of ``columns`` in a single pass."""
    correlations = {
        frozenset(pair): pearson(*pair)
        for pair in combinations_with_replacement(columns, 2)
    }
    cells = [
        named_struct(x=x, y=y, r=correlations[frozenset((x, y))])
        for x in columns
        for y in columns
    ]
    return df.agg(array(*cells).alias("cells")).select(inline("cells"))
