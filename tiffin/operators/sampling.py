"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tiffin.operators.joins import lookup_join
from tiffin.operators.ranking import top_k


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, keeping all rows of smaller groups.

    ``weight`` is the number of input rows each sampled row represents. The sample depends on row
    contents and the seed, not on order or partitioning, so it is stable across retries and reruns.

    Each row is assigned an exponentially distributed arrival time, and the earliest are selected.
    For duplicate rows, only the first ``size`` arrivals can be selected, so these are generated
    directly: with m copies remaining, the next interarrival time is an exponential variate
    divided by m.
    """

    def draw_interarrival_time(arrival_index: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(lit(seed), arrival_index, *df.columns), 11
        )
        return -log((hash_bits + 1) / 2.0**53) / (col("_copies") - arrival_index + 1)

    arrivals = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_arrival", explode(sequence(lit(1), least("_copies", lit(size)))))
        .withColumn(
            "_time",
            aggregate(
                sequence(lit(1), "_arrival"),
                lit(0.0),
                lambda acc, i: acc + draw_interarrival_time(i),
            ),
        )
    )
    row_count = count("*")
    weights = df.groupBy(*keys).agg(
        (row_count / least(row_count, lit(size))).alias("weight")
    )
    sampled = top_k(arrivals, keys, ["_time", *df.columns], size).select(*df.columns)
    return lookup_join(sampled, weights, keys, "inner")
