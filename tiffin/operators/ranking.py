"""Top-k and min/max row selection per group. Both reduce each group before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct

from tiffin.functions import ColumnOrName


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, with a one-based ``rank`` column.

    Spark plans this as a window group limit, so each task emits at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's max row by ``order_by``. Nulls sort lowest; other columns break ties."""
    return _select_extreme_row(df, keys, order_by, F.max)


def min_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's min row by ``order_by``. Nulls sort lowest; other columns break ties."""
    return _select_extreme_row(df, keys, order_by, F.min)


def _select_extreme_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], aggregate
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        aggregate(struct(*order_by, *other_columns)).alias("row")
    )
    return aggregated.select(*keys, "row.*").select(*df.columns)
