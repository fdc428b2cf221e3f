"""Helpers to union DataFrames and generate placeholder rows for empty groups in reports."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, least, lit, sequence

from tiffin.functions import named_struct

_RANGE_BLOCK_SIZE = 65_536


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, so no Python worker is needed."""
    structs = [named_struct(**dict(zip(columns, row))) for row in rows]
    return spark.range(0, 1, 1, 1).select(inline(array(*structs)))


def replicate_rows(df: DataFrame, index_column: str, count: Column) -> DataFrame:
    """Repeat each row ``count`` times (at least 1), with a zero-based index in ``index_column``.

    Indices are generated in blocks to avoid building one large array when ``count`` is large.
    """
    last_index = count.cast("long") - 1
    block_starts = sequence(
        lit(0).cast("long"), last_index, lit(_RANGE_BLOCK_SIZE).cast("long")
    )
    indices = sequence(
        col(index_column),
        least(col(index_column) + (_RANGE_BLOCK_SIZE - 1), last_index),
    )
    return df.withColumn(index_column, explode(block_starts)).withColumn(
        index_column, explode(indices)
    )
