"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

_MAX_BROADCAST_KEYS = 1_000_000


def lookup_join(
    facts: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts``, which may be skewed, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup side if it is small at runtime, and
    otherwise splits skewed fact partitions across tasks. It can only do the latter when neither
    of the join's shuffles is shared, and a regular join shares them with any upstream or
    downstream aggregation on the same key. A null-safe join partitions by different expressions
    than those aggregations, so it always gets its own shuffles.

    Null keys match each other; filter them out of ``lookup_df`` if they should not match.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_detail_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return facts.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi-join or anti-join a wide ``df`` to the single-column ``keys_df`` on an integer ``key``.

    ``keys_df`` is counted first, so it should be cheap to evaluate twice. Up to a million keys
    are broadcast to avoid shuffling ``df``.
    """
    keys_df = keys_df.toDF("key")
    keys_df = (
        broadcast(keys_df)
        if keys_df.count() <= _MAX_BROADCAST_KEYS
        else keys_df.distinct()
    )
    return df.join(keys_df, key == keys_df["key"], how)
