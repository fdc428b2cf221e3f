"""Exact co-occurrence counts for item pairs in baskets of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
)

from tiffin.operators.joins import lookup_join, filter_by_keys
from tiffin.operators.ranking import top_k
from tiffin.operators.rows import replicate_rows
from tiffin.storage import materialize_as_table, materialize


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = 32
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_baskets`` baskets.

    ``basket_items`` has ``basket`` and ``item`` columns. The result has ``item_a`` < ``item_b``,
    their ``pair_count``, the number of baskets containing each item (``count_a``, ``count_b``) and
    the total number of baskets (``basket_count``).

    Short baskets, of at most ``block_size`` rows, are shuffled once and paired within a partition.

    Large baskets use prefix filtering to avoid generating every pair. A pair in m baskets is still
    found when each item skips its m - 1 largest baskets, because neither item skips the smallest of
    those m. The skipped baskets are then checked only for the resulting candidate pairs.
    """
    basket_items = materialize(basket_items.select("basket", "item"))
    row_counts = materialize(
        basket_items.groupBy("basket").agg(count("*").alias("length"))
    )
    # A hash collision only routes a short basket to the long-basket path; counts are unaffected.
    basket_hash = xxhash64("basket")
    long_keys = materialize_as_table(
        row_counts.filter(col("length") > block_size).select(basket_hash),
        "long-baskets",
    )
    short_basket_items = _with_item_sets(
        filter_by_keys(basket_items, basket_hash, long_keys, "left_anti")
    )
    long_basket_items = _with_basket_sizes(
        filter_by_keys(basket_items, basket_hash, long_keys)
    )
    large_basket_items = long_basket_items.filter(col("size") > block_size)
    all_items = short_basket_items.select("item").union(
        long_basket_items.select("item")
    )
    frequent_items = materialize(
        _find_frequent_items(all_items, large_basket_items, min_baskets)
    )

    prefix_items = lookup_join(
        long_basket_items, frequent_items, "item", "inner"
    ).filter(~array_contains("skipped", col("basket")))
    pairs = _generate_small_basket_pairs(short_basket_items).union(
        _generate_pairs_by_block(prefix_items, block_size)
    )
    candidates = pairs.groupBy("item_a", "item_b").agg(count("*").alias("seen"))
    # Only items in large baskets have skip lists. Join item counts after filtering out rare pairs.
    candidates = _join_pair_items(
        candidates, frequent_items.filter(size("skipped") > 0).drop("count"), "left"
    )
    frequent_pairs = _with_skipped_baskets(
        candidates, large_basket_items, min_baskets
    ).filter(col("pair_count") >= min_baskets)
    return (
        _join_pair_items(frequent_pairs, frequent_items.drop("skipped"), "inner")
        .select("item_a", "item_b", "count_a", "count_b", "pair_count")
        .withColumn("basket_count", row_counts.agg(count("*")).scalar())
    )


def _with_item_sets(basket_items: DataFrame) -> DataFrame:
    """Deduplicate the items of each short basket and add its full item set as ``items``."""
    # A window sorts the rows once; as an aggregate, collect_set sorts on both sides of the shuffle.
    ordered_window = Window.partitionBy("basket").orderBy("item")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = basket_items.withColumns(
        {
            "place": row_number().over(ordered_window),
            "items": collect_set("item").over(full_window),
        }
    )
    baskets = materialize(ranked.filter(col("place") == 1).select("basket", "items"))
    return baskets.withColumn("item", explode("items"))


def _with_basket_sizes(basket_items: DataFrame) -> DataFrame:
    """Deduplicate the items of each basket and add its ``size``. Safe for very large baskets."""
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    sizes = materialize_as_table(
        basket_items.groupBy("basket").agg(count("*").alias("size")), "basket-sizes"
    )
    return materialize(lookup_join(basket_items, sizes, "basket"))


def _find_frequent_items(
    all_items: DataFrame, large_basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Return items meeting ``min_baskets``, with their ``count`` and ``skipped`` large baskets."""
    counts = all_items.groupBy("item").count().filter(col("count") >= min_baskets)
    largest_baskets = top_k(
        large_basket_items, ["item"], [desc("size"), "basket"], min_baskets - 1
    )
    skipped = largest_baskets.groupBy("item").agg(
        collect_list("basket").alias("skipped")
    )
    items = counts.join(skipped, "item", "left")
    return items.withColumn("skipped", coalesce("skipped", array()))


def _generate_small_basket_pairs(short_basket_items: DataFrame) -> DataFrame:
    """Pair each ``item`` with the greater ``items`` in its basket, ignoring null baskets."""
    pairs = short_basket_items.dropna(subset="basket").select(
        col("item").alias("item_a"), explode("items").alias("item_b")
    )
    return pairs.filter(col("item_a") < col("item_b"))


def _generate_pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Pair each basket's remaining items, salting by block to spread large baskets across tasks."""
    num_blocks = coalesce(ceil(col("size") / block_size), lit(1))
    basket_items = materialize(
        basket_items.select("basket", "item", num_blocks.alias("blocks"))
    )
    salted = basket_items.select("basket", pmod(xxhash64("item"), "blocks"), "item")
    replicated = replicate_rows(basket_items, "block", col("blocks"))
    left = salted.toDF("basket", "block", "item_a")
    right = replicated.select("basket", "block", col("item").alias("item_b"))
    # Force a sort-merge join: a broadcast join would leave all of a basket's blocks in one task.
    pairs = left.join(right.hint("merge"), ["basket", "block"])
    return pairs.filter(col("item_a") < col("item_b")).select("item_a", "item_b")


def _join_pair_items(pairs: DataFrame, items: DataFrame, how: str) -> DataFrame:
    """Join ``items`` to both sides of each pair, suffixing its columns with ``_a`` and ``_b``."""
    for side in "ab":
        renamed = items.toDF(*(f"{name}_{side}" for name in items.columns))
        pairs = lookup_join(pairs, renamed, f"item_{side}", how)
    return pairs


def _with_skipped_baskets(
    candidates: DataFrame, large_basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Compute the exact ``pair_count`` by adding the skipped baskets that contain both items."""
    skipped = array_union(*(coalesce(f"skipped_{side}", array()) for side in "ab"))
    skipped_by_a = array_contains("skipped_a", col("basket"))
    membership_checks = (
        candidates.filter(col("seen") + size(skipped) >= min_baskets)
        .withColumn("basket", explode_outer(skipped))
        .withColumn("item", when(skipped_by_a, col("item_b")).otherwise(col("item_a")))
    )
    return (
        lookup_join(membership_checks, large_basket_items, ["basket", "item"])
        .groupBy("item_a", "item_b")
        .agg((F.max("seen") + count("size")).alias("pair_count"))
    )
