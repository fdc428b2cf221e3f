"""Test frequent pair mining against brute-force pair counts."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from tests.support import assert_same_rows, make_df
from tiffin.operators.baskets import find_frequent_pairs
from tiffin.storage import materialize


@pytest.mark.parametrize("min_baskets", [1, 3, 5])
def test_counts_are_exact_for_all_basket_sizes(spark, min_baskets):
    rng = random.Random(min_baskets)
    baskets = [
        rng.sample(range(60), size)
        for size in [1, 2, 3, 4] * 30 + [5, 9, 9, 20, 45, 60]
    ]
    rows = [(f"b{n}", item) for n, basket in enumerate(baskets) for item in basket]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b], len(baskets))
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    baskets_df = make_df(spark, "basket string, item int", rows + rows[:50])
    result = find_frequent_pairs(baskets_df, min_baskets, block_size=4)
    columns = ("item_a", "item_b", "pair_count", "count_a", "count_b", "basket_count")
    assert_same_rows(result.select(*columns), expected)


def test_large_baskets_avoid_pair_explosion(spark):
    """Enumerating every pair in the two large baskets would produce ten billion rows."""
    items_df = spark.range(100_000).toDF("item")
    small_basket = floor(col("item") / 2).cast("string")
    baskets_df = items_df.withColumn(
        "basket", explode(array(lit("x"), lit("y"), small_basket))
    )
    result = find_frequent_pairs(baskets_df, 3)
    assert result.groupBy(
        col("item_b") - col("item_a"), "pair_count"
    ).count().collect() == [(1, 3, 50_000)]


@pytest.mark.parametrize("block_size", [2, 3, 32])
def test_pairs_exclude_nulls_and_count_duplicates_once(spark, block_size):
    baskets = [
        ("plain", [1, 2]),
        ("flooded", [1, 2] * 40),
        ("with null", [1, None, 2]),
        ("only null", [None]),
        ("single", [1, 1]),
        ("", [2, 3]),
        (None, [2, 3]),
    ]
    rows = [(basket, item) for basket, items in baskets for item in items]
    result = find_frequent_pairs(
        make_df(spark, "basket string, item int", rows), 2, block_size
    )
    columns = ("item_a", "item_b", "pair_count", "count_a", "count_b", "basket_count")
    assert_same_rows(result.select(*columns), [(1, 2, 3, 4, 5, 7)])


def test_empty_input_returns_no_pairs(spark):
    result = find_frequent_pairs(make_df(spark, "basket string, item int", []), 3)
    assert result.columns == [
        "item_a",
        "item_b",
        "count_a",
        "count_b",
        "pair_count",
        "basket_count",
    ]
    assert result.isEmpty()


def test_small_basket_rows_are_shuffled_once(spark, monkeypatch, capsys):
    def materialize_and_explain(df):
        result = materialize(df)
        df.explain("formatted")
        return result

    monkeypatch.setattr("tiffin.operators.baskets.materialize", materialize_and_explain)
    baskets_df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id div 4 AS basket", "id % 20 AS item"
    )
    assert materialize_and_explain(find_frequent_pairs(baskets_df, 3)).count() == 30
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert 20_000 <= sum(map(float, shuffle_row_counts)) < 30_000
