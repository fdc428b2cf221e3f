"""Tests for window calculations and exact percentiles against Python reference results."""

import math
import random
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from tests.support import assert_same_rows, get_final_plan, make_df
from tiffin.operators import ordered, quantiles

pytestmark = pytest.mark.usefixtures("as_if_large")


def compute_expected_rows(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    for _, group in groupby(sorted_rows, lambda row: row[0]):
        group = list(group)
        values = [value for _, _, value in group]

        def get_non_null_values(end, values=values):
            return [value for value in values[:end] if value is not None]

        for n, row in enumerate(group):
            running_values = get_non_null_values(n + 1)
            yield (
                *row,
                sum(running_values) if running_values else None,
                sum(get_non_null_values(None)) if get_non_null_values(None) else None,
                max(get_non_null_values(n), default=None),
                values[n - 1] if n else None,
                values[n + 1] if n + 1 < len(values) else None,
                running_values[-1] if running_values else None,
            )


@pytest.mark.parametrize("share_of_nulls", [0.2, 0.99])
def test_window_columns_are_exact_when_groups_span_partitions(spark, share_of_nulls):
    rng = random.Random(5)
    keys = ["hot"] * 60 + [None] * 30 + [f"k{n}" for n in range(40)]
    rows = [
        (
            rng.choice(keys),
            n,
            None if rng.random() < share_of_nulls else rng.randint(-9, 99),
        )
        for n in rng.sample(range(10_000), 1000)
    ]
    result_df = ordered.with_window_columns(
        make_df(spark, "key string, position int, x int", rows).repartition(4),
        ["key"],
        ["position"],
        so_far=ordered.running_sum("x"),
        total=ordered.group_sum("x"),
        record=ordered.max_before("x"),
        before=ordered.lag("x"),
        after=ordered.lead("x"),
        filled=ordered.forward_fill("x"),
    )
    assert_same_rows(result_df, compute_expected_rows(rows))


def test_single_group_is_distributed_across_tasks(spark):
    single_group_df = spark.range(80_000).withColumn("key", lit("hot"))
    ranked_df = ordered.with_window_columns(
        single_group_df, ["key"], ["id"], rank=ordered.running_sum(lit(1))
    )
    is_correct = col("rank") == col("id") + 1
    partition_counts_df = ranked_df.groupBy(spark_partition_id()).agg(
        count_if(is_correct)
    )
    correct_rows_per_task = [count for _, count in partition_counts_df.collect()]
    assert sum(correct_rows_per_task) == 80_000
    assert max(correct_rows_per_task) < 40_000


def test_plan_stays_small_with_many_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordered, "shuffle_partitions", lambda session: 2000)
    lagged_df = ordered.with_window_columns(
        spark.range(150_000), [], ["id"], before=ordered.lag("id")
    )
    mismatched_df = lagged_df.filter(~col("before").eqNullSafe(col("id") - 1))
    assert mismatched_df.collect() == [(0, None)]
    assert len(get_final_plan(mismatched_df)) < 20_000


def test_as_of_join_matches_latest_change_at_or_before_fact_time(spark):
    prices = [("a", 10, 1), ("a", 20, 2), ("b", 0, 3)]
    changes_df = make_df(spark, "id string, time int, price int", prices)
    facts = [
        ("a", 9, 0),
        ("a", 10, 1),
        ("a", 10, 2),
        ("a", 19, 3),
        ("a", 99, 4),
        ("c", 50, 5),
    ]
    joined_df = ordered.as_of_join(
        make_df(spark, "id string, time int, n int", facts),
        changes_df,
        "id",
        "time",
        "price",
        ["n"],
    )
    assert [row.price for row in joined_df.orderBy("n").collect()] == [
        None,
        1,
        1,
        1,
        2,
        None,
    ]


def test_percentiles_and_moments_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [
            1e9 + rng.choice([rng.randrange(5), rng.random() * 100])
            for _ in range(size)
        ]
        for size in (2, 3, 4, 10, 100, 2000)
    }
    rows = [(size, x) for size, values in groups.items() for x in (*values, None)]
    probabilities = ("0.07", "0.25", "0.5", "0.9", "1")
    result_df = quantiles.rank_values(
        make_df(spark, "size int, x double", rows), ["size"], "x"
    )
    result_df = result_df.groupBy("size").agg(
        quantiles.row_count(),
        quantiles.stddev().cast("float"),
        (quantiles.interpolated_percentile(0.75) - 1e9).cast("float"),
        *(quantiles.percentile(float(p)) for p in probabilities),
    )
    for size, count, stddev, quartile, *percentiles in result_df.collect():
        values = sorted(groups[size])
        assert count == size + 1
        assert stddev == pytest.approx(np.std(values, ddof=1))
        assert quartile == pytest.approx(np.percentile(values, 75) - 1e9)
        assert percentiles == [
            values[math.ceil(Fraction(p) * size) - 1] for p in probabilities
        ]
