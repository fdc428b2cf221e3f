"""Test that approximate and iterative jobs match brute-force results within their error bounds."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import make_df, compute_kernel_density, collect_rows, run_sql
from tiffin.operators.effects import compute_adjusted_means
from tiffin.operators.sampling import sample_per_group
from tiffin.plans import customers, deliveries, reports, restaurants
from tiffin.plans.definitions import prepend_shared_ctes


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def tables(request):
    if request.param == "awkward_tables":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def query_to_pandas(tables, query) -> pd.DataFrame:
    return run_sql(tables, prepend_shared_ctes(query)).to_pandas()


def is_between_ranks(value, values, low, high):
    ordered = np.sort(values)
    return ordered[max(low, 1) - 1] <= value <= ordered[min(high, len(ordered)) - 1]


def test_measure_summaries(spark, tables):
    sources = {
        "order_placed_events": ["totalAmount", "deliveryCost"],
        "review_events": [
            "foodRating",
            "deliveryRating",
            "overallRating",
            "orderTotal",
            "deliveryTime",
        ],
        "(SELECT minutes AS delivery_minutes FROM timed_deliveries)": [
            "delivery_minutes"
        ],
    }
    rows = {
        row.measure: row
        for row in reports.measure_summaries_approx(spark, tables).collect()
    }
    assert len(rows) == 8
    for source, measures in sources.items():
        for name in measures:
            x = query_to_pandas(
                tables, f"SELECT {name}::DOUBLE AS x FROM {source} WHERE isfinite(x)"
            ).x
            row, tolerance = rows[name], math.ceil(len(x) / 10_000) + 1
            assert row.value_count == len(x)
            if x.empty:
                assert row[2:] == (None,) * 7
                continue
            expected = (x.mean(), x.std(), x.min(), x.max())
            assert (row.mean, row.stddev, row.minimum, row.maximum) == pytest.approx(
                expected
            )
            for percent in (25, 50, 75):
                rank = math.ceil(percent * len(x) / 100)
                assert is_between_ranks(
                    row[f"p{percent}"], x, rank - tolerance, rank + tolerance
                )


def test_weekly_delivery_percentiles(spark, tables):
    delivery_times = query_to_pandas(
        tables,
        "SELECT date_trunc('week', timestamp)::DATE AS w, minutes FROM timed_deliveries",
    )
    minutes_by_week = dict(list(delivery_times.dropna().groupby("w").minutes))
    rows = deliveries.delivery_percentiles_approx(spark, tables).collect()
    assert sorted(row.week_start for row in rows) == sorted(minutes_by_week)
    for row in rows:
        x = minutes_by_week[row.week_start]
        assert row.delivery_count == len(x)
        for percent in (50, 90, 95):
            low = (percent - 2) * len(x) // 100
            high = math.ceil((percent + 2) * len(x) / 100)
            assert is_between_ranks(row[f"p{percent}"], x, low, high)


def test_active_customers(spark, tables):
    orders = query_to_pandas(
        tables, "SELECT timestamp::DATE d, customerId FROM order_placed_events"
    ).dropna()
    rows = customers.active_customers_approx(spark, tables).collect()
    assert {row.order_date: row.order_count for row in rows} == Counter(orders.d)
    for row in rows:
        for estimate, days in zip(row[2:], (1, 7, 10_000)):
            in_window = orders.d.between(
                row.order_date - timedelta(days - 1), row.order_date
            )
            assert estimate == pytest.approx(
                orders.customerId[in_window].nunique(), rel=0.05, abs=2
            )


def test_delivery_density_by_hour(spark, tables):
    delivery_times = query_to_pandas(
        tables, "SELECT hour(timestamp) AS h, minutes FROM timed_deliveries"
    ).dropna()
    minutes_by_hour = {
        hour: x for hour, x in delivery_times.groupby("h").minutes if x.nunique() > 1
    }
    curves = (
        reports.delivery_density_approx(spark, tables).orderBy("point_no").toPandas()
    )
    assert set(curves.hour) == set(minutes_by_hour)
    for hour, curve in curves.groupby("hour"):
        x, expected = minutes_by_hour[hour], compute_kernel_density(
            minutes_by_hour[hour].to_numpy()
        )
        assert curve.point_no.tolist() == list(range(200))
        kde_params = (x.min(), x.max(), x.std() * len(x) ** -0.2)
        assert tuple(curve[["lo", "hi", "bandwidth"]].iloc[0]) == pytest.approx(
            kde_params
        )
        assert np.abs(curve.density - expected).max() <= 0.01 * expected.max()


def test_order_sample_matches_hourly_distributions(spark, tables):
    population = collect_rows(
        run_sql(
            tables,
            """
        SELECT hour(timestamp), orderId, timestamp, totalAmount
        FROM order_placed_events WHERE timestamp IS NOT NULL AND isfinite(totalAmount)
    """,
        )
    )
    sample = collect_rows(reports.sample_orders_for_plots(spark, tables))
    assert Counter(row[:4] for row in sample) <= Counter(population)
    for hour, size in Counter(row[0] for row in population).items():
        sampled = np.array([row[3:] for row in sample if row[0] == hour])
        amounts = np.array([row[3] for row in population if row[0] == hour])
        assert len(sampled) == min(size, 100)
        assert sampled[:, 1].sum() == pytest.approx(size)
        assert all(
            abs((sampled[:, 0] <= x).mean() - (amounts <= x).mean()) <= 0.25
            for x in amounts
        )


def test_sampling_is_unbiased_for_duplicates_and_independent_of_partitioning(spark):
    values = [0] * 300 + [1, 2, 3] * 100 + list(range(4, 304))
    df = make_df(
        spark, "key int, x int", [(key, x) for key in range(60) for x in values]
    )
    sample = sorted(sample_per_group(df, ["key"], 30).collect())
    assert sample == sorted(sample_per_group(df.repartition(5), ["key"], 30).collect())
    bucket_counts = Counter(min((row.x + 2) // 3, 2) for row in sample)
    assert [bucket_counts[n] / len(sample) for n in range(3)] == pytest.approx(
        [1 / 3] * 3, abs=0.04
    )


def solve_effects_directly(scores: pd.DataFrame) -> dict:
    subjects = pd.get_dummies(scores.subject)
    design = np.hstack([subjects, pd.get_dummies(scores.rater)]).astype(float)
    mean = scores.score.mean()
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        normal_matrix, design.T @ (scores.score - mean).to_numpy()
    )
    return dict(zip(subjects.columns, mean + effects))


def test_adjusted_ratings(spark, tables):
    scores = query_to_pandas(
        tables,
        """
        SELECT DISTINCT reviewId, restaurantId AS subject, customerId AS rater,
               foodRating::DOUBLE AS score
        FROM review_events WHERE subject IS NOT NULL AND rater IS NOT NULL AND isfinite(score)
    """,
    )
    result = restaurants.adjusted_restaurant_ratings(spark, tables).toPandas()
    result = result.set_index("restaurantId")
    assert result.review_count.to_dict() == Counter(scores.subject)
    assert result.raw_mean.to_dict() == pytest.approx(
        dict(scores.groupby("subject").score.mean())
    )
    assert result.adjusted.to_dict() == pytest.approx(
        solve_effects_directly(scores), rel=1e-3
    )


def test_effects_converge_when_one_rater_dominates_one_subject(spark):
    rng = np.random.default_rng(4)
    rows = [("hot", "fan", 5.0)] * 3000 + [("a", "fan", 2.0)] * 500
    for _ in range(2000):
        rows.append((f"s{rng.integers(9)}", f"r{rng.integers(5)}", rng.uniform(1, 5)))
    scores = pd.DataFrame(rows, columns=["subject", "rater", "score"])
    result = compute_adjusted_means(
        make_df(spark, "subject string, rater string, score double", rows), 5.0
    )
    adjusted = dict(result.select("subject", "adjusted").collect())
    assert adjusted == pytest.approx(solve_effects_directly(scores), rel=1e-3)
