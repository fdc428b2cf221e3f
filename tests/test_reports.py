"""Test histograms, densities and correlations against NumPy and pandas, and report sort order."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    at_minute,
    events,
    make_df,
    compute_kernel_density,
    collect_rows,
)
from tiffin import catalog
from tiffin.operators.distribution import Distribution, correlation_matrix
from tiffin.reports import DeliveryReport, OrderReport

AMOUNTS = np.random.default_rng(1).lognormal(3, 0.6, 2000)


def make_distribution(spark, values):
    return Distribution.of_columns(
        make_df(spark, "x double", [(x,) for x in values]), ["x"]
    )


def counts(histogram):
    return [row.value_count for row in histogram.orderBy("bin").collect()]


def test_histograms_match_numpy(spark):
    distribution = make_distribution(spark, [*AMOUNTS, None, math.nan, -math.inf])
    num_bins = max(
        len(np.histogram_bin_edges(AMOUNTS, rule)) - 1 for rule in ("fd", "sturges")
    )
    assert (
        counts(distribution.histogram()) == np.histogram(AMOUNTS, num_bins)[0].tolist()
    )
    histogram = distribution.histogram(7).orderBy("bin").toPandas()
    expected, edges = np.histogram(AMOUNTS, 7)
    assert histogram.value_count.tolist() == expected.tolist()
    assert [*histogram.bin_start, histogram.bin_end.iloc[-1]] == pytest.approx(edges)


def test_last_bin_includes_maximum(spark):
    assert counts(make_distribution(spark, [0.0, 5.0, 10.0]).histogram(2)) == [1, 2]


def test_zero_iqr_falls_back_to_sturges_rule(spark):
    assert counts(make_distribution(spark, [1.0] * 15 + [9.0]).histogram()) == [
        15,
        0,
        0,
        0,
        1,
    ]


def test_bin_count_is_not_capped_for_extreme_outlier(spark):
    values = [*map(float, range(7)), 1e6]
    histogram = make_distribution(spark, values).histogram()
    num_bins = math.ceil(1e6 * 2 / (2 * 3.5))
    assert histogram.selectExpr(
        "count(DISTINCT bin)", "max(bin)", "sum(value_count)"
    ).first() == (num_bins, num_bins - 1, 8)


def test_constant_column_has_one_bin_and_empty_density(spark):
    distribution = make_distribution(spark, [0.1] * 7)
    assert distribution.summary().first().stddev == 0
    assert counts(distribution.histogram(5)) == [7]
    assert distribution.density().isEmpty()


def test_exact_density_matches_reference_kde(spark):
    curve = make_distribution(spark, AMOUNTS).density().orderBy("point_no").toPandas()
    assert curve.x.tolist() == pytest.approx(
        np.linspace(AMOUNTS.min(), AMOUNTS.max(), 200)
    )
    assert curve.density.tolist() == pytest.approx(
        compute_kernel_density(AMOUNTS), rel=1e-9, abs=1e-12
    )


def test_approximate_density_preserves_sharp_peak_within_one_percent(spark):
    values = np.append(np.random.default_rng(2).normal(20, 1, 20_000), [0, 9000])
    curve = (
        make_distribution(spark, values)
        .density(exact=False)
        .orderBy("point_no")
        .toPandas()
    )
    expected = compute_kernel_density(values)
    assert np.abs(curve.density - expected).max() <= 0.01 * expected.max()


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(3)
    pandas_df = pd.DataFrame({"a": rng.normal(size=300), "constant": 3.7})
    pandas_df["b"] = pandas_df.a + rng.normal(size=300)
    pandas_df = pandas_df.mask(rng.random(pandas_df.shape) < 0.3)
    df = make_df(
        spark, "a double, constant double, b double", pandas_df.itertuples(index=False)
    )
    expected = pandas_df.corr()
    for x, y, r in correlation_matrix(df, list(pandas_df)).collect():
        assert r == (
            None if "constant" in (x, y) else pytest.approx(expected.loc[x, y])
        )


def test_time_series_and_rankings_are_sorted(spark):
    orders = [
        ("b", at_minute(120)),
        (None, None),
        ("a", at_minute(1500)),
        ("c", at_minute(60)),
        ("c", at_minute(0)),
    ]
    report = OrderReport(
        events(
            spark,
            catalog.PLACED,
            [
                {"restaurantId": restaurant, "timestamp": time}
                for restaurant, time in orders
            ],
        )
    )
    assert report.by_hour().collect() == [(0, 1), (1, 2), (2, 1), (None, 1)]
    assert report.top_restaurants().collect() == [
        ("c", 2),
        ("a", 1),
        ("b", 1),
        (None, 1),
    ]
    assert report.top_restaurants(2).collect() == [("c", 2), ("a", 1)]


def test_approximate_summary_matches_exact_on_small_input(spark):
    report = OrderReport(
        events(spark, catalog.PLACED, [{"totalAmount": x} for x in AMOUNTS])
    )
    assert_same_rows(report.summary(exact=False), collect_rows(report.summary()))


def test_delivery_duration_uses_whole_seconds_and_configurable_start_column(spark):
    delivery = {
        "timestamp": at_minute(0.015),
        "estimatedDeliveryTime": at_minute(3),
        "actualDeliveryTime": at_minute(1.001),
    }
    deliveries = events(spark, catalog.DELIVERIES, [delivery])
    assert DeliveryReport(deliveries).by_hour().collect() == [(0, 1.0)]
    delay_report = DeliveryReport(deliveries, start="estimatedDeliveryTime")
    assert delay_report.by_hour().collect() == [(0, -2.0)]
