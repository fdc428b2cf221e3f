"""Test that the models beat simple baselines on held-out data, without data leakage."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, at_minute, make_df, collect_rows, run_sql
from tiffin import catalog
from tiffin.models.comment_rating import CommentRatingModel
from tiffin.models.demand_forecast import forecast_orders
from tiffin.models.recommendations import recommend
from tiffin.plans import predictions
from tiffin.plans.definitions import prepend_shared_ctes

CUTOFF = f"TIMESTAMPTZ '{predictions.CUTOFF}'"

# Each job's key columns, prediction column, and lower and upper bounds for a valid prediction.
OUTPUTS = {
    predictions.predict_delivery_time: (["orderId"], "predicted_minutes", 1, 1440),
    predictions.predict_cancellation: (["orderId"], "risk", 0, 1),
    predictions.predict_rating_from_comment: (["reviewId"], "predicted", 1, 5),
    predictions.recommend_restaurants: (["customerId", "restaurantId"], "score", 0, 1),
    predictions.forecast_hourly_orders: (
        ["town", "hour_start"],
        "predicted_orders",
        0,
        1e6,
    ),
}


def query_to_pandas(tables, query) -> pd.DataFrame:
    return run_sql(tables, prepend_shared_ctes(query)).to_pandas()


@pytest.fixture(params=["sample_tables", "large_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_delivery_time_model_beats_median_baseline(spark, tables):
    durations = query_to_pandas(
        tables,
        f"""
        SELECT orderId, placed_at < {CUTOFF} AS is_past,
               (epoch_us(delivered_at) - epoch_us(placed_at)) / 6e7 AS wait,
               if(wait BETWEEN 0 AND 1440, wait, NULL) AS minutes
        FROM placed_orders LEFT JOIN handovers USING (orderId)
        WHERE placed_at IS NOT NULL ORDER BY orderId
    """,
    )
    scored = (
        predictions.predict_delivery_time(spark, tables).orderBy("orderId").toPandas()
    )
    np.testing.assert_allclose(
        scored.actual_minutes, durations.minutes[~durations.is_past]
    )
    model_mae = (scored.actual_minutes - scored.predicted_minutes).abs().mean()
    baseline_mae = (
        (scored.actual_minutes - durations.minutes[durations.is_past].median())
        .abs()
        .mean()
    )
    assert model_mae <= 0.8 * baseline_mae


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, tables):
    scored = predictions.predict_cancellation(spark, tables).toPandas()
    cancelled_orders = query_to_pandas(
        tables,
        f"""
        SELECT orderId FROM placed_orders SEMI JOIN order_cancellation_events USING (orderId)
        WHERE placed_at >= {CUTOFF}
    """,
    )
    assert set(scored.orderId[scored.cancelled]) == set(cancelled_orders.orderId)
    num_positives = scored.cancelled.sum()
    num_negatives = (~scored.cancelled).sum()
    auc = (
        scored.risk.rank()[scored.cancelled].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= 0.6
    assert scored.risk.mean() == pytest.approx(scored.cancelled.mean(), abs=0.03)


def test_comment_rating_model_beats_mean_baseline(spark, tables):
    reviews = query_to_pandas(
        tables,
        f"""
        SELECT DISTINCT ON (reviewId) reviewId, overallRating, timestamp < {CUTOFF} AS is_past
        FROM review_events
        WHERE reviewId IS NOT NULL AND is_past IS NOT NULL AND isfinite(overallRating)
          AND comment <> ''
        ORDER BY reviewId, timestamp, overallRating
    """,
    )
    scored = (
        predictions.predict_rating_from_comment(spark, tables)
        .orderBy("reviewId")
        .toPandas()
    )
    assert (
        scored.overallRating.tolist()
        == reviews.overallRating[~reviews.is_past].tolist()
    )
    mean = reviews.overallRating[reviews.is_past].mean()
    error, baseline = (
        np.linalg.norm(scored.overallRating - x) for x in (scored.predicted, mean)
    )
    assert error <= 0.85 * baseline


def test_recommendations_beat_popularity_baseline(spark, tables):
    visits = query_to_pandas(
        tables,
        f"""
        SELECT DISTINCT customerId, restaurantId, timestamp < {CUTOFF} AS is_past
        FROM order_placed_events
        WHERE customerId IS NOT NULL AND restaurantId IS NOT NULL AND timestamp IS NOT NULL
    """,
    )
    train, holdout = (
        split.groupby("customerId").restaurantId.agg(set)
        for split in (visits[visits.is_past], visits[~visits.is_past])
    )
    customer_counts = visits[visits.is_past].restaurantId.value_counts()
    popular = sorted(
        customer_counts.index, key=lambda name: (-customer_counts[name], name)
    )
    recommendations = (
        predictions.recommend_restaurants(spark, tables).orderBy("rank").toPandas()
    )
    assert set(recommendations.customerId) == set(train.index)

    hits = baseline_hits = 0
    for customer, top_k in recommendations.groupby("customerId"):
        assert (
            top_k["rank"].tolist() == [1, 2, 3, 4, 5]
            and top_k.score.is_monotonic_decreasing
        )
        assert len(set(top_k.restaurantId) - train[customer]) == 5
        visited = holdout.get(customer, set())
        hits += bool(visited & set(top_k.restaurantId))
        baseline_hits += bool(
            visited & set([r for r in popular if r not in train[customer]][:5])
        )
    assert hits >= 1.3 * baseline_hits


def test_forecast_beats_per_town_mean_baseline(spark, tables):
    hourly_orders = query_to_pandas(
        tables,
        """
        SELECT town, date_trunc('hour', timestamp) AS hour_start, count(*) AS orders
        FROM order_placed_events JOIN restaurant_towns USING (restaurantId) GROUP BY ALL
    """,
    )
    hours_from_cutoff = (hourly_orders.hour_start - predictions.CUTOFF) / pd.Timedelta(
        hours=1
    )
    means = (
        hourly_orders[hours_from_cutoff.between(-696, -1)].groupby("town").orders.sum()
        / 696
    )
    forecast = predictions.forecast_hourly_orders(spark, tables).toArrow().to_pandas()
    assert dict(forecast.groupby("town").hour_start.nunique()) == dict.fromkeys(
        means.index, 168
    )
    actual = forecast.merge(hourly_orders, how="left").orders.fillna(0)
    assert forecast.actual_orders.tolist() == actual.tolist()
    squared_error = ((actual - forecast.predicted_orders) ** 2).sum()
    assert squared_error <= 0.85 * ((actual - forecast.town.map(means)) ** 2).sum()


@pytest.mark.parametrize("hostile", ["awkward_tables", "empty_tables"])
@pytest.mark.parametrize("job", OUTPUTS)
def test_edge_case_predictions_are_in_range_with_unique_keys(
    spark, request, job, hostile
):
    key, column, low, high = OUTPUTS[job]
    result = job(spark, request.getfixturevalue(hostile)).toPandas()
    assert result.empty == (hostile == "empty_tables")
    assert result[column].between(low, high).all()
    assert not result.duplicated(key).any()


@pytest.mark.parametrize("job", list(OUTPUTS)[:3])
def test_jobs_predict_without_training_data(spark, awkward_tables, job):
    _, column, low, high = OUTPUTS[job]
    result = job(
        spark, awkward_tables, predictions.CUTOFF.replace(year=2000)
    ).toPandas()
    assert len(result) and result[column].between(low, high).all()


POST_CUTOFF_ORDERS = f"(FROM placed_orders WHERE placed_at >= {CUTOFF})"
PRE_CUTOFF_ORDERS = f"FROM order_placed_events WHERE timestamp < {CUTOFF}"


@pytest.mark.parametrize(
    ("job", "table", "without_outcomes"),
    [
        (
            predictions.predict_delivery_time,
            catalog.DELIVERIES,
            f"FROM order_delivery_events ANTI JOIN {POST_CUTOFF_ORDERS} USING (orderId)",
        ),
        (
            predictions.predict_cancellation,
            catalog.CANCELLATIONS,
            f"FROM order_cancellation_events ANTI JOIN {POST_CUTOFF_ORDERS} USING (orderId)",
        ),
        (
            predictions.predict_rating_from_comment,
            catalog.REVIEWS,
            f"SELECT * REPLACE (overallRating * if(timestamp < {CUTOFF}, 1, 2) AS overallRating) "
            "FROM review_events",
        ),
        (predictions.recommend_restaurants, catalog.PLACED, PRE_CUTOFF_ORDERS),
        (predictions.forecast_hourly_orders, catalog.PLACED, PRE_CUTOFF_ORDERS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, sample_tables, tmp_path, job, table, without_outcomes
):
    for name in {catalog.PLACED, catalog.RESTAURANTS, table}:
        query = (
            prepend_shared_ctes(without_outcomes) if name == table else f"FROM {name}"
        )
        pq.write_table(run_sql(sample_tables, query), tmp_path / f"{name}.parquet")
    key, column, _, _ = OUTPUTS[job]
    actual = job(spark, str(tmp_path)).orderBy(*key).toPandas()
    expected = job(spark, sample_tables).orderBy(*key).toPandas()
    assert actual[key].equals(expected[key])
    np.testing.assert_allclose(actual[column], expected[column], rtol=1e-6)


def test_comment_rating_model_uses_full_text_and_ignores_case(spark):
    # Synthetic reviews.
    train = [("lovely", 5.0), ("not lovely", 1.0), ("so", 3.0)] * 200
    model = CommentRatingModel.fit(
        make_df(spark, "comment string, overallRating float", train)
    )
    comments = [
        "lovely",
        "LOVELY!",
        "so " * 30_000 + "lovely",
        "so " * 30_000 + "not lovely",
    ]
    scored = model.predict(
        make_df(spark, "comment string", [(text,) for text in comments])
    )
    lowercase, uppercase, long_positive, long_negative = (
        row.predicted for row in scored.collect()
    )
    assert lowercase == uppercase > 4
    assert long_positive > long_negative + 1


def test_rare_predictive_term_affects_rating_in_large_vocabulary(spark):
    # Synthetic reviews.
    filler = " ".join(f"word{n}" for n in range(2500))
    train = [(filler, 4.0)] * 10 + [("fine", 4.0)] * 50 + [("fine mouldy", 1.0)] * 4
    model = CommentRatingModel.fit(
        make_df(spark, "comment string, overallRating float", train)
    )
    comments = make_df(spark, "comment string", [("fine",), ("mouldy fine",)])
    without_rare_term, with_rare_term = model.predict(comments).collect()
    assert with_rare_term.predicted < without_rare_term.predicted - 0.3


def test_post_cutoff_profile_update_does_not_affect_model(
    spark, sample_tables, tmp_path
):
    busiest = "(SELECT mode(restaurantId) FROM order_placed_events)"
    queries = {
        catalog.PLACED: "FROM order_placed_events",
        catalog.DELIVERIES: "FROM order_delivery_events",
        catalog.RESTAURANTS: f"""
            FROM restaurant_created_events UNION ALL BY NAME
            SELECT {busiest} AS id, {CUTOFF} + INTERVAL 9 DAY AS timestamp, 900::DOUBLE AS prepTime
        """,
    }
    for name, query in queries.items():
        pq.write_table(run_sql(sample_tables, query), tmp_path / f"{name}.parquet")
    restaurant_orders = query_to_pandas(
        sample_tables, f"FROM order_placed_events WHERE restaurantId = {busiest}"
    )
    updated, original = (
        predictions.predict_delivery_time(spark, tables_dir)
        .orderBy("orderId")
        .toPandas()
        for tables_dir in (str(tmp_path), sample_tables)
    )
    is_other_restaurant = ~original.orderId.isin(restaurant_orders.orderId)
    np.testing.assert_allclose(
        updated.predicted_minutes[is_other_restaurant],
        original.predicted_minutes[is_other_restaurant],
    )


@pytest.mark.parametrize(("days", "saturday"), [(29, 2), (2, 1)])
def test_forecast_reproduces_seasonality_even_with_short_history(spark, days, saturday):
    def get_expected_orders(hour):
        return (100 + hour.hour) * (saturday if hour.isoweekday() == 6 else 1)

    past_hours = [at_minute(-60 * hours) for hours in range(1, 24 * days + 1)]
    history = [("town", hour, get_expected_orders(hour)) for hour in past_hours]
    hourly_orders = make_df(
        spark, "town string, hour_start timestamp, orders long", history
    )
    forecast = collect_rows(forecast_orders(hourly_orders, at_minute(0)))
    assert len(forecast) == 168
    for _, hour, predicted in forecast:
        assert predicted == pytest.approx(get_expected_orders(hour), rel=1e-9)


def test_fourth_most_visited_restaurant_affects_recommendations(spark):
    visits = [(f"north {n}", name) for n in range(9) for name in "abcd"]
    visits += [(f"east {n}", name) for n in range(6) for name in "efghij"]
    visits += [(f"south {n}", name) for n in range(3) for name in "xy"]
    visits += [
        (customer, name) for customer in ("local", "traveller") for name in "aabbcc"
    ]
    history = make_df(
        spark, "customerId string, restaurantId string", [*visits, ("traveller", "x")]
    )
    recommendations = set(
        collect_rows(recommend(history).select("customerId", "restaurantId"))
    )
    assert ("traveller", "y") in recommendations and (
        "local",
        "y",
    ) not in recommendations


def test_recommends_fewer_than_five_only_when_candidates_run_out(spark):
    visits = [("glutton", name) for name in "abcdefg"] + [
        ("loner", "h"),
        ("other", "i"),
    ]
    visits += [("completist", name) for name in "abcdefghi"]
    history = make_df(
        spark,
        "customerId string, restaurantId string, timestamp timestamp",
        [(*visit, at_minute(0)) for visit in visits],
    )
    recommendation_counts = recommend(history).groupBy("customerId").count()
    assert_same_rows(
        recommendation_counts, [("glutton", 2), ("loner", 5), ("other", 5)]
    )
