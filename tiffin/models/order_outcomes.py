"""Models that predict delivery time and cancellation risk when an order is placed."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    cos,
    count,
    count_if,
    expm1,
    lit,
    log1p,
    signum,
    sin,
    struct,
    when,
)

from tiffin.entities import MAX_WAIT_MINUTES
from tiffin.functions.geo import distance_km, valid_point_or_null
from tiffin.functions.measures import clamp, finite
from tiffin.functions.text import parse_id_list, normalize_payment_method
from tiffin.functions.times import utc_hour, utc_weekday
from tiffin.models.fitting import fit_until_converged
from tiffin.operators.joins import lookup_join

_PAYMENT_METHODS = ("card", "cash", "wallet", "voucher")
_NUMERIC_PROFILE_FIELDS = (
    "prepTime",
    "minPrepTime",
    "avgPrepTime",
    "pickupEfficiency",
    "capacity",
)
# Longer distances usually indicate bad coordinates, so those orders get a separate slope.
_FAR_KM = 50
# Ridge penalty, expressed as the weight of the zero-effect prior in number of orders.
_PRIOR_ORDERS = 100
# Fallback prediction when there is no training data.
_DEFAULT_MINUTES = 40.0


def select_order_fields(placed_orders: DataFrame) -> DataFrame:
    """Select the order event fields that are known when the order is placed."""
    return placed_orders.select(
        "orderId",
        "timestamp",
        "restaurantId",
        "paymentMethod",
        finite("totalAmount").alias("totalAmount"),
        finite("deliveryCost").alias("deliveryCost"),
        array_size(parse_id_list("itemIds")).alias("units"),
        valid_point_or_null("deliveryAddress").alias("deliveryAddress"),
    )


def with_features(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add the ``features`` vector to orders that have the columns from ``select_order_fields``."""
    log_distance = _signed_log("km")
    is_far = col("km") > _FAR_KM
    numeric_features = map(
        _signed_log, ("totalAmount", "deliveryCost", "units", *_NUMERIC_PROFILE_FIELDS)
    )
    features = [
        is_far,
        when(is_far, log_distance),
        when(~is_far, log_distance * log_distance),
    ]
    for value in (log_distance, *numeric_features):
        features += [coalesce(value, lit(0.0)), value.isNull()]
    # Three daily harmonics are enough to capture the lunch and dinner peaks.
    for harmonic in (1, 2, 3):
        angle = utc_hour("timestamp") * (harmonic * math.tau / 24)
        features += [sin(angle), cos(angle)]
    features.append(utc_weekday("timestamp").isin(1, 7))
    features += [col("payment") == method for method in _PAYMENT_METHODS]
    feature_values = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    ]
    vector = array_to_vector(array(*feature_values))
    return (
        lookup_join(orders, _get_latest_profiles(restaurants), "restaurantId")
        .withColumn("km", distance_km("location", "deliveryAddress"))
        .withColumn("payment", normalize_payment_method("paymentMethod"))
        .select(*orders.columns, vector.alias("features"))
    )


def _signed_log(name: str) -> Column:
    """Apply a sign-preserving log transform to compress large values without clipping."""
    return signum(name) * log1p(F.abs(name))


def _get_latest_profiles(restaurants: DataFrame) -> DataFrame:
    """Return each restaurant's latest valid value for every field the models use."""

    def latest_non_null(name: str, value: Column) -> Column:
        timestamped = when(value.isNotNull(), struct("timestamp", value.alias("value")))
        return F.max(timestamped)["value"].alias(name)

    return (
        restaurants.dropna(subset="id")
        .groupBy(col("id").alias("restaurantId"))
        .agg(
            latest_non_null("location", valid_point_or_null("location")),
            *(latest_non_null(name, finite(name)) for name in _NUMERIC_PROFILE_FIELDS),
        )
    )


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Ridge regression on log delivery time, which limits the influence of rare long delays."""

    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, orders: DataFrame) -> "DeliveryTimeModel":
        """Train on orders with ``features`` and ``actual_minutes``, skipping unlabelled rows."""
        training_data = orders.select(
            "features", log1p("actual_minutes").alias("label")
        ).dropna()
        if training_data.isEmpty():
            return cls(None)
        return cls(LinearRegression(solver="normal", regParam=1e-4).fit(training_data))

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, which is always positive."""
        if self.regression is None:
            return orders.withColumn("predicted_minutes", lit(_DEFAULT_MINUTES))
        minutes = clamp(expm1("prediction"), 1.0, MAX_WAIT_MINUTES)
        scored = self.regression.transform(orders)
        return scored.select(*orders.columns, minutes.alias("predicted_minutes"))


@dataclass(frozen=True)
class CancellationModel:
    """Logistic regression that falls back to a base rate unless both classes are observed."""

    regression: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def fit(cls, orders: DataFrame) -> "CancellationModel":
        """Train on orders with ``features`` and ``cancelled``."""
        total_count, cancelled_count = orders.agg(
            count("*"), count_if("cancelled")
        ).first()
        base_rate = (cancelled_count + 1) / (total_count + 2)
        if cancelled_count in (0, total_count):
            return cls(None, base_rate)
        estimator = LogisticRegression(regParam=_PRIOR_ORDERS / total_count, tol=1e-5)
        training_data = orders.select(
            "features", col("cancelled").cast("double").alias("label")
        )
        return cls(fit_until_converged(estimator, training_data), base_rate)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of a cancellation."""
        if self.regression is None:
            return orders.withColumn("risk", lit(self.base_rate))
        risk = vector_to_array(col("probability"))[1]
        return self.regression.transform(orders).select(
            *orders.columns, risk.alias("risk")
        )
