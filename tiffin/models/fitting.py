"""Fit iterative Spark ML estimators to convergence."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

_MAX_ITERATIONS = 2000


def fit_until_converged(estimator: Estimator, training_data: DataFrame) -> Model:
    """Return the fitted model, raising ``RuntimeError`` if it does not converge."""
    model = estimator.setMaxIter(_MAX_ITERATIONS).fit(training_data)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"{type(estimator).__name__} did not converge in {_MAX_ITERATIONS} steps"
        )
    return model
