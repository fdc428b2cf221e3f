"""Mean scores per subject, adjusted for rater bias.

The model is ``score = mean + subject effect + rater effect``, with a ridge penalty on all effects.
The rater effects are eliminated from the normal equations, and the remaining system is solved by
preconditioned conjugate gradients, using the Chronopoulos-Gear variant that needs one reduction
per iteration. Both sets of effects stay distributed; each iteration collects only three scalars.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tiffin.operators.joins import lookup_join
from tiffin.storage import materialize_as_table, materialize

_MAX_ITERATIONS = 500
# Adjusted scores this close to zero use an absolute tolerance instead of a relative one.
_MIN_SCALE = 1e-6


def compute_adjusted_means(
    scores: DataFrame, penalty: float, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each subject's ``score_count``, ``raw_mean`` and ``adjusted`` mean.

    ``scores`` must have non-null ``subject``, ``rater`` and ``score`` columns. Every adjusted mean
    is guaranteed to be within the relative ``tolerance`` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive for the effects to be unique")
    pairs = materialize(
        scores.groupBy("subject", "rater").agg(
            F.count("*").alias("weight"), F.sum("score").alias("total")
        )
    )
    global_mean = pairs.agg(F.sum("total") / F.sum("weight")).first()[0] or 0.0
    enriched_pairs = materialize(_with_rater_totals(pairs, global_mean, penalty))
    state = materialize_as_table(
        _init_solver_state(enriched_pairs, global_mean, penalty), "effects"
    )

    residual = col("residual")
    precond_residual = col("guess")
    effect = col("effect")
    # The system is diagonally dominant with margin ``slack``, so the residuals bound the error.
    error_bound = F.max(F.abs(residual) / col("slack"))
    scale = greatest(F.min(F.abs(global_mean + effect)), lit(_MIN_SCALE))
    step_size = prev_residual_dot = None
    for _ in range(_MAX_ITERATIONS):
        state = materialize_as_table(
            _with_matrix_vector_product(state, enriched_pairs, penalty), "effects"
        )
        relative_error, residual_dot, curvature = state.agg(
            error_bound / scale,
            F.sum(residual * precond_residual),
            F.sum(col("response") * precond_residual),
        ).first()
        if relative_error is None or relative_error <= tolerance:
            adjusted = (global_mean + effect).alias("adjusted")
            return state.select("subject", "score_count", "raw_mean", adjusted)
        if prev_residual_dot is None:
            beta, step_size = 0.0, residual_dot / curvature
        else:
            beta = residual_dot / prev_residual_dot
            step_size = residual_dot / (curvature - beta * residual_dot / step_size)
        state = _update_solver_state(state, beta, step_size)
        prev_residual_dot = residual_dot
    raise RuntimeError(f"the effects have not converged after {_MAX_ITERATIONS} steps")


def _with_rater_totals(
    pairs: DataFrame, global_mean: float, penalty: float
) -> DataFrame:
    """Add each pair's ``share`` of its rater's effect and that rater's total ``excess``."""
    rater_totals = pairs.groupBy("rater").agg(
        (F.sum("weight") + penalty).alias("stiffness"),
        (F.sum("total") - global_mean * F.sum("weight")).alias("excess"),
    )
    joined = lookup_join(pairs, rater_totals, "rater", "inner")
    return joined.withColumn("share", col("weight") / col("stiffness"))


def _init_solver_state(
    enriched_pairs: DataFrame, global_mean: float, penalty: float
) -> DataFrame:
    count = F.sum("weight")
    total = F.sum("total")
    share = col("share")
    return enriched_pairs.groupBy("subject").agg(
        count.alias("score_count"),
        (total / count).alias("raw_mean"),
        (count + penalty - F.sum(share * col("weight"))).alias("diagonal"),
        (penalty * (1 + F.sum(share))).alias("slack"),
        (total - global_mean * count - F.sum(share * col("excess"))).alias("residual"),
        *(
            lit(0.0).alias(name)
            for name in ("effect", "direction", "direction_response")
        ),
    )


def _with_matrix_vector_product(
    state: DataFrame, enriched_pairs: DataFrame, penalty: float
) -> DataFrame:
    """Add the preconditioned residual (``guess``) and its matrix-vector product (``response``)."""
    state = state.withColumn("guess", col("residual") / col("diagonal"))
    per_rater = (
        lookup_join(
            enriched_pairs, state.select("subject", "guess"), "subject", "inner"
        )
        .groupBy("rater")
        .agg(F.sum(col("weight") * col("guess")).alias("load"))
    )
    per_subject = (
        lookup_join(enriched_pairs, per_rater, "rater", "inner")
        .groupBy("subject")
        .agg(F.sum(col("share") * col("load")).alias("absorbed"))
    )
    product = (col("score_count") + penalty) * col("guess") - col("absorbed")
    return (
        state.join(per_subject, "subject")
        .withColumn("response", product)
        .drop("absorbed")
    )


def _update_solver_state(state: DataFrame, beta: float, step_size: float) -> DataFrame:
    with_direction = state.withColumns(
        {
            "direction": col("guess") + beta * col("direction"),
            "direction_response": col("response") + beta * col("direction_response"),
        }
    )
    return with_direction.withColumns(
        {
            "effect": col("effect") + step_size * col("direction"),
            "residual": col("residual") - step_size * col("direction_response"),
        }
    )
