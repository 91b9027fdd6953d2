"""Logistic regression for small feature sets, using Newton's method with one aggregation per step.

With few features this takes about five passes over the data, compared with dozens for MLlib's
L-BFGS. It also converges to near machine precision, so results are reproducible across runs.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p

from reelmarket.functions.statistics import logistic

MAX_STEPS = 200
STEP_TOLERANCE = 1e-8


def log_odds(weights: Sequence[float], feature_columns: Sequence[str]) -> Column:
    """Return the linear predictor; ``weights`` holds the intercept, then one slope per feature."""
    intercept, *slopes = map(float, weights)
    return sum(
        (slope * col(name) for slope, name in zip(slopes, feature_columns)),
        lit(intercept),
    )


def fit_logistic(
    training_set: DataFrame, feature_columns: Sequence[str], label_column: str
) -> np.ndarray:
    """Return the weights minimizing total log loss plus an L2 penalty of half the squared slopes.

    The boolean ``label_column`` must contain both classes, or the intercept has no finite optimum.
    """
    penalty = np.diag([0.0] + [1.0] * len(feature_columns))
    weights = step = np.zeros(len(penalty))
    objective = np.inf
    for _ in range(MAX_STEPS):
        trial_weights = weights - step
        loss, gradient, hessian = _compute_loss_and_derivatives(
            training_set, feature_columns, label_column, trial_weights
        )
        loss += trial_weights @ penalty @ trial_weights / 2
        if loss > objective and not np.isclose(loss, objective, rtol=1e-12):
            step = step / 2
            continue
        weights, objective = trial_weights, loss
        step = np.linalg.solve(hessian + penalty, gradient + penalty @ weights)
        if np.abs(step).max() < STEP_TOLERANCE:
            return weights - step
    raise ArithmeticError(f"The logistic fit did not converge in {MAX_STEPS} steps.")


def _compute_loss_and_derivatives(
    training_set: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log loss at ``weights``, with its gradient and Hessian."""
    logit = col("_odds")
    probability = logistic(col("_odds"))
    label = col(label_column).cast("double")
    regressors = [lit(1.0), *map(col, feature_columns)]
    error = probability - label
    variance = probability * (1 - probability)
    loss, gradient, hessian = (
        training_set.withColumn("_odds", log_odds(weights, feature_columns))
        .agg(
            F.sum(
                greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit))) - label * logit
            ),
            array(*(F.sum(error * regressor) for regressor in regressors)),
            array(
                *(
                    array(*(F.sum(variance * (a * b)) for b in regressors))
                    for a in regressors
                )
            ),
        )
        .first()
    )
    return loss, np.array(gradient), np.array(hessian)
