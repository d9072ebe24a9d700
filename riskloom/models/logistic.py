"""A small L2-regularised logistic regression, used as an interpretable baseline.

With few features, the full Hessian takes a single aggregation and Newton's method converges in a few
passes over the data. Spark ML's L-BFGS stalls at about five digits of accuracy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, struct

from riskloom.functions.numeric import finite
from riskloom.sources.workspace import scratch_folder

INTERCEPT = "intercept"

_MAX_ITERATIONS = 100
# Convergence is quadratic, so after a step this small the error is at the limit of double precision.
_STEP_TOLERANCE = 1e-7


def fit_logistic(
    df: DataFrame, features: Sequence[str], is_positive: Column, penalty: float
) -> dict[str, float | None]:
    """Fit the intercept and weights that minimise the mean logistic loss plus ``penalty`` times the squared weights.

    Features are standardised using their finite values. Missing and non-finite values are mean-imputed, and
    zero-variance features get a weight of 0. All coefficients are None if either class is absent.
    """
    terms = [INTERCEPT, *features]
    input_df = df.select(
        is_positive.cast("double").alias("y"),
        *[finite(name).alias(name) for name in features],
    )
    with scratch_folder(df.sparkSession, "logistic") as folder:
        train_df = folder.write_table(input_df)
        base_rate, *stats = train_df.agg(
            avg("y"), *[struct(avg(name), F.stddev(name)) for name in features]
        ).first()
        if base_rate in (None, 0, 1):
            return dict.fromkeys(terms)

        standardised = [
            coalesce((col(name) - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
            for name, (mean, stddev) in zip(features, stats)
        ]
        design_df = train_df.select(
            "y",
            *[
                value.alias(f"x{i}")
                for i, value in enumerate([lit(1.0), *standardised])
            ],
        )
        initial_weights = np.array(
            [math.log(base_rate / (1 - base_rate))] + [0.0] * len(features)
        )
        return dict(
            zip(
                terms,
                _minimise(
                    design_df,
                    initial_weights,
                    np.array([0.0] + [penalty] * len(features)),
                ).tolist(),
            )
        )


def _minimise(
    design_df: DataFrame, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise the penalised loss with Newton's method, halving any step that increases it."""
    best_loss, step = math.inf, np.zeros_like(weights)
    for _ in range(_MAX_ITERATIONS):
        candidate_weights = weights + step
        loss, gradient, hessian = _mean_loss(design_df, candidate_weights)
        loss += penalties @ candidate_weights**2
        if loss > best_loss and not math.isclose(loss, best_loss):
            step /= 2
            continue
        weights, best_loss = candidate_weights, loss
        step = -np.linalg.solve(
            hessian + np.diag(2 * penalties), gradient + 2 * penalties * weights
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights + step
    raise ArithmeticError(
        f"the logistic model did not converge in {_MAX_ITERATIONS} passes"
    )


def _mean_loss(
    design_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean logistic loss, gradient and Hessian at the given weights."""
    columns = [f"x{i}" for i in range(len(weights))]
    log_odds = " + ".join(
        f"{weight!r}D * {column}" for weight, column in zip(weights.tolist(), columns)
    )
    upper_indices = np.triu_indices(len(columns))
    loss, *means = (
        design_df.selectExpr("*", f"{log_odds} AS z")
        .selectExpr("*", "1 / (1 + exp(-z)) AS p")
        .selectExpr(
            "avg(greatest(z, 0) + log1p(exp(-abs(z))) - y * z)",
            *[f"avg((p - y) * {column})" for column in columns],
            *[
                f"avg(p * (1 - p) * {columns[i]} * {columns[j]})"
                for i, j in zip(*upper_indices)
            ],
        )
        .first()
    )
    hessian = np.zeros((len(columns), len(columns)))
    hessian[upper_indices] = hessian.T[upper_indices] = means[len(columns) :]
    return loss, np.array(means[: len(columns)]), hessian
