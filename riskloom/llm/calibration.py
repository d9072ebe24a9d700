"""Probability calibration for classifier margins."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def fit_platt_scaling(
    labels: Sequence[bool], margins: Sequence[float], *covariates: Sequence[float]
) -> list[float]:
    """Return the intercept and coefficients of a logistic fit. Label smoothing keeps them finite (Platt 1999).

    Any ``covariates`` get an L2 penalty, so they contribute only where the margin does not explain the labels.
    """
    is_positive = np.asarray(labels, dtype=bool)
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design = np.column_stack([np.ones(len(margins)), margins, *covariates])
    penalties = np.array([1e-6, 1e-6, *[0.5] * len(covariates)])

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, design @ weights).sum()
            - targets @ design @ weights
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(len(penalties))
    for _ in range(30):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.diag(
            penalties
        )
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - targets) + penalties * weights
        )
        weights = min((weights - step / 2**halvings for halvings in range(6)), key=loss)
    return weights.tolist()
