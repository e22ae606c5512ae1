"""Shared helpers for the lightweight classifiers: deterministic bounded sampling and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, xxhash64

_MAX_NEWTON_STEPS = 100


def sampling_rank(column: str) -> Column:
    """Hash the column to a number in [0, 1), uniformly distributed over its distinct values."""
    return shiftrightunsigned(xxhash64(column), 11) / 2.0**53


def logistic_loss(margins: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, -margins)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights using Newton's method.

    Minimizes the total logistic loss plus `l2_penalty / 2` times the squared distance from `prior`.
    `labels` is 1 or -1 for each row of `features`. Returns the prior if there are no rows.
    """
    signed_features = features * labels[:, None]

    def objective(weights: np.ndarray) -> float:
        return (
            logistic_loss(signed_features @ weights).sum()
            + l2_penalty / 2 * np.square(weights - prior).sum()
        )

    weights = prior.astype(float)
    for _ in range(_MAX_NEWTON_STEPS):
        errors = np.exp(-logistic_loss(-signed_features @ weights))
        gradient = l2_penalty * (weights - prior) - errors @ signed_features
        hessian = (
            l2_penalty * np.eye(len(prior))
            + (signed_features.T * errors * (1 - errors)) @ signed_features
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        while objective(weights - step) > objective(weights):
            step /= 2
        weights = weights - step
    return weights
