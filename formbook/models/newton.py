"""Fit small generalized linear models to counts that Spark has already aggregated."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Maps linear predictors to a distribution's log-partition function, mean and variance.
Family = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_STEPS = 200


def binomial(linear: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    log_partition = np.logaddexp(0, linear)
    mean = np.exp(linear - log_partition)
    return log_partition, mean, mean * (1 - mean)


def poisson(linear: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mean = np.exp(linear)
    return mean, mean, mean


def fit_grouped_glm(
    family: Family,
    design: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Return the MAP coefficients under a unit-variance normal prior centred on ``prior``.

    Each row of ``design`` represents ``counts`` observations whose outcomes sum to ``totals``.
    Newton steps are halved until they reduce the loss, so the starting point does not matter.

    Raises:
        RuntimeError: If the coefficients have not converged after 200 steps.
    """

    def loss(coefficients: np.ndarray) -> float:
        linear = design @ coefficients
        penalty = np.square(coefficients - prior).sum() / 2
        return counts @ family(linear)[0] - totals @ linear + penalty

    coefficients = np.array(prior, float)
    for _ in range(_MAX_STEPS):
        _, mean, variance = family(design @ coefficients)
        gradient = design.T @ (counts * mean - totals) + coefficients - prior
        hessian = (design.T * (counts * variance)) @ design + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        # Small steps are always safe, and rounding error in the loss can mask their improvement.
        while np.abs(step).max() > 1e-3 and loss(coefficients - step) > loss(
            coefficients
        ):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-7:
            return coefficients
    raise RuntimeError(f"coefficients still move after {_MAX_STEPS} Newton steps")
