"""Fit multiple ridge logistic regressions on one table using shared scans.

Each scan performs one Newton step for every regression that has not converged. Tasks accumulate the
loss and its derivatives per partition, Spark sums these, and only the totals are collected. About
five scans are needed, regardless of the number of rows and regressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.models.newton import binomial

_MAX_SCANS = 100
# Convergence tolerance on a step's loss reduction per row. The error left is roughly its square.
_SETTLED = 1e-8
# A variance below this fraction of a feature's mean square is floating-point noise.
_NOISE = 1e-12


@dataclass(frozen=True)
class RegressionSpec:
    """A regression's feature columns, ridge penalty (measured in rows) and training row filter."""

    features: Sequence[str]
    penalty: float
    is_training: Column


def fit_regressions(
    rows: DataFrame, label: str, regressions: Sequence[RegressionSpec]
) -> list[Column | None]:
    """Fit each regression and return its predicted probability that ``label`` is 1.

    A regression's result is ``None`` unless its training rows contain both classes. The objective
    matches MLlib's ``LogisticRegression``: standardized coefficients are penalized, the intercept
    is not, and constant features get zero weight. Rows with a null label are skipped.

    Raises:
        RuntimeError: If any regression has not converged after 100 scans.
    """
    fits = list(map(_NewtonSolver, regressions))
    labelled = rows.filter(F.isnotnull(label))
    for _ in range(_MAX_SCANS):
        unconverged = [fit for fit in fits if not fit.settled]
        if not unconverged:
            return [fit.probability() for fit in fits]
        for fit, sums in zip(unconverged, _scan(labelled, label, unconverged)):
            fit.advance(sums)
    raise RuntimeError(f"coefficients still move after {_MAX_SCANS} Newton steps")


class _NewtonSolver:
    """Newton solver for one regression. The first coefficient is the intercept."""

    def __init__(self, regression: RegressionSpec) -> None:
        self.regression, self.settled = regression, False
        self.coefficients = np.zeros(len(regression.features) + 1)
        self._loss, self._ridge = np.inf, None

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step, or backtrack if the loss increased.

        ``sums`` is the summed output of ``_compute_newton_stats`` at the current coefficients.
        """
        size = len(self.coefficients)
        (num_rows, num_positives, loss), gradient, hessian = np.split(
            sums, [3, 3 + size]
        )
        hessian = hessian.reshape(size, size)
        if num_positives in (0, num_rows):
            self.settled = True
            return
        if self._ridge is None:
            # At zero coefficients, rows have equal weight, so the Hessian gives the feature moments.
            means = hessian[0] / hessian[0, 0]
            mean_squares = hessian.diagonal() / hessian[0, 0]
            variances = mean_squares - np.square(means)
            self._free = np.append(True, (variances > _NOISE * mean_squares)[1:])
            self._ridge = (
                self.regression.penalty * variances * num_rows / (num_rows - 1)
            )

        loss += self._ridge @ np.square(self.coefficients) / 2
        if loss > self._loss:
            self._step /= 2
            self.coefficients += self._step
            return
        gradient = gradient + self._ridge * self.coefficients
        free_mask = self._free
        hessian = (hessian + np.diag(self._ridge))[np.ix_(free_mask, free_mask)]
        self._loss, self._step = loss, np.zeros(size)
        self._step[free_mask] = np.linalg.lstsq(
            hessian, gradient[free_mask], rcond=None
        )[0]
        self.coefficients -= self._step
        self.settled = gradient @ self._step < _SETTLED * num_rows

    def probability(self) -> Column | None:
        if self._ridge is None:
            return None
        intercept, *weights = self.coefficients.tolist()
        terms = (
            F.col(name) * weight
            for name, weight in zip(self.regression.features, weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))


def _scan(
    rows: DataFrame, label: str, fits: Sequence[_NewtonSolver]
) -> list[np.ndarray]:
    """Sum ``_compute_newton_stats`` over each fit's training rows in a single scan."""
    feature_names = sorted({name for fit in fits for name in fit.regression.features})
    training_flags = [
        F.coalesce(fit.regression.is_training, F.lit(False)) for fit in fits
    ]
    fields = [F.col(label), F.lit(1), *map(F.col, feature_names), *training_flags]
    models = [
        (
            flag_index,
            [1, *(2 + feature_names.index(name) for name in fit.regression.features)],
            fit.coefficients,
        )
        for flag_index, fit in enumerate(fits, start=2 + len(feature_names))
    ]
    end_offsets = np.cumsum(
        [3 + len(indices) + len(indices) ** 2 for _, indices, _ in models]
    )
    num_fields = len(fields)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(end_offsets[-1])
        for batch in batches:
            matrix = batch[0].flatten().to_numpy().reshape(-1, num_fields).T.copy()
            for (flag_index, indices, coefficients), model_totals in zip(
                models, np.split(totals, end_offsets[:-1])
            ):
                training = matrix[[0, *indices]].take(
                    np.flatnonzero(matrix[flag_index]), axis=1
                )
                model_totals += _compute_newton_stats(
                    training[1:], training[0], coefficients
                )
        yield pa.record_batch({"place": np.arange(len(totals)), "value": totals})

    # A single array column transfers to Python much faster than separate columns.
    inputs = rows.select(
        F.array(*(field.cast("double") for field in fields)).alias("fields")
    )
    partial_sums = inputs.mapInArrow(aggregate_partition, "place long, value double")
    sums = np.zeros(end_offsets[-1])
    for index, value in partial_sums.groupBy("place").sum("value").collect():
        sums[index] = value
    return np.split(sums, end_offsets[:-1])


def _compute_newton_stats(
    design: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the row count, positive count, loss, gradient and Hessian as one flat array.

    ``design`` has one row per feature.
    """
    linear = coefficients @ design
    log_partition, mean, variance = binomial(linear)
    totals = [len(labels), labels.sum(), log_partition.sum() - labels @ linear]
    hessian = (design * variance) @ design.T
    return np.concatenate([totals, design @ (mean - labels), hessian.ravel()])
