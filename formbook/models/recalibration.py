"""Calibrate each forecaster's probabilities with isotonic or logistic regression.

Both methods first aggregate a forecaster's rows into a histogram of bounded size, regardless of the
row count. Only that histogram is passed to a task for fitting.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.probability import log_odds, logistic, squared_error
from formbook.functions.results import row_count
from formbook.models.newton import binomial, fit_grouped_glm
from formbook.operators.calibration import filter_binary_pairs
from formbook.operators.joins import join_null_safe
from formbook.sources.schemas import extend_schema
from formbook.sources.workspace import checkpoint_table

# Log odds span -7..7, so this gives at most 140,000 bins per outcome. Replacing the rows of a bin
# with their mean introduces an error that is second order in the bin width, about 1e-9.
_BINS_PER_LOG_ODDS = 10_000


def fit_isotonic_calibration(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing ``calibrated_p`` for each ``p_milli``, the forecast in thousandths."""
    histogram = (
        filter_binary_pairs(pairs)
        .groupBy(*by, F.rint(F.col("p") * 1000).cast("int").alias("p_milli"))
        .agg(row_count("n"), F.count_if(F.col("y") == 1).alias("wins"))
    )
    schema = extend_schema(histogram, "calibrated_p double")
    return histogram.groupBy(*by).applyInArrow(_pool_adjacent_violators, schema)


def _pool_adjacent_violators(histogram: pa.Table) -> pa.Table:
    histogram = histogram.sort_by("p_milli")
    pools: list[tuple[int, int, int]] = []
    for wins, n in zip(histogram["wins"].to_pylist(), histogram["n"].to_pylist()):
        width = 1
        while pools and pools[-1][0] * n >= wins * pools[-1][1]:
            pooled_wins, pooled_n, pooled_width = pools.pop()
            wins, n, width = wins + pooled_wins, n + pooled_n, width + pooled_width
        pools.append((wins, n, width))
    rates = [wins / n for wins, n, width in pools for _ in range(width)]
    return histogram.append_column("calibrated_p", pa.array(rates))


def fit_logistic_calibration(
    pairs: DataFrame, by: Sequence[str], is_training: Column
) -> DataFrame:
    """Fit a logistic regression on the log odds of the training pairs and evaluate it on the rest.

    ``odds_factor`` above 1 means that the forecaster underestimates wins, and ``slope`` below 1
    that it is overconfident. A prior shrinks both towards 1, the identity calibration.
    """
    p = F.col("p")
    y = F.col("y")
    x = F.col("x")
    training = F.col("training")
    pairs = filter_binary_pairs(pairs).withColumns(
        {"x": log_odds(p), "training": is_training}
    )
    histogram = (
        pairs.filter(training)
        .groupBy(*by, y, F.rint(x * _BINS_PER_LOG_ODDS).alias("cell"))
        .agg(row_count("n"), F.avg(x).alias("x"))
    )

    def fit_group(group: pa.Table) -> pa.Table:
        logits, n, outcome = (group[name].to_numpy() for name in ("x", "n", "y"))
        design = np.column_stack([np.ones_like(logits), logits])
        intercept, slope = fit_grouped_glm(
            binomial, design, n, n * outcome, prior=np.array([0.0, 1.0])
        )
        keys = {name: group[name][:1] for name in by}
        return pa.table({**keys, "intercept": [intercept], "slope": [slope]})

    schema = extend_schema(histogram.select(*by), "intercept double, slope double")
    coefficients = checkpoint_table(
        histogram.groupBy(*by).applyInArrow(fit_group, schema)
    )
    calibrated_p = logistic(F.col("intercept") + F.col("slope") * x)
    return (
        join_null_safe(pairs, coefficients, by)
        .fillna({"intercept": 0.0, "slope": 1.0})
        .groupBy(*by)
        .agg(
            F.count_if(training).alias("train_n"),
            F.count_if(~training).alias("test_n"),
            F.exp(F.max("intercept")).alias("odds_factor"),
            F.max("slope").alias("slope"),
            F.avg(F.when(~training, squared_error(p, y))).alias("brier_before"),
            F.avg(F.when(~training, squared_error(calibrated_p, y))).alias(
                "brier_after"
            ),
        )
    )
