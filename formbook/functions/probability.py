"""Probability expressions: clipping, log odds, scoring rules and equal-width binning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUT_OF_RANGE_BIN = -1
# Clip probabilities this far from 0 and 1, where the log odds are infinite.
_PROBABILITY_EPSILON = 0.001


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_odds(p: Column) -> Column:
    """Compute ln(p / (1 - p)), with p clipped to [0.001, 0.999]."""
    p = clip(p, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
    return F.log(p / (1 - p))


def logistic(x: Column) -> Column:
    """Convert log odds ``x`` to a probability."""
    return 1 / (1 + F.exp(-x))


def squared_error(p: Column, y: Column) -> Column:
    return (p - y) * (p - y)


def log_loss(p: Column, y: Column) -> Column:
    """Compute the negative log-likelihood of outcome ``y``, with p clipped to [0.001, 0.999]."""
    p = clip(p, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
    return -F.log(F.when(y == 1, p).when(y == 0, 1 - p))


def bin_edge(index: Column, bins: Column | int) -> Column:
    """Return the edge at ``index`` for ``bins`` equal-width bins over [0, 1]."""
    return F.when(index == bins, 1.0).otherwise(index * (1.0 / bins))


def bin_index(p: Column, bins: Column | int) -> Column:
    """Return a probability's equal-width bin index, or ``OUT_OF_RANGE_BIN`` outside [0, 1].

    Bins are right-inclusive, and the first also includes 0. Rounded forecasts often fall exactly
    on an edge, so ``p`` is compared directly with the nearest edge.
    """
    nearest_edge = F.rint(p * bins).cast("int")
    index = F.when(p > bin_edge(nearest_edge, bins), nearest_edge).otherwise(
        nearest_edge - 1
    )
    return F.when(p.between(0, 1), F.greatest(index, F.lit(0))).otherwise(
        OUT_OF_RANGE_BIN
    )


def bin_label(low: Column, high: Column) -> Column:
    """Format a bin in interval notation, such as ``[0.0, 0.1]`` or ``(0.1, 0.2]``."""
    return F.concat(
        F.when(low == 0, "[").otherwise("("),
        F.round(low, 3).cast("string"),
        F.lit(", "),
        F.round(high, 3).cast("string"),
        F.lit("]"),
    )
