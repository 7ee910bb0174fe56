"""Expressions and aggregates over the ``result`` and ``p_win_pre`` columns of a match table.

Rating forecasts have three decimal places, so they are scaled by 1000 before summing. The resulting
whole-number sums are exact and independent of aggregation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.rounding import round_scaled


def or_unknown(name: str) -> Column:
    """Replace nulls in the string column ``name`` with ``Unknown``."""
    return F.expr(f"coalesce({name}, 'Unknown') AS {name}")


def is_win() -> Column:
    return F.expr("result = 'W'")


def is_loss() -> Column:
    return F.expr("result = 'L'")


def has_result() -> Column:
    return F.expr("result IS NOT NULL")


def outcome() -> Column:
    """Return 1 for a win, 0 for a loss and null for a missing result."""
    return F.expr("double(result = 'W')")


def is_favored_loss() -> Column:
    """Flag losses with a pre-match win probability above 0.5. Never null."""
    return F.expr("(result = 'L' AND p_win_pre > 0.5d) IS TRUE")


def is_underdog_win() -> Column:
    """Flag wins with a pre-match win probability below 0.5. Never null."""
    return F.expr("(result = 'W' AND p_win_pre < 0.5d) IS TRUE")


def forecast_residual() -> Column:
    """Return the outcome minus the pre-match win probability."""
    return F.expr("(double(result = 'W') * 1000 - p_win_pre * 1000) / 1000")


def row_count(name: str) -> Column:
    """Count all rows and alias the result as ``name``."""
    return F.expr(f"count(*) AS {name}")


def games() -> Column:
    """Count rows with a non-null result."""
    return F.expr("count(result) AS games")


def wins() -> Column:
    return F.expr("count_if(result = 'W') AS wins")


def losses() -> Column:
    return F.expr("count_if(result = 'L') AS losses")


def total(name: str) -> Column:
    """Sum a count column, treating nulls as 0. Return null on overflow."""
    return F.expr(f"try_sum(coalesce({name}, 0)) AS {name}")


def total_of_totals(name: str) -> Column:
    """Sum subtotals from ``total``. Return null if the sum or any subtotal overflowed."""
    return F.expr(f"if(count({name}) = count(*), try_sum({name}), NULL) AS {name}")


def expected_wins() -> Column:
    """Sum the pre-match win probabilities of rows with a non-null result."""
    return F.expr("sum(if(result IS NULL, 0, p_win_pre * 1000)) / 1000 AS exp_wins")


def win_rate(denominator: str = "games") -> Column:
    """Return ``wins / denominator`` to three decimal places, or 0 if the denominator is 0."""
    return round_scaled(f"coalesce(try_divide(wins, {denominator}), 0)", 3)
