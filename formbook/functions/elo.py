"""Elo rating formulas and parameters."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lead of this many rating points multiplies the odds of winning by ten.
ELO_SCALE = 400.0
POINTS_PER_LOG_ODDS = ELO_SCALE / math.log(10)

# Margin scaling multiplies a rating update by ln(margin + 1) * 2.2 / (0.001 * rating gap + 2.2).
MARGIN_MODES = ("none", "simple")
MARGIN_DAMPING = 0.001 / 2.2


def win_probability(
    rating: Column, opponent_rating: Column, advantage: Column | float = 0.0
) -> Column:
    """Return the probability of beating the opponent, with ``advantage`` added to ``rating``."""
    return 1 / (
        1 + F.pow(F.lit(10.0), (opponent_rating - rating - advantage) / ELO_SCALE)
    )


def venue_sign(venue: Column) -> Column:
    """Return 1 for home, -1 for away and 0 for an unknown venue."""
    return F.when(venue == "H", 1.0).when(venue == "A", -1.0).otherwise(0.0)


@dataclass(frozen=True)
class EloRule:
    """Parameters for Elo rating updates.

    Attributes:
        k: K-factor, the maximum rating change per match before margin scaling.
        home_advantage: Points added to the home team for forecasts, never to stored ratings.
        margin: ``simple`` to scale updates by the margin of victory, otherwise ``none``.
        start: Initial rating for a team with no matches.

    The first three accept columns, so each match log can have its own settings.
    """

    k: float | Column = 20.0
    home_advantage: float | Column = 50.0
    margin: str | Column = "none"
    start: float = 1500.0

    def __post_init__(self) -> None:
        if not isinstance(self.margin, Column) and self.margin not in MARGIN_MODES:
            raise ValueError(
                f"margin must be one of {MARGIN_MODES}, not {self.margin!r}"
            )
        for name in ("k", "home_advantage", "start"):
            value = getattr(self, name)
            if not isinstance(value, Column) and not math.isfinite(value):
                raise ValueError(f"{name} must be a finite number, not {value!r}")

    def advantage(self, venue: Column) -> Column:
        """Return the venue adjustment in rating points, negated for away matches."""
        return venue_sign(venue) * self.home_advantage

    def margin_weight(self, goal_diff: Column) -> Column:
        """Return the margin multiplier for equally rated teams, or 1 if the margin is unknown."""
        weight = F.log(F.abs(goal_diff.cast("double")) + 1)
        return F.when(self._scales(goal_diff), weight).otherwise(1.0)

    def margin_damping(self, goal_diff: Column) -> Column:
        """Return the damping per point of rating gap, which discounts big wins over weak teams."""
        return F.when(self._scales(goal_diff), MARGIN_DAMPING).otherwise(0.0)

    def _scales(self, goal_diff: Column) -> Column:
        return (F.lit(self.margin) == "simple") & goal_diff.isNotNull()


DEFAULT_RULE = EloRule()
