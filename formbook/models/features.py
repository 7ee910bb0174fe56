"""Pre-match features for win models.

An Elo rating reflects only the wins and losses in one log. These features add the team's goal and
shot margins, plus opponent strength and per-map home advantage pooled across all logs. Opponents
and maps are target-encoded as one number each, so a model has only a few inputs regardless of their
cardinality.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.dates import truncate_to_day
from formbook.functions.elo import DEFAULT_RULE, POINTS_PER_LOG_ODDS, venue_sign
from formbook.functions.probability import clip, log_odds
from formbook.functions.results import outcome
from formbook.operators.joins import broadcast_if_small, join_null_safe
from formbook.operators.match_log import MatchLog
from formbook.operators.ordering import with_preceding_aggregates
from formbook.operators.ratings import rate
from formbook.sources.workspace import checkpoint_table

RATING_FEATURES = ("rating_log_odds", "venue")
TEAM_FEATURES = ("team_strength", "win_margin", "goal_margin", "shot_margin")
SHARED_FEATURES = ("opponent_ease", "map_advantage", "knockout")

# Pseudo-counts of zero-margin matches used to smooth the per-team and pooled means, respectively.
_PRIOR_MATCHES = 10
_POOLED_PRIOR_MATCHES = 30


def build_match_features(log: MatchLog, cutoff: date | None = None) -> DataFrame:
    """Return ``day``, the label ``won`` and the features for each match that has a date.

    Team features use the team's earlier matches. Features shared across teams use only earlier
    values of ``period``, which is the first day of the quarter.

    Args:
        cutoff: Treat all matches on or after this day as one period, so shared features do not
            leak results between them.
    """
    period = F.trunc("day", "quarter")
    if cutoff is not None:
        period = F.when(F.col("day") >= cutoff, cutoff).otherwise(period)
    team_features = checkpoint_table(
        _build_team_features(log).withColumn("period", period)
    )

    residual = F.expr("2 * won - 1 - win_margin")
    opponent_means = _mean_over_prior_periods(
        team_features, "opponent", residual, "opponent_ease"
    )
    map_means = _mean_over_prior_periods(
        team_features, "map", residual * F.col("venue"), "map_advantage"
    )
    features = join_null_safe(team_features, opponent_means, ["opponent", "period"])
    features = join_null_safe(features, map_means, ["map", "period"]).drop(
        "opponent", "map"
    )
    return features.withColumn("map_advantage", F.expr("map_advantage * venue"))


def _build_team_features(log: MatchLog) -> DataFrame:
    margins = {
        "win_margin": 2 * outcome() - 1,
        "goal_margin": clip(F.col("goal_diff"), -5, 5),
        "shot_margin": clip(F.try_subtract("shots_for", "shots_against"), -15, 15),
    }
    match_attributes = {
        "won": outcome(),
        "day": truncate_to_day("date"),
        "venue": venue_sign(F.col("home_or_away")),
        "knockout": F.expr("double(phase = 'Knockout')"),
    }
    passthrough_columns = ["match_id", "result", "opponent", "map", *match_attributes]
    rated_log = rate(
        log.with_rows(log.rows.withColumns(margins | match_attributes)),
        keep=[*passthrough_columns, *margins],
    )
    sums = {f"{name}_sum": F.col(name) for name in margins}
    counts = {f"{name}_n": F.expr(f"int({name} IS NOT NULL)") for name in margins}
    history = with_preceding_aggregates(
        rated_log.rows, log.groups, ["seq"], sums=sums | counts
    )
    return history.filter("day IS NOT NULL").select(
        *log.by,
        "seq",
        *passthrough_columns,
        "p_win_pre",
        log_odds(F.col("p_win_pre")).alias("rating_log_odds"),
        ((F.col("elo_pre") - DEFAULT_RULE.start) / POINTS_PER_LOG_ODDS).alias(
            "team_strength"
        ),
        *(
            F.expr(f"{name}_sum / ({name}_n + {_PRIOR_MATCHES}) AS {name}")
            for name in margins
        ),
    )


def _mean_over_prior_periods(
    matches: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    """Compute the smoothed mean of ``value`` over earlier periods, for each ``key`` and period.

    Matches are skewed towards a few keys, so the result is broadcast if its measured size is small.
    """
    prior_periods = (
        Window.partitionBy(key)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mean = F.sum("total").over(prior_periods) / (
        F.sum("n").over(prior_periods) + _POOLED_PRIOR_MATCHES
    )
    means = (
        matches.groupBy(key, "period")
        .agg(F.sum(value).alias("total"), F.count(value).alias("n"))
        .select(key, "period", F.coalesce(mean, F.lit(0.0)).alias(output_col))
    )
    return broadcast_if_small(checkpoint_table(means))
