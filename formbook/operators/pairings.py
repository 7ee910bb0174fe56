"""Forecasts for scheduled games, and single-match Elo updates from existing ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.dates import truncate_to_day
from formbook.functions.elo import DEFAULT_RULE, EloRule, win_probability
from formbook.functions.parsing import finite_or_null, parse_venue
from formbook.operators.groups import Groups
from formbook.operators.joins import join_null_safe
from formbook.operators.match_log import MatchLog
from formbook.operators.ordering import with_preceding_aggregates
from formbook.operators.records import aggregate_records_by
from formbook.sources.workspace import checkpoint


def head_to_head(pairings: DataFrame, log: MatchLog) -> DataFrame:
    """Add the head-to-head record to each pairing; ``found`` indicates whether one exists."""
    joined = join_null_safe(
        pairings, aggregate_records_by(log, "opponent"), [*log.by, "opponent"]
    )
    return joined.withColumn("found", F.col("games").isNotNull())


def forecast_pairings(
    pairings: DataFrame,
    ratings: DataFrame,
    by: Sequence[str] = ("team_id",),
    rule: EloRule = DEFAULT_RULE,
) -> DataFrame:
    """Add both sides' ratings and ``p_win`` to each pairing, from stored ``final_ratings``."""
    team_ratings = ratings.filter("is_focal").select(
        *by, F.col("rating").alias("team_rating")
    )
    opponent_ratings = ratings.filter(~F.col("is_focal")).select(
        *by, F.col("entity").alias("opponent"), F.col("rating").alias("opponent_rating")
    )
    joined = join_null_safe(
        join_null_safe(pairings, team_ratings, by), opponent_ratings, [*by, "opponent"]
    )
    return _with_forecast(
        joined.withColumn("met_before", F.isnotnull("opponent_rating")), rule
    )


def forecast_pairings_as_of(
    pairings: DataFrame, rated_log: MatchLog, rule: EloRule = DEFAULT_RULE
) -> DataFrame:
    """Forecast each pairing from the latest ratings before the day of ``scheduled_at``.

    The as-of join is implemented as a union and a forward fill. Pairings and end-of-day rating
    states are combined into one timeline, where each pairing takes the latest preceding state.
    """
    daily_states = (
        rated_log.rows.filter(F.col("date").isNotNull())
        .groupBy(*rated_log.by, "opponent", truncate_to_day("date").alias("_day"))
        .agg(
            F.max("seq").alias("seq"),
            F.max_by("elo_post", "seq").alias("team"),
            F.max_by("opp_elo_post", "seq").alias("other"),
        )
        .select(
            *rated_log.by,
            "opponent",
            "_day",
            F.struct("seq", "team", "other").alias("_state"),
        )
    )
    scheduled = pairings.withColumn("_day", truncate_to_day("scheduled_at"))
    timeline = checkpoint(scheduled.unionByName(daily_states, allowMissingColumns=True))

    state = F.col("_state")
    groups = Groups(timeline, rated_log.by)
    order = [F.asc_nulls_first("_day"), state.isNotNull()]
    timeline = with_preceding_aggregates(
        timeline, groups, order, maxima={"_last": state}
    )
    timeline = with_preceding_aggregates(
        timeline, groups, order, maxima={"_met": state}, within=["opponent"]
    )
    rated_pairings = timeline.filter(state.isNull()).select(
        *pairings.columns,
        F.coalesce("_last.seq", F.lit(0)).alias("prior_matches"),
        F.col("_last.team").alias("team_rating"),
        F.col("_met.other").alias("opponent_rating"),
    )
    return _with_forecast(rated_pairings, rule)


def _with_forecast(pairings: DataFrame, rule: EloRule) -> DataFrame:
    rating_cols = ("team_rating", "opponent_rating")
    advantage = rule.advantage(parse_venue("home_or_away"))
    filled = pairings.withColumns(
        {name: F.coalesce(name, F.lit(rule.start)) for name in rating_cols}
    )
    return filled.withColumn(
        "p_win", win_probability(*map(F.col, rating_cols), advantage)
    )


def update_pair_ratings(pairs: DataFrame, rule: EloRule = DEFAULT_RULE) -> DataFrame:
    """Apply one Elo update to each row of ``rating_a``, ``rating_b``, ``score_a`` and ``k``.

    Missing ratings and K-factors default to those in ``rule``. A score of 0.5 is a draw. A score
    outside [0, 1] leaves the ratings unchanged and sets ``applied`` to false.
    """
    rating_a, rating_b = (
        F.coalesce(finite_or_null(name), F.lit(rule.start))
        for name in ("rating_a", "rating_b")
    )
    k = F.coalesce(finite_or_null("k"), F.lit(rule.k))
    delta = F.when(
        F.col("applied"), k * (F.col("score_a") - F.col("expected_a"))
    ).otherwise(0.0)
    return (
        pairs.withColumn("expected_a", win_probability(rating_a, rating_b))
        .withColumn("applied", F.coalesce(F.col("score_a").between(0, 1), F.lit(False)))
        .withColumns(
            {"new_rating_a": rating_a + delta, "new_rating_b": rating_b - delta}
        )
    )
