"""Elo rating history for each match log, and final ratings for the team and its opponents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.elo import DEFAULT_RULE, EloRule, win_probability
from formbook.functions.results import row_count
from formbook.functions.rounding import round_binary, round_scaled
from formbook.operators.elo_replay import (
    explode_sides,
    partition_and_sort_steps,
    replay_steps,
    build_step_columns,
)
from formbook.operators.elo_segments import pack_segments, solve_initial_ratings
from formbook.operators.groups import SEGMENT, Groups
from formbook.operators.match_log import MatchLog
from formbook.operators.ordering import with_row_number, with_rank

# Input columns (besides the grouping and sort keys) and output columns of the rating calculation.
RATING_INPUTS = ("opponent", "result", "home_or_away", "goal_diff")
RATING_COLUMNS = (
    "seq",
    "elo_pre",
    "elo_post",
    "opp_elo_pre",
    "opp_elo_post",
    "p_win_pre",
)

# Schema and key columns of the stored final ratings.
FINAL_RATINGS_SCHEMA = (
    "team_id bigint, entity string, is_focal boolean, rating double, seq bigint"
)
RATED_ENTITY_KEYS = ("team_id", "entity", "is_focal")


def rate(
    log: MatchLog,
    rule: EloRule = DEFAULT_RULE,
    *,
    keep: Sequence[str] | None = None,
    openings: DataFrame | None = None,
) -> MatchLog:
    """Replay each log in order and add ``RATING_COLUMNS`` to its matches.

    Each log has its own rating for the team and for every opponent name; null opponents share one
    rating. ``p_win_pre`` is the win probability rounded to three decimal places, while updates use
    the unrounded value. A match without a result gets a forecast but leaves the ratings unchanged.

    Regular logs require one shuffle. Logs too large for one task are rated in parallel segments,
    which agree exactly at their boundaries and stay within about 1e-9 points of a serial replay.

    Args:
        keep: The columns to return besides the keys and the ratings. Defaults to all columns.
        openings: Previous ``final_ratings`` to use as initial ratings instead of ``rule.start``.
    """
    selected_cols = log.rows.columns if keep is None else [*log.by, *keep]
    passthrough_cols = [
        *(name for name in selected_cols if name not in RATING_COLUMNS),
        "_advantage",
    ]
    step_cols = build_step_columns(log, rule)
    unused_cols = set(log.rows.columns) - {*passthrough_cols, *log.order, "opponent"}
    steps = log.rows.withColumns(step_cols).drop(*unused_cols)
    order = log.oldest_first()
    log_partitions = log.groups.partitions
    segment_partitions = log.groups.segment_partitions

    if log.groups.any_long:
        regular_df, oversized_df = log.groups.separate(steps)
        oversized_df = log.groups.segmented(oversized_df, order)
        regular_ratings, oversized_ratings = (
            (None, None) if openings is None else log.groups.separate(openings)
        )
        packed_segments = pack_segments(
            oversized_df,
            log.by,
            order,
            rule.start,
            oversized_ratings,
            partitions=segment_partitions,
        )
        segment_ratings = solve_initial_ratings(packed_segments, log.by)
        regular_steps = partition_and_sort_steps(
            regular_df, log.by, order, regular_ratings, log_partitions
        )
        segment_steps = partition_and_sort_steps(
            oversized_df, [*log.by, SEGMENT], order, segment_ratings, segment_partitions
        )
        rated_df = replay_steps(regular_steps, rule.start, passthrough_cols).union(
            replay_steps(segment_steps, rule.start, passthrough_cols)
        )
    else:
        rated_df = replay_steps(
            partition_and_sort_steps(steps, log.by, order, openings, log_partitions),
            rule.start,
            passthrough_cols,
        )

    p_win = win_probability(F.col("elo_pre"), F.col("opp_elo_pre"), F.col("_advantage"))
    rated_df = (
        rated_df.withColumn("p_win_pre", p_win)
        .withColumn("p_win_pre", round_binary("p_win_pre", 3))
        .drop("_advantage")
    )
    return log.numbered(rated_df)


def margin_factor(rule: EloRule) -> Column:
    """Return the margin-of-victory multiplier that ``rule`` applied to a match's Elo update."""
    goal_diff = F.col("goal_diff")
    rating_gap = F.abs(
        F.col("elo_pre") + rule.advantage(F.col("home_or_away")) - F.col("opp_elo_pre")
    )
    return rule.margin_weight(goal_diff) / (
        1 + rule.margin_damping(goal_diff) * rating_gap
    )


def current_rating() -> Column:
    """Return an aggregate expression for the team's latest rating, rounded to one decimal place."""
    return round_binary("max_by(elo_post, seq)", 1).alias("current_rating")


def final_ratings(rated_log: MatchLog) -> DataFrame:
    """Return the latest rating of the team (``is_focal``) and of each opponent in every log.

    ``seq`` is the sequence number of that entity's last match. The result can be stored and passed
    back to ``rate`` as ``openings``.
    """
    return (
        rated_log.rows.select(*rated_log.by, "seq", explode_sides())
        .groupBy(*rated_log.by, "entity", "is_focal")
        .agg(F.max_by("after", "seq").alias("rating"), F.max("seq").alias("seq"))
    )


def leaderboard(ratings: DataFrame, groups: Groups) -> DataFrame:
    """Rank the ``final_ratings`` of each log, highest first.

    Ratings are compared at six decimal places so that floating-point error does not break ties.
    """
    order = [
        round_scaled("rating", 6).desc(),
        F.desc("is_focal"),
        F.asc_nulls_last("entity"),
    ]
    ranked = with_row_number(ratings, groups.of_values("opponent"), order)
    return ranked.select(*groups.by, "position", "entity", "is_focal", "rating")


def compute_rating_standings(rated_log: MatchLog) -> DataFrame:
    """Return each team's current rating, overall rank and the fraction of teams rated below it."""
    current_ratings = rated_log.rows.groupBy(*rated_log.by).agg(
        row_count("matches"), current_rating()
    )
    return with_rank(current_ratings, "current_rating")
