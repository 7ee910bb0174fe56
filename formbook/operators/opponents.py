"""Opponent difficulty metrics, per team and across all teams. Names are matched exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.results import games, has_result, losses, row_count, wins
from formbook.operators.groups import Groups
from formbook.operators.joins import join_null_safe
from formbook.operators.match_log import MatchLog
from formbook.operators.ordering import top_n_per_group, with_row_number
from formbook.sources.workspace import checkpoint


def filter_decided_games(log: MatchLog) -> DataFrame:
    """Return the matches that have a result and a non-null opponent."""
    return log.rows.filter(has_result() & F.isnotnull("opponent"))


def schedule_strength(log: MatchLog) -> DataFrame:
    """Compute each team's game-weighted mean of its opponents' win rates against other teams.

    A team's own games are subtracted from each opponent's totals, which avoids a pairwise
    comparison of teams.
    """
    matchups = (
        filter_decided_games(log).groupBy(*log.by, "opponent").agg(games(), wins())
    )
    game_count = F.col("games")
    win_count = F.col("wins")
    opponent_totals = matchups.groupBy("opponent").agg(
        F.sum(game_count).alias("all_games"), F.sum(win_count).alias("all_wins")
    )
    other_games = F.col("all_games") - game_count
    other_wins = F.col("all_wins") - win_count
    opponent_win_rate = F.try_divide(other_games - other_wins, other_games)
    compared_games = F.sum(F.when(other_games > 0, game_count).otherwise(0))
    return (
        join_null_safe(matchups, opponent_totals, ["opponent"])
        .groupBy(*log.by)
        .agg(
            F.sum(game_count).alias("games"),
            F.sum(win_count).alias("wins"),
            compared_games.alias("compared_games"),
            F.try_divide(F.sum(game_count * opponent_win_rate), compared_games).alias(
                "schedule_strength"
            ),
        )
    )


def find_nemesis_opponents(rated_log: MatchLog, count: int = 3) -> DataFrame:
    """Return the opponents against which each team falls furthest short of its expected wins."""
    shortfalls = (
        filter_decided_games(rated_log)
        .groupBy(*rated_log.by, "opponent")
        .agg(games(), wins(), F.expr("sum(p_win_pre * 1000) AS expected"))
        .withColumn("exp_wins", F.expr("expected / 1000"))
        .withColumn("shortfall", F.expr("(expected - wins * 1000) / 1000"))
        .filter("shortfall > 0")
    )
    order = [F.desc("shortfall"), F.desc("games"), "opponent"]
    ranked = top_n_per_group(shortfalls, rated_log.groups, order, count, "position")
    return ranked.select(
        *rated_log.by, "position", "opponent", "games", "wins", "exp_wins", "shortfall"
    )


def compute_opponent_difficulty(rated_log: MatchLog, roster: DataFrame) -> DataFrame:
    """Aggregate each opponent's results and final ratings across logs, and join its roster tier.

    The median is exact. It is selected by row number, since an aggregate would have to hold all
    the ratings of a popular opponent in one task's memory.
    """
    matchups = checkpoint(
        rated_log.rows.filter(F.isnotnull("opponent"))
        .groupBy(*rated_log.by, "opponent")
        .agg(games(), losses(), F.max_by("opp_elo_post", "seq").alias("rating"))
        .drop(*rated_log.by)
    )
    opponent_totals = matchups.groupBy("opponent").agg(
        row_count("teams"),
        F.sum("games").alias("games"),
        F.try_divide(F.sum("losses"), F.sum("games")).alias("opponent_win_rate"),
        F.avg("rating").alias("mean_rating"),
    )
    ratings = matchups.select("opponent", "rating")
    ranked = with_row_number(ratings, Groups(ratings, ["opponent"]), ["rating"])
    stats = (
        join_null_safe(ranked, opponent_totals, ["opponent"])
        .filter(F.abs(2 * F.col("position") - 1 - F.col("teams")) <= 1)
        .groupBy(*opponent_totals.columns)
        .agg(F.avg("rating").alias("median_rating"))
    )
    tiers = roster.groupBy(F.col("opponent_name").alias("opponent")).agg(
        F.min_by("tier", "opponent_id").alias("tier")
    )
    return stats.join(tiers, "opponent", "left").select(
        "opponent", "tier", *stats.columns[1:]
    )
