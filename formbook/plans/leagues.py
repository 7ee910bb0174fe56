"""Cross-team statistics for leagues, opponents, maps and players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.operators import leagues, opponents, players, sketches
from formbook.plans.inputs import load_cleaned_log, load_rated_log
from formbook.sources.tables import read_table


def league_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the teams in each league by current rating."""
    rated_log = load_rated_log(spark, folder, "result", "goals_for", "goals_against")
    return leagues.build_league_tables(read_table(spark, folder, "teams"), rated_log)


def league_record_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of win-loss records by league, map, phase and venue, with all subtotals."""
    return leagues.build_record_cube(
        load_cleaned_log(spark, folder), read_table(spark, folder, "teams")
    )


def home_advantage_by_map(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the observed home advantage on each map, in rating points."""
    return leagues.home_advantage(load_cleaned_log(spark, folder).rows)


def strength_of_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's schedule strength from its opponents' results against all other teams."""
    return opponents.schedule_strength(load_cleaned_log(spark, folder))


def opponent_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each opponent's results and final ratings across all logs, with its roster tier."""
    rated_log = load_rated_log(spark, folder, "opponent", "result")
    return opponents.compute_opponent_difficulty(
        rated_log, read_table(spark, folder, "opponent_roster")
    )


def player_scoring_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rank players by total goals across all their teams."""
    teams_df = read_table(spark, folder, "teams")
    return players.build_scoring_table(load_cleaned_log(spark, folder).rows, teams_df)


def player_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of teams linked by shared players, with their combined records."""
    return players.find_connected_teams(
        read_table(spark, folder, "teams"), load_cleaned_log(spark, folder).rows
    )


def approx_rating_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of pre-match ratings by league and month."""
    rated_log = load_rated_log(spark, folder, "date")
    return sketches.approx_rating_quantiles(
        rated_log, read_table(spark, folder, "teams")
    )


def approx_opponent_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct teams that played each opponent, per month and overall."""
    return sketches.approx_teams_per_opponent(load_cleaned_log(spark, folder).rows)


def approx_frequent_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which (opponent, map) pairs account for at least 0.1% of all matches."""
    return sketches.approx_common_matchups(read_table(spark, folder, "match_log"))
