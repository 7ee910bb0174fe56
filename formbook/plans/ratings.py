"""Elo ratings, rating trends and forecasts for scheduled games."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formbook.functions.dates import truncate_to_day
from formbook.functions.elo import EloRule
from formbook.jobs.edits import CorrectedRatings
from formbook.jobs.exports import export_blocks
from formbook.jobs.refresh import RatingRefresher
from formbook.operators import pairings, projection, ratings, trends, tuning
from formbook.plans.inputs import load_cleaned_log, create_output_folder, load_rated_log
from formbook.sources.tables import read_table
from formbook.sources.workspace import checkpoint, output_folder

# Start dates of the second and third incremental loads.
LOAD_STARTS = (date(2025, 1, 1), date(2025, 7, 1))


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return both sides' ratings before and after each match, and the pre-match win probability."""
    detail_cols = ("match_id", "opponent", "result")
    rated_log = load_rated_log(spark, folder, *detail_cols)
    return rated_log.rows.select(
        "team_id", "seq", *detail_cols, *ratings.RATING_COLUMNS[1:]
    )


def rating_history_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating history with Elo updates scaled by margin of victory."""
    rule = EloRule(margin="simple")
    keep_cols = ["match_id", "home_or_away", "goal_diff"]
    rated_log = ratings.rate(load_cleaned_log(spark, folder), rule, keep=keep_cols)
    factor = ratings.margin_factor(rule).alias("margin_factor")
    return rated_log.rows.select(
        "team_id",
        "seq",
        "match_id",
        factor,
        "elo_pre",
        "elo_post",
        "opp_elo_post",
        "p_win_pre",
    )


def rating_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each team among its opponents by final rating, export to CSV and read it back."""
    rated_log = load_rated_log(spark, folder, "opponent")
    leaderboard_df = ratings.leaderboard(
        ratings.final_ratings(rated_log), rated_log.groups
    )
    return export_blocks(
        {"ratings": leaderboard_df}, create_output_folder(spark, "leaderboard")
    )["ratings"]


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's current rating and overall rank."""
    return ratings.compute_rating_standings(load_rated_log(spark, folder))


def pairing_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each scheduled pairing using the team's final ratings."""
    ratings_df = checkpoint(
        ratings.final_ratings(load_rated_log(spark, folder, "opponent"))
    )
    forecasts_df = pairings.forecast_pairings(
        read_table(spark, folder, "pairings"), ratings_df
    )
    return forecasts_df.select(
        "pairing_id", "team_id", "team_rating", "opponent_rating", "met_before", "p_win"
    )


def pairing_asof_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each pairing using point-in-time ratings from before its scheduled date."""
    rated_log = load_rated_log(spark, folder, "opponent", "date")
    forecasts_df = pairings.forecast_pairings_as_of(
        read_table(spark, folder, "pairings"), rated_log
    )
    return forecasts_df.select(
        "pairing_id",
        "team_id",
        "prior_matches",
        "team_rating",
        "opponent_rating",
        "p_win",
    )


def schedule_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each team's wins and final rating over its schedule, with prediction intervals."""
    ratings_df = checkpoint(
        ratings.final_ratings(load_rated_log(spark, folder, "opponent"))
    )
    return projection.project_schedules(
        read_table(spark, folder, "pairings"), ratings_df
    )


def pair_rating_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply one Elo update to each row of ``rating_pairs``. Draws are supported."""
    updated_df = pairings.update_pair_ratings(read_table(spark, folder, "rating_pairs"))
    return updated_df.select(
        "pair_id", "expected_a", "applied", "new_rating_a", "new_rating_b"
    )


def tournament_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's finish and rating change per tournament."""
    return trends.compute_tournament_finishes(
        load_rated_log(spark, folder, "tournament_no", "round", "result")
    )


def rating_peak_and_slump(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's highest rating, lowest rating and maximum drawdown."""
    return trends.compute_peaks_and_drawdowns(load_rated_log(spark, folder))


def monthly_rating_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end snapshots of each team's rating and rank."""
    return trends.compute_month_end_ratings(load_rated_log(spark, folder, "date"))


def rating_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Score forecasts on all logs for a grid of K-factors, home advantages and margin modes."""
    return tuning.score_rules(load_cleaned_log(spark, folder), tuning.build_rule_grid())


def opponent_start_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Refine opponents' initial ratings by pooling their final ratings over five iterations."""
    return tuning.pooled_start_ratings(load_cleaned_log(spark, folder))


def rerate_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Store all ratings, recompute them for teams with edited matches, and report the changes."""
    log_df = read_table(spark, folder, "match_log")
    store = CorrectedRatings(spark, output_folder(spark, "corrected-ratings"))
    store.load(log_df)
    return store.correct(log_df, read_table(spark, folder, "match_edits"))


def incremental_rating_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ratings in three incremental loads split by ``logged_at`` and report on each load."""
    log_df = read_table(spark, folder, "match_log")
    store_dir = output_folder(spark, "rating-refresh")
    load_no_col = 1 + sum(
        (truncate_to_day("logged_at") >= start).cast("int") for start in LOAD_STARTS
    )
    for load_no in range(1, len(LOAD_STARTS) + 2):
        RatingRefresher(spark, store_dir).apply_load(
            load_no, log_df.filter(load_no_col == load_no)
        )
    return RatingRefresher(spark, store_dir).history().drop("replayed_matches")
