"""Run each streaming job from empty state, replaying the input tables in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.sources.tables import read_table
from formbook.sources.workspace import output_folder
from formbook.streaming import forecasts, matches
from formbook.streaming.backfill import backfill, backfill_in_order
from formbook.streaming.uploads import UploadIntake


def stream_match_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incoming match entries and write each to a stored table exactly once."""
    return backfill(matches.MatchIngest(spark, output_folder(spark, "ingest")), folder)


def stream_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest CSV uploads, keeping the latest valid upload per team and file name."""
    return backfill(UploadIntake(spark, output_folder(spark, "uploads")), folder)


def stream_opponent_records(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each team's record against each opponent as matches arrive."""
    return backfill(
        matches.OpponentRecords(spark, output_folder(spark, "records")), folder
    )


def stream_live_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Update Elo ratings and flag upsets as each match arrives."""
    job = matches.LiveRatings(spark, output_folder(spark, "ratings"))
    return backfill_in_order(job, folder, arrival="logged_at")


def stream_opponent_scouting(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each team's scouting table, handling out-of-order matches."""
    return backfill(
        matches.LiveScouting(spark, output_folder(spark, "scouting")), folder
    )


def stream_daily_league_results(spark: SparkSession, folder: str) -> DataFrame:
    """Count each league's results, goals and late entries per day as matches arrive."""
    teams = read_table(spark, folder, "teams")
    job = matches.DailyLeagueResults(spark, output_folder(spark, "days"), teams)
    return backfill(job, folder)


def stream_play_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each team's incoming matches and compute the win-loss record per session."""
    return backfill(
        matches.PlaySessions(spark, output_folder(spark, "sessions")), folder
    )


def stream_sliding_brier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each forecaster's Brier score over sliding seven-day windows."""
    return backfill(
        forecasts.SlidingBrier(spark, output_folder(spark, "windows")), folder
    )


def stream_forecast_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Join the forecast and result streams, and score each forecast once."""
    job = forecasts.ForecastSettlement(spark, output_folder(spark, "settlement"))
    return backfill(job, folder)
