"""Win-loss records and goal statistics per team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.operators import records
from formbook.operators.names import with_roster_names
from formbook.operators.pairings import head_to_head
from formbook.operators.summary import summarize
from formbook.plans.inputs import load_cleaned_log, load_rated_log
from formbook.sources.tables import read_table


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's record, goals, win rate, goals per game and player goal shares."""
    return records.overall(load_cleaned_log(spark, folder))


def record_by_opponent(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's record by opponent, ranked by descending win rate."""
    return records.compute_breakdown(load_cleaned_log(spark, folder), "opponent")


def record_by_roster_opponent(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's record by opponent, resolving misspellings to canonical roster names."""
    log = load_cleaned_log(spark, folder)
    roster_df = read_table(spark, folder, "opponent_roster")
    return records.compute_breakdown(
        log.with_rows(with_roster_names(log.rows, roster_df)), "opponent"
    )


def record_by_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's record by map, ranked by descending win rate."""
    return records.compute_breakdown(load_cleaned_log(spark, folder), "map")


def record_by_tournament(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's record by tournament."""
    return records.compute_breakdown(load_cleaned_log(spark, folder), "tournament_no")


def record_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's record by phase (group or knockout)."""
    return records.compute_breakdown(load_cleaned_log(spark, folder), "phase")


def record_by_venue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's record by venue (home, away or unknown)."""
    return records.compute_breakdown(load_cleaned_log(spark, folder), "home_or_away")


def summary_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's overall metrics and all five breakdowns in one table."""
    return summarize(load_cleaned_log(spark, folder))["records"]


def opponent_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the head-to-head record for each scheduled pairing."""
    h2h_df = head_to_head(
        read_table(spark, folder, "pairings"), load_cleaned_log(spark, folder)
    )
    metric_cols = (
        "games",
        "wins",
        "losses",
        "win_pct",
        "goals_for",
        "goals_against",
        "goal_diff",
    )
    return h2h_df.select("pairing_id", "team_id", "opponent", "found", *metric_cols)


def overtime_record(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each team's actual and Elo-expected results in overtime and regulation."""
    return records.compute_overtime_records(
        load_rated_log(spark, folder, "result", "ot", "goal_diff")
    )


def shot_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's shot conversion rate, save rate and shot share."""
    return records.compute_shot_records(load_cleaned_log(spark, folder))
