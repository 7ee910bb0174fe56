"""Recent form, scouting, upsets and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.jobs.feature_store import (
    HEAD_TO_HEAD_FEATURES,
    TEAM_FEATURES,
    FeatureStore,
)
from formbook.operators import form
from formbook.operators.opponents import find_nemesis_opponents
from formbook.plans.inputs import load_cleaned_log, load_rated_log
from formbook.sources.tables import read_table
from formbook.sources.workspace import output_folder


def recent_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's last ten matches with win probability, residual and upset flags."""
    return form.recent_results(
        load_rated_log(spark, folder, "result", *form.MATCH_DETAILS)
    )


def recent_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each team's actual and Elo-expected wins over its last ten matches."""
    rated_log = load_rated_log(spark, folder, "result")
    return form.form_summary(form.recent_results(rated_log), rated_log.by)


def opponent_scouting(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each team's last ten matches by opponent: games, wins, latest result and date."""
    return form.scouting(load_cleaned_log(spark, folder))


def upset_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each team's favored losses and underdog wins by descending forecast error."""
    upsets_df = form.upsets(
        load_rated_log(spark, folder, "match_id", "opponent", "result")
    )
    return upsets_df.select(
        "team_id",
        "seq",
        "match_id",
        "opponent",
        "kind",
        "p_win_pre",
        "delta",
        "position",
    )


def prematch_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pre-match features: win probability, form, head-to-head record and rest days."""
    rated_log = load_rated_log(
        spark, folder, "match_id", "date", "opponent", "result", "goal_diff"
    )
    return form.form_before_each_match(rated_log).select(
        *("team_id", "seq", "match_id", "elo_pre", "p_win_pre"),
        *("form_n", "form_wins", "form_goal_diff", "form_exp_wins"),
        *("h2h_games", "h2h_wins", "rest_days"),
    )


def win_loss_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's longest winning streak, longest losing streak and current streak."""
    return form.streaks(load_cleaned_log(spark, folder))


def nemesis_opponents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's top three opponents by win shortfall (expected minus actual wins)."""
    return find_nemesis_opponents(load_rated_log(spark, folder, "opponent", "result"))


def match_feature_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature store and return point-in-time features for each pairing."""
    store = FeatureStore(spark, output_folder(spark, "features"))
    store.build(
        read_table(spark, folder, "match_log"), read_table(spark, folder, "match_edits")
    )
    features_df = store.serve(read_table(spark, folder, "pairings"), at="scheduled_at")
    return features_df.select(
        "pairing_id", "team_id", *TEAM_FEATURES, *HEAD_TO_HEAD_FEATURES
    )
