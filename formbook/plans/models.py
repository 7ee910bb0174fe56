"""Models trained on the pooled match logs of all teams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formbook.models import pooled_ratings
from formbook.models.expected_goals import rate_finishing
from formbook.models.experiments import run_experiment
from formbook.models.styles import cluster_styles
from formbook.models.win_model import train_and_forecast
from formbook.plans.inputs import load_cleaned_log
from formbook.sources.workspace import output_folder

# Training cutoff: the win model is trained on matches before this date and forecasts the rest.
FIRST_FORECAST_DAY = date(2025, 7, 1)


def shared_scale_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Fit order-independent Bradley-Terry ratings for all teams and opponents on a common scale."""
    return pooled_ratings.fit_bradley_terry_ratings(load_cleaned_log(spark, folder))


def attack_defence_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate goals scored and conceded by each team and opponent against an average team."""
    return pooled_ratings.fit_attack_defence_ratings(
        load_cleaned_log(spark, folder).rows
    )


def win_graph_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Score teams and opponents with PageRank, giving more weight to wins over strong opponents."""
    return pooled_ratings.compute_win_pagerank(load_cleaned_log(spark, folder))


def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a win model on matches before the cutoff, then forecast later matches."""
    model_dir = output_folder(spark, "win-model")
    return train_and_forecast(
        load_cleaned_log(spark, folder), FIRST_FORECAST_DAY, model_dir
    )


def win_model_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest candidate win models on the most recent quarters and promote the best one."""
    return run_experiment(
        load_cleaned_log(spark, folder), output_folder(spark, "experiments")
    )


def expected_goals_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each team's actual goals with expected goals based on shots, venue and phase."""
    return rate_finishing(
        load_cleaned_log(spark, folder).rows, output_folder(spark, "goal-model")
    )


def team_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster teams into five playing styles."""
    return cluster_styles(
        load_cleaned_log(spark, folder).rows, output_folder(spark, "styles")
    )
