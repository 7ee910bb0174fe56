"""Queries that evaluate rating-based and external forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formbook.functions.dates import truncate_to_day
from formbook.models import recalibration
from formbook.operators import calibration, forecasters
from formbook.operators.leagues import compute_monthly_calibration
from formbook.operators.sketches import approx_decile_reliability
from formbook.plans.inputs import load_forecasts, load_rated_log
from formbook.sources.tables import read_table

# Train/test cutoff: recalibration is fit on forecasts issued before this day and tested on the rest.
FIRST_TEST_DAY = date(2025, 7, 1)
_FORECASTER = ("forecaster",)


def team_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's Brier score and ten equal-width reliability bins for rating forecasts."""
    rated_log = load_rated_log(spark, folder, "result")
    reliability_df = calibration.reliability(
        calibration.to_forecast_outcome_pairs(rated_log), rated_log.by
    )
    return reliability_df.drop("bin", "bin_lo", "bin_hi")


def team_reliability_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Build each team's reliability table over ten equal-frequency bins of its rating forecasts."""
    rated_log = load_rated_log(spark, folder, "result")
    return calibration.compute_quantile_reliability(
        calibration.to_forecast_outcome_pairs(rated_log), rated_log.groups
    )


def calibration_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly calibration metrics for each league's rating forecasts."""
    rated_log = load_rated_log(spark, folder, "result", "date")
    return compute_monthly_calibration(rated_log, read_table(spark, folder, "teams"))


def forecast_brier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each external forecaster's Brier score."""
    return calibration.compute_brier_scores(load_forecasts(spark, folder), _FORECASTER)


def forecast_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Build each external forecaster's reliability table over ten equal-width bins."""
    return calibration.reliability(load_forecasts(spark, folder), _FORECASTER).drop(
        "brier"
    )


def approx_reliability_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Build each external forecaster's reliability table over approximate deciles."""
    return approx_decile_reliability(load_forecasts(spark, folder), _FORECASTER)


def brier_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each forecaster's Brier score into miscalibration, resolution and uncertainty."""
    return forecasters.decompose_brier(load_forecasts(spark, folder), _FORECASTER)


def brier_bootstrap_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each forecaster's Brier score."""
    return forecasters.bootstrap_brier_intervals(
        load_forecasts(spark, folder), _FORECASTER
    )


def forecast_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each forecaster's ROC AUC and log loss."""
    return forecasters.compute_auc_and_log_loss(
        load_forecasts(spark, folder), _FORECASTER
    )


def forecast_skill_vs_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each forecaster's latest pre-match forecast with the rating forecast."""
    rated_log = load_rated_log(spark, folder, "match_id", "logged_at", "result")
    return forecasters.compute_skill_vs_ratings(
        load_forecasts(spark, folder), rated_log
    )


def isotonic_recalibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an isotonic regression of win rate on forecast probability for each forecaster."""
    return recalibration.fit_isotonic_calibration(
        load_forecasts(spark, folder), _FORECASTER
    )


def logistic_recalibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each forecaster's bias and overconfidence, and score the correction on the test set."""
    pairs_df = load_forecasts(spark, folder)
    is_training = truncate_to_day("issued_at") < FIRST_TEST_DAY
    return recalibration.fit_logistic_calibration(pairs_df, _FORECASTER, is_training)
