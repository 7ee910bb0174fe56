"""Backtest candidate win models over successive quarters, record the runs and promote the best."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.concurrency import map_concurrently
from formbook.models.features import (
    RATING_FEATURES,
    TEAM_FEATURES,
    build_match_features,
)
from formbook.models.logistic import RegressionSpec, fit_regressions
from formbook.models.win_model import (
    ModelSettings,
    fit_win_model,
    forecast_metric_aggregates,
)
from formbook.operators.match_log import MatchLog
from formbook.sources.artifacts import new_run
from formbook.sources.stored_table import StoredTable
from formbook.sources.workspace import checkpoint_table

CANDIDATES = (
    ModelSettings("rating_only", RATING_FEATURES),
    ModelSettings("team_form", (*RATING_FEATURES, *TEAM_FEATURES)),
    ModelSettings("full"),
)
_RUNS_SCHEMA = """
    experiment int, candidate string, features string, penalty double, period_start date,
    test_rows bigint, brier double, log_loss double, rating_brier double, promoted boolean
"""


def open_runs_table(spark: SparkSession, folder: str) -> StoredTable:
    """Open the table of runs for all experiments in ``folder``."""
    return StoredTable(spark, f"{folder}/runs", _RUNS_SCHEMA)


def run_experiment(
    log: MatchLog,
    folder: str,
    candidates: Sequence[ModelSettings] = CANDIDATES,
    periods: int = 3,
) -> DataFrame:
    """Backtest candidates on each of the last ``periods`` quarters, training on all earlier data.

    The candidate with the lowest Brier score across those quarters is marked ``promoted`` if it
    beats the rating baseline. It is then retrained on all matches and saved as a new run under
    ``promoted``. The runs are appended to the runs table (see ``open_runs_table``) with a new
    experiment number, and returned.
    """
    spark = log.rows.sparkSession
    features = checkpoint_table(build_match_features(log))
    trials = list(product(candidates, _get_latest_quarters(features, periods)))
    regression_specs = [
        RegressionSpec(
            settings.features, settings.penalty, F.col("period") < period_start
        )
        for settings, period_start in trials
    ]
    forecasts = fit_regressions(features, "won", regression_specs)

    def backtest(trial_index: int) -> dict:
        settings, period_start = trials[trial_index]
        forecast = (
            F.col("p_win_pre")
            if forecasts[trial_index] is None
            else forecasts[trial_index]
        )
        predictions = features.filter(F.col("period") == period_start).withColumn(
            "p_model", forecast
        )
        return {
            "candidate": settings.name,
            "features": ",".join(settings.features),
            "penalty": float(settings.penalty),
            "period_start": period_start,
            **predictions.agg(*forecast_metric_aggregates()).first().asDict(),
        }

    runs = map_concurrently(spark, backtest, range(len(trials)))

    def compute_brier_gain(settings: ModelSettings) -> float:
        candidate_runs = (run for run in runs if run["candidate"] == settings.name)
        return sum(
            (run["rating_brier"] - run["brier"]) * run["test_rows"]
            for run in candidate_runs
        )

    best_candidate = max(candidates, key=compute_brier_gain)
    runs_table = open_runs_table(spark, folder)
    experiment_id = runs_table.next_version()
    promoted_name = (
        best_candidate.name if compute_brier_gain(best_candidate) > 0 else None
    )
    if promoted_name is not None:
        with new_run(spark, f"{folder}/promoted") as output:
            fit_win_model(features, best_candidate).save(
                f"{output.path}/experiment-{experiment_id}"
            )
    for run in runs:
        run.update(experiment=experiment_id, promoted=run["candidate"] == promoted_name)
    return runs_table.append(
        spark.createDataFrame(runs, _RUNS_SCHEMA).repartition(1), experiment_id
    )


def _get_latest_quarters(features: DataFrame, count: int) -> list[date]:
    labelled_periods = features.filter(F.isnotnull("won")).select("period").distinct()
    return sorted(
        row.period for row in labelled_periods.orderBy(F.desc("period")).take(count)
    )
