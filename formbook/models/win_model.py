"""Win probability model: logistic regression on pre-match features."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.probability import log_loss, squared_error
from formbook.functions.results import outcome
from formbook.models.features import (
    RATING_FEATURES,
    SHARED_FEATURES,
    TEAM_FEATURES,
    build_match_features,
)
from formbook.operators.match_log import MatchLog
from formbook.sources.artifacts import new_run

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSettings:
    """A candidate model's feature columns and ridge penalty (measured in matches)."""

    name: str = "full"
    features: Sequence[str] = (*RATING_FEATURES, *TEAM_FEATURES, *SHARED_FEATURES)
    penalty: float = 10.0


def fit_win_model(features: DataFrame, settings: ModelSettings) -> PipelineModel | None:
    """Fit a model on the labelled rows. Return ``None`` unless there are both wins and losses."""
    training = features.filter(F.isnotnull("won"))
    num_rows, num_wins = training.agg(
        F.count("*"), F.count_if(F.col("won") == 1)
    ).first()
    if num_wins in (0, num_rows):
        return None
    stages = [
        VectorAssembler(inputCols=list(settings.features), outputCol="features"),
        LogisticRegression(
            labelCol="won", regParam=settings.penalty / num_rows, tol=1e-5
        ),
    ]
    return Pipeline(stages=stages).fit(training)


def with_model_forecast(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``p_model``, falling back to the rating forecast if ``model`` is ``None``."""
    if model is None:
        return features.withColumn("p_model", F.col("p_win_pre"))
    forecast = vector_to_array(F.col("probability"))[1].alias("p_model")
    return model.transform(features).select(*features.columns, forecast)


def forecast_metric_aggregates() -> list[Column]:
    """Return aggregates that compare ``p_model`` with the rating baseline on labelled rows."""
    won = F.col("won")
    return [
        F.count(won).alias("test_rows"),
        F.avg(squared_error(F.col("p_model"), won)).alias("brier"),
        F.avg(log_loss(F.col("p_model"), won)).alias("log_loss"),
        F.avg(squared_error(F.col("p_win_pre"), won)).alias("rating_brier"),
    ]


def train_and_forecast(
    log: MatchLog, cutoff: date, folder: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the matches before ``cutoff`` and forecast those dated on or after it.

    Writes ``win_model`` and ``features.parquet`` to a new run in ``folder``, and forecasts with the
    reloaded model. Holdout metrics for the model and the rating baseline are written to
    ``held_out_scores.parquet``.
    """
    with new_run(log.rows.sparkSession, folder) as run:
        features = run.write_parquet("features", build_match_features(log, cutoff))
        model = fit_win_model(features.filter(F.col("day") < cutoff), settings)
        if model is not None:
            model.save(f"{run.path}/win_model")
            model = PipelineModel.load(f"{run.path}/win_model")
        holdout = with_model_forecast(features.filter(F.col("day") >= cutoff), model)
        forecasts = run.write_parquet(
            "forecasts",
            holdout.select(
                *log.by, "seq", "match_id", "result", "p_win_pre", "p_model"
            ),
        )
        metrics = forecasts.withColumn("won", outcome()).agg(
            *forecast_metric_aggregates()
        )
        _logger.info(
            "held-out scores: %s", run.write_parquet("held_out_scores", metrics).first()
        )
    return forecasts
