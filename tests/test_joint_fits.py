"""Tests comparing logistic regressions fitted with shared scans to individual MLlib fits."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from formbook.models import experiments, logistic
from formbook.models.logistic import RegressionSpec, fit_regressions
from formbook.models.win_model import ModelSettings, fit_win_model, with_model_forecast
from tests.samples import make_match_log, generate_entries


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(0)
    wide = rng.normal(5, 10, 400)
    narrow = rng.normal(0, 0.1, 400)
    won = 1.0 * (rng.logistic(size=400) < wide / 10 - 8 * narrow)
    columns = {"id": range(400), "wide": wide, "narrow": narrow, "won": won}
    df = spark.createDataFrame(pd.DataFrame(columns))
    column_exprs = {
        "won": F.expr("if(id % 9 = 0, NULL, won)"),
        "late": F.expr("if(id < 200, .3d, id)"),
    }
    return df.withColumns(column_exprs).coalesce(2)


def test_joint_fits_match_individual_fits_including_constant_feature(examples):
    specs = [
        RegressionSpec(["wide"], 0.0, F.lit(True)),
        RegressionSpec(["wide", "late", "narrow"], 10.0, F.col("id") < 200),
    ]
    for spec, forecast in zip(specs, fit_regressions(examples, "won", specs)):
        settings = ModelSettings("alone", spec.features, spec.penalty)
        model = fit_win_model(examples.where(spec.is_training), settings)
        max_abs_diff = F.max(F.abs(F.col("p_model") - forecast))
        assert with_model_forecast(examples, model).agg(max_abs_diff).first()[0] < 1e-4


def test_fit_returns_none_without_both_classes(examples):
    degenerate_specs = [
        RegressionSpec(["wide"], 10.0, F.col("won") == won) for won in (0, 1, 2)
    ]
    assert all(
        forecast is None
        for forecast in fit_regressions(examples, "won", degenerate_specs)
    )


def test_backtests_share_scans(spark, tmp_path, monkeypatch):
    scan_spy = Mock(wraps=logistic._scan)
    fit_spy = Mock(wraps=fit_win_model)
    monkeypatch.setattr(logistic, "_scan", scan_spy)
    monkeypatch.setattr(experiments, "fit_win_model", fit_spy)
    runs_df = experiments.run_experiment(
        make_match_log(spark, generate_entries(400)), str(tmp_path)
    )
    assert runs_df.count() == 9
    assert scan_spy.call_count <= 6 and fit_spy.call_count <= 1
