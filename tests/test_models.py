"""Tests of fitted models against NumPy reference solutions or on held-out matches."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from formbook.models import fixed_point, pooled_ratings, recalibration
from formbook.models.experiments import CANDIDATES, open_runs_table, run_experiment
from formbook.models.features import build_match_features
from formbook.models.newton import fit_grouped_glm, poisson
from formbook.models.styles import cluster_styles
from formbook.models.win_model import ModelSettings, train_and_forecast
from formbook.plans.inputs import load_cleaned_log
from formbook.session import changed_settings
from tests.compare import assert_same_rows
from tests.samples import (
    entry,
    make_dataframe,
    make_match_log,
    generate_entries,
    values,
)

CUTOFF = date(2025, 7, 1)


@pytest.fixture(scope="module")
def log(spark):
    isolated_team_wins = [entry(900 + i, 99, opponent="99") for i in range(3)]
    return make_match_log(spark, generate_entries(400) + isolated_team_wins).stored()


def one_hot_encode_sides(
    games: pd.DataFrame,
) -> tuple[list[tuple[str, str]], np.ndarray, np.ndarray]:
    """Return the sorted entities and one-hot team and opponent matrices with one row per game."""
    teams = [("team", str(team)) for team in games.team_id]
    opponents = [("opponent", name) for name in games.opponent]
    entities = sorted({*teams, *opponents})
    indices = [list(map(entities.index, side)) for side in (teams, opponents)]
    return entities, *np.eye(len(entities))[indices]


def newton(
    design, outcomes, inverse_link, variance, offset=0.0, prior=0.0
) -> np.ndarray:
    coefficients = np.zeros(design.shape[1])
    for _ in range(300):
        fitted = inverse_link(design @ coefficients + offset)
        gradient = design.T @ (fitted - outcomes) + coefficients - prior
        hessian = design.T * variance(fitted) @ design + np.eye(len(coefficients))
        coefficients -= 0.25 * np.linalg.solve(hessian, gradient)
    return coefficients


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def fit_logistic(design, outcomes, **options) -> np.ndarray:
    return newton(design, outcomes, logistic, lambda p: p * (1 - p), **options)


def encode_venue(games: pd.DataFrame) -> np.ndarray:
    return games.home_or_away.map({"H": 1.0, "A": -1.0}).fillna(0.0).to_numpy()


@pytest.mark.parametrize("mirrored", [False, True])
def test_bradley_terry_ratings_match_reference_solution(spark, log, mirrored):
    if mirrored:
        log = make_match_log(
            spark, [entry(1), entry(2, 2, win_or_loss="L", home_or_away="A")] * 50
        )
    games = log.rows.toPandas().dropna(subset=["result", "opponent"])
    entities, team, opponent = one_hot_encode_sides(games)
    won = (games.result == "W").to_numpy(float)
    elo_scale = 400 / np.log(10)
    strengths = fit_logistic(
        team - opponent, won, offset=50 * encode_venue(games) / elo_scale
    )
    assert values(pooled_ratings.fit_bradley_terry_ratings(log)) == [
        (*entity, game_count, pytest.approx(1500 + strength * elo_scale, abs=1e-3))
        for entity, game_count, strength in zip(
            entities, (team + opponent).sum(0), strengths
        )
    ]


def test_attack_defence_ratings_match_ridge_solution_without_broadcast(
    log, monkeypatch
):
    monkeypatch.setattr(fixed_point, "BROADCAST_BYTES", 0)
    games = log.rows.toPandas().dropna(
        subset=["opponent", "goals_for", "goals_against"]
    )
    entities, team, opponent = one_hot_encode_sides(games)
    design = np.block([[team, opponent], [opponent, team]])
    goals = np.concatenate([games.goals_for, games.goals_against])
    ridge = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(ridge, design.T @ (goals - goals.mean())).reshape(2, -1).T
    assert values(
        pooled_ratings.fit_attack_defence_ratings(log.rows).drop("games")
    ) == [
        (*entity, *(pytest.approx(value, abs=1e-5) for value in goals.mean() + pair))
        for entity, pair in zip(entities, effects)
    ]


def test_win_pagerank_matches_closed_form_solution(log):
    games = log.rows.toPandas().dropna(subset=["result", "opponent"])
    entities, team, opponent = one_hot_encode_sides(games)
    won = (games.result == "W").to_numpy()
    win_matrix = team[won].T @ opponent[won] + opponent[~won].T @ team[~won]
    transition_matrix = np.where(
        win_matrix.sum(0) > 0,
        win_matrix / np.maximum(win_matrix.sum(0), 1),
        1 / len(entities),
    )
    scores = np.linalg.solve(
        np.eye(len(entities)) - 0.85 * transition_matrix, np.full(len(entities), 0.15)
    )
    assert values(pooled_ratings.compute_win_pagerank(log)) == [
        (*entity, wins, losses, pytest.approx(score, rel=1e-5))
        for entity, wins, losses, score in zip(
            entities, win_matrix.sum(1), win_matrix.sum(0), scores
        )
    ]


@pytest.fixture(scope="module")
def overconfident() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    p = np.append(rng.random(3000), [0.0, 1.0])
    y = 1.0 * (rng.random(len(p)) < 0.3 + 0.5 * p)
    return pd.DataFrame(
        {"name": "bold", "p": p, "y": y, "early": rng.random(len(p)) < 0.7}
    )


def test_logistic_calibration_matches_reference_fit_on_training_split(
    spark, overconfident
):
    rows = [*overconfident.to_dict("records"), ("new", 0.8, 1.0, False)]
    pairs_df = make_dataframe(
        spark, rows, "name string, p double, y double, early boolean"
    )
    clipped = overconfident.p.clip(0.001, 0.999)
    is_training = overconfident.early.to_numpy()
    design = np.column_stack([np.ones(len(clipped)), np.log(clipped / (1 - clipped))])
    p = overconfident.p.to_numpy()
    y = overconfident.y.to_numpy()
    coefficients = fit_logistic(
        design[is_training], y[is_training], prior=np.array([0, 1])
    )
    brier_scores = [
        np.square(forecast - y)[~is_training].mean()
        for forecast in (p, logistic(design @ coefficients))
    ]
    assert values(
        recalibration.fit_logistic_calibration(pairs_df, ["name"], F.col("early"))
    ) == [
        pytest.approx(
            (
                "bold",
                is_training.sum(),
                (~is_training).sum(),
                np.exp(coefficients[0]),
                coefficients[1],
                *brier_scores,
            )
        ),
        pytest.approx(("new", 0, 1, 1.0, 1.0, 0.04, 0.04)),
    ]


def test_isotonic_calibration_matches_max_min_formula(spark, overconfident):
    binned = overconfident.assign(p=(overconfident.p * 40).round() / 40)
    wins, n = binned.groupby("p").y.agg(["sum", "count"]).to_numpy().T
    expected = [
        max(
            min(
                wins[start:end].sum() / n[start:end].sum()
                for end in range(i + 1, len(n) + 1)
            )
            for start in range(i + 1)
        )
        for i in range(len(n))
    ]
    mapping_df = recalibration.fit_isotonic_calibration(
        spark.createDataFrame(binned), ["name"]
    )
    assert [
        row[1] for row in values(mapping_df, "p_milli", "calibrated_p")
    ] == pytest.approx(expected)


@pytest.mark.parametrize("shots", [[9] * 6, [1, 2, 3, 4, 5, 5, 5, 5]])
def test_style_cluster_count_matches_distinct_team_profiles(spark, tmp_path, shots):
    entries = [
        entry(0, team, shots_for=str(shot_count))
        for team, shot_count in enumerate(shots)
    ] * 10
    clustered_df = cluster_styles(make_match_log(spark, entries).rows, str(tmp_path))
    assert {row.cluster for row in clustered_df.collect()} == set(
        range(len(set(shots)))
    )


def test_features_do_not_leak_future_data(spark):
    entries = generate_entries(300)
    upcoming = entry(999, 1, date="2025-10-02 12:00")
    loss_overrides = {"win_or_loss": "L", "goals_against": "9", "shots_against": "30"}

    def is_before_cutoff(match: dict) -> bool:
        cutoff = upcoming["date"] if match["team_id"] == 1 else str(CUTOFF)
        return "2" < (match["date"] or "").strip() < cutoff

    def compute_features(matches: list[dict]):
        features_df = build_match_features(
            make_match_log(spark, matches), CUTOFF
        ).where("match_id = 999")
        return features_df.select(*ModelSettings().features).toArrow()

    perturbed = [
        match if is_before_cutoff(match) else match | loss_overrides
        for match in [*entries, upcoming]
    ]
    assert_same_rows(
        compute_features(perturbed), compute_features([*entries, upcoming])
    )


def test_win_model_falls_back_to_ratings_when_training_data_has_no_losses(
    spark, tmp_path
):
    log = make_match_log(
        spark, [entry(1), entry(2, date="2025-07-01"), entry(3, date=None)]
    )
    ((match_id, p_rating, p_model),) = values(
        train_and_forecast(log, CUTOFF, str(tmp_path)),
        "match_id",
        "p_win_pre",
        "p_model",
    )
    assert (match_id, p_model) == (2, p_rating)


def test_experiment_records_runs_and_promotes_best_candidate(
    spark, medium_tables, tmp_path
):
    log = load_cleaned_log(spark, medium_tables)
    candidates = [CANDIDATES[0], CANDIDATES[-1]]
    runs = run_experiment(log, str(tmp_path), candidates, periods=2).toPandas()
    errors = (runs.brier * runs.test_rows).groupby(runs.candidate).sum()
    assert len(runs) == 4 and set(runs[runs.promoted].candidate) == {errors.idxmin()}
    assert open_runs_table(spark, str(tmp_path)).read().count() == 4
    assembler = PipelineModel.load(
        f"{tmp_path}/promoted/run-00001/experiment-0"
    ).stages[0]
    assert assembler.getInputCols() == list(CANDIDATES[-1].features)


def test_glm_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr("formbook.models.newton._MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="still move"):
        fit_grouped_glm(
            poisson, np.ones((1, 1)), np.ones(1), np.full(1, 9.0), np.zeros(1)
        )


def test_match_features_avoid_shuffle_by_opponent_or_map(spark, log, capsys):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        build_match_features(log, CUTOFF).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
