"""Tests for point-in-time features and schedule projections."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest

from formbook.jobs.feature_store import FeatureStore
from formbook.operators.projection import project_schedules
from formbook.operators.ratings import FINAL_RATINGS_SCHEMA
from formbook.session import changed_settings
from tests.samples import entry, make_dataframe, values


def day(offset_days: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(days=offset_days)


def test_point_in_time_features_reflect_entries_edits_and_form_window(spark, tmp_path):
    def make_edit(edit_id, match_id, offset_days, kind, team_id=1, **overrides):
        edit_metadata = {
            "edit_id": edit_id,
            "edited_at": day(offset_days),
            "edit_kind": kind,
        }
        return entry(match_id, team_id, **overrides) | edit_metadata

    loss_overrides = {
        "opponent": None,
        "win_or_loss": "L",
        "goals_for": None,
        "date": "never",
    }
    entries = [entry(1, logged_at=day(1))] * 2 + [
        entry(2, logged_at=day(2), **loss_overrides)
    ]
    entries.append(entry(3, logged_at=day(9)))
    edits = [
        make_edit(1, 3, 3, "delete"),
        make_edit(3, 2, 4, "upsert", 2),
        make_edit(2, 2, 4, "delete"),
    ]
    store = FeatureStore(spark, str(tmp_path))
    for _ in range(2):
        store.build(
            make_dataframe(spark, entries, "match_log"),
            make_dataframe(spark, edits, "match_edits"),
        )

    expected = [
        (1, "Otters", None, 0, 0, 0, 0, 0, 0, 0, 0),
        (1, "Otters", day(1), 0, 0, 0, 0, 0, 0, 0, 0),
        (1, None, day(4), 2, 1, 3, 2, 1, 1, 1, 0),
        (1, None, day(4.5), 1, 1, 3, 1, 1, 1, 0, 0),
        (2, "Otters", day(4.5), 1, 1, 3, 1, 1, 1, 1, 1),
        (1, "otters", day(30), 1, 1, 3, 1, 1, 1, 0, 0),
        (1, "Otters", day(30.5), 1, 1, 3, 1, 0, 0, 1, 1),
    ]
    request_rows = [(i, *row[:3]) for i, row in enumerate(expected)]
    requests_df = make_dataframe(
        spark, request_rows, "n int, team_id long, opponent string, asked timestamp_ntz"
    )
    assert [row[1:] for row in values(store.serve(requests_df, at="asked"))] == expected


def exact_outcomes(initial_rating, opponent_ratings, schedule):
    """Return the probability, win count and final rating for every possible schedule outcome."""
    outcomes = []
    for results in product((0, 1), repeat=len(schedule)):
        probability = 1.0
        rating = initial_rating
        current_ratings = dict(opponent_ratings)
        for won, (opponent, advantage) in zip(results, schedule):
            p_win = 1 / (
                1
                + 10
                ** ((current_ratings.get(opponent, 1500) - rating - advantage) / 400)
            )
            probability *= p_win if won else 1 - p_win
            rating += 20 * (won - p_win)
            current_ratings[opponent] = current_ratings.get(opponent, 1500) - 20 * (
                won - p_win
            )
        outcomes.append((probability, sum(results), rating))
    return np.array(outcomes).T


def test_projection_is_deterministic_and_approximates_exact_distribution(spark):
    schedule = [("Otters", 50), (None, 0), ("Voles", -50)] * 3
    venues = {50: "H", 0: None, -50: "A"}
    opponent_ratings = {"Otters": 1300.0, None: 1750.0}
    games = [
        (-i, 1, name, venues[advantage], day(i))
        for i, (name, advantage) in enumerate(schedule)
    ]
    pairings_df = make_dataframe(
        spark, [*games, (99, -2, "Otters", None, None)], "pairings"
    )
    opponent_rows = [
        (1, name, False, rating, 1) for name, rating in opponent_ratings.items()
    ]
    ratings_df = make_dataframe(
        spark,
        [(1, "team_player", True, 1600.0, 1), *opponent_rows],
        FINAL_RATINGS_SCHEMA,
    )

    unrated_team, rated_team = projected = values(
        project_schedules(pairings_df, ratings_df)
    )
    assert unrated_team[:3] + unrated_team[4:6] + unrated_team[7:] == (
        -2,
        1,
        1500,
        0,
        1,
        1490,
        1510,
    )
    assert rated_team[:3] == (1, 9, 1600)
    weights, *metrics = exact_outcomes(1600.0, opponent_ratings, schedule)
    for outcomes, (mean, low, high) in zip(metrics, (rated_team[3:6], rated_team[6:])):
        true_mean = weights @ outcomes
        std_dev = np.sqrt(weights @ (outcomes - true_mean) ** 2)
        assert mean == pytest.approx(true_mean, abs=0.12 * std_dev)
        for exceedance in (low - outcomes, outcomes - high):
            assert (
                weights[exceedance > 1e-6].sum() < 0.08
                and weights[exceedance > -1e-6].sum() > 0.02
            )

    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert (
            values(project_schedules(pairings_df.repartition(3), ratings_df))
            == projected
        )
