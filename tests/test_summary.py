"""Test records, form, scouting and calibration on logs small enough to verify by hand."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from formbook.operators.calibration import (
    compute_brier_scores,
    compute_quantile_reliability,
    reliability,
    compute_rounded_brier_scores,
)
from formbook.operators.groups import Groups
from formbook.operators.records import compute_breakdown, overall
from tests.samples import entry, make_dataframe, make_match_log, values

SEASON_SCHEMA = """
    match_id long, opponent string, home_or_away string, result string, goals_for long,
    goals_against long, player_1_goals long, player_2_goals long, p_win_pre double
"""
SEASON = [
    (1, "Otters", "H", "W", 4, 1, 3, 1, 0.4),
    (2, "Otters", None, "L", 2, 3, 1, 1, 0.8),
    (3, "Otters", "A", None, None, 2, None, None, 0.5),
    (4, "Voles", "H", "L", 0, 1, 0, 0, 0.5),
    (5, None, "H", "W", 1, 0, 1, 0, math.nan),
]


def test_overall_and_breakdown_round_win_pct_ties_differently(spark):
    log = make_match_log(
        spark,
        [
            entry(match_id, win_or_loss="L" if match_id else "W")
            for match_id in range(80)
        ],
    )
    assert values(overall(log), "win_pct") == [(0.013,)]
    assert values(compute_breakdown(log, "map"), "win_pct") == [(0.012,)]


def test_out_of_range_forecasts_are_scored_but_binned_separately(spark):
    rows = [(0.0, 0.0), (0.5, 1.0), (1.5, 0.5), (math.inf, 1.0), (0.2, None)]
    forecasts_df = make_dataframe(spark, rows, "p double, y double")
    assert values(compute_brier_scores(forecasts_df, [])) == [
        (3, 2, pytest.approx(1.25 / 3))
    ]
    assert values(
        reliability(forecasts_df, [], bins=2), "bin_idx", "bin_hi", "n", "gap"
    ) == [
        (-1, None, 1, -1.0),
        (0, 0.5, 2, 0.25),
        (1, 1.0, 0, None),
    ]


def test_reported_brier_is_exact_mean_rounded_half_to_even(spark):
    rng, rows, expected = random.Random(0), [], []
    for group in range(4000):
        max_percent = rng.choice([100, 150, 10_000])
        pairs = [
            (Fraction(rng.randint(0, max_percent), 100), rng.randrange(2))
            for _ in range(4)
        ]
        rows += [(group, float(p), float(y)) for p, y in pairs]
        expected.append(
            (group, 4, float(round(sum((p - y) ** 2 for p, y in pairs) / 4, 4)))
        )
    scores_df = compute_rounded_brier_scores(
        make_dataframe(spark, rows, "team long, p double, y double"), ["team"]
    )
    assert values(scores_df) == expected


def test_quantile_bins_merge_duplicate_edges(spark):
    rows = [("tied", p, 1.0) for p in (0.1, 0.1, 0.1, 0.1, 0.5, 0.9)] + [
        ("flat", 0.5, 0.0)
    ] * 2
    forecasts_df = make_dataframe(spark, rows, "name string, p double, y double")
    reliability_df = compute_quantile_reliability(
        forecasts_df, Groups(forecasts_df, ["name"]), bins=4
    )
    assert values(
        reliability_df, "name", "bin_idx", "bin_lo", "bin_hi", "n", "p_mean"
    ) == [
        ("flat", 0, 0.5, 0.5, 2, 0.5),
        ("tied", 0, 0.1, pytest.approx(0.4), 4, 0.1),
        ("tied", 1, pytest.approx(0.4), 0.9, 2, 0.7),
    ]
