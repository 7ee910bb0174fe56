"""Tests that sketch and bootstrap estimates stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from formbook import MatchLog
from formbook.operators import sketches
from formbook.operators.forecasters import bootstrap_brier_intervals
from tests.samples import make_dataframe, values


@pytest.fixture(scope="module")
def forecasts() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(0)
    probabilities = {
        "smooth": rng.beta(2, 3, 40_000),
        "coarse": rng.random(3000).round(1),
        "constant": np.full(400, 0.5),
        "once": np.array([0.9]),
    }
    return {
        name: (p, 1.0 * (rng.random(len(p)) < p)) for name, p in probabilities.items()
    }


@pytest.fixture(scope="module")
def pairs(spark, forecasts):
    rows = [(name, *pair) for name, (p, y) in forecasts.items() for pair in zip(p, y)]
    rows += [
        ("coarse", math.nan, 1.0),
        ("coarse", 1.5, 0.0),
        ("once", 0.2, 0.5),
        ("no", None, 1.0),
    ]
    return make_dataframe(spark, rows, "name string, p double, y double")


def assert_near_quantile(
    data: np.ndarray, estimate: float, quantile: float, rank_error: float
) -> None:
    assert (data <= estimate).sum() >= (quantile - rank_error) * len(data) - 1
    assert (data < estimate).sum() <= (quantile + rank_error) * len(data) + 1


def test_approx_deciles_are_within_tolerance_with_exact_bin_stats(pairs, forecasts):
    bins = values(sketches.approx_decile_reliability(pairs, ["name"]))
    assert len(bins) == 10 * len(forecasts)
    for name, decile, total, low, high, n, p_mean, win_rate in bins:
        p, y = forecasts[name]
        in_bin = ((p > low) | (decile == 1)) & (p <= high)
        assert_near_quantile(p, high, decile / 10, 0.005)
        assert (total, n) == (len(p), in_bin.sum())
        expected_means = (p[in_bin].mean(), y[in_bin].mean()) if n else (None, None)
        assert (p_mean, win_rate) == pytest.approx(expected_means)


def test_bootstrap_interval_is_deterministic_and_near_normal_approximation(
    pairs, forecasts
):
    intervals = values(bootstrap_brier_intervals(pairs, ["name"]))
    assert intervals == values(
        bootstrap_brier_intervals(pairs.repartition(5), ["name"])
    )
    assert [row[0] for row in intervals] == sorted(forecasts)
    for name, n, brier, low, high in intervals:
        squared_errors = np.square(np.subtract(*forecasts[name]))
        std_error = squared_errors.std() / math.sqrt(n)
        assert (n, brier) == (
            len(squared_errors),
            pytest.approx(squared_errors.mean(), rel=1e-12),
        )
        assert low == pytest.approx(brier - 1.96 * std_error, abs=std_error + 1e-9)
        assert high == pytest.approx(brier + 1.96 * std_error, abs=std_error + 1e-9)


def test_approx_rating_quantiles_are_within_tolerance(spark):
    ratings = np.random.default_rng(0).normal(1500, 80, 20_000)
    rows = [(1, datetime(2025, 1, 9), rating) for rating in ratings] + [(1, None, 0.0)]
    rated_log = MatchLog.of(
        make_dataframe(spark, rows, "team_id long, date timestamp_ntz, elo_pre double")
    )
    quantiles_df = sketches.approx_rating_quantiles(
        rated_log, make_dataframe(spark, [], "teams")
    )
    ((league, _, n, *estimates),) = values(quantiles_df)
    assert (league, n) == ("Unknown", len(ratings))
    for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95), strict=True):
        assert_near_quantile(ratings, estimate, quantile, 0.01)


def test_approx_distinct_teams_are_within_tolerance_and_total_includes_undated_matches(
    spark,
):
    rows = [(team % 20_000, "Otters", datetime(2025, 2, 1)) for team in range(30_000)]
    rows += [(-team, "Otters", None) for team in range(1, 5001)] + [(1, None, None)]
    matches_df = make_dataframe(
        spark, rows, "team_id long, opponent string, date timestamp_ntz"
    )
    assert values(sketches.approx_teams_per_opponent(matches_df)) == [
        ("Otters", "2025-02", 30_000, pytest.approx(20_000, rel=0.05)),
        ("Otters", "all", 35_000, pytest.approx(25_000, rel=0.05)),
    ]


def test_finds_frequent_matchups_when_cardinality_exceeds_sketch_capacity(spark):
    rows = [(f"rare {i}", "Mill") for i in range(60_000)]
    rows += [
        (f'"common", {frequency}\\', "")
        for frequency in range(40, 140)
        for _ in range(frequency)
    ]
    counts, total = Counter(rows), len(rows)
    matches_df = make_dataframe(
        spark, [*rows, (None, "Mill")], "opponent string, map string"
    ).repartition(3)
    actual = {
        row[:2]: row[2:] for row in values(sketches.approx_common_matchups(matches_df))
    }
    assert {pair for pair, count in counts.items() if count >= 0.001 * total} <= set(
        actual
    )
    for pair, stats in actual.items():
        assert counts[pair] >= 0.0008 * total
        assert stats == (pytest.approx(counts[pair], abs=0.0002 * total), total)
