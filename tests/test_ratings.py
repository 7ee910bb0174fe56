"""Test Elo ratings against a pure Python reference implementation."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from formbook import EloRule, MatchLog, final_ratings, rate
from formbook.operators.pairings import update_pair_ratings
from formbook.operators.ratings import leaderboard
from formbook.operators.tuning import pooled_start_ratings, build_rule_grid, score_rules
from formbook.session import changed_settings
from tests.compare import assert_same_rows
from tests.samples import (
    entry,
    make_dataframe,
    make_match_log,
    generate_entries,
    values,
)

HISTORY_COLUMNS = ("team_id", "seq", "elo_pre", "elo_post", "opp_elo_post", "p_win_pre")
RULES = [EloRule(), EloRule(k=64, home_advantage=10, margin="simple", start=1000)]


def replay_matches(log: MatchLog, rule: EloRule) -> list[tuple]:
    """Replay matches sequentially and return the ``HISTORY_COLUMNS`` values for each."""
    ratings = defaultdict(lambda: rule.start)
    match_counts = defaultdict(int)
    history = []
    columns = ("team_id", *log.order, "opponent", "result", "home_or_away", "goal_diff")
    advantages = {"H": rule.home_advantage, "A": -rule.home_advantage, None: 0}
    for team, *_, opponent, result, venue, margin in values(log.rows, *columns):
        elo_pre = ratings[team]
        rating_diff = elo_pre - ratings[team, opponent] + advantages[venue]
        p_win = 1 / (1 + 10 ** (-rating_diff / 400))
        delta = 0 if result is None else rule.k * ((result == "W") - p_win)
        if rule.margin == "simple" and margin is not None:
            delta *= math.log1p(abs(margin)) / (1 + abs(rating_diff) / 2200)
        ratings[team] += delta
        ratings[team, opponent] -= delta
        match_counts[team] += 1
        post_ratings = (ratings[team], ratings[team, opponent])
        history.append(
            (team, match_counts[team], elo_pre, *post_ratings, round(p_win, 3))
        )
    return history


def assert_history(rated: MatchLog, expected: list[tuple]) -> None:
    assert values(rated.rows, *HISTORY_COLUMNS) == [
        pytest.approx(row, abs=1e-8) for row in expected
    ]


def test_first_home_win(spark):
    assert values(rate(make_match_log(spark, [entry(1)])).rows, *HISTORY_COLUMNS) == [
        pytest.approx((1, 1, 1500, 1508.5707, 1491.4293, 0.571), abs=1e-4)
    ]


def test_margin_scales_rating_update(spark):
    log = make_match_log(
        spark, [entry(1, goals_against="0"), entry(2, 2, goals_against="3")]
    )
    rated = rate(log, EloRule(margin="simple"))
    assert values(rated.rows, "elo_post") == [
        (1500,),
        (pytest.approx(1511.6175, abs=1e-4),),
    ]


@pytest.mark.parametrize(
    "options", [{"margin": "Simple"}, {"k": math.nan}, {"start": math.inf}]
)
def test_invalid_rule_is_rejected(options):
    with pytest.raises(ValueError):
        EloRule(**options)


@pytest.mark.parametrize("rule", RULES)
def test_history_matches_reference_across_arrow_batches(spark, rule):
    log = make_match_log(spark, generate_entries(500))
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_history(rate(log, rule), replay_matches(log, rule))


def test_history_matches_reference_for_many_teams(spark):
    log = make_match_log(spark, generate_entries(4000, teams=600))
    assert_history(rate(log, RULES[1]), replay_matches(log, RULES[1]))


@pytest.mark.parametrize("rule", [*RULES, EloRule(k=400)])
def test_segmented_history_matches_reference_and_is_continuous(spark, tiny_tasks, rule):
    log = make_match_log(spark, generate_entries(500) + [entry(999)] * 3 * tiny_tasks)
    assert log.groups.any_long
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rated = rate(log, rule).stored()
    assert_history(rated, replay_matches(log, rule))

    previous_ratings = defaultdict(lambda: rule.start)
    columns = (
        "team_id",
        "seq",
        "opponent",
        "elo_pre",
        "opp_elo_pre",
        "elo_post",
        "opp_elo_post",
    )
    for team, _, opponent, *ratings in values(rated.rows, *columns):
        assert ratings[:2] == [previous_ratings[team], previous_ratings[team, opponent]]
        previous_ratings[team], previous_ratings[team, opponent] = ratings[2:]


@pytest.mark.parametrize("segmented", [False, True])
def test_rating_resumes_from_stored_ratings(spark, request, segmented):
    full_log = make_match_log(spark, generate_entries(400))
    before_cutoff = F.expr("(date < '2025-01-01') IS TRUE")
    saved_df = final_ratings(
        rate(MatchLog.of(full_log.rows.filter(before_cutoff))).stored()
    )
    last_seq = dict(saved_df.filter("is_focal").select("team_id", "seq").collect())
    if segmented:
        request.getfixturevalue("tiny_tasks")
    incremental_log = MatchLog.of(full_log.rows.filter(~before_cutoff))
    assert incremental_log.groups.any_long == segmented
    expected = [
        row
        for row in replay_matches(full_log, EloRule())
        if row[1] > last_seq.get(row[0], 0)
    ]
    assert_history(rate(incremental_log, openings=saved_df), expected)


def test_null_and_same_name_opponents_are_distinct_from_focal_team(spark):
    names = [None, "team_player", None]
    log = make_match_log(
        spark, [entry(match_id, opponent=name) for match_id, name in enumerate(names)]
    )
    leaderboard_df = leaderboard(final_ratings(rate(log)), log.groups)
    assert values(leaderboard_df, "position", "entity", "is_focal") == [
        (1, "team_player", True),
        (2, "team_player", False),
        (3, None, False),
    ]
    assert leaderboard_df.agg(F.avg("rating")).first()[0] == pytest.approx(1500)


def test_logs_support_custom_or_empty_grouping_keys(spark):
    matches_df = make_match_log(
        spark, [entry(1, map=None), entry(2, map=None), entry(3)]
    ).rows.drop("team_id")
    by_map_df = rate(MatchLog.of(matches_df, by=["map"])).rows
    assert values(by_map_df, "map", "seq") == [("Harbour", 1), (None, 1), (None, 2)]
    assert values(rate(MatchLog.of(matches_df, by=[])).rows, "seq") == [
        (1,),
        (2,),
        (3,),
    ]


def test_pair_updates_handle_draws_and_extreme_values(spark):
    pairs = [
        (1, 1600.0, 1500.0, 0.5, None),
        (2, None, 1e308, 1.0, 10.0),
        (3, 1.0, 1.0, 3.0, 10.0),
    ]
    updated_df = update_pair_ratings(make_dataframe(spark, pairs, "rating_pairs"))
    assert values(updated_df, "pair_id", "expected_a", "applied", "new_rating_a") == [
        (1, pytest.approx(0.640065), True, pytest.approx(1597.1987)),
        (2, 0.0, True, 1510.0),
        (3, 0.5, False, 1.0),
    ]


def test_rule_scores_match_reference_across_arrow_batches(spark):
    log = make_match_log(spark, generate_entries(600, teams=60))
    results = [row[-1] for row in values(log.rows, "team_id", *log.order, "result")]

    def compute_expected_brier(rule: EloRule) -> float:
        pairs = zip((row[-1] for row in replay_matches(log, rule)), results)
        return fmean((p - (result == "W")) ** 2 for p, result in pairs if result)

    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        scores = values(score_rules(log, RULES), "elo_k", "brier")
    assert scores == [
        (rule.k, pytest.approx(compute_expected_brier(rule), rel=1e-12))
        for rule in RULES
    ]


@pytest.mark.parametrize(
    "tune",
    [
        lambda log: score_rules(log, build_rule_grid([10, 40], [50])),
        lambda log: pooled_start_ratings(log, passes=2),
    ],
    ids=["score_rules", "pooled_start_ratings"],
)
def test_tuning_results_are_unchanged_by_segmentation(spark, request, tune):
    entries = generate_entries(300)
    expected = tune(make_match_log(spark, entries)).toArrow()
    request.getfixturevalue("tiny_tasks")
    assert_same_rows(tune(make_match_log(spark, entries)).toArrow(), expected)
