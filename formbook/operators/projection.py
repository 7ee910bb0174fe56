"""Project each team's wins and rating by Monte Carlo simulation of its scheduled games."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.elo import DEFAULT_RULE, EloRule
from formbook.functions.parsing import parse_venue
from formbook.operators.elo_ledger import compute_win_probabilities
from formbook.operators.pairings import forecast_pairings
from formbook.sources.sizes import choose_partition_count

SIMULATION_RUNS = 1000
# Percentiles of the simulated outcomes that bound the prediction interval.
INTERVAL_PERCENTILES = (5, 95)

_SCHEMA = """
    team_id long, games long, start_rating double, wins_mean double, wins_lo long, wins_hi long,
    rating_mean double, rating_lo double, rating_hi double
"""
_TEAMS_PER_BATCH = 1000


def project_schedules(
    pairings: DataFrame,
    ratings: DataFrame,
    rule: EloRule = DEFAULT_RULE,
    runs: int = SIMULATION_RUNS,
    seed: int = 0,
) -> DataFrame:
    """Estimate the mean and prediction interval of each team's wins and final rating.

    Each run starts from ``final_ratings``, samples each result from the Elo win probability, and
    then updates both ratings. Games are ordered by ``scheduled_at`` (nulls last), then by
    ``pairing_id``. Random numbers depend only on ``seed`` and the team, so results are
    deterministic across reruns and task retries.

    Each schedule streams through one task, vectorized across runs. An opponent's ratings are kept
    in memory only while it has games remaining in the schedule.
    """
    order = [F.asc_nulls_last("scheduled_at"), "pairing_id"]
    rematch_id = F.lead("pairing_id").over(
        Window.partitionBy("team_id", "opponent").orderBy(*order)
    )
    games = (
        forecast_pairings(pairings, ratings, rule=rule)
        .repartition(choose_partition_count(pairings), "team_id")
        .withColumn("meets_again", rematch_id.isNotNull())
        .withColumn("advantage", rule.advantage(parse_venue("home_or_away")))
        .sortWithinPartitions("team_id", *order)
        .select(
            "team_id",
            "opponent",
            "team_rating",
            "opponent_rating",
            "advantage",
            "meets_again",
        )
    )

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        projections = []
        for team_id, schedule in groupby(rows, itemgetter("team_id")):
            rng = np.random.default_rng([seed, team_id % 2**64])
            projections.append(
                {"team_id": team_id, **_simulate_schedule(schedule, rule.k, runs, rng)}
            )
            if len(projections) == _TEAMS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(projections)
                projections = []
        if projections:
            yield pa.RecordBatch.from_pylist(projections)

    return games.mapInArrow(simulate_partition, _SCHEMA)


def _simulate_schedule(
    schedule: Iterable[Mapping[str, Any]], k: float, runs: int, rng: np.random.Generator
) -> dict[str, float]:
    game_count = 0
    total_delta = np.zeros(runs)
    wins = np.zeros(runs, np.int64)
    opponent_ratings = {}
    for game in schedule:
        start_rating = game["team_rating"]
        opponent_rating = opponent_ratings.pop(
            game["opponent"], game["opponent_rating"]
        )
        p_win = compute_win_probabilities(
            start_rating + total_delta, opponent_rating, game["advantage"]
        )
        won = rng.random(runs) < p_win
        delta = k * (won - p_win)
        game_count = game_count + 1
        total_delta = total_delta + delta
        wins = wins + won
        if game["meets_again"]:
            opponent_ratings[game["opponent"]] = opponent_rating - delta
    stats = {
        **_summarize_outcomes("wins", wins),
        **_summarize_outcomes("rating", start_rating + total_delta),
    }
    return {"games": game_count, "start_rating": start_rating, **stats}


def _summarize_outcomes(metric: str, outcomes: np.ndarray) -> dict[str, float]:
    indices = [
        math.ceil(len(outcomes) * percentile / 100) - 1
        for percentile in INTERVAL_PERCENTILES
    ]
    low, high = np.sort(outcomes)[indices].tolist()
    return {
        f"{metric}_mean": float(outcomes.mean()),
        f"{metric}_lo": low,
        f"{metric}_hi": high,
    }
