"""Incrementally update stored ratings from successive loads of matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.concurrency import run_concurrently
from formbook.functions.elo import DEFAULT_RULE, EloRule
from formbook.functions.results import row_count
from formbook.operators.cleaning import normalize
from formbook.operators.elo_replay import explode_sides
from formbook.operators.joins import join_null_safe
from formbook.operators.match_log import MatchLog
from formbook.operators.ratings import (
    FINAL_RATINGS_SCHEMA,
    RATED_ENTITY_KEYS,
    RATING_INPUTS,
    final_ratings,
    rate,
)
from formbook.sources.stored_table import StoredTable
from formbook.sources.workspace import checkpoint_table, scratch_scope

_ORDER_FIELDS = (
    "date timestamp_ntz, tournament_no bigint, game_no bigint, match_id bigint"
)
_MATCH_FIELDS = f"""
    team_id bigint, {_ORDER_FIELDS}, opponent string, result string, home_or_away string,
    goal_diff bigint, seq bigint, elo_pre double, elo_post double, opp_elo_pre double,
    opp_elo_post double
"""
# In addition to its metrics, each load records the latest match of every affected team.
_LOAD_FIELDS = f"""
    load_no int, team_id bigint, new_matches bigint, matches bigint, late_matches bigint,
    replayed_matches bigint, rating double, {_ORDER_FIELDS}
"""


class RatingRefresher:
    """Maintain ratings incrementally, matching a full recomputation after every load.

    Each team resumes from its stored ratings. If a late-arriving match sorts before one already
    rated, the team's ratings are first rolled back to that point using the two pre-match ratings
    stored with each match. Only matches from that point on are replayed. All state is persisted in
    ``folder``, so each load can be a separate run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rule: EloRule = DEFAULT_RULE
    ) -> None:
        def open_table(name: str, schema: str, *key_columns: str) -> StoredTable:
            return StoredTable(
                spark, f"{folder}/{name}", schema, key_columns, bucket_by="team_id"
            )

        self._spark, self._rule = spark, rule
        self._matches = open_table("matches", _MATCH_FIELDS, "team_id", "seq")
        self._ratings = open_table("ratings", FINAL_RATINGS_SCHEMA, *RATED_ENTITY_KEYS)
        self._loads = open_table("loads", _LOAD_FIELDS)

    def apply_load(self, load_no: int, raw_matches: DataFrame) -> None:
        """Rate a load of raw matches. Repeating or resuming a load is idempotent."""
        completed_loads = self._loads.versions()
        if load_no in completed_loads:
            return
        if completed_loads and load_no < completed_loads[-1]:
            raise ValueError(
                f"load {load_no} comes too late: load {completed_loads[-1]} has been applied"
            )
        started_loads = {*self._matches.versions(), *self._ratings.versions()}
        if incomplete_loads := started_loads - {*completed_loads, load_no}:
            raise ValueError(
                f"load {min(incomplete_loads)} was interrupted and must be run again first"
            )
        with scratch_scope(self._spark):
            self._apply(load_no, MatchLog.of(normalize(raw_matches)))

    def ratings(self) -> DataFrame:
        """Return the current ``final_ratings`` of all teams."""
        return self._ratings.read()

    def history(self) -> DataFrame:
        """Return the rating and new, total, late and replayed match counts per load and team."""
        count_columns = ("new_matches", "matches", "late_matches", "replayed_matches")
        return self._loads.read().select("load_no", "team_id", *count_columns, "rating")

    def _apply(self, load_no: int, incoming: MatchLog) -> None:
        incoming = incoming.with_rows(
            incoming.rows.select(*incoming.by, *incoming.order, *RATING_INPUTS)
        ).stored()
        team_stats = checkpoint_table(self._compare_with_earlier(incoming))
        replay_matches = checkpoint_table(
            self._stored_after_first_new(team_stats, incoming.order_key(), load_no)
        )
        initial_ratings = _roll_back_ratings(
            self._ratings.read_for(team_stats, load_no), replay_matches
        )
        log = MatchLog.of(
            incoming.rows.union(replay_matches.select(*incoming.rows.columns))
        )
        rated = rate(log, self._rule, openings=initial_ratings).stored()
        run_concurrently(
            self._spark,
            lambda: self._matches.replace(rated.rows, load_no),
            lambda: self._ratings.replace(final_ratings(rated), load_no),
        )

        rating_stats = rated.rows.groupBy("team_id").agg(
            F.max("seq").alias("matches"),
            F.max_by("elo_post", "seq").alias("rating"),
            row_count("played"),
        )
        report = team_stats.join(rating_stats, "team_id").withColumns(
            {
                "load_no": F.lit(load_no),
                "replayed_matches": F.expr("played - new_matches"),
            }
        )
        self._loads.append(report, load_no)

    def _compare_with_earlier(self, incoming: MatchLog) -> DataFrame:
        """Return each team's new and late match counts, first new sort key and high-water mark."""
        sort_key = incoming.order_key()
        high_water_mark = F.col("reached")
        high_water_marks = (
            self._loads.read_for(incoming.rows)
            .groupBy("team_id")
            .agg(F.max(sort_key).alias("reached"))
        )
        return (
            join_null_safe(incoming.rows, high_water_marks, ["team_id"])
            .groupBy("team_id")
            .agg(
                row_count("new_matches"),
                F.count_if(sort_key < high_water_mark).alias("late_matches"),
                F.min(sort_key).alias("first_new"),
                F.max(F.greatest(sort_key, high_water_mark)).alias("last"),
            )
            .select("team_id", "new_matches", "late_matches", "first_new", "last.*")
        )

    def _stored_after_first_new(
        self, team_stats: DataFrame, sort_key: Column, load_no: int
    ) -> DataFrame:
        late_teams = team_stats.filter("late_matches > 0").select(
            "team_id", "first_new"
        )
        stored = join_null_safe(
            self._matches.read_for(late_teams, load_no),
            late_teams,
            ["team_id"],
            "inner",
        )
        return stored.filter(sort_key > F.col("first_new")).drop("first_new")


def _roll_back_ratings(ratings: DataFrame, replay_matches: DataFrame) -> DataFrame:
    """Return ``final_ratings`` as of just before ``replay_matches``, the suffix of each log."""
    pre_match_ratings = replay_matches.select(
        "team_id", "seq", explode_sides()
    ).selectExpr(*RATED_ENTITY_KEYS, "before AS rating", "seq - 1 AS seq")
    return (
        ratings.unionByName(pre_match_ratings)
        .groupBy(*RATED_ENTITY_KEYS)
        .agg(F.min_by("rating", "seq").alias("rating"), F.min("seq").alias("seq"))
    )
