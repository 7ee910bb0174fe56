"""Point-in-time record, recent form and head-to-head features for each team.

Each match version is valid from the time it was logged or edited until the next edit. It emits a
positive delta at the start of that interval and a negative delta at the end, and likewise when it
enters and leaves the recent form window. The feature history is the cumulative sum of these deltas.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.concurrency import run_concurrently
from formbook.functions.results import has_result, is_win
from formbook.jobs.edits import get_latest_edits
from formbook.operators.cleaning import normalize_available_columns
from formbook.operators.groups import Groups
from formbook.operators.ordering import with_preceding_aggregates
from formbook.operators.tasks import tasks_sized_for
from formbook.sources.artifacts import current_run, new_run
from formbook.sources.workspace import checkpoint_table, scratch_scope

RECENT_DAYS = 30
TEAM_FEATURES = (
    "games",
    "wins",
    "goals_for",
    "goals_against",
    "recent_games",
    "recent_wins",
)
HEAD_TO_HEAD_FEATURES = ("h2h_games", "h2h_wins")

_GOAL_COLUMNS = ("goals_for", "goals_against")
_MATCH_COLUMNS = (
    "match_id",
    "team_id",
    "date",
    "opponent",
    "win_or_loss",
    *_GOAL_COLUMNS,
)
_TEAM = ("team_id",)
_MEETING = ("team_id", "opponent")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


class FeatureStore:
    """Two Parquet history tables in ``folder``; rows apply strictly after their ``changed_at``."""

    def __init__(
        self, spark: SparkSession, folder: str, recent_days: int = RECENT_DAYS
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._recent_days = recent_days

    def build(self, match_log: DataFrame, edits: DataFrame) -> None:
        """Write the feature histories of all teams as a new run, visible only once complete."""
        valid_interval = F.col("known_from"), F.col("known_until")
        expiry = F.col("date") + F.make_dt_interval(days=F.lit(self._recent_days))
        recent_interval = F.greatest("known_from", "date"), F.least(
            F.col("known_until"), expiry
        )
        one, win_flag = F.lit(1), is_win().cast("int")
        team_metrics = {"games": one, "wins": win_flag} | {
            name: F.col(name) for name in _GOAL_COLUMNS
        }
        match_groups = Groups(
            match_log.select("match_id").union(edits.select("match_id")), ["match_id"]
        )

        with (
            tasks_sized_for(self._spark, match_groups.size),
            scratch_scope(self._spark),
            new_run(self._spark, self._folder) as out,
        ):
            games = checkpoint_table(
                _build_match_versions(match_log, edits, match_groups).filter(
                    has_result()
                )
            )
            dated_games = games.filter(F.isnotnull("date"))
            team_deltas = _build_deltas(
                games, _TEAM, *valid_interval, team_metrics
            ).unionByName(
                _build_deltas(
                    dated_games,
                    _TEAM,
                    *recent_interval,
                    {"recent_games": one, "recent_wins": win_flag},
                ),
                allowMissingColumns=True,
            )
            h2h_deltas = _build_deltas(
                games,
                _MEETING,
                *valid_interval,
                {"h2h_games": one, "h2h_wins": win_flag},
            )
            run_concurrently(
                self._spark,
                lambda: out.write_parquet(
                    "teams", _build_feature_history(team_deltas, _TEAM, TEAM_FEATURES)
                ),
                lambda: out.write_parquet(
                    "head_to_head",
                    _build_feature_history(h2h_deltas, _MEETING, HEAD_TO_HEAD_FEATURES),
                ),
            )

    def serve(self, requests: DataFrame, at: str) -> DataFrame:
        """Add the features for ``team_id`` and ``opponent`` known strictly before time ``at``.

        Features default to 0 when there is no earlier history or the timestamp is null.
        """
        run_path = current_run(self._spark, self._folder)
        team_history, h2h_history = (
            self._spark.read.parquet(f"{run_path}/{name}.parquet")
            for name in ("teams", "head_to_head")
        )
        with_team_features = _join_as_of(
            requests, at, team_history, _TEAM, TEAM_FEATURES
        )
        return _join_as_of(
            with_team_features, at, h2h_history, _MEETING, HEAD_TO_HEAD_FEATURES
        )


def _build_match_versions(
    match_log: DataFrame, edits: DataFrame, match_groups: Groups
) -> DataFrame:
    """Return normalized match versions with ``known_from`` and, if superseded, ``known_until``."""
    logged = match_log.selectExpr(*_MATCH_COLUMNS, "logged_at AS known_from").distinct()
    edited = get_latest_edits(edits, "edited_at").selectExpr(
        *_MATCH_COLUMNS, "edited_at AS known_from", "edited_at", "deleted"
    )
    versions = logged.unionByName(edited, allowMissingColumns=True)
    # The next edit has the minimum later timestamp, computed as the maximum of the negated times.
    with_next_edit = with_preceding_aggregates(
        versions,
        match_groups,
        [F.desc_nulls_last("edited_at")],
        maxima={"until_epoch": F.expr(f"{_EPOCH} - edited_at")},
    )
    non_deleted = with_next_edit.filter("deleted IS NOT TRUE").selectExpr(
        *_MATCH_COLUMNS, "known_from", f"{_EPOCH} - until_epoch AS known_until"
    )
    return normalize_available_columns(non_deleted)


def _build_deltas(
    games: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Emit each game's ``metrics`` at ``start``, and their negation at ``end`` if it is set."""
    events = F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias(
        "changed_at", "sign"
    )
    # Decimals keep sums exact even when a mistyped count is close to the bigint limit.
    deltas = (
        (value.cast("decimal(20)") * F.col("sign")).alias(name)
        for name, value in metrics.items()
    )
    game_events = games.filter(end.isNull() | (start < end)).select("*", events)
    return game_events.filter(F.isnotnull("changed_at")).select(
        *keys, "changed_at", *deltas
    )


def _build_feature_history(
    deltas: DataFrame, keys: Sequence[str], feature_names: Sequence[str]
) -> DataFrame:
    net_deltas = deltas.groupBy(*keys, "changed_at").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in feature_names)
    )
    sum_columns = {f"earlier_{name}": F.col(name) for name in feature_names}
    with_prior_sums = with_preceding_aggregates(
        net_deltas, Groups(deltas, keys), ["changed_at"], sums=sum_columns
    )
    totals = (
        f"try_cast(earlier_{name} + {name} AS bigint) AS {name}"
        for name in feature_names
    )
    return with_prior_sums.selectExpr(*keys, "changed_at", *totals)


def _join_as_of(
    requests: DataFrame,
    at: str,
    history: DataFrame,
    keys: Sequence[str],
    feature_names: Sequence[str],
) -> DataFrame:
    """Join each request to the latest state strictly before its timestamp, using a sorted union."""
    state = F.struct("changed_at", *feature_names).alias("_state")
    timeline = requests.withColumn("_time", F.col(at)).unionByName(
        history.select(*keys, F.col("changed_at").alias("_time"), state),
        allowMissingColumns=True,
    )
    is_request = F.isnull("_state")
    order = [F.asc_nulls_first("_time"), ~is_request]
    with_latest_state = with_preceding_aggregates(
        timeline, Groups(timeline, keys), order, maxima={"_last": F.col("_state")}
    )
    features = (
        F.when(F.isnull("_last"), 0).otherwise(F.col("_last")[name]).alias(name)
        for name in feature_names
    )
    return with_latest_state.filter(is_request).select(*requests.columns, *features)
