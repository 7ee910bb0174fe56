"""Fixed-point solver for team and opponent values that depend on each other through their matchups.

Each sweep updates the teams from the opponents and then the reverse, using joins and aggregations.
Plain sweeps converge slowly when both sides can drift together, so each starts from the linear
combination of previous opponent iterates that minimizes the residual (Anderson acceleration).
Values stay in DataFrames; only a few inner products per sweep are collected to the driver.

Opponent names can be long, so they are replaced with surrogate keys. There are usually few
opponents. If their values fit under the broadcast threshold, the matchups are partitioned by team
once and never shuffled again; this cannot cause skew, as a team has at most a few rows per
opponent. Otherwise every join is a shuffle join, and Spark splits the skewed partitions. Team
values are never broadcast.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.sql import columns
from formbook.operators.joins import BROADCAST_BYTES, broadcast_if_small, join_null_safe
from formbook.sources.sizes import choose_partition_count
from formbook.sources.workspace import IterationCheckpointer, checkpoint_table

_TOTALS = ("games", "gained", "given")
_HISTORY = 10
# Estimated size of a broadcast row: surrogate key, values and hash table overhead.
_BYTES_PER_ROW = 80

_logger = logging.getLogger(__name__)


def solve(
    matchups: DataFrame,
    updates: Mapping[str, str],
    *,
    stepwise: bool = False,
    tolerance: float = 1e-7,
    unit: float = 1.0,
    max_sweeps: int = 500,
) -> DataFrame:
    """Find the fixed point of ``updates``, starting from zero.

    Args:
        matchups: A materialized table of ``team_id``, ``opponent``, ``games``, and the team's
            ``advantage`` and totals for (``gained``) and against (``given``).
        updates: Maps each value name to a SQL aggregate over an entity's matchups, from that
            entity's perspective. The other side's values are available with the prefix ``other_``.
        stepwise: Allow updates to reference the entity's own values. Team values must then be
            checkpointed in every sweep; otherwise they are derived from the opponent values.
        tolerance: Stop when no value changes by more than ``tolerance * (abs(value) + unit)``.

    Returns:
        One row per team and per opponent: its ``kind``, its id or name as ``entity``, its totals of
        ``games``, ``gained`` and ``given``, and its values.

    Raises:
        RuntimeError: If the values have not converged after ``max_sweeps``.
    """
    opponent_ids = matchups.select(F.col("opponent").alias("entity")).distinct()
    opponent_ids = checkpoint_table(
        opponent_ids.withColumn("opponent", F.monotonically_increasing_id())
    )
    renamed = matchups.withColumnRenamed("opponent", "entity")
    encoded = checkpoint_table(
        renamed.join(broadcast_if_small(opponent_ids), "entity").drop("entity")
    )
    estimated_bytes = opponent_ids.count() * _BYTES_PER_ROW
    graph = _MatchupGraph(
        encoded, updates, few_opponents=estimated_bytes <= BROADCAST_BYTES
    )

    history_cols = [
        f"{name}_{suffix}" for name in updates for suffix in ("results", "moves")
    ]
    empty_history = dict.fromkeys(history_cols, F.array().cast("array<double>"))
    state = opponent_ids.select("opponent").withColumns(empty_history)
    mixer = _AndersonMixing()
    teams = None
    team_checkpointer = IterationCheckpointer()
    state_checkpointer = IterationCheckpointer()
    try:
        for _ in range(max_sweeps):
            current = state.withColumns(
                {name: mixer.of(f"{name}_results") for name in updates}
            )
            if stepwise:
                teams = team_checkpointer.store(
                    graph.updated("team_id", current, teams)
                )
                opponents = graph.updated("opponent", teams, current)
            else:
                opponents = graph.updated("opponent", graph.updated("team_id", current))
            state = state_checkpointer.store(
                _update_history(current, opponents, list(updates))
            )
            max_change, *inner_products = state.selectExpr(
                *_convergence_aggregates(list(updates), unit)
            ).first()
            _logger.info("values moved by up to %s of their size", max_change)
            if (max_change or 0) <= tolerance:
                converged = state.withColumns(
                    {name: F.get(f"{name}_results", 0) for name in updates}
                )
                latest_teams = graph.updated("team_id", converged, teams)
                # Teams with symmetric results can still change after all opponents have converged.
                if (
                    not stepwise
                    or _compute_max_change(teams, latest_teams, list(updates), unit)
                    <= tolerance
                ):
                    return _union_entities(
                        latest_teams,
                        _merged(converged, opponent_ids, "opponent"),
                        list(updates),
                    )
            mixer.record(inner_products)
    finally:
        graph.release()
    raise RuntimeError(
        f"values still move by {max_change:.2g} after {max_sweeps} sweeps"
    )


class _MatchupGraph:
    """The matchups, prepared for repeated joins with team and opponent values."""

    def __init__(
        self, matchups: DataFrame, updates: Mapping[str, str], few_opponents: bool
    ) -> None:
        if few_opponents:
            by_team = matchups.repartition(choose_partition_count(matchups), "team_id")
            matchups = by_team.sortWithinPartitions("team_id").persist()
        self._meetings = matchups
        self._updates = updates
        self._few_opponents = few_opponents

    def updated(
        self, key: str, other_values: DataFrame, own_values: DataFrame | None = None
    ) -> DataFrame:
        """Return the totals and updated values per ``key``. ``own_values`` default to zero."""
        matchups, other_key = self._meetings, "opponent"
        if key == "opponent":
            swapped = {"advantage": "-advantage", "gained": "given", "given": "gained"}
            matchups = matchups.withColumns(columns(swapped))
            other_key = "team_id"
        other_exprs = (f"{name} AS other_{name}" for name in self._updates)
        matchups = self._look_up(
            matchups, other_values.selectExpr(other_key, *other_exprs), other_key
        )
        if own_values is None:
            matchups = matchups.withColumns(dict.fromkeys(self._updates, F.lit(0.0)))
        else:
            matchups = self._look_up(
                matchups, own_values.select(key, *self._updates), key
            )
        aggregates = {**{name: f"sum({name})" for name in _TOTALS}, **self._updates}
        return matchups.groupBy(key).agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        )

    def release(self) -> None:
        self._meetings.unpersist()

    def _look_up(self, rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
        if not self._few_opponents:
            return join_null_safe(rows, values.hint("merge"), [key], "inner")
        return rows.join(
            values.hint("broadcast" if key == "opponent" else "merge"), key
        )


def _merged(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Force a sort-merge join, even if one side compresses so well that Spark would broadcast it."""
    return left.join(right.hint("merge"), key)


def _update_history(
    before: DataFrame, after: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Prepend each opponent's new values and residuals to its history arrays."""
    history_exprs = [
        f"slice(array({latest}) || before.{name}_{suffix}, 1, {_HISTORY}) AS {name}_{suffix}"
        for name in names
        for suffix, latest in (("results", name), ("moves", f"{name} - before.{name}"))
    ]
    joined = _merged(
        after, before.selectExpr("opponent", "struct(*) AS before"), "opponent"
    )
    return joined.selectExpr("opponent", *_TOTALS, *history_exprs)


def _convergence_aggregates(names: Sequence[str], unit: float) -> list[str]:
    """Build aggregates for the max relative change and the residual inner product at each lag."""
    relative_changes = (
        f"try_divide(abs({name}_moves[0]), abs({name}_results[0]) + {unit})"
        for name in names
    )
    products = (
        " + ".join(f"{name}_moves[0] * get({name}_moves, {lag})" for name in names)
        for lag in range(_HISTORY)
    )
    max_change = f"max(greatest(0d, {', '.join(relative_changes)}))"
    return [max_change, *(f"sum(games * ({product}))" for product in products)]


def _compute_max_change(
    before: DataFrame, after: DataFrame, names: Sequence[str], unit: float
) -> float:
    relative_changes = (
        f"try_divide(abs({name} - before.{name}), abs({name}) + {unit})"
        for name in names
    )
    joined = _merged(
        after, before.selectExpr("team_id", "struct(*) AS before"), "team_id"
    )
    return (
        joined.selectExpr(f"max(greatest(0d, {', '.join(relative_changes)}))").first()[
            0
        ]
        or 0.0
    )


def _union_entities(
    teams: DataFrame, opponents: DataFrame, names: Sequence[str]
) -> DataFrame:
    teams = teams.selectExpr(
        "'team' AS kind", "string(team_id) AS entity", *_TOTALS, *names
    )
    opponents = opponents.selectExpr("'opponent'", "entity", *_TOTALS, *names)
    return checkpoint_table(teams.union(opponents))


class _AndersonMixing:
    """Weights the recent iterates, newest first, to minimize the norm of their combined residual."""

    def __init__(self) -> None:
        self._products = np.zeros((0, 0))

    def record(self, inner_products: Sequence[float]) -> None:
        """Record the inner products of the latest residual with itself and with earlier ones."""
        min_squared_norm = self._products.diagonal().min(initial=np.inf)
        # Restart if mixing made the residual worse; the next sweep is then unaccelerated.
        size = (
            min(len(self._products) + 1, _HISTORY)
            if 0 < inner_products[0] < 4 * min_squared_norm
            else 1
        )
        gram_matrix = np.empty((size, size))
        gram_matrix[1:, 1:] = self._products[: size - 1, : size - 1]
        gram_matrix[0, :] = gram_matrix[:, 0] = inner_products[:size]
        self._products = gram_matrix

    def of(self, history_col: str) -> Column:
        """Return the weighted combination of the iterates in the array column ``history_col``."""
        if len(self._products) < 2:
            return F.expr(f"coalesce(get({history_col}, 0), 0)")
        norms = np.sqrt(self._products.diagonal())
        cosines = self._products / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
        weights = np.linalg.solve(cosines, 1 / norms) / norms
        weights_sql = ", ".join(f"{weight:.17e}" for weight in weights / weights.sum())
        terms = f"zip_with({history_col}, array({weights_sql}), (result, share) -> result * share)"
        return F.expr(
            f"aggregate({terms}, 0d, (total, term) -> total + coalesce(term, 0))"
        )
