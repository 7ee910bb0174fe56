"""Run the Elo recurrence over logs or segments that each fit in one task.

Each rating depends on the previous one in a way that window functions cannot express. Spark
shuffles, sorts and numbers the matches and computes every term of the step; Python only tracks the
rating state from row to row, one Arrow batch at a time.

*Steps* are matches with the columns from ``build_step_columns``. *Initial ratings* are the state to
resume from, one row per entity: the keys, ``entity``, ``is_focal``, ``rating``, and ``seq``, which
on the team's own row is the number of prior matches. Initial ratings for segments also have a
``shift``, which is added to every output rating for that entity but is not used in the recurrence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from formbook.functions.elo import EloRule
from formbook.functions.results import has_result, outcome
from formbook.functions.sql import identifier
from formbook.operators.elo_ledger import (
    Ledger,
    column_to_numpy,
    quantize_ratings,
    play_in_turn,
    play_together,
)
from formbook.operators.match_log import MatchLog

# Entity name that identifies a team in the ratings of its own log.
FOCAL_ENTITY = "team_player"

_MATCH, _TEAM_OPENING, _OPPONENT_OPENING = 0, 1, 2
STEP_TERMS = ("_value", "_advantage", "_stake", "_damping")
STEP_FIELDS = ("_opens_log", "_kind", "opponent", *STEP_TERMS)
_RATING_FIELDS = ("elo_pre", "opp_elo_pre", "_move")


def build_step_columns(log: MatchLog, rule: EloRule) -> dict[str, Column]:
    """Build the Elo step columns for each match. Matches without a result get a zero stake."""
    goal_diff = log.optional("goal_diff", "long")
    return {
        "_kind": F.lit(_MATCH),
        "_value": F.coalesce(outcome(), F.lit(0.0)),
        "_advantage": rule.advantage(log.optional("home_or_away", "string")),
        "_stake": F.when(
            has_result(), rule.margin_weight(goal_diff) * rule.k
        ).otherwise(0.0),
        "_damping": rule.margin_damping(goal_diff),
    }


def partition_and_sort_steps(
    steps: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    initial_ratings: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Partition steps by log, sort and number them, and flag the first row of each log.

    Initial ratings are unioned in as extra steps that sort before the matches, avoiding a join.

    Args:
        partitions: Number of shuffle partitions; by default Spark decides.
    """
    steps = steps.withColumn("_played", F.lit(1))
    if initial_ratings is not None:
        steps = steps.unionByName(
            _build_initial_rating_steps(initial_ratings, keys), allowMissingColumns=True
        )
        order_by = [F.desc("_kind"), *order_by]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = (
        steps.repartition(partitions, *keys) if partitions else steps.repartition(*keys)
    )
    return partitioned.withColumns(
        {
            "seq": F.sum("_played").over(running_window),
            "_opens_log": F.row_number().over(running_window) == 1,
        }
    ).sortWithinPartitions(*keys, *order_by)


def _build_initial_rating_steps(
    initial_ratings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return initial_ratings.selectExpr(
        *keys,
        "entity AS opponent",
        f"if(is_focal, {_TEAM_OPENING}, {_OPPONENT_OPENING}) AS _kind",
        "if(is_focal, seq, 0) AS _played",
        "rating AS _value",
        *(f"0d AS {name}" for name in ("_advantage", "_stake", "_damping")),
        *(["shift AS _shift"] if "shift" in initial_ratings.columns else []),
    )


def init_ledger(
    batch: pa.RecordBatch,
    start: float,
    previous: Ledger | None = None,
    column: str = "_value",
) -> tuple[Ledger, np.ndarray]:
    """Return a batch's ledger with initial ratings applied, and a mask of its match steps."""
    ledger = Ledger(batch, start, previous)
    kind = column_to_numpy(batch, "_kind")
    value = column_to_numpy(batch, column)
    entity_indices = np.where(kind == _TEAM_OPENING, ledger.team, ledger.opponent)
    is_match = kind == _MATCH
    ledger.ratings[entity_indices[~is_match]] = quantize_ratings(value[~is_match])
    return ledger, is_match


def replay_steps(
    sorted_steps: DataFrame, start: float, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Compute ratings for steps prepared by ``partition_and_sort_steps``.

    Returns ``passthrough_columns``, ``seq``, and the team and opponent ratings before and after
    each match. Only the step fields are sent to Python; all other columns stay in the JVM.
    """
    is_segmented = "_shift" in sorted_steps.columns
    step_struct = F.struct(*STEP_FIELDS, *(["_shift"] if is_segmented else []))
    # Segments must reproduce, bit for bit, the deltas that their shifts were computed from.
    replay_fn = play_in_turn if is_segmented else play_together

    @F.arrow_udf(
        StructType([StructField(name, DoubleType()) for name in _RATING_FIELDS])
    )
    def rate_steps(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ledger = shifts = None
        for batch in map(pa.RecordBatch.from_struct_array, chunks):
            ledger, _ = init_ledger(batch, start, ledger)
            terms = (column_to_numpy(batch, name) for name in STEP_TERMS)
            ratings = replay_fn(ledger.ratings, ledger.team, ledger.opponent, *terms)
            if is_segmented:
                shifts, _ = init_ledger(batch, 0.0, shifts, "_shift")
                ratings[:2] += shifts.ratings[[shifts.team, shifts.opponent]]
            yield pa.StructArray.from_arrays(list(ratings), _RATING_FIELDS)

    # Each rating depends on earlier rows, so Spark must not push down filters or drop the sort.
    rated = sorted_steps.withColumn(
        "_rated", rate_steps.asNondeterministic()(step_struct)
    )
    return rated.filter(F.col("_kind") == _MATCH).selectExpr(
        *map(identifier, passthrough_columns),
        "seq",
        "_rated.elo_pre",
        "_rated.elo_pre + _rated._move AS elo_post",
        "_rated.opp_elo_pre",
        "_rated.opp_elo_pre - _rated._move AS opp_elo_post",
    )


def explode_sides() -> Column:
    """Return an expression that unpivots a rated match into a team row and an opponent row."""
    return F.expr(f"""
        stack(
            2,
            '{FOCAL_ENTITY}', true, elo_pre, elo_post,
            opponent, false, opp_elo_pre, opp_elo_post
        ) AS (entity, is_focal, before, after)""")
