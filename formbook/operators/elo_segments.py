"""Solve for the initial ratings of each segment of a very long log without a serial replay.

Segments are sorted once and packed into one row of arrays each. The method is multiple shooting,
as used in parallel-in-time differential equation solvers. All segments are replayed in parallel
from estimated initial ratings. A sequential scan of their final ratings then corrects the
estimates. The two phases alternate until each segment's initial ratings match the preceding final
ratings to within ``BOUNDARY_TOLERANCE``. The remaining residual is applied as a shift to the
segment's output ratings, so they are exactly continuous across boundaries.

The correction relies on two properties of Elo. An error in an entity's initial rating decays at a
known rate per match, and the decayed part is transferred to the other entities, because every step
is zero-sum. With typical settings each iteration gains more than one decimal digit of accuracy, so
about ten are needed regardless of the segment count. With any settings, each iteration makes one
more segment exact, which guarantees termination.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.elo import POINTS_PER_LOG_ODDS
from formbook.operators.elo_ledger import (
    TEAM_INDEX,
    quantize_ratings,
    play_in_turn,
    compute_win_probabilities,
)
from formbook.operators.elo_replay import (
    FOCAL_ENTITY,
    STEP_FIELDS,
    STEP_TERMS,
    partition_and_sort_steps,
    init_ledger,
)
from formbook.operators.groups import SEGMENT
from formbook.operators.joins import join_null_safe
from formbook.sources.schemas import extend_schema
from formbook.sources.workspace import IterationCheckpointer, checkpoint

# In rating points. Comparable to the rounding error of a serial replay of a few million matches.
BOUNDARY_TOLERANCE = 2e-10

_PACKED_STEP_COLUMNS = ("places", *STEP_TERMS)

_logger = logging.getLogger(__name__)


def pack_segments(
    steps: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    start: float,
    initial_ratings: DataFrame | None = None,
    extra: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Checkpoint one row per size-bounded segment, with its ``STEP_TERMS`` as ordered arrays.

    ``opening`` holds the estimated initial ratings of the team and then the opponents in ``names``.
    ``places`` holds each step's opponent index into that array. ``seq`` is the number of matches
    that precede the whole log.

    Args:
        initial_ratings: Ratings that each log as a whole resumes from.
        extra: Additional double columns to pack.
        partitions: Number of shuffle partitions; by default Spark decides.
    """
    keys = [*by, SEGMENT]
    numeric_columns = [*STEP_TERMS, *extra]
    if initial_ratings is not None:
        unpivot_expr = (
            f"stack(2, '{FOCAL_ENTITY}', true, opponent, false) AS (entity, is_focal)"
        )
        entities = steps.selectExpr(*keys, unpivot_expr).distinct()
        initial_ratings = join_null_safe(
            entities, initial_ratings, [*by, "entity", "is_focal"], "inner"
        )

    def pack_segment(segment: pa.Table) -> pa.Table:
        (sorted_batch,) = segment.sort_by("seq").combine_chunks().to_batches()
        ledger, is_match = init_ledger(sorted_batch, start)
        matches = sorted_batch.filter(is_match)
        opponents = ledger.opponent[is_match]
        unique_opponents, first_indices, opp_indices = np.unique(
            opponents, return_index=True, return_inverse=True
        )
        packed = _append_columns(
            matches.select(keys)[:1],
            matches=len(matches),
            seq=matches["seq"][0].as_py() - 1,
            names=matches["opponent"].take(first_indices),
            opening=ledger.ratings[[ledger.team[0], *unique_opponents]],
            places=opp_indices + 1,
            **{name: matches[name] for name in numeric_columns},
        )
        return pa.table(packed)

    fields = f"""
        matches long, seq long, names array<string>, opening array<double>, places array<long>,
        {", ".join(f"{name} array<double>" for name in numeric_columns)}"""
    return checkpoint(
        partition_and_sort_steps(steps, keys, order_by, initial_ratings, partitions)
        .select(*keys, "seq", *STEP_FIELDS, *extra)
        .groupBy(*keys)
        .applyInArrow(pack_segment, extend_schema(steps.select(*keys), fields))
    )


def solve_initial_ratings(packed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the converged initial ratings and shifts, one row per segment and entity."""
    entities = _settle(packed, by).selectExpr(
        "*", "posexplode(opening) AS (place, rating)"
    )
    return entities.selectExpr(
        *by,
        SEGMENT,
        "get(names, place - 1) AS entity",
        "place = 0 AS is_focal",
        "rating",
        "shifts[place] AS shift",
        "seq",
    )


def compute_segment_forecasts(packed: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace each segment's packed steps with ``forecasts``, the pre-match win probabilities."""

    def compute_forecasts(segment: pa.RecordBatch) -> list[np.ndarray]:
        return [
            _replay_segment(segment, _get_list_values(segment, "opening")).forecasts
        ]

    return _map_segments(
        _replace_initial_ratings(packed, _settle(packed, by), by),
        ["forecasts"],
        compute_forecasts,
    )


def _settle(packed: DataFrame, by: Sequence[str]) -> DataFrame:
    def compute_final_state(segment: pa.RecordBatch) -> list[np.ndarray]:
        result = _replay_segment(segment, _get_list_values(segment, "opening"))
        return [result.closing, result.kept]

    estimated = packed
    checkpointer = IterationCheckpointer()
    while True:
        replayed = _map_segments(estimated, ["closing", "kept"], compute_final_state)
        corrected = checkpointer.store(_propagate_ratings(replayed, by))
        max_residual = corrected.agg(F.max("seam")).first()[0] or 0.0
        _logger.info(
            "segments of long logs meet to within %.3g rating points", max_residual
        )
        if max_residual <= BOUNDARY_TOLERANCE:
            return corrected
        if not math.isfinite(max_residual):
            raise OverflowError(
                "the rating rule drives ratings beyond the range of a double"
            )
        estimated = _replace_initial_ratings(packed, corrected, by)


def _replace_initial_ratings(
    packed: DataFrame, corrected: DataFrame, by: Sequence[str]
) -> DataFrame:
    keys = [*by, SEGMENT]
    initial_ratings = corrected.select(*keys, F.col("corrected").alias("opening"))
    return join_null_safe(packed.drop("opening"), initial_ratings, keys)


def _map_segments(
    packed: DataFrame,
    output_columns: Sequence[str],
    compute_fn: Callable[[pa.RecordBatch], list[np.ndarray]],
) -> DataFrame:
    def process_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _rows(batches):
            arrays = dict(zip(output_columns, compute_fn(segment)))
            yield _append_columns(
                segment.drop_columns(list(_PACKED_STEP_COLUMNS)), **arrays
            )

    fields = ", ".join(f"{name} array<double>" for name in output_columns)
    return packed.mapInArrow(
        process_segments, extend_schema(packed.drop(*_PACKED_STEP_COLUMNS), fields)
    )


class _SegmentResult(NamedTuple):
    """Each entity's final rating and retained fraction of initial error, plus match forecasts."""

    closing: np.ndarray
    kept: np.ndarray
    forecasts: np.ndarray


def _replay_segment(
    segment: pa.RecordBatch, initial_ratings: np.ndarray
) -> _SegmentResult:
    opp_indices, outcomes, advantage, stake, damping = (
        _get_list_values(segment, name) for name in _PACKED_STEP_COLUMNS
    )
    ratings = initial_ratings.copy()
    team_indices = np.zeros_like(opp_indices)
    team_ratings, opp_ratings, _ = play_in_turn(
        ratings, team_indices, opp_indices, outcomes, advantage, stake, damping
    )
    forecasts = compute_win_probabilities(team_ratings, opp_ratings, advantage)
    decay = np.clip(stake * forecasts * (1 - forecasts) / POINTS_PER_LOG_ODDS, 0, 0.99)
    retention = np.exp(
        np.bincount(np.append(team_indices, opp_indices), np.tile(np.log1p(-decay), 2))
    )
    return _SegmentResult(ratings, retention, forecasts)


def _propagate_ratings(segments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``corrected`` initial ratings, ``shifts`` and the boundary residual ``seam``.

    ``seam`` is the largest difference between a segment's initial ratings and the preceding final
    ratings. ``shifts`` are the offsets from its initial ratings to the ratings obtained by summing
    all earlier deltas. No matches are replayed: a task reads only a few values per entity and
    segment.
    """
    segment_window = Window.partitionBy(*by).orderBy(SEGMENT)
    passthrough_columns = [*by, SEGMENT, "seq", "names", "opening"]

    def propagate_corrections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state_by_entity = {}
        for segment in _rows(batches):
            if segment["opens_log"][0].as_py():
                state_by_entity = {}
            entities = [TEAM_INDEX, *_get_list_values(segment, "names")]
            initial, final, retention = (
                _get_list_values(segment, name)
                for name in ("opening", "closing", "kept")
            )
            previous_states = [
                state_by_entity.get(entity, (rating,) * 3)
                for entity, rating in zip(entities, initial)
            ]
            previous_final, cumulative, corrected = np.array(previous_states).T
            error = corrected - initial
            decay = 1 - retention
            shifts = cumulative - initial
            mean_error = np.average(error, weights=decay) if decay.any() else 0.0
            predicted = quantize_ratings(final + retention * error + decay * mean_error)
            state_by_entity.update(zip(entities, zip(final, final + shifts, predicted)))
            new_columns = {
                "corrected": corrected,
                "shifts": shifts,
                "seam": abs(previous_final - initial).max(),
            }
            yield _append_columns(segment.select(passthrough_columns), **new_columns)

    fields = "corrected array<double>, shifts array<double>, seam double"
    schema = extend_schema(segments.select(passthrough_columns), fields)
    return (
        segments.repartition(*by)
        .withColumn(
            "seq",
            F.col("seq") + F.sum("matches").over(segment_window) - F.col("matches"),
        )
        .withColumn("opens_log", F.row_number().over(segment_window) == 1)
        .sortWithinPartitions(*by, SEGMENT)
        .mapInArrow(propagate_corrections, schema)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def _get_list_values(row: pa.RecordBatch, name: str) -> np.ndarray:
    return row[name].flatten().to_numpy(zero_copy_only=False)


def _append_columns(row: pa.RecordBatch, **values: object) -> pa.RecordBatch:
    new_columns = [
        (
            pa.array([value])
            if np.isscalar(value)
            else pa.ListArray.from_arrays([0, len(value)], value)
        )
        for value in values.values()
    ]
    return pa.record_batch(
        [*row.columns, *new_columns], names=[*row.column_names, *values]
    )
