"""Python side of the Elo computation: tracks rating state across matches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from formbook.functions.elo import ELO_SCALE

# Sentinel for a log's own team. It cannot collide with opponent names, which are strings or None.
TEAM_INDEX = 0
# Python scalars are fastest to loop over but use more memory, so steps are converted in chunks.
_STEPS_PER_CHUNK = 2000
# Break-even point: one NumPy step over this many ratings costs the same as that many scalar steps.
_VECTORIZE_THRESHOLD = 40

# Ratings and deltas are integer multiples of this, about 1e-12 points. This makes their sums exact,
# so a log's deltas add up to the same rating regardless of how the log is segmented.
_RATING_QUANTUM = 2.0**-40
# Doubles of this magnitude are one quantum apart, so adding and subtracting it rounds a delta.
_ROUNDING_OFFSET = 1.5 * 2**52 * _RATING_QUANTUM


def quantize_ratings(ratings: ArrayLike) -> np.ndarray:
    return np.rint(np.divide(ratings, _RATING_QUANTUM)) * _RATING_QUANTUM


def apply_elo_steps(ratings: list | np.ndarray, steps: Iterable[tuple]) -> list:
    """Update ``ratings`` in place and return each step's pre-match ratings and team delta.

    A step holds the team and opponent indices into ``ratings``, the outcome, the advantage, the
    stake and the damping. If these are arrays, the step applies many independent matches at once.
    """
    results = []
    for team_idx, opp_idx, outcome, advantage, stake, damping in steps:
        team_rating = ratings[team_idx]
        opp_rating = ratings[opp_idx]
        rating_diff = opp_rating - team_rating - advantage
        try:
            expected = 1 / (1 + 10.0 ** (rating_diff / ELO_SCALE))
        except OverflowError:
            expected = 0.0
        delta = (
            stake * (outcome - expected) / (1 + damping * abs(rating_diff))
            + _ROUNDING_OFFSET
            - _ROUNDING_OFFSET
        )
        ratings[team_idx], ratings[opp_idx] = team_rating + delta, opp_rating - delta
        results += team_rating, opp_rating, delta
    return results


def play_in_turn(ratings: np.ndarray, *steps: np.ndarray) -> np.ndarray:
    """Run ``apply_elo_steps`` sequentially on columnar steps and return three result columns.

    Each rating and term may also be a vector with one value per Elo rule.
    """
    current_ratings = _to_list(ratings)
    results = np.empty((3 * len(steps[0]), *ratings.shape[1:]))
    for offset in range(0, len(steps[0]), _STEPS_PER_CHUNK):
        end = offset + _STEPS_PER_CHUNK
        results[3 * offset : 3 * end] = apply_elo_steps(
            current_ratings, zip(*(_to_list(column[offset:end]) for column in steps))
        )
    ratings[:] = current_ratings
    return results.reshape(-1, 3, *ratings.shape[1:]).swapaxes(0, 1)


def play_together(ratings: np.ndarray, *steps: np.ndarray) -> np.ndarray:
    """Vectorized version of ``play_in_turn``, faster when the steps span many logs.

    The first match of every log is applied in one array operation, then the second, and so on. The
    remaining matches of the few longest logs are applied sequentially.
    """
    team_idx = steps[0]
    position_in_log = np.arange(len(team_idx)) - np.searchsorted(team_idx, team_idx)
    batch_sizes = np.bincount(position_in_log)
    batch_ends = np.cumsum(
        batch_sizes[batch_sizes * ratings[0].size >= _VECTORIZE_THRESHOLD]
    )
    *vectorized_batches, remaining_rows = np.split(
        np.argsort(position_in_log, kind="stable"), batch_ends
    )

    results = np.empty((3, len(team_idx), *ratings.shape[1:]))
    with np.errstate(over="ignore"):
        for rows in vectorized_batches:
            results[:, rows] = apply_elo_steps(
                ratings, [[column[rows] for column in steps]]
            )
        results[:, remaining_rows] = play_in_turn(
            ratings, *(column[remaining_rows] for column in steps)
        )
    return results


def _to_list(values: np.ndarray) -> list:
    return values.tolist() if values.ndim == 1 else list(values)


def compute_win_probabilities(
    team_ratings: np.ndarray, opp_ratings: np.ndarray, advantage: np.ndarray
) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + 10.0 ** ((opp_ratings - team_ratings - advantage) / ELO_SCALE))


def column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


class Ledger:
    """Rating state for every team and opponent in one batch of steps sorted in match order.

    Attributes:
        ratings: One rating per team and opponent in each log, or one row if ``start`` is a list.
        team: For each step, the index of its team in ``ratings``.
        opponent: For each step, the index of its opponent in ``ratings``.
    """

    def __init__(
        self, batch: pa.RecordBatch, start: ArrayLike, previous: Ledger | None = None
    ) -> None:
        """Initialize ratings to ``start``, carrying over any log continued from ``previous``."""
        log_ids = np.cumsum(column_to_numpy(batch, "_opens_log"))
        encoded_names = batch["opponent"].dictionary_encode(null_encoding="encode")
        self._names = [TEAM_INDEX, *encoded_names.dictionary.to_pylist()]
        team_keys = log_ids * len(self._names)
        opp_keys = team_keys + 1 + encoded_names.indices.to_numpy()
        entity_keys, entity_indices = np.unique(
            [team_keys, opp_keys], return_inverse=True
        )
        self._log_of, self._name_of = np.divmod(entity_keys, len(self._names))
        self.team, self.opponent = entity_indices.reshape(2, -1)
        self.ratings = np.full(
            (len(entity_keys), *np.shape(start)), quantize_ratings(start)
        )

        self._carried = previous._last_log() if log_ids[0] == 0 else {}
        for idx, name in self._sides_of(0):
            self.ratings[idx] = self._carried.get(name, self.ratings[idx])

    def _sides_of(self, log_id: int) -> Iterator[tuple[int, object]]:
        indices = np.flatnonzero(self._log_of == log_id)
        return zip(
            indices.tolist(), (self._names[code] for code in self._name_of[indices])
        )

    def _last_log(self) -> dict:
        last_log_id = self._log_of[-1]
        ratings = self._carried if last_log_id == 0 else {}
        ratings.update(
            (name, self.ratings[idx].copy())
            for idx, name in self._sides_of(last_log_id)
        )
        return ratings
