"""Build a sequence packing plan from the histogram of piece lengths alone.

Planning cost and plan size depend on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Capped because the number of three-length patterns grows as capacity**2 / 12.
MAX_CAPACITY = 8192

_GRADIENT_STEPS = 80
# Stop fitting once an iteration reduces the error by less than this fraction of the initial error.
_MIN_IMPROVEMENT = 1e-6


class Layout(NamedTuple):
    """A packing layout shared by ``repeats`` sequences, each with ``room`` tokens free.

    ``contents`` lists the pieces in each sequence as ``(length, copies)`` pairs.
    """

    room: int
    repeats: int
    contents: tuple[tuple[int, int], ...]

    def adding(self, length: int, copies: int, repeats: int) -> Layout:
        return Layout(
            self.room - length * copies, repeats, (*self.contents, (length, copies))
        )


class Slot(NamedTuple):
    """Assignment of the pieces of one ``length`` with indices in ``[first, end)`` to consecutive
    sequences from ``first_sequence``, with ``copies`` per sequence starting at ``first_offset``.
    """

    length: int
    first: int
    end: int
    first_sequence: int
    copies: int
    first_offset: int


def plan_slots(histogram: np.ndarray) -> list[Slot]:
    """Return slots for all pieces counted in ``histogram[length]``; its last index is the capacity."""
    fitted_layouts, residual = fit_patterns(histogram)
    assigned_counts = Counter()
    sequence_id = 0
    slots = []
    for layout in [*fitted_layouts, *best_fit_decreasing(residual)]:
        offset = 0
        for length, copies in layout.contents:
            end = assigned_counts[length] + copies * layout.repeats
            slots.append(
                Slot(length, assigned_counts[length], end, sequence_id, copies, offset)
            )
            assigned_counts[length], offset = end, offset + length * copies
        sequence_id += layout.repeats
    return slots


def fit_patterns(histogram: np.ndarray) -> tuple[list[Layout], np.ndarray]:
    """Return layouts for full sequences of up to three pieces, and the residual histogram.

    Fitted repeat counts are rounded down, then rounded up in order of largest fractional part
    while enough pieces remain.
    """
    patterns, repeats = _solve_nnls(_enumerate_full_patterns(histogram), histogram)
    contents = [
        Counter(length for length in pattern if length)
        for pattern in patterns.T.tolist()
    ]
    rounded_down = (
        (pattern_idx, int(repeats[pattern_idx])) for pattern_idx in np.argsort(-repeats)
    )
    rounded_up = ((pattern_idx, 1) for pattern_idx in np.argsort(-(repeats % 1)))
    remaining = histogram.tolist()
    allocated = Counter()
    for pattern_idx, requested in (*rounded_down, *rounded_up):
        pieces = contents[pattern_idx].items()
        feasible = min(
            requested, *(remaining[length] // copies for length, copies in pieces)
        )
        allocated[pattern_idx] += feasible
        for length, copies in pieces:
            remaining[length] -= copies * feasible
    layouts = [
        Layout(0, count, tuple(contents[i].items()))
        for i, count in allocated.items()
        if count
    ]
    return layouts, np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> list[Layout]:
    """Pack pieces, longest first, into the fullest sequence that fits, batching equal lengths."""
    capacity = len(histogram) - 1
    layouts: list[Layout] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_idx = bisect_left(layouts, (length,))
            layout = (
                layouts.pop(best_idx)
                if best_idx < len(layouts)
                else Layout(capacity, remaining, ())
            )
            copies = min(layout.room // length, remaining)
            num_sequences = min(layout.repeats, remaining // copies)
            insort(layouts, layout.adding(length, copies, num_sequences))
            if layout.contents and num_sequences < layout.repeats:
                insort(layouts, layout._replace(repeats=layout.repeats - num_sequences))
            remaining -= copies * num_sequences
    return layouts


def _enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return one column per triple of observed lengths summing to the capacity; 0 means no piece."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)

    def iter_patterns_by_shortest() -> Iterator[np.ndarray]:
        for shortest in np.flatnonzero(is_present[: capacity // 3 + 1]):
            middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
            candidates = np.stack(
                [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
            )
            yield candidates[:, is_present[candidates].all(axis=0)].astype(np.int16)

    return np.hstack(list(iter_patterns_by_shortest()))


def _compute_residual(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the unassigned piece count per length; negative where the patterns over-allocate."""
    residual = histogram - np.bincount(
        patterns.ravel(), np.tile(repeats, 3), len(histogram)
    )
    residual[0] = 0
    return residual.astype(np.float64)


def _solve_nnls(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the histogram by non-negative least squares; return the active patterns and repeats.

    Each iteration adds a steeply descending pattern per length to the active set, optimizes over
    that set and drops patterns whose repeat count reaches zero. The solution is sparse, so rounding
    loses little. An inexact fit only leaves more pieces for ``best_fit_decreasing``.
    """
    active = np.empty(0, np.int64)
    repeats = np.empty(0)
    residual = _compute_residual(patterns[:, active], repeats, histogram)
    improvement = initial_error = residual @ residual
    while improvement > _MIN_IMPROVEMENT * initial_error:
        neg_gradient = sum(residual.take(lengths) for lengths in patterns)
        neg_gradient[active] = 0
        selected = _select_steepest_patterns(patterns, neg_gradient, len(histogram))
        active = np.append(active, selected)
        repeats = np.append(repeats, np.zeros(len(selected)))
        repeats = _run_projected_gradient(
            patterns[:, active].astype(np.int64), repeats, histogram
        )
        active = active[repeats > 0]
        repeats = repeats[repeats > 0]
        prev_residual, residual = residual, _compute_residual(
            patterns[:, active], repeats, histogram
        )
        improvement = prev_residual @ prev_residual - residual @ residual
    return patterns[:, active], repeats


def _select_steepest_patterns(
    patterns: np.ndarray, neg_gradient: np.ndarray, num_lengths: int
) -> np.ndarray:
    """Select the steepest pattern, after jitter, among those sharing each longest length.

    The deterministic jitter prevents all selected patterns from using the same shorter length.
    """
    candidates = np.flatnonzero(neg_gradient > 0)
    scores = neg_gradient[candidates] * np.random.default_rng(len(candidates)).uniform(
        0.5, 1, len(candidates)
    )
    best_scores = np.zeros(num_lengths)
    np.maximum.at(best_scores, patterns[0, candidates], scores)
    return candidates[scores == best_scores[patterns[0, candidates]]]


def _run_projected_gradient(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent on the repeat counts.

    Each pattern's step size is inversely proportional to how often its lengths are used overall.
    """
    usage_counts = np.bincount(patterns.ravel(), minlength=len(histogram))
    usage_counts[0] = 0
    step_sizes = 1 / usage_counts[patterns].sum(axis=0)
    lookahead = repeats
    for step in range(_GRADIENT_STEPS):
        neg_gradient = _compute_residual(patterns, lookahead, histogram)[patterns].sum(
            axis=0
        )
        updated = np.maximum(lookahead + step_sizes * neg_gradient, 0)
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats
