"""Viterbi decoding, vectorized over all sequences in a batch."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Maps the best path score per state (rows) and sequence (columns) to the best score for
# transitioning into each state, and the backpointer to the previous state.
Transition = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

MAX_STATES = 256


def switch_penalty_transition(num_states: int, penalty: float) -> Transition:
    """Build an O(num_states) transition where switching costs ``penalty`` and staying is free."""
    state_ids = np.arange(num_states)[:, None]

    def transition(path_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        switch_scores = path_scores.max(axis=0) - penalty
        return np.maximum(path_scores, switch_scores), np.where(
            path_scores >= switch_scores, state_ids, path_scores.argmax(axis=0)
        )

    return transition


def weighted_transition(weights: np.ndarray) -> Transition:
    """Build a transition where moving from state ``a`` to state ``b`` scores ``weights[a, b]``."""

    def transition(path_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidate_scores = path_scores[:, None, :] + weights[:, :, None]
        return candidate_scores.max(axis=0), candidate_scores.argmax(axis=0)

    return transition


def decode_best_paths(
    scores: np.ndarray, items: np.ndarray, offsets: np.ndarray, transition: Transition
) -> np.ndarray:
    """Return each item's state on the best path through its sequence; ties go to the lower state.

    Sequence ``n`` is ``items[offsets[n]:offsets[n + 1]]``, and ``scores[state, item]`` is the
    emission score. Sequences are sorted longest first and decoded in lockstep.
    """
    path = np.zeros(len(items), np.int64)
    if not len(items):
        return path
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths)]
    active_counts = (len(lengths) - np.bincount(lengths).cumsum()[:-1]).tolist()

    path_scores = scores.take(items[starts[: active_counts[0]]], axis=1).astype(
        np.float64
    )
    backpointers = []
    for step, count in enumerate(active_counts[1:], 1):
        incoming_scores, prev_states = transition(path_scores[:, :count])
        np.add(
            incoming_scores,
            scores.take(items[starts[:count] + step], axis=1),
            out=path_scores[:, :count],
        )
        backpointers.append(prev_states.astype(np.uint8))

    state = path_scores.argmax(axis=0)
    sequence_ids = np.arange(active_counts[0])
    for step in range(len(active_counts) - 1, 0, -1):
        count = active_counts[step]
        path[starts[:count] + step] = state[:count]
        state[:count] = backpointers.pop()[state[:count], sequence_ids[:count]]
    path[starts[: active_counts[0]]] = state
    return path
