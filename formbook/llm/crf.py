"""A linear-chain conditional random field (CRF) with binary states 0 and 1."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from formbook.llm import viterbi
from formbook.llm.ragged import concat_ranges

# Training splits long sequences into chains of at most this length and vectorizes across them.
_MAX_CHAIN_LENGTH = 16
_MAX_STEPS = 2000
_MIN_IMPROVEMENT = 1e-6


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with emission score ``features @ weights`` for state 1 and transition score
    ``steps[a, b]`` from state ``a`` to state ``b``."""

    weights: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, params: np.ndarray) -> ChainCrf:
        return cls(params[:-4], params[-4:].reshape(2, 2))

    @property
    def parameters(self) -> np.ndarray:
        return np.append(self.weights, self.steps)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi state of each feature row, with sequences delimited by ``offsets``."""
        emissions = np.stack(
            [np.zeros(len(features)), (features * self.weights).sum(axis=1)]
        )
        indices = np.arange(len(features))
        return viterbi.decode_best_paths(
            emissions, indices, offsets, viterbi.weighted_transition(self.steps)
        )


def fit_crf(
    features: np.ndarray,
    states: np.ndarray,
    offsets: np.ndarray,
    prior: ChainCrf,
    pull: float,
) -> ChainCrf:
    """Fit a CRF to ``states`` by MAP estimation under a Gaussian prior with precision ``pull``.

    Return ``prior`` unchanged if there is no training data.
    """
    if not len(states):
        return prior
    chains = _TrainingChains.of(features, states, offsets)

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        nll, gradient = chains.negative_log_likelihood(ChainCrf.of(params))
        deviation = params - prior.parameters
        return nll + pull * deviation @ deviation / 2, gradient + pull * deviation

    return ChainCrf.of(_minimize(compute_loss, prior.parameters))


@dataclass(frozen=True)
class _TrainingChains:
    """Labelled training chains; ``at_step[t]`` holds the row indices at chain position ``t``."""

    features: np.ndarray
    at_step: list[np.ndarray]
    observed: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, states: np.ndarray, offsets: np.ndarray
    ) -> _TrainingChains:
        step = (
            concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
            % _MAX_CHAIN_LENGTH
        )
        target_idx = np.flatnonzero(step)
        transition_counts = np.bincount(
            2 * states[target_idx - 1] + states[target_idx], minlength=4
        )
        indices_by_step = [np.flatnonzero(step == t) for t in range(_MAX_CHAIN_LENGTH)]
        return cls(
            features, indices_by_step, np.append(states @ features, transition_counts)
        )

    def negative_log_likelihood(self, crf: ChainCrf) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient, using forward-backward.

        The gradient is the expected minus the observed feature counts.
        """
        emissions = np.stack(
            [np.zeros(len(self.features)), self.features @ crf.weights]
        )
        transitions = crf.steps[:, :, None]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in self.at_step[1:]:
            forward[:, idx] += np.logaddexp(*(forward[:, None, idx - 1] + transitions))
        transition_counts = np.zeros((2, 2))
        for idx in reversed(self.at_step[1:]):
            suffix_scores = transitions + emissions[:, idx] + backward[:, idx]
            backward[:, idx - 1] = np.logaddexp(
                suffix_scores[:, 0], suffix_scores[:, 1]
            )
            log_z = np.logaddexp(*(forward[:, idx] + backward[:, idx]))
            transition_counts += np.exp(
                forward[:, None, idx - 1] + suffix_scores - log_z
            ).sum(axis=2)
        log_z = np.logaddexp(*(forward + backward))
        expected = np.append(
            np.exp(forward[1] + backward[1] - log_z) @ self.features, transition_counts
        )
        nll = log_z[self.at_step[0]].sum() - self.observed @ crf.parameters
        return nll, expected - self.observed


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex function using BFGS with backtracking line search."""
    loss, gradient = loss_fn(params)
    identity = inv_hessian = np.eye(len(params))
    for _ in range(_MAX_STEPS):
        step = -inv_hessian @ gradient
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] < _MIN_IMPROVEMENT:
            return params + step
        grad_delta = trial[1] - gradient
        update = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = update @ inv_hessian @ update.T + np.outer(step, step) / (
            step @ grad_delta
        )
        params, (loss, gradient) = params + step, trial
    raise ArithmeticError(f"the fit did not settle in {_MAX_STEPS} steps")
