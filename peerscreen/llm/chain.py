"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, ICML 2001).

Sequences are concatenated into one array, and ``starts`` is a boolean mask marking the first item of each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that scores ``features @ weights`` per item labelled 1 and ``transitions[a, b]`` per label transition."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        starts: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> LinearChainCRF:
        """Maximise the log-likelihood of ``labels`` minus an L2 term, ``penalty`` times half the squared parameter norm."""
        transition_ids = (2 * labels[:-1] + labels[1:])[~starts[1:]]
        observed_counts = np.r_[
            labels @ features, np.bincount(transition_ids, minlength=4)
        ]

        def unpack(parameters: np.ndarray) -> LinearChainCRF:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            marginals, expected_transitions, log_partition = unpack(
                parameters
            ).forward_backward(features, starts)
            loss = (
                log_partition
                - observed_counts @ parameters
                + penalty * parameters @ parameters / 2
            )
            return (
                loss,
                np.r_[marginals @ features, expected_transitions.ravel()]
                - observed_counts
                + penalty * parameters,
            )

        initial_hessian = np.diag(
            np.r_[np.zeros(features.shape[1]), np.full(4, len(transition_ids) / 16)]
            + penalty
        )
        initial_hessian[:-4, :-4] += features.T @ features / 16
        return unpack(
            _minimise_bfgs(compute_loss_and_gradient, np.linalg.inv(initial_hessian))
        )

    def forward_backward(
        self, features: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return each item's marginal probability of label 1, expected transition counts and the log partition function."""
        scores = features @ self.weights
        log_scale = np.logaddexp(0, scores)
        emissions = np.exp(np.stack([-log_scale, scores - log_scale]))
        transition_potentials = np.exp(self.transitions)
        forward = _compute_forward_probabilities(
            emissions, transition_potentials, starts
        )
        backward = _compute_forward_probabilities(
            emissions[:, ::-1], transition_potentials.T, np.roll(starts, -1)[::-1]
        )[:, ::-1]

        prev_forward = np.roll(forward, 1, axis=1)
        incoming = np.where(starts, 1.0, transition_potentials.T @ prev_forward)
        joint = incoming * backward
        normaliser = joint.sum(axis=0)
        expected_transitions = transition_potentials * (
            (prev_forward * ~starts / normaliser) @ backward.T
        )
        return (
            joint[1] / normaliser,
            expected_transitions,
            log_scale.sum() + np.log((incoming * emissions).sum(axis=0)).sum(),
        )


def _compute_forward_probabilities(
    emissions: np.ndarray, transition_potentials: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each item's label distribution, given its sequence up to that item.

    This is a prefix product of 2 x 2 matrices, computed by recursive doubling, so a sequence of a million items
    needs twenty passes. The matrix of a sequence's first item has equal rows, so earlier sequences have no effect.
    """
    products = np.where(starts, 1.0, transition_potentials[:, :, None]) * emissions
    max_length = np.diff(np.r_[np.flatnonzero(starts), len(starts)]).max(initial=1)
    for stride in 2 ** np.arange(int(max_length - 1).bit_length()):
        products[:, :, stride:] = np.einsum(
            "ijn,jkn->ikn", products[:, :, :-stride], products[:, :, stride:]
        )
        products /= products.sum(axis=(0, 1))
    return products.sum(axis=0) / products.sum(axis=(0, 1))


def _minimise_bfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    inverse_hessian: np.ndarray,
) -> np.ndarray:
    """Minimise a strictly convex ``loss_fn`` with BFGS, starting from the origin and an inverse Hessian estimate."""
    parameters = np.zeros(len(inverse_hessian))
    loss, gradient = loss_fn(parameters)
    for _ in range(_MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        if -gradient @ step <= _TOLERANCE * (1 + abs(loss)):
            break
        while (trial := loss_fn(parameters + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        if step @ gradient_delta <= 0:
            break
        update_matrix = np.eye(len(parameters)) - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        inverse_hessian = update_matrix @ inverse_hessian @ update_matrix.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        parameters, (loss, gradient) = parameters + step, trial
    return parameters
