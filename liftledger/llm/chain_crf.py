"""A linear-chain conditional random field with two labels, bad (0) and good (1), vectorised over many sequences.

Sequences are concatenated along the rows of a feature matrix and delimited by ``lengths``. With two labels, each
forward or backward message is a single log-odds value (Lafferty, McCallum and Pereira, 2001).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from liftledger.llm.batches import lengths_to_offsets

STEPS_PER_RESTART = 4

# The fit stops once a step's relative improvement in the objective falls below this tolerance.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores ``features @ weights`` per good element and ``transitions[a, b]`` per transition a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float,
    ) -> "ChainCrf":
        """Maximise the conditional log-likelihood with an L2 penalty of ``penalty * ||params||^2 / 2``."""

        def build_model(params: np.ndarray) -> ChainCrf:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(params).loss(features, labels, lengths)
            return loss + penalty * params @ params / 2, gradient + penalty * params

        def approximate_hessian(params: np.ndarray) -> np.ndarray:
            """Approximate the Hessian by treating all labels as independent."""
            p_good = build_model(params).marginals(features, lengths)
            variances = p_good * (1 - p_good)
            hessian = np.diag(
                np.r_[np.zeros(features.shape[1]), np.full(4, variances.sum())]
                + penalty
            )
            hessian[:-4, :-4] += features.T * variances @ features
            return hessian

        # The Hessian changes by orders of magnitude as line predictions become confident, so restart BFGS often.
        solution = np.zeros(features.shape[1] + 4)
        converged = False
        while not converged:
            solution, converged = _run_bfgs_steps(
                objective, solution, np.linalg.inv(approximate_hessian(solution))
            )
        return build_model(solution)

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each element is good, given its entire sequence."""
        forward_msg, unary, backward_msg = self._messages(features, lengths)
        return _sigmoid(forward_msg + unary + backward_msg)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to the weights, then the transitions."""
        forward_msg, unary, backward_msg = self._messages(features, lengths)
        forward = forward_msg + unary
        backward = unary + backward_msg
        is_last = np.zeros(len(unary), bool)
        is_last[lengths_to_offsets(lengths)[1:] - 1] = True
        prev_idx = np.flatnonzero(~is_last)

        pair_scores = self.transitions[:, :, None] + np.zeros(len(prev_idx))
        pair_scores[1] += forward[prev_idx]
        log_partition = (
            np.logaddexp(pair_scores[0, 0], pair_scores[1, 0]).sum()
            + np.logaddexp(0, forward[is_last]).sum()
        )
        pair_scores[:, 1] += backward[prev_idx + 1]
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=(0, 1)))
        expected_counts = (
            (pair_scores / pair_scores.sum(axis=(0, 1))).sum(axis=2).ravel()
        )

        observed_counts = np.bincount(
            2 * labels[prev_idx] + labels[prev_idx + 1], minlength=4
        )
        gradient = np.r_[
            (_sigmoid(forward + backward_msg) - labels) @ features,
            expected_counts - observed_counts,
        ]
        return (
            log_partition - unary @ labels - observed_counts @ self.transitions.ravel(),
            gradient,
        )

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each element's forward message, unary score and backward message, as log-odds of the good label."""
        unary = features @ self.weights
        forward_msg = np.zeros(len(unary))
        backward_msg = np.zeros(len(unary))
        for fwd_idx, bwd_idx in _iter_forward_backward_indices(lengths):
            forward_msg[fwd_idx] = _propagate_message(
                forward_msg[fwd_idx - 1] + unary[fwd_idx - 1], self.transitions
            )
            backward_msg[bwd_idx] = _propagate_message(
                backward_msg[bwd_idx + 1] + unary[bwd_idx + 1], self.transitions.T
            )
        return forward_msg, unary, backward_msg


def _iter_forward_backward_indices(
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield the row indices n steps from the start and end of each sequence longer than n."""
    offsets = lengths_to_offsets(lengths)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    for step in range(1, int(np.max(lengths, initial=0))):
        is_active = first_idx + step <= last_idx
        first_idx = first_idx[is_active]
        last_idx = last_idx[is_active]
        yield first_idx + step, last_idx - step


def _propagate_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    bad_score, good_score = np.logaddexp(
        transitions[0, :, None], log_odds + transitions[1, :, None]
    )
    return good_score - bad_score


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _run_bfgs_steps(
    objective: Callable, params: np.ndarray, inv_hessian: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Run a few BFGS steps on a strictly convex objective, given an estimate of its inverse Hessian at ``params``."""
    loss, gradient = objective(params)
    for _ in range(STEPS_PER_RESTART):
        step = -inv_hessian @ gradient
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if not loss - trial[0] > TOLERANCE * (1 + loss):
            return params + step, True
        grad_delta = trial[1] - gradient
        projection = np.eye(len(params)) - np.outer(step, grad_delta) / (
            step @ grad_delta
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        params, (loss, gradient) = params + step, trial
    return params, False
