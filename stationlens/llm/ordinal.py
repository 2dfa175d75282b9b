"""Cumulative-link ordinal regression on a sparse matrix: ``P(grade <= g) = sigmoid(threshold[g] - x . weights)``."""

from typing import NamedTuple

import numpy as np

_STEPS, _STEP_SIZE = 600, 0.3
_MIN_THRESHOLD_GAP = 1e-3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the ``row``, ``column`` and ``value`` of each non-zero entry."""

    n_rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.row, self.value * weights[self.column], self.n_rows
        ).astype(float)


def fit_cumulative_link(
    features: SparseMatrix,
    grades: np.ndarray,
    penalties: np.ndarray,
    l2_penalty: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the shared weights and the ascending thresholds between grades 0, 1, ...

    Minimizes the negative log-likelihood (see :func:`loss_gradient`) plus ``penalties . weights`` and an L2 term, using
    projected Adam with a step size that decays to zero. Weights are constrained to be non-negative, so harmless words
    cannot offset abusive ones.
    """
    n_weights = len(penalties)
    n_thresholds = grades.max()
    # Parameter layout: the weights, the first threshold, then the gaps between consecutive thresholds.
    lower_bounds = np.concatenate(
        [np.zeros(n_weights), [-np.inf], np.full(n_thresholds - 1, _MIN_THRESHOLD_GAP)]
    )
    params = np.concatenate([np.zeros(n_weights), np.ones(n_thresholds)])
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _STEPS + 1):
        weights = params[:n_weights]
        weight_grad, threshold_grad = loss_gradient(
            features, grades, weights, params[n_weights:].cumsum()
        )
        gradient = np.concatenate(
            [
                weight_grad + penalties + l2_penalty * weights,
                threshold_grad[::-1].cumsum()[::-1],
            ]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params = np.maximum(
            params - _STEP_SIZE * (1 - step / _STEPS) * direction, lower_bounds
        )
    return params[:n_weights], params[n_weights:].cumsum()


def loss_gradient(
    features: SparseMatrix,
    grades: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the weights and the thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = features.times(weights)
    prob_below = _sigmoid(cutpoints[grades] - scores)
    prob_above = _sigmoid(scores - cutpoints[grades + 1])
    gap_term = (1 / np.expm1(np.diff(cutpoints)))[grades]
    cutpoint_grad = np.bincount(grades, prob_below + gap_term, len(cutpoints))
    cutpoint_grad -= np.bincount(grades + 1, prob_above + gap_term, len(cutpoints))
    return (
        np.bincount(
            features.column,
            features.value * (prob_above - prob_below)[features.row],
            len(weights),
        ),
        cutpoint_grad[1:-1],
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
