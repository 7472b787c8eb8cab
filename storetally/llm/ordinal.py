"""Cumulative-link (proportional odds) regression on sparse features.

A single weight vector scores each row, and ascending thresholds map the score to an ordinal grade:
P(grade > k) = sigmoid(score - threshold[k]) (McCullagh, "Regression Models for Ordinal Data", 1980).
"""

from typing import NamedTuple

import numpy as np

_MIN_THRESHOLD_GAP = 1e-3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, given that the matrix has ``num_rows`` rows."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], num_rows
        ).astype(float)


def fit_cumulative_link(
    features: SparseMatrix,
    grades: np.ndarray,
    l1_penalties: np.ndarray,
    l2_penalty: float,
    steps: int = 400,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds by maximising the penalised likelihood with projected Adam.

    ``grades`` are 0-based. ``l1_penalties`` has one coefficient per weight; ``l2_penalty`` scales half the squared norm.
    """
    num_features = len(l1_penalties)
    num_thresholds = max(int(grades.max(initial=0)), 1)
    grade_cdf = np.cumsum(np.bincount(grades, minlength=num_thresholds + 1) + 0.5)[
        :-1
    ] / (len(grades) + 0.5 * (num_thresholds + 1))
    parameters = np.concatenate(
        [np.zeros(num_features), np.log(grade_cdf / (1 - grade_cdf))]
    )
    weights = parameters[:num_features]
    thresholds = parameters[num_features:]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        score_grad, threshold_grad = _nll_gradients(
            features.times(weights, len(grades)), thresholds, grades
        )
        weight_grad = (
            np.bincount(
                features.columns,
                features.values * score_grad[features.rows],
                num_features,
            )
            + l1_penalties
            + l2_penalty * weights
        )
        grad = np.concatenate([weight_grad, threshold_grad])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        learning_rate = 0.3 * (1 - (step - 1) / steps)
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
        min_offsets = _MIN_THRESHOLD_GAP * np.arange(num_thresholds)
        thresholds[:] = np.maximum.accumulate(thresholds - min_offsets) + min_offsets
    return weights, thresholds


def _nll_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the scores and the thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[grades], edges[grades + 1]
    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    gap_term = 1 / np.expm1(np.minimum(upper - lower, 50))
    edge_grad = np.bincount(grades, prob_below + gap_term, len(edges)) - np.bincount(
        grades + 1, prob_above + gap_term, len(edges)
    )
    return prob_above - prob_below, edge_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
