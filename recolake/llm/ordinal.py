"""Cumulative-link ordinal regression: P(grade > k) = sigmoid(w . x - threshold k)."""

from typing import NamedTuple

import numpy as np

NUM_ITERATIONS = 600
LEARNING_RATE = 0.3


class SparseMatrix(NamedTuple):
    """A sparse matrix with `height` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)


def exceedance_probability(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return sigmoid(score - threshold), the probability of a grade above the threshold."""
    return 0.5 + 0.5 * np.tanh((scores - thresholds) / 2)


def fit_cumulative_link(
    features: SparseMatrix,
    num_features: int,
    labels: np.ndarray,
    lasso: float,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds by penalised maximum likelihood.

    `labels` are zero-based grades, and every grade must occur. Thresholds are parameterised as the
    first threshold and the log of each gap, which keeps them ordered. Uses full-batch Adam.
    """
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    params = np.concatenate(
        [
            np.zeros(num_features),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    weights = params[:num_features]
    spacing = params[num_features:]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, NUM_ITERATIONS + 1):
        score_grad, threshold_grad = _compute_gradients(
            features.times(weights), _thresholds_from_spacing(spacing), labels
        )
        weight_grad = np.bincount(
            features.columns, features.values * score_grad[features.rows], num_features
        )
        spacing_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(spacing[1:])
        )
        gradient = np.concatenate([weight_grad + lasso + ridge * weights, spacing_grad])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= LEARNING_RATE * min(1, 2 * (1 - step / NUM_ITERATIONS)) * direction
        np.maximum(weights, 0, out=weights)
    return weights, _thresholds_from_spacing(spacing)


def _thresholds_from_spacing(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(spacing[0], np.exp(spacing[1:])))


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    prob_at_least = exceedance_probability(scores, cutpoints[labels])
    prob_above = exceedance_probability(scores, cutpoints[labels + 1])
    gap_term = (1 / np.expm1(np.minimum(np.diff(cutpoints), 50)))[labels]
    lower_grad = np.bincount(labels, 1 - prob_at_least + gap_term)[1:]
    upper_grad = np.bincount(labels, -prob_above - gap_term)[:-1]
    return prob_at_least + prob_above - 1, lower_grad + upper_grad
