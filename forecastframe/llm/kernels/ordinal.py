"""Cumulative-link ordinal regression (McCullagh 1980) on sparse features.

A single weight vector produces a score s, and increasing thresholds map it to grades:
P(grade > k) = sigmoid(s - thresholds[k]).
"""

from typing import NamedTuple

import numpy as np

from forecastframe.llm.kernels.descent import minimize, sigmoid

# Thresholds are weakly regularised towards 3, 4, 5, ..., so those of unseen grades stay finite.
_FIRST_THRESHOLD = 3.0
_THRESHOLD_PENALTY = 0.01
# Approximate mean of p * (1 - p) over the rows of a good fit. Affects only convergence speed.
_UNSURE = 0.002


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def curvature(self) -> np.ndarray:
        """Approximate the Hessian diagonal of a logistic loss, with one entry per column."""
        return _UNSURE * np.bincount(self.columns, self.values**2, self.shape[1])

    def transposed(self) -> "Sparse":
        """Return the transpose."""
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])


def fit(
    features: Sparse, grades: np.ndarray, n_grades: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L2 ``penalty`` on the weights.

    Thresholds are parameterised as the first threshold and the log gaps, so they stay ordered.
    """
    n_weights = features.shape[1]
    interior_counts = np.bincount(grades, minlength=n_grades)[1:-1]
    penalties = np.repeat([penalty, _THRESHOLD_PENALTY], [n_weights, n_grades - 1])

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gaps = np.exp(np.clip(params[n_weights + 1 :], -30, 6))
        return (
            params[:n_weights],
            np.cumsum([_FIRST_THRESHOLD + params[n_weights], *gaps]),
            gaps,
        )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        # P(grade) = sigmoid(s - lower) * sigmoid(upper - s) * (1 - exp(lower - upper))
        weights, thresholds, gaps = unpack_params(params)
        edges = np.array([-np.inf, *thresholds, np.inf])
        scores = features.times(weights)
        logit_below = edges[grades] - scores
        logit_above = scores - edges[grades + 1]
        value = np.logaddexp(0, logit_below).sum() + np.logaddexp(0, logit_above).sum()
        value -= interior_counts @ np.log(-np.expm1(-gaps))

        p_below = sigmoid(logit_below)
        p_above = sigmoid(logit_above)
        threshold_grad = (
            np.bincount(grades, p_below, n_grades)[1:]
            - np.bincount(grades, p_above, n_grades)[:-1]
        )
        grad_suffix_sums = np.cumsum(threshold_grad[::-1])[::-1]
        log_gap_grad = gaps * (grad_suffix_sums[1:] - interior_counts / np.expm1(gaps))
        weight_grad = features.transposed().times(p_above - p_below)
        gradient = np.concatenate([weight_grad, grad_suffix_sums[:1], log_gap_grad])
        return value + penalties @ params**2 / 2, gradient + penalties * params

    curvature = np.append(
        features.curvature(), np.full(n_grades - 1, _UNSURE * len(grades))
    )
    return unpack_params(minimize(loss, curvature + penalties))[:2]
