"""A linear-chain conditional random field (Lafferty et al. 2001) with binary labels.

A label sequence scores ``emissions[t]`` for each position t labelled true, and ``transitions[t]``
wherever the label changes between t - 1 and t. Both are sums of feature weights.
"""

from collections.abc import Sequence

import numpy as np

from forecastframe.llm.kernels.descent import minimize, sigmoid
from forecastframe.llm.kernels.ordinal import Sparse


def viterbi(emissions: Sequence[float], transitions: Sequence[float]) -> list[bool]:
    """Return the highest-scoring label sequence."""
    best_false = best_true = 0.0
    backpointers = []
    for position, (emission, transition) in enumerate(zip(emissions, transitions)):
        transition = transition if position else 0.0
        backpointers.append(
            (best_true + transition > best_false, best_true >= best_false + transition)
        )
        best_false, best_true = (
            max(best_false, best_true + transition),
            max(best_true, best_false + transition) + emission,
        )
    label, labels = best_true > best_false, []
    for prev_labels in reversed(backpointers):
        labels.append(label)
        label = prev_labels[label]
    return labels[::-1]


def marginals(
    emissions: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward over concatenated sequences, each with ``positions`` starting at 0.

    Returns the sum of the log partition functions and, for each position, the probabilities that
    its label is true and that it differs from the previous label. Messages are log odds.
    """
    by_position = np.argsort(positions, kind="stable")
    timestep_indices = np.split(by_position, np.cumsum(np.bincount(positions))[:-1])[1:]
    forward = emissions.astype(float)
    backward = emissions.astype(float)
    for indices in timestep_indices:
        forward[indices] += _propagate_log_odds(
            forward[indices - 1], transitions[indices]
        )
    for indices in reversed(timestep_indices):
        backward[indices - 1] += _propagate_log_odds(
            backward[indices], transitions[indices]
        )

    has_prev = positions > 0
    prev_forward = np.roll(forward, 1)
    log_partition = np.logaddexp(
        0, prev_forward + np.where(has_prev, transitions, 0)
    ).sum()
    change_logits = (
        transitions
        + np.logaddexp(prev_forward, backward)
        - np.logaddexp(0, prev_forward + backward)
    )
    return (
        log_partition,
        sigmoid(forward + backward - emissions),
        has_prev * sigmoid(change_logits),
    )


def fit(
    emission_features: Sparse,
    transition_features: Sparse,
    positions: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit weights by maximum conditional likelihood with an L2 ``penalty``."""
    changes = (positions > 0) & (labels != np.roll(labels, 1))

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = emission_features.times(weights)
        transitions = transition_features.times(weights)
        log_partition, p_true, p_change = marginals(emissions, transitions, positions)
        value = (
            log_partition
            - emissions @ labels
            - transitions @ changes
            + penalty * weights @ weights / 2
        )
        gradient = emission_features.transposed().times(
            p_true - labels
        ) + transition_features.transposed().times(p_change - changes)
        return value, gradient + penalty * weights

    return minimize(
        loss,
        emission_features.curvature() + transition_features.curvature() + penalty,
        tolerance=1e-5,
    )


def _propagate_log_odds(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    return np.logaddexp(log_odds, transitions) - np.logaddexp(0, log_odds + transitions)
