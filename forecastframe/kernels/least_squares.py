"""Bounded least squares for many small problems at once."""

from collections.abc import Callable

import numpy as np

# Guards against infinite loops; far above what fits need. Fits that reach it are reported.
MAX_STEPS = 30_000
# A step is slow if it reduces the sum of squares by less than this fraction.
SLOW_PROGRESS_THRESHOLD = 0.02
# Maximum number of problems optimised at once; pending ones start as others finish.
MAX_ACTIVE_PROBLEMS = 1024


def minimise(
    compute_gram: Callable[[np.ndarray, np.ndarray], np.ndarray],
    start: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    tolerance: float | np.ndarray,
    max_steps: int = MAX_STEPS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run projected Levenberg-Marquardt from each row of ``start``.

    ``compute_gram(rows, points)`` returns each problem's Gram matrix of its residual vector
    (first) and that vector's derivatives. A problem has converged once a step's predicted relative
    reduction in the sum of squares is below ``tolerance``. Returns the solutions, their sums of
    squares (never above those of ``start``), and whether each converged within ``max_steps``.
    """
    n_problems = len(start)
    points = start.copy()
    sse = np.empty(n_problems)
    converged = np.empty(n_problems, dtype=bool)
    damping = np.full(n_problems, 0.1)
    step_counts = np.zeros(n_problems, dtype=int)
    tolerance = np.broadcast_to(tolerance, n_problems)
    active, pending = np.split(np.arange(n_problems), [MAX_ACTIVE_PROBLEMS])
    current = points[active]
    gram = compute_gram(active, current)
    while True:
        step, predicted_reduction = _step(
            gram, current > lower[active], current < upper[active], damping[active]
        )
        can_improve = predicted_reduction > tolerance[active] * gram[:, 0, 0]
        points[active], sse[active], converged[active] = (
            current,
            gram[:, 0, 0],
            ~can_improve,
        )
        unfinished = np.flatnonzero(can_improve & (step_counts[active] != max_steps))
        running = active[unfinished]
        current = current[unfinished]
        old_gram = gram[unfinished]
        incoming = pending[: MAX_ACTIVE_PROBLEMS - len(running)]
        pending = pending[MAX_ACTIVE_PROBLEMS - len(running) :]
        active = np.concatenate([running, incoming])
        if not len(active):
            return points, sse, converged
        trial = np.clip(current + step[unfinished], lower[running], upper[running])
        next_points = np.concatenate([trial, points[incoming]])
        gram = compute_gram(active, next_points)
        trial_gram = _apply_bfgs_update(old_gram, gram[: len(running)], trial - current)
        accepted = (trial_gram[:, 0, 0] < old_gram[:, 0, 0]) & np.isfinite(
            trial_gram
        ).all(axis=(1, 2))
        rejected = np.flatnonzero(~accepted)
        next_points[rejected], gram[rejected] = current[rejected], old_gram[rejected]
        decreased = np.maximum(damping[running] / 4, 1e-9)
        increased = np.maximum(damping[running] * 8, 0.03)
        current, damping[running] = next_points, np.where(
            accepted, decreased, increased
        )
        step_counts[running] += 1


def _step(
    gram: np.ndarray,
    can_decrease: np.ndarray,
    can_increase: np.ndarray,
    damping: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each problem's damped step in its free parameters, and the predicted reduction."""
    gradient = gram[:, 0, 1:].copy()
    hessian = gram[:, 1:, 1:]
    norms = np.sqrt(hessian.diagonal(0, 1, 2))
    inv_norms = np.where(
        np.where(gradient > 0, can_decrease, can_increase) & (norms > 0), 1 / norms, 0
    )
    # NumPy is fastest along the longest axis, so put the problems on the last axis.
    system = hessian.T.copy()
    scale = inv_norms.T.copy()
    system *= scale
    system *= scale[:, None]
    system.reshape(-1, len(inv_norms))[:: len(scale) + 1] += damping
    step = (
        -inv_norms
        * np.linalg.solve(system.T, (gradient * inv_norms)[:, :, None])[:, :, 0]
    )
    return step, -(gradient * step).sum(axis=1)


def _apply_bfgs_update(
    old: np.ndarray, new: np.ndarray, step: np.ndarray
) -> np.ndarray:
    """After a slow step, replace the new Hessian approximation with a BFGS update of the old one.

    The Gauss-Newton approximation misses the curvature caused by large residuals, and would take
    thousands of steps in a flat region of the objective (Fletcher and Xu 1987).
    """
    grad_change = new[:, 0, 1:] - old[:, 0, 1:]
    predicted = (old[:, 1:, 1:] @ step[:, :, None])[:, :, 0]
    curvature = (step * grad_change).sum(axis=1)
    predicted_curvature = (step * predicted).sum(axis=1)
    grad_change = grad_change.T.copy()
    predicted = predicted.T.copy()
    hessian = old[:, 1:, 1:].T.copy()
    hessian += grad_change / curvature * grad_change[:, None]
    hessian -= predicted / predicted_curvature * predicted[:, None]
    is_slow = new[:, 0, 0] > (1 - SLOW_PROGRESS_THRESHOLD) * old[:, 0, 0]
    use_bfgs = (
        is_slow & (predicted_curvature > 0) & (curvature > 0.01 * predicted_curvature)
    )
    np.copyto(new[:, 1:, 1:], hessian.T, where=use_bfgs[:, None, None])
    return new
