"""Limited-memory BFGS (Nocedal 1980), for the smooth losses of the two small classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 12
Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(loss: Loss, curvature: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """Minimize ``loss``, which returns a value and gradient, starting from the zero vector.

    ``curvature`` approximates the Hessian diagonal and acts as a preconditioner, so rare and
    frequent features converge at the same rate. Iteration stops once the relative improvement is
    within ``tolerance``. The loss must be non-negative to guarantee termination.
    """
    params = np.zeros(len(curvature))
    value, gradient = loss(params)
    history = deque(maxlen=HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history, curvature)
        while True:
            if not -gradient @ step > tolerance**2:
                return params
            next_value, next_gradient = loss(params + step)
            if next_value <= value + 1e-4 * gradient @ step:
                break
            step = step / 2
        grad_delta = next_gradient - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        improvement = value - next_value
        params = params + step
        value = next_value
        gradient = next_gradient
        if improvement <= tolerance * max(value, 1):
            return params


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, curvature: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / curvature / max(np.sqrt(gradient**2 @ (1 / curvature)), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta**2 @ (1 / curvature)) / curvature
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
