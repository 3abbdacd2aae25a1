"""Numerical optimisation helpers for fitting small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(
    objective: Objective, x0: np.ndarray, iterations: int, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimise a smooth convex `objective` with L-BFGS. It must return `(loss, gradient)`."""
    x, (loss, gradient) = x0, objective(x0)
    history = deque(maxlen=10)
    for _ in range(iterations):
        direction = _search_direction(gradient, history)
        step_size = 1.0
        while True:
            new_loss, new_gradient = objective(x + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
            step_size /= 2
            if step_size < 1e-10:
                return x
        delta_x = step_size * direction
        delta_grad = new_gradient - gradient
        improvement = loss - new_loss
        if delta_x @ delta_grad > 1e-12:
            history.append((delta_x, delta_grad))
        x = x + delta_x
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(abs(loss), 1):
            break
    return x


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -logits))


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction = direction - alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction = direction * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
        )
    return direction
