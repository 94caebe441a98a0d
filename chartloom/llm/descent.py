"""L-BFGS (Nocedal, 1980) for loss functions where each evaluation runs a Spark job."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 25

# Armijo condition: accept a step if it achieves this fraction of the decrease predicted by the
# gradient, and backtrack otherwise.
_SUFFICIENT_DECREASE = 1e-4

_CONVERGENCE_TOLERANCE = 1e-7


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the next step by two-loop recursion over past (step, gradient change) pairs."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_evaluations: int,
) -> np.ndarray:
    """Return the best parameters found within `max_evaluations` calls to `objective`.

    The search starts from zero. `objective` must return (loss, gradient).
    """
    params = np.zeros(num_params)
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(params)
    step = -gradient
    for _ in range(max_evaluations - 1):
        if np.abs(gradient).max() < _CONVERGENCE_TOLERANCE:
            break
        new_loss, new_gradient = objective(params + step)
        if new_loss > loss + _SUFFICIENT_DECREASE * gradient @ step:
            step = step / 4
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        step = _search_direction(gradient, history)
    return params
