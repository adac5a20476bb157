"""Numerical optimisation for the classifiers, on samples of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise(objective: Objective, n_params: int, max_iter: int = 100) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, starting from zero.

    ``objective`` must return the loss and its gradient.
    """
    params = np.zeros(n_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        step = -_inverse_hessian_times(gradient, history)
        if -step @ gradient <= 1e-5 * max(1.0, abs(loss)):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (step @ gradient):
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        params, (loss, gradient) = params + step, trial
    return params


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a sigmoid mapping margins to probabilities (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def cross_entropy(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[0] * margins + params[1]
        errors = sigmoid(logits) - targets
        loss = np.sum(np.logaddexp(0, logits) - targets * logits)
        return loss, np.array([errors @ margins, errors.sum()])

    slope, intercept = minimise(cross_entropy, 2)
    return slope, intercept


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        result += (alphas.pop() - grad_delta @ result / (step @ grad_delta)) * step
    return result
