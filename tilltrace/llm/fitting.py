"""Numerical helpers for fitting small models on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    x0: np.ndarray,
    n_steps: int,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise a convex function with resilient backpropagation (Rprop), keeping parameters >= `lower_bound`.

    Each parameter has its own step size, which grows while its gradient keeps the same sign and shrinks when
    the sign flips (Igel and Hüsken, 2000). Rare and common features therefore converge at similar speeds, with
    no learning rate to tune.
    """
    parameters = x0.astype(float)
    step_sizes = np.full(x0.shape, 0.1)
    prev_sign = np.zeros(x0.shape)
    for _ in range(n_steps):
        gradient_sign = np.sign(gradient_fn(parameters))
        gradient_sign[(parameters <= lower_bound) & (gradient_sign > 0)] = 0
        sign_product = gradient_sign * prev_sign
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1e-6,
            1.0,
        )
        prev_sign = np.where(sign_product < 0, 0, gradient_sign)
        parameters = np.maximum(parameters - step_sizes * prev_sign, lower_bound)
    return parameters
