"""Shared utilities for the small NumPy models."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates `parameters` in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self._rate = rate
        self._steps = 0
        self._tracks = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient descent update to each parameter."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._tracks, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
