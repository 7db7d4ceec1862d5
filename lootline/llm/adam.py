"""The Adam optimizer (Kingma and Ba, ICLR 2015) for NumPy arrays."""

from types import EllipsisType

import numpy as np


class Adam:
    """Adam optimizer that updates an array of ``weights`` in place."""

    def __init__(self, weights: np.ndarray, rate: float, epsilon: float = 1e-4):
        self._weights = weights
        self._rate = rate
        self._epsilon = epsilon
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(
        self, gradient: np.ndarray, indices: np.ndarray | EllipsisType = ...
    ) -> None:
        """Apply a gradient update to all weights, or only to the rows at ``indices``, which must be unique."""
        self._steps += 1
        self._mean[indices] = first_moment = 0.9 * self._mean[indices] + 0.1 * gradient
        self._square[indices] = second_moment = (
            0.999 * self._square[indices] + 0.001 * gradient**2
        )
        denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + self._epsilon
        self._weights[indices] -= (
            self._rate * first_moment / (1 - 0.9**self._steps) / denominator
        )

    def step_scattered(self, gradients: np.ndarray, indices: np.ndarray) -> None:
        """Apply a sparse update with one gradient per row index, summing the gradients of duplicate ``indices``."""
        indices, inverse = np.unique(indices, return_inverse=True)
        self.step(
            np.column_stack([np.bincount(inverse, column) for column in gradients.T]),
            indices,
        )
