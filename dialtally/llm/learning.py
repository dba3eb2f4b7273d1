"""Gradient descent utilities shared by the quality classifier and the language model."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99

    def __init__(self, weights: Weights, epsilon: float = 1e-8):
        self._weights = weights
        self._epsilon = epsilon
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, grads: Weights, lr: float) -> None:
        self._steps += 1
        lr *= (1 - self.SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self._steps
        )
        for name, grad in grads.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - self.MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - self.SQUARE_DECAY) * (grad * grad - second_moment)
            self._weights[name] -= (
                lr * first_moment / (np.sqrt(second_moment) + self._epsilon)
            )
