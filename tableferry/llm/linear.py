"""Sparse examples and gradient descent utilities for this package's small logistic models."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class SparseExamples:
    """`count` examples in COO (example, feature, value) form. The last weight is the intercept."""

    count: int
    example: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        products = self.value * weights[self.feature]
        return np.bincount(self.example, products, self.count) + weights[-1]

    def gradient(self, margin_grads: np.ndarray, size: int) -> np.ndarray:
        """Return the mean gradient for `size` weights, given d(loss)/d(margin) per example."""
        sums = np.bincount(
            self.feature, self.value * margin_grads[self.example], size - 1
        )
        return np.append(sums, margin_grads.sum()) / self.count


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    lowest: np.ndarray | float = -np.inf,
    steps: int = 400,
    rate: float = 0.3,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping weights to the lower bound `lowest`."""
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.maximum(weights - rate * (1 - step / steps) * direction, lowest)
    return weights
