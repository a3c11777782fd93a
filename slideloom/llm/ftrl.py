"""Logistic regression trained with FTRL-Proximal (McMahan et al., "Ad click prediction", 2013)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with per-coordinate learning rate `alpha` / (`beta` + sqrt(n)), n being the squared gradient sum.

    A weight is exactly zero until its accumulated gradient exceeds `l1` in magnitude. The bias has no L1 penalty.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    epochs: int = 4
    seed: int = 0

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        sample_weights: np.ndarray,
        n_features: int,
    ) -> tuple[np.ndarray, float]:
        """Train online on sparse (distinct feature indices, values) examples and return the weights and bias."""
        z, n = np.zeros((2, n_features + 1))
        l1 = np.append(np.full(n_features, self.l1), 0)

        def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
            thresholded = np.sign(z[indices]) * np.maximum(
                np.abs(z[indices]) - l1[indices], 0
            )
            return -thresholded / (
                (self.beta + np.sqrt(n[indices])) / self.alpha + self.l2
            )

        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                indices, values = np.append(examples[i][0], n_features), np.append(
                    examples[i][1], 1.0
                )
                weights = compute_weights(indices)
                n_old = n[indices]
                gradient = (
                    sample_weights[i] * (sigmoid(weights @ values) - labels[i]) * values
                )
                n[indices] = n_new = n_old + gradient**2
                z[indices] += (
                    gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
        final_weights = compute_weights(slice(None))
        return final_weights[:-1], float(final_weights[-1])
