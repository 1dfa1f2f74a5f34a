"""Probability calibration for raw classifier margins, fitted on held-out predictions."""

from dataclasses import dataclass

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


@dataclass(frozen=True)
class LogisticCalibration:
    """Multivariate Platt scaling. Label smoothing keeps the fit finite if classes are separable or one is missing."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "LogisticCalibration":
        """Fit using Newton's method. Empty input gives a model that always predicts 0.5."""
        if not len(labels):
            return cls(np.zeros(margins.shape[1]), 0.0)
        n_positive = labels.sum()
        targets = np.where(
            labels == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        means = margins.mean(axis=0)
        scales = margins.std(axis=0) + 1e-6
        inputs = np.column_stack([(margins - means) / scales, np.ones(len(labels))])
        weights = np.zeros(inputs.shape[1])
        for _ in range(100):
            probs = sigmoid(inputs @ weights)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(
                len(weights)
            )
            step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
            weights += step / max(1, np.abs(step).max())
        slopes = weights[:-1] / scales
        return cls(slopes, weights[-1] - slopes @ means)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid((margins * self.slopes).sum(axis=1) + self.intercept)


@dataclass(frozen=True)
class IsotonicCalibration:
    """Isotonic regression using the pool adjacent violators algorithm, with linear interpolation between steps."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "IsotonicCalibration":
        """Fit a non-decreasing calibration curve. Empty input gives a model that always predicts 0."""
        values, inverse = np.unique(margins, return_inverse=True)
        pools = []
        for value, n_positive, n_rows in zip(
            values, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            low = value
            while pools and pools[-1][2] * n_rows >= n_positive * pools[-1][3]:
                low, _, prev_n_positive, prev_n_rows = pools.pop()
                n_positive = n_positive + prev_n_positive
                n_rows = n_rows + prev_n_rows
            pools.append((low, value, n_positive, n_rows))
        steps = np.array(pools or [(0, 0, 0, 1)], float)
        return cls(steps[:, :2].ravel(), np.repeat(steps[:, 2] / steps[:, 3], 2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)
