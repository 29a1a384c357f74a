"""Probability calibration for raw classifier margins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 100
_RIDGE = 1e-6


@dataclass(frozen=True)
class Sigmoid:
    """Platt scaling: a logistic mapping from margin to the probability of label 1 (Platt, 1999)."""

    slope: float = 0.0
    intercept: float = 0.0

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return _logistic(self.slope * margins + self.intercept)

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> Sigmoid:
        """Fit the sigmoid to the margins of held-out examples.

        Targets are smoothed away from 0 and 1 to keep the slope finite when the classes are
        separable. With no examples, every probability is 0.5.

        The fit is monotonically non-decreasing. If a small sample yields a negative slope by chance,
        the margins are treated as uninformative and the model predicts the base rate of label 1.
        """
        if not len(margins):
            return cls()
        is_positive = labels == 1
        targets = np.where(
            is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
        )
        weights = weights / weights.mean()
        mean = margins.mean()
        scale = margins.std() if np.ptp(margins) else 1.0
        design = np.column_stack([(margins - mean) / scale, np.ones(len(margins))])

        def log_loss(params: np.ndarray) -> float:
            return weights @ (
                np.logaddexp(0, design @ params) - targets * (design @ params)
            )

        coefs = np.zeros(2)
        for _ in range(_MAX_STEPS):
            probs = _logistic(design @ coefs)
            hessian = design.T * (
                weights * probs * (1 - probs)
            ) @ design + _RIDGE * np.eye(2)
            step = np.linalg.solve(hessian, design.T @ (weights * (targets - probs)))
            while log_loss(coefs + step) > log_loss(coefs):
                step /= 2
            coefs += step
            if np.abs(step).max() < 1e-9:
                break
        if coefs[0] < 0 and margins.any():
            return cls.fit(np.zeros(len(margins)), labels, weights)
        return cls(float(coefs[0] / scale), float(coefs[1] - coefs[0] * mean / scale))


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
