"""Probability calibration of raw model scores using held-out examples."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calibration:
    """A linear mapping from raw scores to log-odds."""

    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, score: Column) -> Column:
        return 0.5 * (1 + F.tanh((self.slope * score + self.intercept) / 2))

    def probability_at(self, score: float) -> float:
        return 0.5 * (1 + math.tanh((self.slope * score + self.intercept) / 2))


def fit_calibration(histogram: Sequence[tuple[float, int, int]]) -> Calibration:
    """Fit Platt scaling to rows of (score, positive count, negative count).

    If either class is missing, the raw score is used as the log-odds.
    """
    scores, positives, negatives = np.array(sorted(histogram), float).reshape(-1, 3).T
    if not (positives.any() and negatives.any()):
        return Calibration()
    # Smooth the targets away from 0 and 1 so the coefficients stay finite on separable data.
    targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    counts = positives + negatives
    design, coefs = np.column_stack([scores, np.ones_like(scores)]), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return counts @ np.logaddexp(0, design @ candidate) - targets @ (
            design @ candidate
        )

    while True:
        probs = 0.5 * (1 + np.tanh(design @ coefs / 2))
        hessian = design.T @ (design * (counts * probs * (1 - probs))[:, None])
        step = np.linalg.solve(
            hessian + 1e-9 * np.eye(2), design.T @ (targets - counts * probs)
        )
        best_coefs = min(
            (coefs + step / 2**halvings for halvings in range(12)), key=log_loss
        )
        if log_loss(best_coefs) > log_loss(coefs) - 1e-9:
            return Calibration(*coefs.tolist())
        coefs = best_coefs
