"""Isotonic calibration: fit a non-decreasing mapping from raw scores to label probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """A piecewise linear curve through ``(scores[i], probabilities[i])``, constant outside the fitted range."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        scores: np.ndarray,
        positives: np.ndarray,
        totals: np.ndarray,
        default: float,
    ) -> Calibration:
        """Fit the curve with the pool adjacent violators algorithm (PAVA).

        Of the ``totals[i]`` examples with ``scores[i]``, ``positives[i]`` have label 1. The curve is constant
        within a pool and linear between pools. With no examples, it always predicts ``default``.
        """
        if not len(scores):
            return cls(np.zeros(1), np.array([default]))
        unique_scores, inverse = np.unique(scores, return_inverse=True)
        pools: list[tuple[float, float, float, float]] = []
        for max_score, num_positives, total in zip(
            unique_scores, np.bincount(inverse, positives), np.bincount(inverse, totals)
        ):
            min_score = max_score
            while pools and pools[-1][2] * total >= num_positives * pools[-1][3]:
                min_score, _, prev_positives, prev_total = pools.pop()
                num_positives = num_positives + prev_positives
                total = total + prev_total
            pools.append((min_score, max_score, num_positives, total))
        pool_stats = np.array(pools)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)
