"""Shallow regression trees on small whole-numbered features, the weak learners of gradient boosting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tree:
    """A leaf with a `value`, or a split that sends points whose `feature` is at most `cut` to `low`."""

    value: float = 0.0
    feature: int = 0
    cut: int = 0
    low: Tree | None = None
    high: Tree | None = None

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        residuals: np.ndarray,
        weights: np.ndarray,
        depth: int,
        penalty: float,
    ) -> Tree:
        """The Newton step for these first and second derivatives of the loss. `penalty` shrinks thin leaves."""
        total, weight = residuals.sum(), weights.sum()
        best_gain = total**2 / (weight + penalty) + 1e-9
        best = None
        for feature in range(points.shape[1] if depth and len(points) else 0):
            low, low_weight = (
                np.bincount(points[:, feature], sums).cumsum()
                for sums in (residuals, weights)
            )
            gains = low**2 / (low_weight + penalty) + (total - low) ** 2 / (
                weight - low_weight + penalty
            )
            if gains.max() > best_gain:
                best_gain = gains.max()
                best = (feature, int(gains.argmax()))
        if best is None:
            return cls(float(total / (weight + penalty)))
        is_low = points[:, best[0]] <= best[1]
        sides = [
            cls.grow(points[at], residuals[at], weights[at], depth - 1, penalty)
            for at in (is_low, ~is_low)
        ]
        return cls(0.0, *best, *sides)

    @classmethod
    def quadrants(
        cls, residuals: np.ndarray, weights: np.ndarray, penalty: float
    ) -> Tree:
        """The best tree that cuts two features once each, given the derivatives summed per pair of their values.

        Both cuts are chosen together. Growing one level at a time would miss an interaction that neither shows alone.
        """

        def corners(cells: np.ndarray) -> np.ndarray:
            low = cells.cumsum(axis=0).cumsum(axis=1)
            return np.array(
                [
                    low,
                    low[:, -1:] - low,
                    low[-1:] - low,
                    low[-1, -1] - low[:, -1:] - low[-1:] + low,
                ]
            )

        values = corners(residuals) / (corners(weights) + penalty)
        first, second = map(
            int,
            np.unravel_index(
                (values * corners(residuals)).sum(axis=0).argmax(), residuals.shape
            ),
        )
        leaves = [cls(float(value)) for value in values[:, first, second]]
        return cls(
            0.0,
            0,
            first,
            cls(0.0, 1, second, *leaves[:2]),
            cls(0.0, 1, second, *leaves[2:]),
        )

    def predict(self, points: np.ndarray) -> np.ndarray:
        """The value of each point's leaf."""
        if self.low is None:
            return np.full(len(points), self.value)
        return np.where(
            points[:, self.feature] <= self.cut,
            self.low.predict(points),
            self.high.predict(points),
        )

    def column(self, features: Sequence[Column]) -> Column:
        """`predict` as a SQL expression."""
        if self.low is None:
            return F.lit(self.value)
        low = self.low.column(features)
        high = self.high.column(features)
        return F.when(features[self.feature] <= self.cut, low).otherwise(high)


def logistic_derivatives(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The residuals and weights of the logistic loss."""
    chance = 0.5 + 0.5 * np.tanh(log_odds / 2)
    return labels - chance, chance * (1 - chance)
