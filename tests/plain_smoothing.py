"""Single-series reference implementation of additive Holt-Winters, used to verify the library."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import product

import numpy as np

WEIGHT_GRID = [
    tuple(map(float, weights))
    for weights in product(
        map(Fraction, ("0.1", "0.3", "0.5", "0.7", "0.9")),
        map(Fraction, ("0", "0.01", "0.05", "0.1", "0.3")),
        map(Fraction, ("0", "0.05", "0.1", "0.3", "0.5")),
    )
    if weights[1] <= weights[0] and weights[0] + weights[2] <= 1
]


@dataclass
class SmoothingResult:
    """Final state and one-step errors. ``season`` is indexed by day offset modulo the period."""

    level: float
    trend: float
    season: list[float]
    errors: list[float]

    @property
    def sse(self) -> float:
        return sum(error * error for error in self.errors)

    def forecast(self, horizon: int) -> float:
        phase = (len(self.errors) + horizon - 1) % len(self.season)
        return self.level + horizon * self.trend + self.season[phase]


def estimate_initial_state(values: Sequence[float], period: int = 7) -> list[float]:
    first_mean = sum(values[:period]) / period
    second_mean = sum(values[period : 2 * period]) / period
    trend = (second_mean - first_mean) / period
    level = first_mean - (period + 1) / 2 * trend
    return [
        level,
        trend,
        *(values[day] - level - (day + 1) * trend for day in range(period)),
    ]


def run(
    values: Sequence[float],
    weights: Sequence[float],
    initial_state: Sequence[float] | None = None,
) -> SmoothingResult:
    alpha, beta, gamma = weights
    level, trend, *season = (
        estimate_initial_state(values) if initial_state is None else initial_state
    )
    errors = []
    for day, value in enumerate(values):
        error = value - (level + trend + season[day % len(season)])
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        season[day % len(season)] += gamma * error
        errors.append(error)
    return SmoothingResult(level, trend, season, errors)


def grid_search_weights(values: Sequence[float]) -> tuple[float, ...]:
    scores = [run(values, weights).sse for weights in WEIGHT_GRID]
    tie_threshold = min(scores) + 1e-9 * (1 + min(scores))
    return min(
        weights for weights, score in zip(WEIGHT_GRID, scores) if score <= tie_threshold
    )


def fit_initial_state(values: Sequence[float], weights: Sequence[float]) -> list[float]:
    """Return the initial state that minimises the sum of squared errors for the given weights."""
    zero_series = [0.0] * len(values)
    zero_state_errors = np.array(run(values, weights, [0.0] * 9).errors)
    unit_responses = np.array(
        [run(zero_series, weights, unit).errors for unit in np.eye(9).tolist()]
    )
    return np.linalg.lstsq(unit_responses.T, -zero_state_errors, rcond=1e-12)[
        0
    ].tolist()


def compute_min_sse(values: Sequence[float], weights: Sequence[float]) -> float:
    return run(values, weights, fit_initial_state(values, weights)).sse


def within_bounds(weights: Sequence[float]) -> bool:
    alpha, beta, gamma = weights
    return 0 <= beta <= alpha <= 1 and 0 <= gamma <= 1 - alpha


def neighbours(weights: Sequence[float]) -> Iterator[list[float]]:
    """Yield the in-bounds weight vectors that differ by 0.01 in one component."""
    for index, step in product(range(3), (0.01, -0.01)):
        candidate = [weight + step * (i == index) for i, weight in enumerate(weights)]
        if within_bounds(candidate):
            yield candidate


def assert_least_squares(
    values: Sequence[float], weights: Sequence[float], sse: float
) -> None:
    """Assert that the initial state is optimal and no neighbour or grid point has a lower SSE."""
    assert within_bounds(weights)
    assert abs(sse - compute_min_sse(values, weights)) <= 1e-5 * sse + 1e-6
    assert sse <= run(values, grid_search_weights(values)).sse + 1e-6
    for candidate in neighbours(weights):
        assert compute_min_sse(values, candidate) >= sse * (1 - 1e-5) - 1e-6
