"""Tests for batch estimation of weights and initial states against a single-series reference."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from monthcast.operators.estimation import GRID, estimate_batch
from tests import plain_smoothing as plain
from tests.support import make_trend_seasonal_series

_rng = np.random.default_rng(7)
SERIES_BY_SHAPE = {
    "noise": _rng.poisson(20, 120),
    "random walk": _rng.normal(size=90).cumsum(),
    "drifting trend": _rng.normal(size=60).cumsum().cumsum(),
    "drifting season": _rng.normal(size=(20, 7)).cumsum(axis=0).ravel(),
    "level shift": np.r_[_rng.poisson(3, 40), _rng.poisson(90, 40)],
    "one bulk order": np.r_[np.zeros(30), 1e6, np.zeros(45)],
    "huge": _rng.poisson(5, 50) * 1e9,
    "negative": -_rng.poisson(5, 33),
    "shortest": _rng.poisson(5, 14),
    "all zero": np.zeros(40),
}


def fit_batch(series, refine):
    batch = [list(map(float, values)) for values in series]
    initial_states = [
        plain.estimate_initial_state(values) if len(values) >= 14 else None
        for values in batch
    ]
    arrow_type = pa.list_(pa.float64())
    return estimate_batch(
        pa.array(batch, arrow_type), pa.array(initial_states, arrow_type), refine
    ).to_pylist()


def estimate_parameters(series, refine):
    """Return ``[alpha, beta, gamma, level, trend, *season]`` per series, using the initial state."""

    def flatten_fit(alpha, beta, gamma, start, **_):
        return [alpha, beta, gamma, start["level"], start["trend"], *start["season"]]

    return [fit and flatten_fit(**fit) for fit in fit_batch(series, refine)]


def test_grid_contains_all_valid_candidates_in_tie_break_order():
    assert list(map(tuple, GRID)) == sorted(plain.WEIGHT_GRID)
    assert len(GRID) == 105


def test_grid_search_finds_best_weights_and_preserves_initial_state():
    for values, result in zip(
        SERIES_BY_SHAPE.values(),
        estimate_parameters(SERIES_BY_SHAPE.values(), refine=False),
    ):
        assert tuple(result[:3]) == plain.grid_search_weights(values)
        assert result[3:] == pytest.approx(plain.estimate_initial_state(values))


@pytest.mark.parametrize("refine", [False, True])
def test_final_state_matches_reference_exactly(refine):
    for values, fit in zip(
        SERIES_BY_SHAPE.values(), fit_batch(SERIES_BY_SHAPE.values(), refine)
    ):
        weights = (fit["alpha"], fit["beta"], fit["gamma"])
        initial = fit["start"]
        expected = plain.run(
            values, weights, [initial["level"], initial["trend"], *initial["season"]]
        )
        assert (fit["level"], fit["trend"]) == (expected.level, expected.trend)
        assert fit["season"] == np.roll(expected.season, -len(values)).tolist()
        assert fit["sse"] == pytest.approx(expected.sse, rel=1e-12)


def test_grid_search_breaks_ties_by_smallest_weights():
    (result,) = estimate_parameters([make_trend_seasonal_series(28)], refine=False)
    assert result[:3] == [0.1, 0.0, 0.0]


@pytest.mark.parametrize("shape", SERIES_BY_SHAPE)
def test_least_squares_converges_to_minimum(shape):
    values = SERIES_BY_SHAPE[shape].astype(float).tolist()
    (result,) = estimate_parameters([values], refine=True)
    plain.assert_least_squares(
        values, result[:3], plain.run(values, result[:3], result[3:]).sse
    )


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-20, 400), min_size=14, max_size=60))
def test_least_squares_converges_to_minimum_for_arbitrary_counts(values):
    (result,) = estimate_parameters([values], refine=True)
    plain.assert_least_squares(
        values, result[:3], plain.run(values, result[:3], result[3:]).sse
    )


def test_least_squares_recovers_true_weights_of_simulated_series():
    level = 50.0
    season = [5.0, 3.0, 0.0, -1.0, 4.0, -5.0, -6.0]
    values = []
    for day, error in enumerate(np.random.default_rng(1).normal(size=2000)):
        values.append(level + season[day % 7] + error)
        level += 0.4 * error
        season[day % 7] += 0.2 * error
    (result,) = estimate_parameters([values], refine=True)
    assert result[:3] == pytest.approx([0.4, 0.0, 0.2], abs=0.04)


@pytest.mark.parametrize("refine", [False, True])
def test_batch_estimates_match_single_series_estimates(refine):
    series = [[1.0], *SERIES_BY_SHAPE.values(), []]
    batch_results = estimate_parameters(series, refine)
    assert batch_results[0] is None and batch_results[-1] is None
    for values, result in zip(series[1:-1], batch_results[1:-1]):
        assert result == pytest.approx(
            estimate_parameters([values], refine)[0], rel=1e-8, abs=1e-8
        )


def test_long_series_estimates_are_finite_despite_diverging_candidates():
    values = [4.0, *[0.0] * 12_000, *make_trend_seasonal_series(60)]
    (result,) = estimate_parameters([values], refine=True)
    assert np.isfinite(result).all()
    assert (
        plain.run(values, result[:3], result[3:]).sse
        <= plain.run(values, (0.5, 0.1, 0.3)).sse
    )


def test_overflow_in_one_series_does_not_affect_others():
    _, result = estimate_parameters(
        [SERIES_BY_SHAPE["noise"] * 1e200, SERIES_BY_SHAPE["noise"]], refine=True
    )
    assert result == pytest.approx(
        estimate_parameters([SERIES_BY_SHAPE["noise"]], refine=True)[0]
    )


def test_empty_batch_returns_no_estimates():
    assert estimate_parameters([], refine=True) == []


def test_pickled_estimator_runs_without_package_installed():
    script = """
import pickle, sys
sys.modules["monthcast"] = None
search, arguments = pickle.load(sys.stdin.buffer)
assert search(*arguments)[0]["sse"].as_py() < 1e-12
"""
    values = make_trend_seasonal_series(21)
    arguments = (
        pa.array([values]),
        pa.array([plain.estimate_initial_state(values)]),
        True,
    )
    pickled_task = cloudpickle.dumps((estimate_batch, arguments))
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, check=True, timeout=120
    )
