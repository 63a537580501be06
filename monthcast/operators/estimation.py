"""Estimation of smoothing weights and initial states, the only step that runs in Python.

The adaptive search evaluates hundreds of weights per series, which Spark expressions cannot do.
Spark aggregates, packs and distributes the series, and later forecasts from the fitted models.
This module scores candidates with NumPy, one Arrow batch of series at a time.

The model is linear. Running a series from an initial state gives the same errors as running its
*deviations* from that state's trend line and season from a zero state, so the search uses those.
The first array axis is time in days, and a state is ``[level, trend, *season]``. Series with years
of zeros are fitted individually, using ``recurrence`` to skip over the runs of zeros.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from monthcast.operators.recurrence import (
    SeriesChunk,
    one_step_errors,
    run_chunks,
    split_into_chunks,
)
from monthcast.schemas import FIT

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Candidate (alpha, beta, gamma) in tie-break order. Bounds are checked on integer percentages,
# because 1 - 0.9 is less than 0.1 in floating point.
GRID = np.array(
    [
        (alpha / 100, beta / 100, gamma / 100)
        for alpha in (10, 30, 50, 70, 90)
        for beta in (0, 1, 5, 10, 30)
        for gamma in (0, 5, 10, 30, 50)
        if beta <= alpha and alpha + gamma <= 100
    ]
)

# Extra starting points. When the initial state is also fitted the SSE has several local minima,
# and the lowest tends to lie on an edge or corner of the bounds, which the grid does not cover.
_SEED_WEIGHTS = np.array(
    [(alpha, 0, 0) for alpha in (0, 0.02, 0.04, 0.08, 0.16, 0.32, 0.64, 1)]
    + [(0.5, 0.5, 0), (1, 1, 0), (0, 0, 1)]
)
# Search directions: along each axis, and along the bounds beta = alpha and gamma = 1 - alpha.
_AXES = np.array([(1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (1, 0, -1)])
_DIRECTIONS = np.concatenate([_AXES, -_AXES])
# Each step size is used until the SSE stops improving. The final, larger step verifies the result.
_STEP_SIZES = np.array([0.08, 0.03, 0.01, 0.003, 0.001, 0.01])
_TIE_TOLERANCE = 1e-9
_MIN_IMPROVEMENT = 1e-7
_DAYS_PER_BLOCK = 200_000
# With at least this many skippable days, a series is faster to fit alone than in a block.
WORTHWHILE_LEAP_DAYS = 2000

# Maps series indices and one row of weights each to the minimum SSEs and optimal initial states.
_InitialStateSolver = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def estimate_parameters(values: Column, start: Column, refine: bool) -> Column:
    """Return the best-fitting weights and states for a packed series as a ``FIT`` struct.

    ``start`` is the initial state, or null to skip the series. Without ``refine`` it is held fixed
    and the weights come from ``GRID``. With ``refine``, both are fitted by least squares.
    """

    @F.arrow_udf(FIT)
    def estimate_smoothing(series: pa.Array, starts: pa.Array) -> pa.Array:
        return estimate_batch(series, starts, refine)

    return estimate_smoothing(values, start)


def estimate_batch(series: pa.Array, starts: pa.Array, refine: bool) -> pa.Array:
    """Fit a batch of series, grouped into blocks of similar length to minimise padding."""
    all_lengths = series.value_lengths().to_numpy(zero_copy_only=False)
    valid_rows = np.flatnonzero(starts.is_valid().to_numpy(zero_copy_only=False))
    fits = [None] * len(series)
    for row in valid_rows[all_lengths[valid_rows] >= WORTHWHILE_LEAP_DAYS]:
        start = np.array(starts[row].as_py())
        chunks = split_into_chunks(
            np.asarray(series[row].values), period=len(start) - 2
        )
        if (
            all_lengths[row] - sum(len(x.values) for x in chunks)
            >= WORTHWHILE_LEAP_DAYS
        ):
            with np.errstate(over="ignore", invalid="ignore"):
                fits[row] = _fit_sparse_series(chunks, start, refine)

    valid_rows = valid_rows[np.array([fits[row] is None for row in valid_rows], bool)]
    pending_rows = valid_rows[np.argsort(-all_lengths[valid_rows], kind="stable")]
    while pending_rows.size:
        n_days = all_lengths[pending_rows[0]]
        rows, pending_rows = np.split(pending_rows, [max(1, _DAYS_PER_BLOCK // n_days)])
        lengths = all_lengths[rows]
        observed = np.zeros((n_days, len(rows)))
        observed.T[np.arange(n_days) < lengths[:, None]] = series.take(rows).flatten()
        start = np.array(starts.take(rows).to_pylist())
        with np.errstate(over="ignore", invalid="ignore"):
            weights, start = _search_parameters(observed, lengths, start, refine)
            for column, fit in _iter_final_fits(observed, lengths, weights, start):
                fits[rows[column]] = fit
    return pa.array(fits, to_arrow_type(FIT))


def _search_parameters(
    observed: np.ndarray, lengths: np.ndarray, start: np.ndarray, refine: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best weights and initial state for each series in a block."""
    level = start[:, 0]
    trend = start[:, 1]
    season = start[:, 2:].T
    days = np.arange(len(observed))
    period = len(season)
    deviations = observed - (level + np.outer(days + 1, trend) + season[days % period])
    weights = _grid_search(deviations, lengths, period)
    if not refine:
        return weights, start

    def solve_starts(
        indices: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        subset = deviations[: lengths[indices[0]], indices]
        return _solve_initial_state(
            _compute_error_moments(subset, lengths[indices], candidates, period)
        )

    weights, shift = _refine_weights(
        solve_starts, weights, _DAYS_PER_BLOCK // len(deviations)
    )
    return weights, start + shift


def _fit_sparse_series(
    chunks: Sequence[SeriesChunk], start: np.ndarray, refine: bool
) -> dict:
    """Run the parameter search and final fit for a single series that is mostly zeros."""
    sse = run_chunks(chunks, GRID, start[:, None])[0].reshape(1, -1)
    candidates = [(_select_best_grid_point(sse), start)]
    if refine:
        # Match the columns of ``_compute_error_moments``: perturb each seasonal term and the trend
        # by -1, then add an unperturbed run.
        perturbations = -np.eye(len(start))[:, [*range(2, len(start)), 1, 0]]
        perturbations[:, -1] = 0
        weights, starts = _refine_weights(
            lambda _, trial_weights: _solve_initial_state(
                run_chunks(chunks, trial_weights, perturbations)[0]
            ),
            candidates[0][0],
            len(GRID),
        )
        candidates.append((weights, starts[0]))

    def evaluate_candidate(weights: np.ndarray, initial_state: np.ndarray) -> dict:
        sse, states = run_chunks(chunks, weights, initial_state[:, None])
        return _fit_to_dict(
            weights[0],
            initial_state,
            states.ravel(),
            len(chunks[-1].values),
            sse.item(),
        )

    return min(starmap(evaluate_candidate, candidates), key=itemgetter("sse"))


def _iter_final_fits(
    observed: np.ndarray, lengths: np.ndarray, weights: np.ndarray, start: np.ndarray
) -> Iterator[tuple[int, dict]]:
    """Run the selected models, yielding each series' index and fit after its last observation."""
    state = start.T.copy()
    sse = np.zeros(len(lengths))
    for n_days, error in enumerate(one_step_errors(observed, weights, state), start=1):
        sse += error * error
        for column in np.flatnonzero(lengths == n_days):
            final = state[:, column]
            yield column, _fit_to_dict(
                weights[column], start[column], final, n_days, sse[column]
            )


def _fit_to_dict(
    weights: np.ndarray, start: np.ndarray, final: np.ndarray, n_days: int, sse: float
) -> dict:
    fit = dict(
        zip(("alpha", "beta", "gamma"), weights),
        start=_state_to_dict(start, 0, sse=0.0),
    )
    return fit | _state_to_dict(final, n_days, sse)


def _state_to_dict(state: np.ndarray, n_days: int, sse: float) -> dict:
    """Convert the state after ``n_days`` to a dict, rotating the season to put the next day first."""
    level, trend, *season = state.tolist()
    phase = n_days % len(season)
    return {
        "level": level,
        "trend": trend,
        "season": season[phase:] + season[:phase],
        "sse": sse,
    }


def _grid_search(
    deviations: np.ndarray, lengths: np.ndarray, period: int
) -> np.ndarray:
    """Return the best grid point for each series. Series must be sorted by descending length."""
    sse = np.zeros((len(lengths), len(GRID)))
    state = np.zeros((period + 2, *sse.shape))
    for day, error in enumerate(one_step_errors(deviations[:, :, None], GRID, state)):
        n_active = np.count_nonzero(lengths > day)
        sse[:n_active] += np.square(error[:n_active])
    return _select_best_grid_point(sse)


def _select_best_grid_point(sse: np.ndarray) -> np.ndarray:
    min_sse = np.fmin.reduce(sse, axis=1, keepdims=True)
    return GRID[np.argmax(sse - min_sse <= _TIE_TOLERANCE * (1 + min_sse), axis=1)]


def _compute_error_moments(
    deviations: np.ndarray, lengths: np.ndarray, weights: np.ndarray, period: int
) -> np.ndarray:
    """Compute the Gram matrix of the errors due to each seasonal term, the trend and the series.

    One extra run yields all the responses: later seasonal terms are lagged copies of the first,
    the level response is their sum, and the trend response is the level's cumulative sum.
    """
    n_days, n_series = deviations.shape
    observed = np.zeros((n_days, 2, n_series))
    state = np.zeros((period + 2, 2, n_series))
    observed[:, 0] = deviations
    observed[::period, 1] = 1
    daily_errors = np.array(list(one_step_errors(observed, weights, state)))
    errors, seasonal_response = daily_errors.transpose(1, 2, 0).copy()

    design = np.zeros((n_series, period + 2, n_days))
    for phase in range(period):
        design[:, phase, phase:] = seasonal_response[:, : n_days - phase]
    design[:, -2] = design[:, :period].sum(axis=1).cumsum(axis=1)
    design[:, -1] = errors
    for series_design, length in zip(design, lengths):
        series_design[:, length:] = 0
    return design @ design.transpose(0, 2, 1)


def _solve_initial_state(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum SSE and the shift of the initial state that achieves it.

    Errors are linear in the initial state, so this is a regression on its elements' responses.
    """
    period = moments.shape[1] - 2
    diverged = ~np.isfinite(moments).all(axis=(1, 2))
    moments[diverged] = np.eye(period + 2)

    # Unstable weights make the errors diverge, and an initial state that cancels them would be a
    # spurious fit. A small ridge term penalises that and keeps the system nonsingular.
    moments *= 1 + 1e-14 * np.eye(period + 2)
    solution = np.linalg.solve(moments[:, :-1, :-1], moments[:, :-1, -1:])[:, :, 0]
    sse = moments[:, -1, -1] - (solution * moments[:, :-1, -1]).sum(axis=1)
    level = solution[:, :period].mean(axis=1, keepdims=True)
    shift = np.hstack([level, solution[:, period:], solution[:, :period] - level])
    return np.where(diverged | ~(sse >= 0), np.inf, sse), shift


def _refine_weights(
    solve_starts: _InitialStateSolver, weights: np.ndarray, target_block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the given weights by compass search (Kolda, Lewis and Torczon, 2003).

    Only steps that lower the SSE are accepted, so no series fits worse than in the grid search.
    """
    weights, all_rows = weights.copy(), np.arange(len(weights))
    sse, shift = solve_starts(all_rows, weights)
    block_size = max(len(_DIRECTIONS), target_block_size)

    def accept_best(rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Accept each series' best candidate if it lowers the SSE; return the unchanged rows."""
        scores = np.full(candidates.shape[:2], np.inf)
        shifts = np.zeros((*scores.shape, shift.shape[1]))
        pending = np.argwhere(_is_new(candidates, weights[rows]))
        for offset in range(0, len(pending), block_size):
            pairs = tuple(pending[offset : offset + block_size].T)
            scores[pairs], shifts[pairs] = solve_starts(
                rows[pairs[0]], candidates[pairs]
            )
        improved = scores.min(axis=1) < sse[rows] * (1 - _MIN_IMPROVEMENT)
        best = (improved, scores[improved].argmin(axis=1))
        updated = rows[improved]
        weights[updated], sse[updated], shift[updated] = (
            candidates[best],
            scores[best],
            shifts[best],
        )
        return rows[~improved]

    accept_best(
        all_rows, np.broadcast_to(_SEED_WEIGHTS, (len(weights), *_SEED_WEIGHTS.shape))
    )
    step_index = np.zeros(len(weights), dtype=int)
    while (active_rows := np.flatnonzero(step_index < len(_STEP_SIZES))).size:
        steps = _STEP_SIZES[step_index[active_rows], None, None] * _DIRECTIONS
        step_index[
            accept_best(active_rows, _clip_weights(weights[active_rows, None] + steps))
        ] += 1
    return weights, shift


def _clip_weights(weights: np.ndarray) -> np.ndarray:
    alpha = weights[..., 0].clip(0, 1)
    beta = weights[..., 1].clip(0, alpha)
    gamma = weights[..., 2].clip(0, 1 - alpha)
    return np.stack([alpha, beta, gamma], axis=-1)


def _is_new(candidates: np.ndarray, current: np.ndarray) -> np.ndarray:
    """Flag clipped candidates that don't duplicate the current weights or an earlier candidate."""
    points = np.concatenate([current[:, None], candidates], axis=1)
    is_equal = (points[:, :, None] == points[:, None, :]).all(axis=-1)
    return ~np.tril(is_equal, k=-1).any(axis=2)[:, 1:]
