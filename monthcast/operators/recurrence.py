"""NumPy implementation of the smoothing recurrence, with a fast path for runs of zero sales.

A single fact dated centuries ahead extends its series to up to three million days, nearly all zero.
The recurrence is affine in the state, and linear over zeros, so a block of zero days reduces to a
state transition matrix and an error matrix. Blocks compose, so repeated squaring processes a run
of any length in a logarithmic number of steps while still accounting for every day.

A state is ``[level, trend, *season]``, and weights are rows of ``(alpha, beta, gamma)``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shorter runs of zeros are faster to process day by day than with block matrices.
_MIN_ZERO_RUN_DAYS = 112
_PERIODS_PER_CHUNK = 128


class SeriesChunk(NamedTuple):
    """Values to process day by day, and the number of all-zero periods that follow them."""

    values: np.ndarray
    quiet_periods: int


class ZeroBlock(NamedTuple):
    """A block of all-zero periods, represented by two matrices per row of weights.

    A state becomes ``transition @ state``, and the block's errors have the same sum of squares as
    ``errors @ state``. This triangular factor preserves precision that a quadratic form would lose.
    """

    transition: np.ndarray
    errors: np.ndarray

    @classmethod
    def of_one_period(cls, weights: np.ndarray, period: int) -> ZeroBlock:
        states = np.tile(np.eye(period + 2), (len(weights), 1, 1))
        return cls(states, _run_daily_steps(np.zeros(period), weights, states))

    def then(self, next_block: ZeroBlock) -> ZeroBlock:
        errors = np.concatenate(
            [self.errors, next_block.errors @ self.transition], axis=1
        )
        return ZeroBlock(
            next_block.transition @ self.transition, np.linalg.qr(errors, mode="r")
        )


def one_step_errors(
    observed: np.ndarray, weights: np.ndarray, state: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each day's errors, updating ``state``. Days are the first axis, weights the last."""
    level, trend, *season = state
    alpha, beta, gamma = np.ascontiguousarray(weights.T)
    trend_gain = alpha * beta
    for day, value in enumerate(observed):
        seasonal = season[day % len(season)]
        level += trend
        error = value - (level + seasonal)
        level += alpha * error
        trend += trend_gain * error
        seasonal += gamma * error
        yield error


def split_into_chunks(values: np.ndarray, period: int) -> list[SeriesChunk]:
    """Split a series at period boundaries, so every chunk starts at the same seasonal phase."""
    cycles = values[: len(values) // period * period].reshape(-1, period)
    run_boundaries = np.flatnonzero(
        np.diff(~cycles.any(axis=1), prepend=False, append=False)
    )
    zero_runs = run_boundaries.reshape(-1, 2) * period
    long_zero_runs = zero_runs[
        zero_runs[:, 1] - zero_runs[:, 0] >= _MIN_ZERO_RUN_DAYS
    ].tolist()
    chunks = []
    offset = 0
    step = _PERIODS_PER_CHUNK * period
    for start, stop in [*long_zero_runs, (len(values), len(values))]:
        *parts, last_part = np.split(
            values[offset:start], range(step, start - offset, step)
        )
        chunks += [SeriesChunk(part, 0) for part in parts]
        chunks.append(SeriesChunk(last_part, (stop - start) // period))
        offset = stop
    return chunks


def run_chunks(
    chunks: Sequence[SeriesChunk], weights: np.ndarray, initial_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the recurrence for each row of ``weights`` from each column of ``initial_states``.

    The last run uses the observed series; the others use an all-zero series of the same length.
    Returns, per row of weights, the Gram matrix of the runs' errors and their final states.
    """
    states = np.tile(initial_states, (len(weights), 1, 1))
    moments = np.zeros((len(weights), initial_states.shape[1], initial_states.shape[1]))
    block_powers = [ZeroBlock.of_one_period(weights, len(initial_states) - 2)]
    for values, n_zero_periods in chunks:
        errors = [_run_daily_steps(values, weights, states)]
        for bit in range(n_zero_periods.bit_length()):
            if bit == len(block_powers):
                block_powers.append(block_powers[-1].then(block_powers[-1]))
            if n_zero_periods >> bit & 1:
                errors.append(block_powers[bit].errors @ states)
                states = block_powers[bit].transition @ states
        stacked_errors = np.concatenate(errors, axis=1)
        moments += stacked_errors.transpose(0, 2, 1) @ stacked_errors
    return moments, states


def state_after(model: Column) -> Column:
    """Return a model's state after ``new_days`` using its own weights, or null for a null model.

    ``model`` is a struct of ``new_days``, the three weights and the four state fields.
    ``new_days`` is sparse: ``n_days``, plus the ``offsets`` and ``values`` of the non-zero days.
    """

    @F.arrow_udf("level double, trend double, season array<double>, sse double")
    def compute_final_states(models: pa.Array) -> pa.Array:
        states = [_compute_final_state(row) if row.is_valid else None for row in models]
        fields = map(models.type.field, ("level", "trend", "season", "sse"))
        return pa.array(
            states, pa.struct([field.with_nullable(True) for field in fields])
        )

    return compute_final_states(model)


def _compute_final_state(model: pa.StructScalar) -> tuple:
    new_days = model["new_days"]
    values = np.zeros(new_days["n_days"].as_py())
    values[new_days["offsets"].values.to_numpy()] = new_days["values"].values.to_numpy()
    field_names = ("alpha", "beta", "gamma", "level", "trend", "season", "sse")
    *weights, level, trend, season, sse = (model[name].as_py() for name in field_names)
    initial_state = np.array([level, trend, *season])[:, None]
    added_sse, states = run_chunks(
        split_into_chunks(values, len(season)), np.array([weights]), initial_state
    )
    level, trend, *season = states.ravel()
    return level, trend, np.roll(season, -len(values)), sse + added_sse.item()


def _run_daily_steps(
    values: np.ndarray, weights: np.ndarray, states: np.ndarray
) -> np.ndarray:
    """Update ``states`` in place for each day, and return errors shaped (weights, days, runs)."""
    observed = np.zeros((len(values), states.shape[2], len(weights)))
    observed[:, -1] = values[:, None]
    for day, error in enumerate(
        one_step_errors(observed, weights, states.transpose(1, 2, 0))
    ):
        observed[day] = error
    return observed.transpose(2, 0, 1)
