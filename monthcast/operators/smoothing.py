"""Exponential smoothing with additive trend and additive seasonality (Holt-Winters).

The model is in the error-correction form of Hyndman, Koehler, Snyder and Grose (2002). Each day::

    error  = observed - (level + trend + season[0])
    level  = level + trend + alpha * error
    trend  = trend + alpha * beta * error
    season = season[1:] + [season[0] + gamma * error]

So ``season[0]`` always applies to the next day. With known weights, the recurrence is a fold over a
packed series and runs in the JVM. A fitted model is a plain row that can be stored, scored and
updated later.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from enum import Enum

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.columns import evaluate_once
from monthcast.functions.measures import array_sum
from monthcast.operators.estimation import estimate_parameters
from monthcast.operators.joins import join_null_safe
from monthcast.operators.recurrence import ZeroBlock, state_after
from monthcast.schemas import MODEL, MODEL_STEP

WEEK = 7
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
WEIGHTS = ("alpha", "beta", "gamma")
STATE = ("level", "trend", "season", "sse")
MODEL_COLUMNS = tuple(MODEL.names)

FITTED = "ok"
TOO_SHORT = "too_short"

_BLOCKS_PER_STRIDE = 128
_MIN_DAYS_PER_BLOCK = 400
_MAX_FOLDED_DAYS = 2000


@dataclass(frozen=True)
class Weights:
    """Smoothing parameters for the level, trend and seasonal components."""

    alpha: float
    beta: float
    gamma: float

    def __post_init__(self) -> None:
        if not all(0 <= weight <= 1 for weight in astuple(self)):
            raise ValueError(f"smoothing weights must lie between 0 and 1, got {self}")


class Search(Enum):
    """Methods for estimating per-series weights by minimizing squared one-step error."""

    GRID = "grid"
    LEAST_SQUARES = "least_squares"


def min_series_length(period: int = WEEK) -> int:
    """Return the minimum number of days needed to fit a model: two full seasonal cycles."""
    return 2 * period


def fit_models(
    series_df: DataFrame, method: Weights | Search, period: int = WEEK
) -> DataFrame:
    """Fit one model per packed series, replacing ``values`` with ``MODEL_COLUMNS``.

    Fixed weights and ``Search.GRID`` derive the initial state from the first two cycles;
    ``Search.LEAST_SQUARES`` estimates it along with the weights. Series that are too short
    are kept, with status ``TOO_SHORT`` and null parameters. Any other columns pass through.
    """
    if period < 2:
        raise ValueError(f"a season needs a period of at least 2 days, got {period}")
    n_obs = F.size("values")
    has_min_length = n_obs >= min_series_length(period)
    initial_state = F.expr(_initial_state_sql(period)).cast(MODEL["start"].dataType)
    initialized_df = series_df.withColumns(
        {
            "status": F.when(has_min_length, FITTED).otherwise(TOO_SHORT),
            "n_obs": n_obs,
            "last_date": F.date_add("first_date", n_obs - 1),
            "start": F.when(has_min_length, initial_state),
        }
    )
    if isinstance(method, Weights):
        weight_cols = {
            name: F.when(has_min_length, float(value))
            for name, value in asdict(method).items()
        }
        final_state = F.when(has_min_length, F.expr(_run_blocks_sql(method, period)))
        fitted_df = initialized_df.withColumns(weight_cols).withColumn(
            "fit", final_state
        )
    else:
        initial_vector = F.concat(F.array("start.level", "start.trend"), "start.season")
        best_fit = estimate_parameters(
            F.col("values"),
            initial_vector,
            refine=Search(method) is Search.LEAST_SQUARES,
        )
        fitted_df = initialized_df.withColumn("fit", best_fit).drop("start")
    passthrough_cols = [
        name for name in series_df.columns if name not in ("values", *MODEL_COLUMNS)
    ]
    return fitted_df.selectExpr("*", "fit.*").select(*passthrough_cols, *MODEL_COLUMNS)


def _initial_state_sql(period: int) -> str:
    """Build SQL for the initial state: a trend line through the means of the first two cycles of
    ``values``, with the first cycle's residuals as the seasonal component."""
    first_mean, second_mean = (
        f"({' + '.join(f'values[{offset + day}]' for day in range(period))}) / {period}"
        for offset in (0, period)
    )
    trend = f"(({second_mean} - {first_mean}) / {period})"
    trend_line = (
        f"struct({first_mean} - {trend} * {period + 1} / 2 AS level, {trend} AS trend)"
    )
    return f"""transform(array({trend_line}), line -> struct(
        line.level AS level,
        line.trend AS trend,
        transform(
            slice(values, 1, {period}), (y, i) -> y - line.level - (i + 1) * line.trend
        ) AS season,
        0D AS sse
    ))[0]"""


def _run_days_sql(state: str, values: str, period: int) -> str:
    """Build SQL that updates a state over consecutive daily values, using the row's weights.

    The accumulator stores the seasonal components as scalar fields, which is twice as fast as
    building an array for every day.
    """
    phases = range(period)
    error = "(y - (now.level + now.trend + now.s0))"
    return f"""aggregate(
        {values},
        struct(
            {state}.level AS level,
            {state}.trend AS trend,
            {", ".join(f"{state}.season[{phase}] AS s{phase}" for phase in phases)},
            {state}.sse AS sse
        ),
        (now, y) -> struct(
            now.level + now.trend + alpha * {error} AS level,
            now.trend + alpha * beta * {error} AS trend,
            {", ".join(f"now.s{phase + 1} AS s{phase}" for phase in phases[:-1])},
            now.s0 + gamma * {error} AS s{phases[-1]},
            now.sse + pow({error}, 2) AS sse
        ),
        now -> struct(
            now.level AS level,
            now.trend AS trend,
            array({", ".join(f"now.s{phase}" for phase in phases)}) AS season,
            now.sse AS sse
        )
    )"""


def _run_blocks_sql(weights: Weights, period: int) -> str:
    """Build SQL for the state after all ``values``, processing each all-zero block in one step.

    All series share the same weights, so the block's transition and error matrices are constants.
    """
    zero_block = ZeroBlock.of_one_period(np.array([astuple(weights)], float), period)
    n_days = period
    with np.errstate(over="ignore", invalid="ignore"):
        while n_days < _MIN_DAYS_PER_BLOCK:
            zero_block, n_days = zero_block.then(zero_block), 2 * n_days
    matrix_json = json.dumps(
        [*zero_block.transition[0].tolist(), *zero_block.errors[0].tolist()]
    )
    state_vector = "concat(array(before.level, before.trend), before.season)"
    matrix_product = f"""transform(from_json('{matrix_json}', 'array<array<double>>'), row ->
        aggregate(zip_with(row, {state_vector}, (a, b) -> a * b), 0D, (total, x) -> total + x)
    )"""
    zero_block_update = f"""transform(array({matrix_product}), after -> struct(
        after[0] AS level,
        after[1] AS trend,
        slice(after, 3, {period}) AS season,
        aggregate(slice(after, {period + 3}, {period + 2}), before.sse, (s, e) -> s + e * e) AS sse
    ))[0]"""
    return f"""aggregate(
        transform(sequence(1, size(values), {n_days}), first -> slice(values, first, {n_days})),
        start,
        (before, block) -> if(
            size(block) = {n_days} AND array_min(block) = 0 AND array_max(block) = 0,
            {zero_block_update},
            {_run_days_sql("before", "block", period)}
        )
    )"""


def with_state_history(
    models_df: DataFrame, blocks: Column, period: int = WEEK
) -> DataFrame:
    """Run the recurrence over ``blocks``, an array of arrays of consecutive daily values.

    Adds ``history``: the model's current state, followed by its state after each block. Appending
    a state copies the whole array, so states are collected in fixed-size batches of blocks.
    """
    current_state = f"struct({', '.join(STATE)})"
    batch_size = _BLOCKS_PER_STRIDE
    batches = f"""transform(
        sequence(1, greatest(size(blocks), 1), {batch_size}), first -> slice(blocks, first, {batch_size})
    )"""
    leading_batches = (
        "transform(slice(strides, 1, size(strides) - 1), stride -> flatten(stride))"
    )
    history = f"""transform(array({batches}), strides -> concat(array({current_state}), flatten(zip_with(
        {_state_history_sql(current_state, leading_batches, period)},
        strides,
        (opening, stride) -> slice({_state_history_sql("opening", "stride", period)}, 2, {batch_size})
    ))))[0]"""
    blocks_df = models_df.withColumn("blocks", blocks)
    return blocks_df.withColumn("history", evaluate_once(F.expr(history))).drop(
        "blocks"
    )


def _state_history_sql(state: str, blocks: str, period: int) -> str:
    """Build SQL for an array of the initial state followed by the state after each block."""
    next_state = _run_days_sql("element_at(states, -1)", "block", period)
    return f"aggregate({blocks}, array({state}), (states, block) -> array_append(states, {next_state}))"


def extend_models(
    models_df: DataFrame, new_days: Column, period: int = WEEK
) -> DataFrame:
    """Update fitted models with the daily values after their last date, keeping their weights.

    Updates that span years result from a mistyped date. Only those are sent to NumPy, which has a
    fast path for runs of zeros.
    """
    is_sparse = F.col("new_days.offsets").isNotNull()
    numpy_state = state_after(F.when(is_sparse, F.struct("new_days", *WEIGHTS, *STATE)))
    sql_state = F.expr(
        _run_days_sql(f"struct({', '.join(STATE)})", "new_days.values", period)
    )
    updated_cols = {
        "n_obs": F.col("n_obs") + F.col("new_days.n_days"),
        "last_date": F.date_add("last_date", F.col("new_days.n_days")),
        **{name: F.col("after")[name] for name in STATE},
    }
    # Spark holds several copies of each row sent to Python, so drop the zeros first in a generator.
    compacted_days = F.explode(F.transform(F.array(new_days), _compact_days))
    extended_df = models_df.withColumn("new_days", compacted_days).withColumn(
        "after", F.coalesce(numpy_state, sql_state)
    )
    return extended_df.withColumns(updated_cols).drop("new_days", "after")


def _compact_days(days: Column) -> Column:
    """Encode daily values as ``n_days`` and ``values``. Arrays longer than ``_MAX_FOLDED_DAYS``
    use a sparse encoding of only the non-zero values and their ``offsets``."""
    is_sparse = F.size(days) > _MAX_FOLDED_DAYS
    offsets = F.filter(
        F.sequence(F.lit(0), F.size(days) - 1), lambda i: ~days[i].eqNullSafe(0)
    )
    return F.struct(
        F.size(days).alias("n_days"),
        F.when(is_sparse, offsets).alias("offsets"),
        F.when(is_sparse, F.array_remove(days, 0)).otherwise(days).alias("values"),
    )


def point_forecast(state: Column, horizon: Column) -> Column:
    """Return the forecast ``horizon`` days after a state, without rounding or clipping at zero."""
    seasonal = F.get(state.season, (horizon - 1) % F.size(state.season))
    return state.level + horizon * state.trend + seasonal


def forecast(models_df: DataFrame, horizon: int | Column) -> DataFrame:
    """Forecast ``horizon`` days past each fitted model's last date, with one row per day.

    Adds ``horizon``, ``sale_date`` and ``forecast_qty``. A horizon of 0 produces no rows.
    """
    if isinstance(horizon, int) and horizon < 0:
        raise ValueError(f"the horizon must not be negative, got {horizon}")
    return (
        models_df.filter(F.col("status") == FITTED)
        .withColumn("horizon", F.explode(_sequence_from_one(F.lit(horizon))))
        .withColumns(
            {
                "sale_date": F.date_add("last_date", "horizon"),
                "forecast_qty": point_forecast(F.struct(*STATE), F.col("horizon")),
            }
        )
    )


def forecast_total(horizon: Column) -> Column:
    """Sum a model's forecasts for the next ``horizon`` days, or return null if it is not fitted."""
    state = F.struct(*STATE)
    forecasts = F.transform(
        _sequence_from_one(horizon), lambda day: point_forecast(state, day)
    )
    return F.when(F.col("status") == FITTED, array_sum(forecasts))


def forecast_total_deviation(horizon: Column) -> Column:
    """Return the standard deviation of the error in ``forecast_total``.

    Daily errors are assumed independent. Each contributes once directly, and again on later days
    through its updates to the level, the trend and, whole periods later, the seasonal component.
    """

    def compute_squared_effect(days_left: Column) -> Column:
        n_later_days = days_left - 1
        level_trend_effect = (
            F.col("alpha") * n_later_days * (1 + F.col("beta") * days_left / 2)
        )
        seasonal_effect = F.col("gamma") * F.floor(n_later_days / F.size("season"))
        return F.pow(1 + level_trend_effect + seasonal_effect, 2)

    variance_factor = array_sum(
        F.transform(_sequence_from_one(horizon), compute_squared_effect)
    )
    return F.sqrt(F.col("sse") / F.col("n_obs") * variance_factor)


def _sequence_from_one(stop: Column) -> Column:
    """Return ``[1, ..., stop]``, or an empty array for 0, where ``sequence`` would count down."""
    return F.array_remove(F.sequence(F.lit(0), stop), 0)


def with_weekday_columns(models_df: DataFrame) -> DataFrame:
    """Add weekly models' states as scalar columns, such as ``start_mon`` and ``season_mon``."""
    season_specs = (
        ("start", "start.season", "first_date"),
        ("season", "season", "last_date + 1"),
    )
    weekday_exprs = (
        f"{season}[pmod({index} - weekday({start_date}), {WEEK})] AS {prefix}_{name}"
        for prefix, season, start_date in season_specs
        for index, name in enumerate(WEEKDAYS)
    )
    return models_df.selectExpr(
        "*", "start.level AS start_level", "start.trend AS start_trend", *weekday_exprs
    )


def advance_models(
    models_df: DataFrame, series_df: DataFrame, keys: Sequence[str], period: int = WEEK
) -> DataFrame:
    """Update fitted models with new observations from packed series, without refitting.

    Returns one model snapshot per new day, with that day as ``last_date`` and its ``qty``,
    ``predicted_qty`` and ``error``. Days the model has already processed are ignored, and any gap
    between its last date and the first new day is zero-filled.
    """
    updates_df = series_df.select(
        *keys, F.col("first_date").alias("fresh_from"), "values"
    )
    gap_days = F.datediff("fresh_from", "last_date") - 1
    new_values = F.concat(
        F.array_repeat(F.lit(0.0), gap_days),
        F.slice("values", F.greatest(-gap_days, F.lit(0)) + 1, F.size("values")),
    )
    joined_df = join_null_safe(
        models_df.filter(F.col("status") == FITTED), updates_df, keys, "inner"
    )
    daily_blocks = F.transform("values", lambda value: F.array(value))
    n_new = F.col("offset") + 1
    updated_state = F.col("after")
    predicted = point_forecast(F.col("before"), F.lit(1))
    steps_sql = """transform(values, (qty, offset) -> struct(
        offset AS offset, qty AS qty, history[offset] AS before, history[offset + 1] AS after
    ))"""
    return (
        with_state_history(
            joined_df.withColumn("values", new_values), daily_blocks, period
        )
        .select(*keys, *MODEL_COLUMNS, F.inline(F.expr(steps_sql)))
        .withColumns(
            {
                "n_obs": F.col("n_obs") + n_new,
                "last_date": F.date_add("last_date", n_new),
                **{name: updated_state[name] for name in STATE},
                "predicted_qty": predicted,
                "error": F.col("qty") - predicted,
            }
        )
        .select(*keys, *MODEL_COLUMNS, *MODEL_STEP.names)
    )
