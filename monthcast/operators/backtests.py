"""Forecast backtesting on held-out days.

Held-out values stay in the same row as their packed series during fitting, so no join is needed
to align forecasts with actuals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.measures import array_sum
from monthcast.operators import smoothing
from monthcast.operators.joins import union_with_label
from monthcast.operators.series import hold_out
from monthcast.operators.smoothing import STATE, WEEK, WEIGHTS, Search, Weights

_SUNDAY = 6


def holdout_forecasts(
    series_df: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    horizon: int,
    method: Weights | Search,
) -> DataFrame:
    """Fit each packed series on the days before the cutoff and return forecasts with actuals.

    Only series that reach the cutoff and can be fitted before it are included. ``actual_qty`` is
    null after a series ends. The seasonal naive ``naive_qty`` repeats the last training week.
    """
    last_week = F.when(F.size("values") >= WEEK, F.slice("values", -WEEK, WEEK))
    train_df = (
        hold_out(series_df, cutoff)
        .filter(F.size("held_out") > 0)
        .withColumn("last_week", last_week)
    )
    offset = F.col("horizon") - 1
    return smoothing.forecast(smoothing.fit_models(train_df, method), horizon).select(
        *keys,
        "sale_date",
        "horizon",
        F.col("n_obs").alias("n_train"),
        F.get("held_out", offset).alias("actual_qty"),
        "forecast_qty",
        *WEIGHTS,
        F.col("sse").alias("train_sse"),
        F.get("last_week", offset % WEEK).alias("naive_qty"),
    )


def holdout_errors(forecasts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-series error metrics from ``holdout_forecasts``, over days with an actual."""
    actual = F.col("actual_qty")
    return forecasts_df.groupBy(*keys).agg(
        F.count(actual).cast("int").alias("n_test"),
        *error_measures(actual - F.col("forecast_qty")),
        F.avg(F.abs(actual - F.col("naive_qty"))).alias("naive_mae"),
    )


def compare_methods(
    series_df: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    horizon: int,
    methods: Mapping[str, Weights | Search],
) -> DataFrame:
    """Evaluate several fitting methods on the same holdout, aggregated by ``method`` and keys.

    ``series_df`` is read once per method, so it should be materialized or cached.
    """
    forecasts_by_method = {
        name: holdout_forecasts(series_df, keys, cutoff, horizon, method)
        for name, method in methods.items()
    }
    return holdout_errors(
        union_with_label("method", **forecasts_by_method), ["method", *keys]
    )


def error_measures(error: Column) -> list[Column]:
    """Return aggregate expressions for MAE, RMSE and bias (mean error)."""
    return [
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
    ]


def rolling_origin_errors(
    series_df: DataFrame, keys: Sequence[str], weights: Weights, max_horizon: int
) -> DataFrame:
    """Backtest each packed series from every Sunday with enough history to fit a model.

    Returns the ``error``, actual minus forecast, per series, ``origin`` and ``horizon`` that lies
    within the series. The states for all origins are computed in a single pass over the series.
    """
    min_length = smoothing.min_series_length()
    n_warm_up = (
        min_length + _SUNDAY - F.weekday(F.date_add("first_date", min_length - 1))
    )
    initial_models_df = smoothing.fit_models(
        series_df.withColumns(
            {
                "values": F.slice("values", 1, n_warm_up),
                "later": F.slice("values", n_warm_up + 1, F.size("values")),
            }
        ),
        weights,
    )
    weeks = _split_into_weeks(F.col("later"), F.lit(0))

    def build_origin(state: Column, n_weeks: Column) -> Column:
        """Build an origin struct with only its own actuals, to avoid copying the series per row."""
        day_offset = n_weeks * WEEK
        horizon_indices = F.sequence(day_offset, day_offset + (max_horizon - 1))
        actuals = F.array_compact(
            F.transform(horizon_indices, lambda day: F.get("later", day))
        )
        origin_date = F.date_add("last_date", day_offset)
        return F.struct(
            origin_date.alias("origin"), state.alias("state"), actuals.alias("actuals")
        )

    horizon = F.col("offset") + 1
    error = F.col("actual") - smoothing.point_forecast(F.col("state"), horizon)
    return (
        smoothing.with_state_history(initial_models_df, weeks)
        .select(*keys, F.inline(F.transform("history", build_origin)))
        .select(
            *keys, "origin", "state", F.posexplode("actuals").alias("offset", "actual")
        )
        .select(*keys, "origin", horizon.alias("horizon"), error.alias("error"))
    )


def with_total_errors(models_df: DataFrame, values_col: str, horizon: int) -> DataFrame:
    """Add ``total_errors`` by replaying fitted models over their training data in ``values_col``.

    Each element is the forecast error summed over the ``horizon`` days after an origin. Origins
    lie whole weeks before the last day, and need enough history to fit and a full horizon of data.
    """
    values = F.col(values_col)
    n_leading = F.size(values_col) % WEEK
    weeks = F.array_prepend(
        _split_into_weeks(values, n_leading), F.slice(values, 1, n_leading)
    )

    def compute_total_error(state: Column, index: Column) -> Column:
        n_obs = n_leading + (index - 1) * WEEK
        errors = F.transform(
            F.lit(list(range(1, horizon + 1))).cast("array<int>"),
            lambda step: F.get(values, n_obs + step - 1)
            - smoothing.point_forecast(state, step),
        )
        is_valid_origin = n_obs.between(
            smoothing.min_series_length(), F.size(values) - horizon
        )
        return F.when(is_valid_origin, array_sum(errors))

    reset_state_cols = {
        "final": F.struct(*STATE),
        **{name: F.col("start")[name] for name in STATE},
    }
    return (
        smoothing.with_state_history(models_df.withColumns(reset_state_cols), weeks)
        .withColumn(
            "total_errors", F.array_compact(F.transform("history", compute_total_error))
        )
        .withColumns({name: F.col("final")[name] for name in STATE})
        .drop("final", "history")
    )


def _split_into_weeks(values: Column, offset: Column) -> Column:
    """Split daily values into weeks, starting at ``offset``. The last week is partial or empty."""

    def slice_week(start: Column) -> Column:
        return F.array_compact(
            F.array(*(F.get(values, start + day) for day in range(WEEK)))
        )

    return F.transform(F.sequence(offset, F.size(values), F.lit(WEEK)), slice_week)
