"""Smoothing models of the municipal series, their backtests, and the model study."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.codes import MUNICIPAL_SERIES, NET_SALES
from monthcast.jobs.model_refresh import ModelRefresh, aggregate_daily_totals
from monthcast.jobs.models import ModelStore
from monthcast.jobs.study import run_model_study
from monthcast.operators import backtests
from monthcast.operators.series import (
    held_out_days,
    hold_out,
    split_at_date,
    unpack_series,
)
from monthcast.operators.smoothing import (
    WEEKDAYS,
    WEIGHTS,
    Search,
    fit_models,
    with_weekday_columns,
)
from monthcast.plans.study import study_layers
from monthcast.queries.common import municipal_sales, packed_series
from monthcast.queries.settings import DEFAULTS, Settings
from monthcast.sources.actions import cached
from monthcast.sources.folders import new_work_folder
from monthcast.sources.inputs import Inputs
from monthcast.sources.tables import replace_table

_SERIES = (*MUNICIPAL_SERIES, "status", "n_obs", "last_date")
_START_STATE = ("start_level", "start_trend", *(f"start_{day}" for day in WEEKDAYS))
_FINAL_STATE = ("sse", "level", "trend", *(f"season_{day}" for day in WEEKDAYS))


def smoothing_fixed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit every series with the same fixed smoothing weights and return its final state."""
    models = fit_models(packed_series(spark, data_dir, settings), settings.weights)
    return with_weekday_columns(models).select(*_SERIES, *_FINAL_STATE)


def smoothing_grid_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a grid search per series and return the best weights and resulting final state."""
    models = fit_models(packed_series(spark, data_dir, settings), Search.GRID)
    return with_weekday_columns(models).select(*_SERIES, *WEIGHTS, *_FINAL_STATE)


def smoothing_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each series' weights and initial state by least squares; save and return the models."""
    fitted = fit_models(packed_series(spark, data_dir, settings), Search.LEAST_SQUARES)
    models = with_weekday_columns(_create_model_store(spark).save(fitted))
    return models.select(*_SERIES, *WEIGHTS, *_START_STATE, *_FINAL_STATE)


def saved_model_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the grid search models, then forecast seven days using only the saved table."""
    store = _create_model_store(spark)
    store.save(fit_models(packed_series(spark, data_dir, settings), Search.GRID))
    return store.forecast(horizon=7)


def smoothing_state_update(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save models as of the previous month end, update their state in two batches (the first week,
    then the remaining days), and return each day's one-step-ahead error."""
    store = _create_model_store(spark)
    month_start = settings.run_date.replace(day=1)
    with cached(
        hold_out(packed_series(spark, data_dir, settings), month_start)
    ) as series:
        store.save(fit_models(series, settings.weights))
        month_actuals = held_out_days(series, MUNICIPAL_SERIES)
        first_week, remaining_days = split_at_date(
            month_actuals, month_start + timedelta(weeks=1)
        )
        store.advance(first_week)
        return store.advance(remaining_days)


def model_store_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally refresh three-day-old models and return each with its refresh action."""
    sales = municipal_sales(spark, data_dir, settings)
    work_dir = new_work_folder(spark, "models")
    is_new = F.col("loaded_at").cast("date") >= settings.run_date - timedelta(days=2)
    batch_col = F.when(is_new, "new").otherwise("earlier").alias("load")
    daily_totals = aggregate_daily_totals(sales, [*MUNICIPAL_SERIES, batch_col])
    batches = replace_table(daily_totals, f"{work_dir}/loads", partition_by=["load"])
    refresh = ModelRefresh(spark, f"{work_dir}/store", MUNICIPAL_SERIES, Search.GRID)
    for batch_id in ("earlier", "new"):
        models = refresh.add_batch(batches.filter(F.col("load") == batch_id), batch_id)
    return with_weekday_columns(models).select(
        *MUNICIPAL_SERIES,
        "action",
        "status",
        "n_obs",
        "last_date",
        *WEIGHTS,
        *_FINAL_STATE,
    )


def holdout_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return least-squares forecasts and actuals for the holdout month."""
    series = packed_series(spark, data_dir, settings)
    return _holdout_forecasts(series, settings, Search.LEAST_SQUARES).drop("naive_qty")


def backtest_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each series' holdout errors with a weekly seasonal naive baseline."""
    forecasts = _holdout_forecasts(
        packed_series(spark, data_dir, settings), settings, Search.GRID
    )
    return backtests.holdout_errors(forecasts, MUNICIPAL_SERIES)


def smoothing_method_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare holdout errors per product for fixed weights and each search method."""
    series = replace_table(
        packed_series(spark, data_dir, settings), new_work_folder(spark, "series")
    )
    methods = {"fixed": settings.weights, **{method.value: method for method in Search}}
    return backtests.compare_methods(
        series, ["product"], settings.holdout_start, settings.holdout_days, methods
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return error metrics by product and horizon for forecasts made at the end of each week."""
    series = packed_series(spark, data_dir, settings)
    errors = backtests.rolling_origin_errors(
        series, ["product"], settings.weights, max_horizon=30
    )
    return errors.groupBy("product", "horizon").agg(
        F.count("*").alias("n_forecasts"), *backtests.error_measures(F.col("error"))
    )


def model_study(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the model study on total daily net sales and return its chart layers."""
    facts = Inputs(spark, data_dir).sales_fact
    work_dir = new_work_folder(spark, "study")
    return run_model_study(
        facts, work_dir, *settings.study_months, NET_SALES, settings.holdout_start
    )


def forecast_overlay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the train, test, predicted and forecast chart layers for each municipal series."""
    series = replace_table(
        packed_series(spark, data_dir, settings), new_work_folder(spark, "series")
    )
    daily_actuals = unpack_series(series, MUNICIPAL_SERIES)
    return study_layers(daily_actuals, series, MUNICIPAL_SERIES, settings.holdout_start)


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_work_folder(spark, "models"), MUNICIPAL_SERIES)


def _holdout_forecasts(
    series: DataFrame, settings: Settings, method: Search
) -> DataFrame:
    return backtests.holdout_forecasts(
        series, MUNICIPAL_SERIES, settings.holdout_start, settings.holdout_days, method
    )
