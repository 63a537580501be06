"""Queries that run the daily job end to end or one step at a time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.codes import SEGMENT
from monthcast.functions.measures import sum_or_zero
from monthcast.functions.rules import booked_in
from monthcast.jobs.daily import DailyRun, Stage, run_daily_outlook
from monthcast.jobs.legacy import restate_legacy_table, sync_legacy_outlook
from monthcast.operators.joins import union_with_label
from monthcast.operators.smoothing import WEIGHTS
from monthcast.plans.projection import outlook_by_segment
from monthcast.plans.sales import SEGMENT_DAY_KEYS
from monthcast.queries.common import segment_sales
from monthcast.queries.settings import DEFAULTS, Settings
from monthcast.sources.actions import run_concurrently
from monthcast.sources.folders import new_work_folder
from monthcast.sources.inputs import Inputs
from monthcast.sources.reports import MANIFEST


def daily_outlook_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the job through the report stage and return the month-end outlook per segment."""
    run = _make_daily_job(spark, data_dir, settings)(last_stage=Stage.REPORT)
    return outlook_by_segment(run.table("net_outlook"))


def daily_run_restart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stop the job after the forecast stage, resume it, and return the tables' control totals."""
    run_job = _make_daily_job(spark, data_dir, settings)
    run_job(last_stage=Stage.FORECASTS)
    run = run_job(last_stage=Stage.REPORT, resume=True)
    table_names = ("deflator", "training_base", "projection", "net_outlook")
    totals = {name: _control_totals(run.table(name)) for name in table_names}
    return union_with_label("table_name", **totals)


def deflator_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll the deflator table forward one month to the settled month's ratios and return it."""
    run = _create_run(spark, settings)
    sales = segment_sales(Inputs(spark, data_dir))
    run.refresh_deflators(sales, [settings.month(settings.settling_months + 1)])
    return run.refresh_deflators(sales, [settings.settled_month])


def month_actuals_reload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace last month's actuals in the projection table with this month's and return them."""
    run = _create_run(spark, settings)
    sales = segment_sales(Inputs(spark, data_dir))
    end_of_last_month = settings.run_date.replace(day=1) - timedelta(days=1)
    replace(run, run_date=end_of_last_month).reload_actuals(sales)
    return run.reload_actuals(sales).select(
        *SEGMENT_DAY_KEYS, F.col("actual_qty").alias("qty")
    )


def training_base_build(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the stored daily sales history per segment from all facts."""
    return _create_run(spark, settings).rebuild_training_base(
        segment_sales(Inputs(spark, data_dir))
    )


def segment_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each grid segment from the pro forma history, including model weights and SSE."""
    run = _create_run(spark, settings)
    inputs = Inputs(spark, data_dir)
    return run.append_forecasts(
        _fit_segments(run, inputs, settings), inputs.segment_grid
    ).select(
        "sale_date", *SEGMENT, "indicator", "n_obs", "forecast_qty", *WEIGHTS, "sse"
    )


def month_end_projection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the projection table: the month's actuals plus forecasts from the pro forma history."""
    run = _create_run(spark, settings)
    inputs = Inputs(spark, data_dir)
    models, _ = run_concurrently(
        spark,
        lambda: _fit_segments(run, inputs, settings),
        lambda: run.reload_actuals(segment_sales(inputs)),
    )
    run.append_forecasts(models, inputs.segment_grid)
    return run.table("projection")


def net_outlook(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the projection table and extend it to net sales with deflator-adjusted forecasts."""
    run = _create_run(spark, settings)
    inputs = Inputs(spark, data_dir)
    month_filter = booked_in(settings.open_month, settings.settled_month)
    sales = run.store_rollup(segment_sales(inputs).filter(month_filter))
    models, *_ = run_concurrently(
        spark,
        lambda: _fit_segments(run, inputs, settings),
        lambda: run.reload_actuals(sales),
        lambda: run.refresh_deflators(sales, [settings.settled_month]),
    )
    run.append_forecasts(models, inputs.segment_grid)
    return run.store_net_outlook(sales)


def outlook_report_publish(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the input outlooks as the daily report and return its manifest."""
    run = _create_run(spark, settings)
    inputs = Inputs(spark, data_dir)
    branch_summary = run.summarise_branches(inputs.branch_outlook)
    return run.publish_report(branch_summary, inputs.daily_outlook).table(MANIFEST)


def legacy_outlook_sync(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return legacy and latest branch quantities, scaling the open month to the published outlook."""
    inputs = Inputs(spark, data_dir)
    path = new_work_folder(spark, "legacy")
    return sync_legacy_outlook(
        inputs.legacy_outlook,
        inputs.branch_outlook,
        inputs.daily_outlook,
        path,
        settings.run_date,
    )


def legacy_table_restatement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return legacy municipal quantities, restating the open month to the published outlook."""
    inputs = Inputs(spark, data_dir)
    path = new_work_folder(spark, "legacy")
    return restate_legacy_table(
        inputs.legacy_outlook, inputs.daily_outlook, path, settings.run_date
    )


def _make_daily_job(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Callable[..., DailyRun]:
    periods = (
        settings.run_date,
        [settings.settled_month],
        settings.segment_history_start,
    )
    return partial(
        run_daily_outlook, spark, data_dir, new_work_folder(spark, "daily"), *periods
    )


def _create_run(spark: SparkSession, settings: Settings) -> DailyRun:
    return DailyRun(spark, new_work_folder(spark, "daily"), settings.run_date)


def _fit_segments(run: DailyRun, inputs: Inputs, settings: Settings) -> DataFrame:
    start_date = settings.segment_history_start
    return run.fit_segments(inputs.proforma_base, inputs.segment_grid, start_date)


def _control_totals(table: DataFrame) -> DataFrame:
    actual_col = next(
        name for name in ("actual_qty", "qty_vl", "qty") if name in table.columns
    )
    is_forecast = (
        F.col("is_forecast") if "is_forecast" in table.columns else F.lit(False)
    )
    return table.agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_forecast).alias("n_forecast_rows"),
        sum_or_zero(actual_col).alias("actual_total"),
    )
