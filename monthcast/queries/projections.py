"""Month-end projections at other aggregation levels and run dates, and deflator checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from monthcast.codes import MUNICIPAL_SERIES
from monthcast.jobs.projections import (
    backfill_run_dates,
    bridge_run_dates,
    project_as_of,
    store_coherent_forecast,
)
from monthcast.periods import RunCalendar, days_of_month
from monthcast.plans import deflators, landing, projection
from monthcast.plans.sales import attributed_acquisitions
from monthcast.queries.common import municipal_sales, segment_sales
from monthcast.queries.settings import DEFAULTS, Settings
from monthcast.sources.folders import new_work_folder
from monthcast.sources.inputs import Inputs


def segment_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify segments as forecastable, lacking history or outside the segment grid."""
    inputs = Inputs(spark, data_dir)
    return projection.segment_coverage(
        inputs.proforma_base, inputs.segment_grid, settings.segment_history_start
    )


def segment_slice_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each slice of the pro forma history independently and forecast to month end."""
    history = Inputs(spark, data_dir).proforma_base
    return projection.slice_forecasts(
        history, settings.run_date, settings.segment_history_start
    )


def month_end_projection_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the month's daily sales per segment: actuals before the run date, then forecasts."""
    inputs = Inputs(spark, data_dir)
    path = new_work_folder(spark, "projections")
    return project_as_of(
        inputs, path, settings.run_date, settings.segment_history_start
    )


def outlook_change_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the change in each segment's outlook by cause.

    The baseline is the run one week earlier or the month's first outlook, whichever is later.
    """
    inputs = Inputs(spark, data_dir)
    path = new_work_folder(spark, "bridge")
    first_outlook_date = RunCalendar(settings.run_date).last_closed_day.replace(day=2)
    baseline_run_date = max(settings.run_date - timedelta(weeks=1), first_outlook_date)
    return bridge_run_dates(
        inputs,
        path,
        baseline_run_date,
        settings.run_date,
        settings.segment_history_start,
    )


def run_date_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill projections and their errors for each run date in the previous month."""
    inputs = Inputs(spark, data_dir)
    path = new_work_folder(spark, "backfill")
    # Skip the first of the month, since that run still reports on the preceding month.
    _, start_date, *_, end_date = days_of_month(settings.previous_month)
    return backfill_run_dates(
        inputs,
        path,
        start_date,
        end_date,
        settings.segment_history_start,
        settings.weights,
    )


def municipality_month_landing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project month-end sales per municipality and product as actuals to date plus forecast."""
    sales = municipal_sales(spark, data_dir, settings)
    return landing.municipal_landing(sales, settings.run_date)


def municipality_landing_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 90% prediction interval for month-end sales per municipality and product."""
    sales = municipal_sales(spark, data_dir, settings)
    return landing.landing_interval(sales, MUNICIPAL_SERIES, settings.run_date)


def branch_outlook_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag branches whose outlook is outside the prediction interval from their daily sales."""
    inputs = Inputs(spark, data_dir)
    return landing.branch_risk(
        inputs.branch_outlook,
        inputs.sales_fact,
        settings.run_date,
        settings.segment_history_start,
    )


def forecast_hierarchy_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each product's direct forecast with the bottom-up sum of its municipal forecasts."""
    return landing.hierarchy_gap(
        municipal_sales(spark, data_dir, settings), settings.run_date
    )


def coherent_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile municipality, product and company forecasts with minimal adjustment."""
    sales = municipal_sales(spark, data_dir, settings)
    return store_coherent_forecast(
        sales, new_work_folder(spark, "hierarchy"), settings.run_date
    )


def forecast_split_to_branches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each segment's remaining outlook to territories by previous-month sales share."""
    inputs = Inputs(spark, data_dir)
    acquisitions = attributed_acquisitions(
        inputs.sales_fact, inputs.channel_map, inputs.region_map
    )
    return landing.allocate_to_branches(
        inputs.daily_outlook, acquisitions, settings.run_date, settings.previous_month
    )


def deflator_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly and three-month pooled deflators for each closed month."""
    sales = segment_sales(Inputs(spark, data_dir))
    return deflators.deflator_history(sales, settings.closed_months)


def deflator_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the current deflators against the previous month's net sales."""
    sales = segment_sales(Inputs(spark, data_dir))
    return deflators.deflator_backtest(
        sales, [settings.settled_month], settings.previous_month
    )
