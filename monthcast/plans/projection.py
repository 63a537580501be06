"""Month-end projections: month-to-date actuals plus forecasts for the remaining days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.codes import NET_SALES, SALES, SEGMENT
from monthcast.functions.dates import days_to_month_end, week_of_month
from monthcast.functions.measures import sum_or_zero
from monthcast.functions.rules import has_indicator
from monthcast.operators import smoothing
from monthcast.operators.cleaning import sum_by_sale_date
from monthcast.operators.joins import join_null_safe
from monthcast.operators.segments import (
    aggregate_all_slices,
    complete_grid,
    distinct_segments,
    restrict_to_grid,
)
from monthcast.operators.series import daily_totals, pack_series, total_since
from monthcast.operators.smoothing import FITTED, TOO_SHORT, Search, Weights
from monthcast.periods import RunCalendar, month_of
from monthcast.plans.deflators import with_deflator
from monthcast.plans.sales import SEGMENT_DAY_KEYS, history_since, month_actuals

NO_DATA = "no_data"
OFF_GRID = "off_grid"


def segment_models(
    history: DataFrame,
    grid: DataFrame,
    start_date: date,
    method: Weights | Search,
    through: date | None = None,
) -> DataFrame:
    """Fit a sales model for each grid segment with history on or after ``start_date``.

    Each series ends on its last observed date, unless ``through`` sets a common end date.
    """
    sales = restrict_to_grid(
        history_since(history, start_date).filter(has_indicator(SALES)), grid
    )
    series = pack_series(sales, SEGMENT, None if through is None else F.lit(through))
    return smoothing.fit_models(series, method).withColumn("indicator", F.lit(SALES))


def slice_forecasts(
    history: DataFrame,
    run_date: date,
    start_date: date,
    method: Weights | Search = Search.GRID,
) -> DataFrame:
    """Forecast sales to month end for each slice of the segment cube; rolled-up keys are null.

    A coarse slice, such as a product total, is less noisy than its segments. Its forecast
    therefore cross-checks the sum of the segment forecasts, and also covers sales outside the grid.
    """
    calendar = RunCalendar(run_date)
    slices = aggregate_all_slices(
        history_since(history, start_date).filter(has_indicator(SALES)), SEGMENT
    )
    series = pack_series(slices, SEGMENT, through=F.lit(calendar.last_closed_day))
    forecasts = smoothing.forecast(
        smoothing.fit_models(series, method), calendar.days_remaining
    )
    return forecasts.select(*SEGMENT, "sale_date", "forecast_qty")


def skipped_segments(models: DataFrame, grid: DataFrame) -> DataFrame:
    """Return the grid segments without a fitted model, with the reason in ``status``."""
    return (
        distinct_segments(grid)
        .join(models.select(*SEGMENT, "status", "n_obs"), list(SEGMENT), "left")
        .fillna({"status": NO_DATA, "n_obs": 0})
        .filter(F.col("status") != FITTED)
    )


def segment_coverage(
    history: DataFrame, grid: DataFrame, start_date: date
) -> DataFrame:
    """Classify segments before fitting as forecastable, too short, without data or off-grid."""
    daily_sales = daily_totals(
        history_since(history, start_date).filter(has_indicator(SALES)), SEGMENT
    )
    segment_stats = daily_sales.groupBy(*SEGMENT).agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        (F.datediff(F.max("sale_date"), F.min("sale_date")) + 1).alias("n_days"),
        F.count("*").cast("int").alias("n_days_seen"),
        F.sum("qty").alias("qty"),
    )
    status = (
        F.when(F.col("on_grid").isNull(), OFF_GRID)
        .when(F.col("n_days") == 0, NO_DATA)
        .when(F.col("n_days") < smoothing.min_series_length(), TOO_SHORT)
        .otherwise(FITTED)
    )
    metric_cols = ["n_days", "n_days_seen", "qty"]
    grid_segments = complete_grid(grid).withColumn("on_grid", F.lit(True))
    return (
        join_null_safe(grid_segments, segment_stats, SEGMENT, "full")
        .fillna(0, metric_cols)
        .select(
            *SEGMENT, status.alias("status"), "first_date", "last_date", *metric_cols
        )
    )


def actual_rows(actuals: DataFrame) -> DataFrame:
    """Conform daily actuals to the projection table schema."""
    return actuals.select(
        *SEGMENT_DAY_KEYS,
        F.lit(False).alias("is_forecast"),
        F.col("qty").alias("actual_qty"),
        F.lit(None).cast("double").alias("forecast_qty"),
    )


def forecast_rows(forecasts: DataFrame) -> DataFrame:
    """Conform daily forecasts to the projection table schema."""
    return forecasts.select(
        *SEGMENT_DAY_KEYS,
        F.lit(True).alias("is_forecast"),
        F.lit(None).cast("double").alias("actual_qty"),
        "forecast_qty",
    )


def net_outlook(
    projection: DataFrame, net_actuals: DataFrame, deflators: DataFrame
) -> DataFrame:
    """Extend a sales projection with net sales actuals and deflator-adjusted forecasts."""
    forecasts = projection.filter("is_forecast").withColumn(
        "week", week_of_month("sale_date")
    )
    net_forecasts = with_deflator(forecasts, deflators).withColumns(
        {
            "indicator": F.lit(NET_SALES),
            "forecast_qty": F.col("forecast_qty") * (1 + F.col("pct")),
        }
    )
    return (
        projection.unionByName(actual_rows(net_actuals))
        .unionByName(net_forecasts, allowMissingColumns=True)
        .select(
            *SEGMENT_DAY_KEYS,
            "is_forecast",
            "actual_qty",
            "pct",
            "pct_missing",
            "forecast_qty",
        )
    )


def outlook_by_segment(outlook: DataFrame) -> DataFrame:
    """Aggregate a daily outlook to month-end totals per indicator and segment."""
    is_forecast = F.col("is_forecast")
    return (
        outlook.groupBy("indicator", *SEGMENT)
        .agg(
            sum_or_zero("actual_qty").alias("actual_qty"),
            F.count_if(is_forecast).alias("forecast_days"),
            F.max(F.when(is_forecast, F.col("sale_date"))).alias("last_forecast_date"),
            sum_or_zero("forecast_qty").alias("forecast_qty"),
        )
        .withColumn("outlook_qty", F.col("actual_qty") + F.col("forecast_qty"))
    )


def aligned_projection(
    sales: DataFrame,
    grid: DataFrame,
    run_date: date,
    history_start: date,
    method: Weights | Search = Search.GRID,
) -> DataFrame:
    """Project the month from ``segment_sales``, with every series ending on the last closed day.

    Each day counts once and every forecast reaches month end, even if a segment has no recent sales
    or already has data for the run date. A run on the first of a month reports the previous month.
    """
    calendar = RunCalendar(run_date)
    last_closed_day = calendar.last_closed_day
    actuals = month_actuals(sales, month_of(last_closed_day)).filter(
        F.col("sale_date") <= last_closed_day
    )
    models = segment_models(sales, grid, history_start, method, through=last_closed_day)
    forecasts = smoothing.forecast(models, calendar.days_remaining)
    qty = F.coalesce("actual_qty", "forecast_qty").alias("qty")
    projection = actual_rows(actuals).unionByName(forecast_rows(forecasts))
    return projection.select("sale_date", *SEGMENT, "indicator", "is_forecast", qty)


def replay_run_dates(
    acquisitions: DataFrame,
    grid: DataFrame,
    first_run: date,
    last_run: date,
    history_start: date,
    method: Weights | Search,
) -> DataFrame:
    """Backtest each past run date's point-in-time projection against the month's final actuals.

    ``acquisitions`` comes from ``plans.sales.attributed_acquisitions``. Facts are aggregated by
    load date before being exploded across run dates, so they are scanned once for the whole range.
    """
    if last_run < first_run:
        raise ValueError(
            f"the range of run dates from {first_run} to {last_run} is empty"
        )
    sales = restrict_to_grid(acquisitions.filter(has_indicator(SALES)), grid)
    sales = sales.withColumn(
        "loaded_by", F.greatest(F.to_date("loaded_at"), F.lit(first_run))
    )
    sales_by_load_date = sum_by_sale_date(sales, SEGMENT, also_by=["loaded_by"])
    sales_by_load_date = sales_by_load_date.filter(F.col("sale_date") >= history_start)

    last_closed_day = F.date_sub("run_date", 1)
    month_start = F.trunc(last_closed_day, "month")
    in_month = F.trunc("sale_date", "month") == month_start
    is_available = (F.col("sale_date") <= last_closed_day) & (
        F.col("loaded_by") <= F.col("run_date")
    )
    keys = ["run_date", *SEGMENT]
    daily_sales = (
        sales_by_load_date.withColumn(
            "run_date", F.explode(F.sequence(F.lit(first_run), F.lit(last_run)))
        )
        .groupBy(*keys, F.when(is_available, F.col("sale_date")).alias("sale_date"))
        .agg(
            F.sum("qty").alias("qty"),
            sum_or_zero(F.when(in_month, F.col("qty"))).alias("final_qty"),
        )
        .withColumn("final_qty", F.sum("final_qty").over(Window.partitionBy(*keys)))
    )
    # Rows unavailable as of the run date have a null sale_date, so the series exclude them.
    series = pack_series(daily_sales, keys, through=last_closed_day, keep=["final_qty"])
    series = series.withColumn("known_qty", total_since(month_start))
    return (
        smoothing.fit_models(series, method)
        .filter(F.col("status") == FITTED)
        .withColumn(
            "forecast_qty", smoothing.forecast_total(days_to_month_end(last_closed_day))
        )
        .withColumn(
            "error", F.col("final_qty") - F.col("known_qty") - F.col("forecast_qty")
        )
        .select(*keys, "known_qty", "forecast_qty", "final_qty", "error")
    )
