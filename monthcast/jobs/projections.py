"""Projections partitioned by run date, so each run can be queried or recomputed independently."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.codes import MUNICIPAL_SERIES, SALES, SEGMENT
from monthcast.functions.rules import booked_in, has_indicator
from monthcast.operators.cleaning import sum_by_sale_date
from monthcast.operators.reconciliation import reconcile_forecasts
from monthcast.operators.smoothing import Search, Weights
from monthcast.periods import RunCalendar, days_between, month_of
from monthcast.plans.changes import outlook_bridge
from monthcast.plans.hierarchy import base_forecasts
from monthcast.plans.projection import aligned_projection, replay_run_dates
from monthcast.plans.sales import (
    SEGMENT_DAY_KEYS,
    attributed_acquisitions,
    segment_sales,
)
from monthcast.sources.actions import cached
from monthcast.sources.inputs import Inputs
from monthcast.sources.tables import reload_partitions, replace_table


def project_as_of(
    inputs: Inputs,
    path: str,
    run_date: date,
    history_start: date,
    method: Weights | Search = Search.GRID,
) -> DataFrame:
    """Overwrite one run date's partition with its ``aligned_projection`` and return it.

    Actuals and forecasts share a cached rollup, so the facts are scanned once.
    """
    rollup = segment_sales(inputs.sales_fact, inputs.channel_map, inputs.region_map)
    with cached(
        rollup.filter(_projection_input_filter(run_date, history_start))
    ) as sales:
        projection = aligned_projection(
            sales, inputs.segment_grid, run_date, history_start, method
        )
        return replace_table(projection, f"{path}/run_date={run_date}")


def bridge_run_dates(
    inputs: Inputs,
    path: str,
    old_run: date,
    new_run: date,
    history_start: date,
    method: Weights | Search = Search.GRID,
) -> DataFrame:
    """Overwrite the ``outlook_bridge`` between two runs, using the facts loaded as of each run.

    The facts are scanned once and aggregated by the first of the two runs they were available to.
    """
    if old_run > new_run or _reported_month(old_run) != _reported_month(new_run):
        raise ValueError(
            f"{old_run} and {new_run} must be in order and report the same month"
        )
    load_date = F.to_date("loaded_at")
    attributed = attributed_acquisitions(
        inputs.sales_fact, inputs.channel_map, inputs.region_map
    )
    known_from = F.when(load_date <= old_run, old_run).otherwise(new_run)
    attributed = attributed.filter(load_date <= new_run).withColumn(
        "known_from", known_from
    )
    rollup = sum_by_sale_date(
        attributed, SEGMENT, also_by=["year_month", "indicator", "known_from"]
    )

    def build_projection(run_date: date) -> DataFrame:
        available = sales_by_run.filter(F.col("known_from") <= run_date)
        sales = available.groupBy("year_month", *SEGMENT_DAY_KEYS).agg(
            F.sum("qty").alias("qty")
        )
        return aligned_projection(
            sales, inputs.segment_grid, run_date, history_start, method
        )

    with cached(
        rollup.filter(_projection_input_filter(new_run, history_start))
    ) as sales_by_run:
        bridge = outlook_bridge(
            build_projection(old_run), build_projection(new_run), old_run, new_run
        )
        return replace_table(bridge, path)


def _reported_month(run_date: date) -> str:
    return month_of(RunCalendar(run_date).last_closed_day)


def _projection_input_filter(run_date: date, history_start: date) -> Column:
    """Return a predicate matching sales in the reported month or the training window."""
    is_training = F.col("sale_date") >= history_start
    return has_indicator(SALES) & (booked_in(_reported_month(run_date)) | is_training)


def backfill_run_dates(
    inputs: Inputs,
    path: str,
    first_run: date,
    last_run: date,
    history_start: date,
    method: Weights | Search,
) -> DataFrame:
    """Overwrite a range of run date partitions using ``replay_run_dates`` and return them."""
    attributed = attributed_acquisitions(
        inputs.sales_fact, inputs.channel_map, inputs.region_map
    )
    runs = replay_run_dates(
        attributed, inputs.segment_grid, first_run, last_run, history_start, method
    )
    stored = reload_partitions(
        runs, path, "run_date", days_between(first_run, last_run)
    )
    return stored.filter(F.col("run_date").between(first_run, last_run)).select(
        *runs.columns
    )


def store_coherent_forecast(
    sales: DataFrame,
    folder: str,
    run_date: date,
    method: Weights | Search = Search.GRID,
) -> DataFrame:
    """Write base and reconciled forecasts for the rest of the month at every hierarchy level."""
    base = replace_table(base_forecasts(sales, run_date, method), f"{folder}/base")
    return replace_table(
        reconcile_forecasts(base, *MUNICIPAL_SERIES), f"{folder}/coherent"
    )
