"""Sync the legacy system's month-end figures with the daily outlook, by branch and municipality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.codes import NET_SALES, SALES
from monthcast.functions.dates import month_partition
from monthcast.functions.rules import booked_in
from monthcast.functions.text import clean_category
from monthcast.operators.cleaning import clean_categories
from monthcast.periods import month_of
from monthcast.plans import outlook
from monthcast.sources.tables import replace_table, unsorted_writes


def sync_legacy_outlook(
    legacy: DataFrame,
    branches: DataFrame,
    daily_outlook: DataFrame,
    path: str,
    run_date: date,
) -> DataFrame:
    """Write each branch's latest figures, reconciling the open month to the daily outlook totals.

    The open month is left unchanged if it has no published outlook, which is always the case on
    the first day of the month.
    """
    figures = outlook.legacy_figures(legacy, branches)
    if outlook.covers_open_month(daily_outlook, run_date):
        figures = outlook.allocate_month_totals(
            figures, daily_outlook, month_of(run_date)
        )
    return replace_table(figures, path)


def restate_legacy_table(
    legacy: DataFrame, daily_outlook: DataFrame, path: str, run_date: date
) -> DataFrame:
    """Write the legacy table partitioned by month, reconciling the open month to the daily outlook.

    The outlook covers only sales and net sales, so other indicators are left unchanged, as are all
    closed months. The open month is also left unchanged if it has no published outlook.
    """
    month = month_of(run_date)
    if outlook.covers_open_month(daily_outlook, run_date):
        is_covered = booked_in(month) & clean_category("indicator").isin(
            SALES, NET_SALES
        )
        location_keys = ("territory", "municipality")
        open_rows = clean_categories(legacy.filter(is_covered))
        restated = outlook.align_legacy_month(
            open_rows, daily_outlook, month, location_keys
        )
        legacy = legacy.filter(~is_covered.eqNullSafe(True)).union(
            restated.select(*legacy.columns)
        )
    by_month = legacy.withColumn("month", month_partition(F.col("year_month")))
    with unsorted_writes(legacy.sparkSession):
        return replace_table(by_month, path, partition_by=["month"]).drop("month")
