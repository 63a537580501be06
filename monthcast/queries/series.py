"""Queries that resample, preview and decompose sales time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthcast.codes import MUNICIPAL_SERIES, SALES, SEGMENT
from monthcast.operators import decomposition, series
from monthcast.operators.segments import aggregate_all_slices, slice_history
from monthcast.plans.audits import day_size_quantiles
from monthcast.plans.sales import history_since, municipal_acquisitions
from monthcast.plans.study import PERIODS
from monthcast.queries.common import long_series, municipal_sales, packed_series
from monthcast.queries.settings import DEFAULTS, Settings
from monthcast.sources.actions import cached, run_concurrently
from monthcast.sources.folders import new_work_folder
from monthcast.sources.inputs import Inputs
from monthcast.sources.tables import replace_table


def resample_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a gap-filled daily sales series per municipality and product."""
    return long_series(spark, data_dir, settings)


def resample_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a gap-filled monthly series per municipality, product and indicator."""
    facts = Inputs(spark, data_dir).sales_fact
    acquisitions = municipal_acquisitions(facts, settings.municipal_history_start)
    return series.resample_monthly(acquisitions, [*MUNICIPAL_SERIES, "indicator"])


def segment_slice_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return adjusted daily sales for each slice of the product, unit and management group cube."""
    history = history_since(
        Inputs(spark, data_dir).proforma_base, settings.segment_history_start
    )
    slices = aggregate_all_slices(slice_history(history, indicator=SALES), SEGMENT)
    return series.resample_daily(slices, SEGMENT)


def series_head_tail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first and last five days of each municipal series."""
    return series.head_and_tail(
        packed_series(spark, data_dir, settings), MUNICIPAL_SERIES
    )


def train_test_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the municipal series to train and test tables and return a summary of the split."""
    work_dir = new_work_folder(spark, "split")
    with cached(long_series(spark, data_dir, settings)) as daily_series:
        train, test = series.split_at_date(daily_series, settings.holdout_start)
        stored_train, stored_test = run_concurrently(
            spark,
            lambda: replace_table(train, f"{work_dir}/train"),
            lambda: replace_table(test, f"{work_dir}/test"),
        )
    combined = stored_train.unionByName(stored_test)
    return series.describe_split(combined, MUNICIPAL_SERIES, settings.holdout_start)


def decompose_weekly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each municipal series into trend, weekly seasonality and residual."""
    sales = municipal_sales(spark, data_dir, settings)
    return decomposition.decompose(sales, MUNICIPAL_SERIES, period=7)


def decompose_thirty_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each municipal series into trend, 30-day seasonality and residual."""
    sales = municipal_sales(spark, data_dir, settings)
    return decomposition.decompose(sales, MUNICIPAL_SERIES, period=30)


def seasonal_strength(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the strength of weekly and 30-day seasonality in each municipal series."""
    sales = municipal_sales(spark, data_dir, settings)
    return decomposition.seasonal_strength(sales, MUNICIPAL_SERIES, PERIODS)


def residual_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find outlier days, such as holidays and campaigns, in the weekly decomposition residuals."""
    components = decompose_weekly(spark, data_dir, settings)
    return decomposition.residual_outliers(components, MUNICIPAL_SERIES)


def approx_daily_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate quantiles of daily municipal sales per product and weekday."""
    return day_size_quantiles(long_series(spark, data_dir, settings))
