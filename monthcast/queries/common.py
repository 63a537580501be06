"""Base DataFrames shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthcast.codes import MUNICIPAL_SERIES
from monthcast.operators.series import pack_series, resample_daily
from monthcast.plans import sales
from monthcast.queries.settings import Settings
from monthcast.sources.inputs import Inputs


def segment_sales(inputs: Inputs) -> DataFrame:
    return sales.segment_sales(inputs.sales_fact, inputs.channel_map, inputs.region_map)


def municipal_sales(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    facts = Inputs(spark, data_dir).sales_fact
    return sales.municipal_sales(facts, settings.municipal_history_start)


def long_series(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Return daily sales per municipality and product, with one row per day."""
    return resample_daily(municipal_sales(spark, data_dir, settings), MUNICIPAL_SERIES)


def packed_series(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Return daily sales per municipality and product, with one row per series."""
    return pack_series(municipal_sales(spark, data_dir, settings), MUNICIPAL_SERIES)
