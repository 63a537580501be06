"""Model study: evaluate weekly seasonal smoothing on the company's total daily quantity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.operators import smoothing
from monthcast.operators.decomposition import decompose_by_periods
from monthcast.operators.joins import union_with_label
from monthcast.operators.series import hold_out, split_at_date
from monthcast.operators.smoothing import WEIGHTS, Search

PERIODS = (7, 30)


def study_components(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return long-format series with their 7-day and 30-day seasonal decompositions."""
    return decompose_by_periods(df, keys, PERIODS)


def study_layers(
    long_series: DataFrame,
    packed_series: DataFrame,
    keys: Sequence[str],
    cutoff: date,
    test_days: int = 31,
    forecast_days: int = 7,
) -> DataFrame:
    """Build the series for the study's charts, labelled in the ``layer`` column.

    ``long_series`` and ``packed_series`` hold the same data in two formats. ``train`` and ``test``
    are ``long_series`` split at the cutoff. ``predicted`` comes from a model fitted on the training
    set, and ``forecast`` from one fitted on the full series.
    """
    train, test = split_at_date(long_series, cutoff)
    is_test = F.col("layer") == "predicted"
    training_values = F.when(is_test, F.col("values")).otherwise(
        F.concat("values", "held_out")
    )
    training_series = (
        hold_out(packed_series, cutoff)
        .withColumn("layer", F.explode(F.lit(["predicted", "forecast"])))
        .select(*keys, "layer", "first_date", training_values.alias("values"))
    )
    horizon = F.when(is_test, test_days).otherwise(forecast_days)
    forecasts = smoothing.forecast(
        smoothing.fit_models(training_series, Search.LEAST_SQUARES), horizon
    )
    actuals = union_with_label("layer", train=train, test=test).withColumnRenamed(
        "qty", "actual_qty"
    )
    return actuals.unionByName(
        forecasts.select("layer", *keys, "sale_date", "forecast_qty", *WEIGHTS),
        allowMissingColumns=True,
    )
