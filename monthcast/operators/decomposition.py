"""Classical additive decomposition of daily series, and diagnostics built on it.

Follows Hyndman and Athanasopoulos, *Forecasting: Principles and Practice*. It operates on packed
series, where adjacent days are array lookups, so no further sorting is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.columns import evaluate_once
from monthcast.functions.measures import array_sum
from monthcast.operators.series import pack_series

COMPONENTS = ("trend", "seasonal", "residual")

# Variances and standard deviations below these tolerances are treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-9
_STDDEV_TOLERANCE = 1e-6


def decompose(df: DataFrame, keys: Sequence[str], period: int) -> DataFrame:
    """Decompose dated rows into gap-filled, long-format series whose ``COMPONENTS`` sum to ``qty``.

    The trend is a centred moving average over one period. Trend and residual are null within half
    a period of either end. All components are null for series shorter than two periods.
    """
    renames = {f"{name}_{period}": name for name in COMPONENTS}
    return decompose_by_periods(df, keys, [period]).withColumnsRenamed(renames)


def decompose_by_periods(
    df: DataFrame, keys: Sequence[str], periods: Sequence[int]
) -> DataFrame:
    """Decompose at several periods, with suffixed columns such as ``trend_7`` and ``trend_30``."""
    if min(periods) < 2:
        raise ValueError(
            f"a season needs a period of at least 2 days, got {min(periods)}"
        )
    series_df = pack_series(df, keys).withColumn(
        "total", evaluate_once(array_sum("values"))
    )
    for period in periods:
        series_df = series_df.withColumn(
            f"means_{period}", F.expr(_phase_means_sql(period))
        )
        series_df = series_df.withColumn(
            f"centre_{period}", array_sum(f"means_{period}") / period
        )
    daily_df = series_df.selectExpr("*", "posexplode(values) AS (day, qty)")
    for period in periods:
        daily_df = _with_components(daily_df, period)
    component_cols = (f"{name}_{period}" for period in periods for name in COMPONENTS)
    sale_date = F.date_add("first_date", "day").alias("sale_date")
    return daily_df.select(*keys, sale_date, "qty", *component_cols)


def _with_components(daily_df: DataFrame, period: int) -> DataFrame:
    """Add one period's components to daily rows that hold their series' ``values`` and phase means.

    An even period has no middle day, so its window is one day longer with half-weighted endpoints.
    """
    half = period // 2
    first, *inner, last = (
        f"get(nearby, {position})" for position in range(2 * half + 1)
    )
    endpoints = f"({first} + {last}) / {2 - period % 2}"
    has_window_start = f"means_{period} IS NOT NULL AND day >= {half}"
    window_values = (
        f"if({has_window_start}, slice(values, day - {half - 1}, {2 * half + 1}), NULL)"
    )
    return daily_df.withColumn("nearby", F.expr(window_values)).selectExpr(
        "*",
        f"({' + '.join([endpoints, *inner])}) / {period} AS trend_{period}",
        f"means_{period}[pmod(day - {half}, {period})] - centre_{period} AS seasonal_{period}",
        f"qty - trend_{period} - seasonal_{period} AS residual_{period}",
    )


def _phase_means_sql(period: int) -> str:
    """Build SQL for the mean of ``qty - trend`` per phase, starting at the first day with a trend.

    The moving-average windows of one phase are contiguous, so their averages sum to the series'
    ``total``, minus the uncovered head and tail, divided by ``period``. No individual moving
    average needs to be computed here.
    """
    half, overlap = period // 2, 1 - period % 2
    n_windows = f"int((size(values) - {overlap} - begin) DIV {period})"
    end = f"(begin + {n_windows} * {period})"
    phase_indices = f"sequence(begin + {half}, {end} - 1, {period})"
    phase_sum = f"aggregate({phase_indices}, 0D, (so_far, day) -> so_far + values[day])"
    uncovered_values = (
        f"concat(slice(values, 1, begin), slice(values, {end} + 1, {period}))"
    )
    covered_sum = f"aggregate({uncovered_values}, total, (rest, qty) -> rest - qty)"
    if overlap:
        covered_sum += f" + (values[{end}] - values[begin]) / 2"
    mean = f"({phase_sum} - ({covered_sum}) / {period}) / {n_windows}"
    means = f"transform(sequence(0, {period - 1}), begin -> {mean})"
    return f"if(size(values) < {2 * period}, NULL, {means})"


def seasonal_strength(
    df: DataFrame, keys: Sequence[str], periods: Sequence[int]
) -> DataFrame:
    """Return the fraction of detrended variance explained by seasonality, per series and period."""

    def aggregate_variances(period: int) -> Column:
        residual = F.col(f"residual_{period}")
        return F.struct(
            F.lit(period).alias("period_days"),
            F.count(residual).cast("int").alias("n_days"),
            F.var_pop(residual).alias("residual_variance"),
            F.var_pop(F.col(f"seasonal_{period}") + residual).alias(
                "detrended_variance"
            ),
        )

    detrended_variance = F.col("detrended_variance")
    strength = F.greatest(
        1 - F.try_divide("residual_variance", detrended_variance), F.lit(0.0)
    )
    return (
        decompose_by_periods(df, keys, periods)
        .groupBy(*keys)
        .agg(F.array(*map(aggregate_variances, periods)).alias("periods"))
        .select(*keys, F.inline_outer("periods"))
        .filter(F.col("n_days") > 0)
        .withColumn(
            "strength", F.when(detrended_variance >= _VARIANCE_TOLERANCE, strength)
        )
    )


def residual_outliers(
    components_df: DataFrame, keys: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Return the days whose absolute residual z-score within their series exceeds ``threshold``.

    Scores are compared at six decimals, so floating-point noise can't push one over the threshold.
    """
    series_window = Window.partitionBy(*keys)
    stddev = F.stddev_pop("residual").over(series_window)
    z_score = F.try_divide(
        F.col("residual") - F.avg("residual").over(series_window), stddev
    )
    return (
        components_df.withColumn("score", F.when(stddev >= _STDDEV_TOLERANCE, z_score))
        .filter(F.round(F.abs("score"), 6) > threshold)
        .withColumn("expected_qty", F.col("trend") + F.col("seasonal"))
        .select(*keys, "sale_date", "qty", "expected_qty", "score")
    )
