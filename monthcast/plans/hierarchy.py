"""Hierarchical forecasts by municipality, by product, by both, and for the company total."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.codes import MUNICIPAL_SERIES
from monthcast.functions.columns import evaluate_once
from monthcast.functions.measures import zero_if_null
from monthcast.operators import smoothing
from monthcast.operators.segments import aggregate_all_slices, expand_cube_keys
from monthcast.operators.series import daily_totals, pack_series
from monthcast.operators.smoothing import Search, Weights
from monthcast.periods import RunCalendar


def base_forecasts(
    sales: DataFrame, run_date: date, method: Weights | Search = Search.GRID
) -> DataFrame:
    """Forecast ``base_qty`` to month end independently for each node of ``municipal_sales``.

    A null municipality or product marks a rollup over that dimension. Every series ends on the last
    closed day. Series too short to fit are forecast as 0, so their nodes stay in the hierarchy.
    """
    calendar = RunCalendar(run_date)
    closed_day = F.lit(calendar.last_closed_day)
    horizons = range(1, calendar.days_remaining + 1)
    series = node_series(sales, closed_day)
    forecast = smoothing.point_forecast(F.struct(*smoothing.STATE), F.col("horizon"))
    return (
        smoothing.fit_models(series, method)
        .withColumn("horizon", F.explode(F.lit(list(horizons)).cast("array<int>")))
        .withColumns(
            {
                "sale_date": F.date_add(closed_day, "horizon"),
                "base_qty": zero_if_null(forecast),
            }
        )
        .select(*MUNICIPAL_SERIES, "sale_date", "base_qty")
    )


def node_series(sales: DataFrame, end_date: Column) -> DataFrame:
    """Build the packed series of every leaf and rollup node, truncated or padded to ``end_date``.

    Pre-aggregation limits a municipality to one row per product and day, whatever its fact count.
    One shuffle of those rows serves its leaves and its total, and is reused for the overall totals.
    """
    # The row count doubles after this shuffle, so AQE must not coalesce its partitions by size.
    n_partitions = _shuffle_partitions(sales.sparkSession)
    leaf_totals = daily_totals(sales, MUNICIPAL_SERIES).repartition(
        n_partitions, "municipality"
    )
    with_rollups = expand_cube_keys(leaf_totals, ["product"])
    municipal_series = pack_series(
        with_rollups, ["municipality"], end_date, keep=["product"]
    )
    overall_series = pack_series(
        aggregate_all_slices(leaf_totals, ["product"]), ["product"], end_date
    )
    # Sales with a null municipality count only in the overall totals. Pushing this filter down to
    # the scan would stop the two sides of the union from sharing it.
    return (
        municipal_series.withColumn(
            "municipality", evaluate_once(F.col("municipality"))
        )
        .filter(F.col("municipality").isNotNull())
        .unionByName(overall_series, allowMissingColumns=True)
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
