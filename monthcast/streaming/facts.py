"""Streaming jobs that update tables incrementally from the sales facts.

Each job pre-aggregates a batch before the shuffle, so its state is unaffected by hot keys or fact
volume. Only low-cardinality aggregates are kept in the state store; the municipal series history
grows with the number of series, so it is stored in files.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.codes import MUNICIPAL_SERIES
from monthcast.functions.dates import hour_start
from monthcast.functions.measures import sum_or_zero
from monthcast.functions.rules import booked_in
from monthcast.operators import smoothing
from monthcast.operators.cleaning import clean_categories, prepare_facts, with_sale_date
from monthcast.operators.joins import broadcast_if_small, get_latest_per_key
from monthcast.operators.series import daily_totals, pack_series
from monthcast.operators.smoothing import Search, Weights
from monthcast.plans import dashboard
from monthcast.plans.arrivals import days_late
from monthcast.plans.outlook import BRANCH_PRODUCT_KEYS, branch_rows, published_outlook
from monthcast.plans.sales import (
    SEGMENT_DAY_KEYS,
    municipal_sales,
    attributed_acquisitions,
)
from monthcast.sources.editions import current_edition, publish_snapshot
from monthcast.sources.tables import empty_table, replace_table
from monthcast.streaming.history import BatchHistory
from monthcast.streaming.job import StreamJob, table_path

LATE_AFTER_DAYS = 2
_SUMMARY_PARTITIONS = 4


def month_actuals(
    facts: DataFrame,
    channel_map: DataFrame,
    region_map: DataFrame,
    month: str,
    folder: str,
) -> StreamJob:
    """Build a job that aggregates daily sales and net sales per segment for one booking month."""
    acquisitions = attributed_acquisitions(facts, channel_map, region_map).filter(
        booked_in(month)
    )
    totals = (
        with_sale_date(acquisitions)
        .groupBy(*SEGMENT_DAY_KEYS)
        .agg(F.sum("qty").alias("qty"))
    )
    return _build_summary_job(totals, folder)


def dashboard_totals(facts: DataFrame, folder: str) -> StreamJob:
    """Build a job that aggregates the dashboard's bar chart data for all months.

    A late-arriving fact also updates the overall total for its day.
    """
    bar_totals = (
        prepare_facts(facts)
        .filter(dashboard.is_charted())
        .groupBy(*dashboard.BAR_KEYS)
        .agg(
            sum_or_zero("qty").alias("qty"), F.max("loaded_at").alias("last_loaded_at")
        )
    )

    def with_totals(batch_df: DataFrame) -> DataFrame:
        feed_df = dashboard.with_day_total(batch_df)
        return feed_df.select(*dashboard.BAR_KEYS, "qty", "day_total", "last_loaded_at")

    return _build_summary_job(bar_totals, folder, with_totals)


def branch_attainment(
    facts: DataFrame, branch_outlook: DataFrame, month: str, folder: str
) -> StreamJob:
    """Build a job that tracks each branch's sales as a fraction of its latest published outlook.

    The outlook is aggregated and materialized once, when the job is built, rather than per batch.
    """
    targets = replace_table(
        published_outlook(branch_outlook, month), f"{folder}/targets"
    )

    def with_attainment(batch_df: DataFrame) -> DataFrame:
        joined_df = batch_df.join(
            broadcast_if_small(targets), list(BRANCH_PRODUCT_KEYS), "left"
        )
        return joined_df.withColumn(
            "attainment", F.try_divide("actual_qty", "outlook_qty")
        )

    actuals = (
        branch_rows(facts, month)
        .groupBy(*BRANCH_PRODUCT_KEYS)
        .agg(sum_or_zero("qty").alias("actual_qty"))
    )
    return _build_summary_job(actuals, folder, with_attainment)


def load_monitor(facts: DataFrame, channel_map: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks hourly counts of loaded, invalid, late and unmapped rows."""
    mapped_channels = clean_categories(
        channel_map.select("channel", F.lit(True).alias("is_mapped"))
    )
    counts = (
        prepare_facts(facts)
        .join(broadcast_if_small(mapped_channels.distinct()), "channel", "left")
        .groupBy(hour_start(F.col("loaded_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("sale_date").isNull()).alias("n_bad_date"),
            F.count_if(F.col("qty").isNull()).alias("n_no_qty"),
            F.count_if(days_late() >= LATE_AFTER_DAYS).alias("n_late"),
            F.count_if(F.col("is_mapped").isNull()).alias("n_unmapped"),
        )
    )
    return _build_summary_job(counts, folder)


def _build_summary_job(
    totals: DataFrame,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that publishes a snapshot of ``totals`` after each batch.

    Intended for aggregates whose key cardinality does not grow with the volume of facts.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_snapshot(transform(batch_df), table_path(folder))

    schema = transform(_create_empty_batch(totals)).schema
    return StreamJob(
        totals,
        "complete",
        write_batch,
        current_edition,
        folder,
        schema,
        _SUMMARY_PARTITIONS,
    )


def forecast_refresh(
    facts: DataFrame,
    folder: str,
    history_start: date,
    method: Weights | Search,
    horizon: int = 7,
    compact_every: int = 32,
) -> StreamJob:
    """Build a job that refreshes the forecast for each municipality and product.

    Each batch appends its daily totals, reads the history of only the affected series, and appends
    their new forecasts. Late-arriving facts correct the history. Compaction runs afterwards and
    does not refit models. ``compact_every`` and ``horizon`` must not change for an existing folder.
    """
    keys = list(MUNICIPAL_SERIES)

    def compute_forecasts(history_df: DataFrame) -> DataFrame:
        forecast_df = smoothing.forecast(
            smoothing.fit_models(pack_series(history_df, keys), method), horizon
        )
        return forecast_df.select(
            *keys, "horizon", "sale_date", "n_obs", "forecast_qty"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_history = BatchHistory(
            batch_df.sparkSession, f"{folder}/history", keys, compact_every
        )
        forecast_history = BatchHistory(
            batch_df.sparkSession, table_path(folder), keys, compact_every
        )
        batch_totals = sales_history.record(daily_totals(batch_df, keys), batch_id)
        forecasts = compute_forecasts(sales_history.read(keys_of=batch_totals))
        forecast_history.record(
            forecasts.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )
        sales_history.compact_if_due(lambda df: daily_totals(df, keys))
        forecast_history.compact_if_due(_get_latest_forecasts)

    sales = municipal_sales(facts, history_start).select(*keys, "sale_date", "qty")
    schema = compute_forecasts(_create_empty_batch(sales)).schema
    return StreamJob(sales, "append", write_batch, current_forecasts, folder, schema)


def current_forecasts(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the ``forecast_refresh`` output, with the ``batch_id`` that last fitted each series."""
    versions = BatchHistory(spark, path, MUNICIPAL_SERIES).read()
    return None if versions is None else _get_latest_forecasts(versions)


def _get_latest_forecasts(versions: DataFrame) -> DataFrame:
    return get_latest_per_key(versions, [*MUNICIPAL_SERIES, "horizon"], "batch_id")


def _create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Create an empty batch with the stream's schema, used to derive output schemas."""
    return empty_table(stream_df.sparkSession, stream_df.schema)
