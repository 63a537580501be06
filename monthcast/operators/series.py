"""Time series operations on DataFrames, processing all series in a single job.

There are two formats. The *long* format has one row per key and day, with ``sale_date`` and
``qty``. The *packed* format has one row per key, with ``first_date`` and a ``values`` array.

Rows are aggregated per day before they are collected by key, so the size of a series depends on
its date range rather than its number of facts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.columns import evaluate_once
from monthcast.functions.measures import array_sum, sum_or_zero
from monthcast.functions.rules import all_not_null


def daily_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``qty`` per key and day, dropping null dates and treating null quantities as 0."""
    dated_df = df.filter(all_not_null("sale_date"))
    return dated_df.groupBy(*keys, "sale_date").agg(sum_or_zero("qty").alias("qty"))


def resample_daily(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resample to long daily series, zero-filling gaps between each key's first and last date."""
    return _fill_gaps(daily_totals(df, keys), keys, "sale_date", F.datediff, F.date_add)


def resample_monthly(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resample to zero-filled calendar month totals, with ``n_days_seen`` counting days with data.

    Each month's days are tracked in a bitmask, so only monthly aggregates are shuffled.
    """
    day_bitmask = F.bit_or(F.expr("shiftleft(1L, dayofmonth(sale_date))"))
    monthly_df = (
        df.filter(all_not_null("sale_date"))
        .groupBy(*keys, F.trunc("sale_date", "month").alias("month_start"))
        .agg(
            sum_or_zero("qty").alias("qty"),
            F.bit_count(day_bitmask).alias("n_days_seen"),
        )
    )
    return _fill_gaps(monthly_df, keys, "month_start", F.months_between, F.add_months)


def _fill_gaps(
    sparse_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    diff_fn: Callable[[Column, Column], Column],
    add_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Zero-fill gaps by exploding each row up to the next one, which avoids a calendar join."""
    next_time = F.lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col))
    offset = F.col("offset")
    measures = [name for name in sparse_df.columns if name not in (*keys, time_col)]
    return (
        sparse_df.withColumn("steps", diff_fn(next_time, F.col(time_col)).cast("int"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.coalesce("steps", F.lit(1)) - 1))
        )
        .select(
            *keys,
            add_fn(F.col(time_col), offset).alias(time_col),
            *(
                F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def pack_series(
    df: DataFrame,
    keys: Sequence[str],
    through: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build packed, zero-filled series from dated rows of any grain.

    Each series ends on its own last date, unless ``through`` gives a date to truncate or pad it to.
    That date may depend on the keys. ``keep`` lists extra columns that are constant per series.
    """
    if through is not None:
        df = df.filter(F.col("sale_date") <= through)
    last_day = F.max("sale_date") if through is None else through
    gap_sql = "datediff(coalesce(get(days, i + 1).sale_date, last_day + 1), day.sale_date) - 1"
    padded_sql = f"transform(days, (day, i) -> concat(array(day.qty), array_repeat(0D, {gap_sql})))"
    return (
        daily_totals(df, [*keys, *keep])
        .repartition(*keys)
        .groupBy(*keys, *keep)
        .agg(
            F.sort_array(F.collect_list(F.struct("sale_date", "qty"))).alias("days"),
            F.min("sale_date").alias("first_date"),
            last_day.alias("last_day"),
        )
        .withColumn("values", evaluate_once(F.flatten(F.expr(padded_sql))))
        .select(*keys, *keep, "first_date", "values")
    )


def unpack_series(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert packed series to long format."""
    daily_df = series_df.select(
        *keys, "first_date", F.posexplode("values").alias("offset", "qty")
    )
    return daily_df.select(
        *keys, F.date_add("first_date", "offset").alias("sale_date"), "qty"
    )


def total_since(start_date: Column) -> Column:
    """Sum the values of a packed series on or after ``start_date``."""
    start_offset = F.greatest(F.datediff(start_date, "first_date"), F.lit(0))
    return array_sum(F.slice("values", start_offset + 1, F.size("values")))


def hold_out(series_df: DataFrame, cutoff: date) -> DataFrame:
    """Split packed series into ``values`` before the cutoff and ``held_out`` on or after it."""
    n_train = F.greatest(F.datediff(F.lit(cutoff), "first_date"), F.lit(0))
    return series_df.withColumns(
        {
            "values": F.slice("values", 1, n_train),
            "held_out": F.slice("values", n_train + 1, F.size("values")),
        }
    )


def held_out_days(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the holdout set produced by ``hold_out`` in long format."""
    holdout_cols = {
        "first_date": F.date_add("first_date", F.size("values")),
        "values": F.col("held_out"),
    }
    return unpack_series(series_df.withColumns(holdout_cols), keys)


def split_at_date(series_df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split long series into rows strictly before the cutoff and rows on or after it."""
    is_train = F.col("sale_date") < cutoff
    return series_df.filter(is_train), series_df.filter(~is_train)


def describe_split(
    series_df: DataFrame, keys: Sequence[str], cutoff: date
) -> DataFrame:
    """Summarize each long series' date range, cutoff position, and train/test sizes and totals.

    The position is zero-based, and null if the cutoff lies outside the series.
    """
    is_train = F.col("sale_date") < cutoff
    start = F.min("sale_date")
    end = F.max("sale_date")
    position = F.when(
        F.lit(cutoff).between(start, end), F.datediff(F.lit(cutoff), start)
    )
    return series_df.groupBy(*keys).agg(
        start.alias("first_date"),
        end.alias("last_date"),
        position.alias("cutoff_position"),
        F.count_if(is_train).cast("int").alias("n_train"),
        F.count_if(~is_train).cast("int").alias("n_test"),
        sum_or_zero(F.when(is_train, F.col("qty"))).alias("train_qty"),
        sum_or_zero(F.when(~is_train, F.col("qty"))).alias("test_qty"),
    )


def head_and_tail(
    series_df: DataFrame, keys: Sequence[str], n_days: int = 5
) -> DataFrame:
    """Return the first and last days of packed series, with ``ordinal`` counted from each end."""
    ordinal = F.col("ordinal")
    offset = F.when(F.col("side") == "head", ordinal - 1).otherwise(
        F.size("values") - ordinal
    )
    ordinals = F.sequence(F.lit(1), F.least(F.size("values"), F.lit(n_days)), F.lit(1))
    return (
        series_df.withColumn("side", F.explode(F.lit(["head", "tail"])))
        .withColumn("ordinal", F.explode(ordinals))
        .select(
            *keys,
            "side",
            "ordinal",
            F.date_add("first_date", offset).alias("sale_date"),
            F.get("values", offset).alias("qty"),
        )
    )
