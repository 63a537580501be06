"""Profile late-arriving facts and estimate their effect on the latest days of each series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.dates import calendar_columns
from monthcast.functions.measures import sum_or_zero
from monthcast.functions.rules import all_not_null
from monthcast.operators.cleaning import prepare_facts
from monthcast.periods import RunCalendar


def days_late() -> Column:
    """Return the lag in calendar days between a fact's sale date and its load date."""
    return F.datediff(F.to_date("loaded_at"), "sale_date")


def late_arrival_profile(
    facts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate a period's facts by indicator and arrival lag, with the cumulative share of rows."""
    indicator_window = Window.partitionBy("indicator")
    cumulative_rows = F.sum("n_rows").over(indicator_window.orderBy("lag_days"))
    return (
        _aggregate_arrivals(facts, ["indicator"])
        .filter(F.col("sale_date").between(start_date, end_date))
        .groupBy("indicator", days_late().alias("lag_days"))
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("qty").alias("qty"))
        .withColumn(
            "arrived_share", cumulative_rows / F.sum("n_rows").over(indicator_window)
        )
    )


def nowcast(
    facts: DataFrame, run_date: date, history_start: date, history_end: date
) -> DataFrame:
    """Estimate the final quantity of each closed day of the month, allowing for late-arriving facts.

    The days from ``history_start`` to ``history_end`` must be old enough to be fully loaded. They
    determine ``arrived_share``, the cumulative share of quantity loaded by each age, per indicator
    and product. ``expected_qty`` is the quantity known on the run date divided by that share, or
    just the known quantity if there is no positive share. Every closed day gets a row, with a
    ``known_qty`` of 0 until its first fact arrives.
    """
    calendar = RunCalendar(run_date)
    keys = ["indicator", "product"]
    if history_end >= calendar.month_start:
        raise ValueError(f"the complete days must end before {calendar.month_start}")
    is_complete = F.col("sale_date").between(history_start, history_end)
    is_current = F.col("sale_date").between(
        calendar.month_start, calendar.last_closed_day
    )
    age = F.when(is_current, F.datediff(F.lit(run_date), "sale_date")).otherwise(
        days_late()
    )
    key_window = Window.partitionBy(*keys)
    cumulative_qty = F.sum("complete_qty").over(key_window.orderBy("age_days"))
    share = F.col("arrived_share")
    n_closed_days = calendar.last_closed_day.day
    # Attach every closed day's age to one row per key, so missing days are filled with zeros.
    is_first_row = F.row_number().over(key_window.orderBy("own_age")) == 1
    closed_ages = F.lit(list(range(1, n_closed_days + 1))).cast("array<int>")
    ages = F.array_union(
        F.array("own_age"), F.when(is_first_row, closed_ages).otherwise(F.array())
    )
    is_observed = F.col("age_days") == F.col("own_age")
    return (
        _aggregate_arrivals(facts, keys)
        .filter((is_complete | is_current) & (F.col("loaded_at") <= run_date))
        .groupBy(*keys, age.alias("own_age"))
        .agg(
            sum_or_zero(F.when(is_complete, F.col("qty"))).alias("complete_qty"),
            sum_or_zero(F.when(is_current, F.col("qty"))).alias("known_qty"),
        )
        .withColumn("ages", ages)
        .withColumn("age_days", F.explode("ages"))
        .groupBy(*keys, "age_days")
        .agg(
            *(
                sum_or_zero(F.when(is_observed, F.col(c))).alias(c)
                for c in ("complete_qty", "known_qty")
            )
        )
        .withColumn(
            "arrived_share",
            F.try_divide(cumulative_qty, F.sum("complete_qty").over(key_window)),
        )
        .filter(F.col("age_days").between(1, n_closed_days))
        .select(
            *keys,
            F.date_sub(F.lit(run_date), "age_days").alias("sale_date"),
            "known_qty",
            share,
            (F.col("known_qty") / F.when(share > 0, share).otherwise(1.0)).alias(
                "expected_qty"
            ),
        )
    )


def _aggregate_arrivals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate facts by keys, raw sale date and load date, then clean them and parse the dates."""
    raw_totals = (
        facts.filter(all_not_null(*keys))
        .groupBy(*keys, "date_text", F.to_date("loaded_at").alias("loaded_at"))
        .agg(F.count("*").alias("n_rows"), sum_or_zero("qty").alias("qty"))
    )
    return prepare_facts(raw_totals)


def load_calendar(facts: DataFrame) -> DataFrame:
    """Return the fact count and run calendar columns for each load date."""
    by_load_date = facts.groupBy(F.to_date("loaded_at").alias("run_date"))
    load_counts = by_load_date.agg(F.count("*").alias("n_facts"))
    return load_counts.withColumns(calendar_columns(F.col("run_date")))
