"""Variance analysis of the current month against the previous month and an earlier outlook."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.codes import GROSS, NET_SALES, SALES, SEGMENT
from monthcast.functions.measures import sum_or_zero
from monthcast.functions.rules import all_not_null, has_indicator
from monthcast.operators.cleaning import prepare_facts
from monthcast.operators.joins import union_with_label
from monthcast.periods import RunCalendar, days_of_month, month_of, months_before

ATTRIBUTES = (
    "sale_type",
    "speed",
    "segmentation",
    "cell_class",
    "unit",
    "territory",
    "municipality",
)
# Totals this close to zero are floating-point residue from offsetting corrections.
_ZERO_TOLERANCE = 1e-6


def pace_contributions(
    facts: DataFrame, run_date: date, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compare the month's closed days with the same days of the previous month, per attribute value.

    ``contribution`` is a value's change as a share of the previous period's total for its indicator
    and product, so the contributions within each attribute sum to that total's growth rate.
    """
    closed_day = RunCalendar(run_date).last_closed_day
    previous_days = days_of_month(month_of(months_before(closed_day, 1)))[
        : closed_day.day
    ]
    is_previous = F.col("sale_date").between(previous_days[0], previous_days[-1])
    is_current = F.col("sale_date").between(closed_day.replace(day=1), closed_day)
    keys = ["indicator", "product"]
    baseline = F.sum("previous_qty").over(Window.partitionBy(*keys, "attribute"))
    return (
        prepare_facts(facts.filter(all_not_null("product")))
        .filter(has_indicator(SALES, NET_SALES, GROSS) & (is_previous | is_current))
        .unpivot(
            [*keys, "sale_date", "qty"],
            list(attributes),
            "attribute",
            "attribute_value",
        )
        .groupBy(*keys, "attribute", "attribute_value")
        .agg(
            _sum_qty_where(is_previous).alias("previous_qty"),
            _sum_qty_where(is_current).alias("current_qty"),
        )
        .withColumn("change_qty", F.col("current_qty") - F.col("previous_qty"))
        .withColumn(
            "contribution",
            F.when(F.abs(baseline) > _ZERO_TOLERANCE, F.col("change_qty") / baseline),
        )
    )


def outlook_bridge(
    old: DataFrame, new: DataFrame, old_run_date: date, new_run_date: date
) -> DataFrame:
    """Decompose each segment's change between two ``aligned_projection`` results into three parts.

    ``late_qty`` covers days closed in both runs, ``surprise_qty`` days forecast only by the old
    run, and ``reforecast_qty`` days forecast by both.
    """
    is_new = F.col("run") == "new"
    day = F.col("sale_date")

    def sum_delta(in_period: Column) -> Column:
        return _sum_qty_where(in_period & is_new) - _sum_qty_where(in_period & ~is_new)

    return (
        union_with_label("run", old=old, new=new)
        .groupBy(*SEGMENT)
        .agg(
            _sum_qty_where(~is_new).alias("old_qty"),
            sum_delta(day < old_run_date).alias("late_qty"),
            sum_delta((day >= old_run_date) & (day < new_run_date)).alias(
                "surprise_qty"
            ),
            sum_delta(day >= new_run_date).alias("reforecast_qty"),
            _sum_qty_where(is_new).alias("new_qty"),
        )
    )


def _sum_qty_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("qty")))
