"""Sales at the grains used for forecasting: per segment and per municipality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.codes import GROSS, MUNICIPAL_SERIES, NET_SALES, SALES, SEGMENT
from monthcast.functions.measures import indicator_sum
from monthcast.functions.rules import (
    booked_between,
    booked_in,
    all_not_null,
    has_indicator,
    is_acquisition,
)
from monthcast.operators.cleaning import (
    clean_categories,
    prepare_facts,
    sum_by_sale_date,
    with_sale_date,
)
from monthcast.operators.segments import assign_management_group, slice_history

SEGMENT_DAY_KEYS = ("sale_date", "indicator", *SEGMENT)
STUDY_KEYS = (
    "sale_date",
    "product",
    "indicator",
    "unit",
    "territory",
    "municipality",
    "channel",
)


def attributed_acquisitions(
    facts: DataFrame, channel_map: DataFrame, region_map: DataFrame
) -> DataFrame:
    """Return cleaned acquisition facts for sales and net sales, with their management group."""
    attributed_facts = assign_management_group(facts, channel_map, region_map)
    return attributed_facts.filter(is_acquisition() & has_indicator(SALES, NET_SALES))


def segment_sales(
    facts: DataFrame, channel_map: DataFrame, region_map: DataFrame
) -> DataFrame:
    """Aggregate acquisition sales and net sales by booking month, day, indicator and segment.

    Actuals, training history and deflators all derive from this rollup, so a job that materializes
    it scans the facts once. Used lazily, month and indicator filters are still pushed to the scan.
    """
    acquisitions = attributed_acquisitions(facts, channel_map, region_map)
    return sum_by_sale_date(acquisitions, SEGMENT, also_by=["year_month", "indicator"])


def month_actuals(sales: DataFrame, month: str, indicator: str = SALES) -> DataFrame:
    """Filter ``segment_sales`` to one booking month, keeping null and out-of-month sale dates."""
    return sales.filter(booked_in(month) & has_indicator(indicator)).select(
        *SEGMENT_DAY_KEYS, "qty"
    )


def training_base(sales: DataFrame) -> DataFrame:
    """Aggregate ``segment_sales`` to daily sales per segment across all booking months."""
    return (
        sales.filter(has_indicator(SALES))
        .groupBy(*SEGMENT_DAY_KEYS)
        .agg(F.sum("qty").alias("qty"))
    )


def history_since(history: DataFrame, start_date: date) -> DataFrame:
    """Return cleaned history rows dated on or after ``start_date``, with no upper bound."""
    return clean_categories(history).filter(F.col("sale_date") >= start_date)


def training_history(history: DataFrame, start_date: date) -> DataFrame:
    """Aggregate the history since ``start_date`` by day, indicator and segment."""
    return (
        history_since(history, start_date)
        .groupBy(*SEGMENT_DAY_KEYS)
        .agg(F.sum("qty").alias("qty"))
    )


def municipal_acquisitions(
    facts: DataFrame, start_date: date, indicator: str | None = None
) -> DataFrame:
    """Return cleaned acquisitions since a date with non-null municipality, product and indicator."""
    # Filter nulls before cleaning so the predicate is pushed down and no column is cleaned twice.
    cleaned_facts = prepare_facts(
        facts.filter(all_not_null(*MUNICIPAL_SERIES, "indicator"))
    )
    filtered_facts = slice_history(cleaned_facts, indicator=indicator)
    return filtered_facts.filter(is_acquisition() & (F.col("sale_date") >= start_date))


def municipal_sales(facts: DataFrame, start_date: date) -> DataFrame:
    """Return the sales rows of ``municipal_acquisitions``, the input to the municipal series."""
    return municipal_acquisitions(facts, start_date, SALES)


def study_facts(facts: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Return cleaned acquisition facts for a range of booking months."""
    return clean_categories(facts).filter(
        booked_between(first_month, last_month) & is_acquisition()
    )


def study_extract(facts: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Aggregate ``study_facts`` by day, product, indicator, location and channel.

    There are nearly as many groups as facts, so compute a large extract in ``sizing.small_tasks``.
    """
    dated_facts = with_sale_date(study_facts(facts, first_month, last_month))
    return _sum_by_indicator(dated_facts, STUDY_KEYS)


def _sum_by_indicator(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``qty`` by keys that include ``indicator``, pivoting indicators to reduce shuffle size.

    A sale is also booked as a net sale and a gross addition, and its string keys are much larger
    than its quantities. The three are therefore aggregated in one row and unpivoted after the
    shuffle. Any other indicator keeps its own row. The ``seen`` bitmask distinguishes an indicator
    with only null quantities from one with no rows.
    """
    indicator = F.col("indicator")
    slot = F.col("slot")
    indicator_to_slot = (
        F.when(indicator == NET_SALES, 1).when(indicator == GROSS, 2).otherwise(0)
    )
    slot_to_indicator = (
        F.when(slot == 1, NET_SALES).when(slot == 2, GROSS).otherwise(indicator)
    )
    sums = F.array(*(F.sum(F.when(slot == index, F.col("qty"))) for index in range(3)))
    return (
        df.withColumn("slot", indicator_to_slot)
        .withColumn("indicator", F.when(slot > 0, SALES).otherwise(indicator))
        .groupBy(*keys)
        .agg(sums.alias("sums"), F.bit_or(F.expr("shiftleft(1, slot)")).alias("seen"))
        .select(*keys, "seen", F.posexplode("sums").alias("slot", "qty"))
        .filter(F.bit_get("seen", "slot") == 1)
        .withColumn("indicator", slot_to_indicator)
        .select(*keys, "qty")
    )


def indicator_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum cleaned sales and net sales into separate columns; a missing indicator gives 0."""
    return (
        df.filter(has_indicator(SALES, NET_SALES))
        .groupBy(*keys)
        .agg(
            indicator_sum(SALES).alias("qty_vl"),
            indicator_sum(NET_SALES).alias("qty_vll"),
        )
    )
