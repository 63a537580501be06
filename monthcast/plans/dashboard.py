"""Chart-ready tables for the daily quantity dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.codes import GROSS, NET_SALES, SALES
from monthcast.functions.labels import compact_label, thousands_label
from monthcast.functions.measures import zero_if_null, sum_or_zero
from monthcast.functions.rules import booked_in, all_not_null, has_indicator
from monthcast.operators.cleaning import clean_categories, sum_by_sale_date

BAR_KEYS = ("indicator", "sale_date", "product")
EXTRACT_KEYS = (
    "sale_type",
    "product",
    "indicator",
    "detail",
    "date_text",
    "speed",
    "year_month",
    "unit",
    "segmentation",
    "cell_class",
)


def dashboard_extract(facts: DataFrame, month: str) -> DataFrame:
    """Aggregate one booking month by its dimensions, keeping the raw date strings."""
    month_facts = clean_categories(facts).filter(booked_in(month))
    return month_facts.groupBy(*EXTRACT_KEYS).agg(F.sum("qty").alias("qty"))


def is_charted() -> Column:
    """Match rows with a charted indicator and a non-null sale date and product."""
    return has_indicator(SALES, NET_SALES, GROSS) & all_not_null("sale_date", "product")


def with_day_total(bars: DataFrame) -> DataFrame:
    """Add ``day_total``, the quantity summed across products per indicator and day."""
    day_window = Window.partitionBy("indicator", "sale_date")
    return bars.withColumn("day_total", F.sum("qty").over(day_window))


def dashboard_feed(facts: DataFrame, month: str) -> DataFrame:
    """Aggregate one booking month by indicator, day and product, adding daily totals and labels."""
    month_facts = clean_categories(facts).filter(booked_in(month))
    bars = sum_by_sale_date(month_facts, ["indicator", "product"]).filter(is_charted())
    return with_day_total(
        bars.select(*BAR_KEYS, zero_if_null("qty").alias("qty"))
    ).withColumns(
        {
            "qty_label": compact_label(F.col("qty")),
            "total_label": thousands_label(F.col("day_total")),
        }
    )


def labelled_municipal_totals(facts: DataFrame) -> DataFrame:
    """Sum quantity by booking month, indicator and municipality, with thousands and compact labels."""
    return (
        clean_categories(facts)
        .groupBy("year_month", "indicator", "municipality")
        .agg(sum_or_zero("qty").alias("qty"))
        .withColumns(
            {
                "thousands_label": thousands_label(F.col("qty")),
                "compact_label": compact_label(F.col("qty")),
            }
        )
    )
