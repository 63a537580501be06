"""Standardisation of source system rows: category cleaning and date parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.columns import evaluate_once
from monthcast.functions.dates import null_if_too_long_for_date, parse_day_first
from monthcast.functions.text import clean_category

# Columns for which the source system ignores case and trailing spaces.
CATEGORY_COLUMNS = (
    "indicator",
    "detail",
    "product",
    "unit",
    "mgmt_group",
    "territory",
    "municipality",
    "channel",
    "sale_type",
    "speed",
    "segmentation",
    "cell_class",
    "management",
    "final_channel",
    "regional_code",
)
# Metadata key that marks a column as already cleaned or parsed.
_PREPARED_METADATA_KEY = "monthcast.prepared"


def mark_prepared(facts_df: DataFrame) -> DataFrame:
    """Mark stored output of ``prepare_facts`` so that cleaning and parsing are not repeated.

    Category and date filters then reference plain columns and can be pushed down to Parquet.
    """
    return facts_df.select(
        *(
            F.col(x).alias(x, metadata={_PREPARED_METADATA_KEY: True})
            for x in facts_df.columns
        )
    )


def _prepared_columns(df: DataFrame) -> set[str]:
    return {
        field.name for field in df.schema if _PREPARED_METADATA_KEY in field.metadata
    }


def clean_categories(df: DataFrame) -> DataFrame:
    """Clean the category columns present in ``df``. Unused ones are pruned and cost nothing."""
    raw_cols = set(CATEGORY_COLUMNS) - _prepared_columns(df)
    return df.withColumns(
        {name: clean_category(name) for name in df.columns if name in raw_cols}
    )


def with_sale_date(facts_df: DataFrame) -> DataFrame:
    """Add ``sale_date``, parsed from ``date_text``. Unparseable dates become null."""
    if "sale_date" in _prepared_columns(facts_df):
        return facts_df
    return facts_df.withColumn("sale_date", evaluate_once(parse_day_first("date_text")))


def prepare_facts(facts_df: DataFrame) -> DataFrame:
    """Clean the category columns of raw facts and add ``sale_date``."""
    return with_sale_date(clean_categories(facts_df))


def sum_by_sale_date(
    facts_df: DataFrame, keys: Sequence[str], also_by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``qty`` by parsed ``sale_date`` and all keys, keeping null keys and unparseable dates.

    Date parsing is the most expensive step per row, so facts are pre-aggregated and parsed once per
    date string and key. Timestamps and free text in place of a date share one group. The sums are
    then repartitioned by ``keys`` alone, so downstream per-series work needs no further shuffle.
    """
    date_text = null_if_too_long_for_date(F.col("date_text")).alias("date_text")
    date_key = "sale_date" if "sale_date" in _prepared_columns(facts_df) else date_text
    preaggregated_df = facts_df.groupBy(date_key, *also_by, *keys).agg(
        F.sum("qty").alias("qty")
    )
    parsed_df = with_sale_date(preaggregated_df).repartition(*keys)
    return parsed_df.groupBy("sale_date", *also_by, *keys).agg(
        F.sum("qty").alias("qty")
    )
