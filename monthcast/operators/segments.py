"""Management group assignment, forecast segment selection, and slicing across segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.codes import SEGMENT
from monthcast.functions.measures import sum_or_zero
from monthcast.functions.rules import management_group
from monthcast.functions.text import clean_category
from monthcast.operators.cleaning import clean_categories
from monthcast.operators.joins import broadcast_if_small


def assign_management_group(
    facts_df: DataFrame, channel_map_df: DataFrame, region_map_df: DataFrame
) -> DataFrame:
    """Clean raw batch or streaming facts and assign a ``mgmt_group`` to each.

    Unmatched facts are kept. Duplicate lookup keys fan out the matching facts, as they do in the
    source database; ``plans.audits.lookup_audit`` finds such keys.
    """
    channels_df = clean_categories(
        channel_map_df.select("channel", "management", "final_channel")
    )
    regions_df = clean_categories(region_map_df.select("territory", "regional_code"))
    mgmt_group = management_group(
        F.col("management"), F.col("final_channel"), F.col("regional_code")
    )
    return (
        clean_categories(facts_df)
        .join(broadcast_if_small(channels_df), "channel", "left")
        .join(broadcast_if_small(regions_df), "territory", "left")
        .select(*facts_df.columns, mgmt_group.alias("mgmt_group"))
    )


def distinct_segments(grid_df: DataFrame) -> DataFrame:
    """Return the grid's segments, cleaned and deduplicated."""
    return clean_categories(grid_df.select(*SEGMENT)).distinct()


def complete_grid(grid_df: DataFrame) -> DataFrame:
    """Return every combination of the products, units and groups in the grid.

    The grid is a small, hand-written config, so its three lists of values fit in one row.
    """
    value_sets = (F.collect_set(clean_category(key)).alias(key) for key in SEGMENT)
    combinations_df = grid_df.agg(*value_sets)
    for key in SEGMENT:
        combinations_df = combinations_df.withColumn(key, F.explode(key))
    return combinations_df


def restrict_to_grid(df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Filter cleaned rows to the segments in the grid."""
    segments_df = broadcast_if_small(clean_categories(grid_df.select(*SEGMENT)))
    return df.join(segments_df, list(SEGMENT), "left_semi")


def slice_history(history_df: DataFrame, **filters: str | None) -> DataFrame:
    """Filter cleaned rows to those matching the given value in each named column.

    ``None`` applies no filter to that column, so nulls are kept too.
    """
    for key, value in filters.items():
        if value is not None:
            history_df = history_df.filter(F.col(key) == clean_category(F.lit(value)))
    return history_df


def aggregate_all_slices(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute daily totals for every grouping set of ``keys``, with rolled-up keys set to null.

    A row with a null key contributes only to the slices that roll up that key.
    """
    daily_df = history_df.groupBy("sale_date", *keys).agg(
        sum_or_zero("qty").alias("qty")
    )
    return (
        expand_cube_keys(daily_df, keys)
        .groupBy(*keys, "sale_date")
        .agg(sum_or_zero("qty").alias("qty"))
    )


def expand_cube_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replicate each row once per cube slice it belongs to, with rolled-up keys set to null."""
    for key in keys:
        df = df.withColumn(
            key, F.explode(F.array_distinct(F.array(F.col(key), F.lit(None))))
        )
    return df
