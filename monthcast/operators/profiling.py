"""Single-pass column profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.columns import exact_column

# Sketches keep 2**14 entries, for a relative standard error of about 0.8%.
_SKETCH_BITS = 14


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column, with its position, data type, row count and null count."""
    return profile_from_counts(df.agg(*profile_counts(df)), df.dtypes)


def profile_counts(df: DataFrame) -> tuple[Column, Column]:
    """Return row and non-null count expressions that can be added to an existing aggregation."""
    non_null_counts = (F.count(exact_column(name)) for name in df.columns)
    return F.count("*").alias("n_rows"), F.array(*non_null_counts).alias("n_filled")


def profile_from_counts(
    counts_df: DataFrame, dtypes: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build the ``column_profile`` for ``dtypes`` from per-group ``profile_counts``."""
    n_rows = F.zeroifnull(F.sum("n_rows"))
    non_null_counts = [
        F.zeroifnull(F.sum(F.col("n_filled")[i])) for i in range(len(dtypes))
    ]
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(i + 1).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            n_rows.alias("n_rows"),
            (n_rows - non_null_counts[i]).alias("n_null"),
            non_null_counts[i].alias("n_filled"),
        )
        for i, (name, data_type) in enumerate(dtypes)
    )
    return counts_df.agg(F.array(*column_stats).alias("entries")).select(
        F.inline_outer("entries")
    )


def approximate_profile(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return row, null and approximate distinct counts for each group and non-key column."""
    column_names = [name for name in df.columns if name not in group_keys]
    # Sketch updates run outside whole-stage codegen. The generator keeps the hashing inside it.
    hashes = F.struct(
        *(_hash_for_sketch(exact_column(name)).alias(name) for name in column_names)
    )
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            *_null_counts(column),
            F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )
        for name, column in zip(column_names, map(exact_column, column_names))
    )
    return (
        df.select(*group_keys, F.inline(F.array(hashes)))
        .groupBy(*group_keys)
        .agg(F.array(*column_stats).alias("entries"))
        .select(*group_keys, F.inline_outer("entries"))
    )


def _hash_for_sketch(column: Column) -> Column:
    """Hash non-null values, since sketches support few types and ignore empty strings."""
    return F.when(column.isNotNull(), F.xxhash64(column))


def _null_counts(column: Column) -> tuple[Column, Column]:
    return F.count("*").alias("n_rows"), (F.count("*") - F.count(column)).alias(
        "n_null"
    )


def rolling_approx_distinct(
    df: DataFrame, keys: Sequence[str], item_col: str, n_days: int
) -> DataFrame:
    """Estimate distinct item counts per key, for each day and its trailing ``n_days`` window.

    One sketch is built per day and the window merges them, so raw items are never shuffled. A theta
    sketch depends only on the set of items, so ordering and duplicates do not affect the result.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(1 - n_days, 0)
    )
    item_hash = _hash_for_sketch(F.col(item_col))
    merged_sketch = F.theta_union_agg("sketch", _SKETCH_BITS).over(window)
    return (
        df.groupBy(*keys, "sale_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg(item_hash, _SKETCH_BITS).alias("sketch"),
        )
        .select(
            *keys,
            "sale_date",
            "n_rows",
            F.theta_sketch_estimate("sketch").alias("approx_day"),
            F.theta_sketch_estimate(merged_sketch).alias(f"approx_{n_days}_days"),
        )
    )
