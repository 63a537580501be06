"""Lookup, join, union and deduplication helpers for tables with nullable keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 1024 * 1024


def broadcast_if_small(
    lookup_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table if its size is known and within the limit.

    The large side then needs no shuffle, regardless of key skew. Other lookups use a shuffle join,
    where adaptive query execution splits skewed partitions.
    """
    size_bytes = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(lookup_df) if int(str(size_bytes)) <= limit_bytes else lookup_df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each join key column appears once in the result.

    ``how`` is ``inner``, ``left``, ``right``, ``full``, ``left_semi`` or ``left_anti``.
    """
    aliases = {key: f"right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(aliases), join_conditions, how)
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined_df.drop(*aliases.values())


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *version_cols: Column | str
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols`` descending with nulls last.

    Each task keeps only its latest rows before the shuffle, so a key may have any number of rows.
    """
    row_num = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, version_cols))
    )
    return df.withColumn("_age", row_num).filter(F.col("_age") == 1).drop("_age")


def union_with_label(label: str, **named_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, with each row's source in ``label``. Missing columns are null."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label), "*") for name, df in named_dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
