"""Size-balanced sharding with a k-d tree, where each leaf covers a narrow range of the metadata.

Each dimension is quantized into 65,536 bins. The tree is built one level at a time from per-bin
byte counts, splitting each node at the weighted median of its widest dimension. A row hash breaks
ties within the median bin, so splits stay balanced even when most rows have the same value.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from monthcast.llm.frames import with_join_hint, materialize, text_or_empty

_NUM_BINS = 1 << 16
# Slots are numbered per bucket (the ``lane`` column), so no task has to sort an entire shard.
_TIES_PER_BUCKET = 64
# Materialize the points at this level interval to limit how many splits a scan recomputes.
_LEVELS_PER_TABLE = 3
# Upper bound on abs(asinh(x)) for any finite double.
_MAX_COORDINATE = 711.0


def text_size() -> Column:
    """Return the text length in bytes, plus one for the separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None = None,
    n_shards: int | None = None,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based index in a pseudorandom order of its shard.

    Specify exactly one of ``target_bytes`` (split each node until it fits) or ``n_shards`` (split
    all nodes until there are that many; must be a power of two). A split deviates from the midpoint
    by at most half a row, or half of one of the median bin's 65,536 hash slices. ``size`` is the
    row weight and defaults to ``text_size``. Numeric and temporal dimensions are log-scaled, and
    other types are hashed.

    Rows with the same ``group`` (the text by default) are colocated and treated as a single row. A
    group is split only if it is larger than both the largest row and a full shard. Groups above a
    quarter of a shard would skew a split, so they are distributed round-robin and the splits
    compensate for them.

    Null and NaN sort below all numbers, and null is a separate category. Rows with the same ID,
    size and dimensions stay together. A text is never split, so a very large one can exceed the
    target or leave some of the ``n_shards`` empty. Existing ``shard`` and ``slot`` columns are
    overwritten. Empty input returns an empty DataFrame.
    """
    if (target_bytes is None) == (n_shards is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either target_bytes or n_shards"
        )
    if n_shards is not None and (n_shards < 1 or n_shards.bit_count() != 1):
        raise ValueError("n_shards must be a power of two")
    size = text_size() if size is None else size
    point_cols = [
        F.array(*(_scale_coordinate(docs, name) for name in dimensions)).alias("place"),
        F.pmod(F.xxhash64("doc_id", size), F.lit(_NUM_BINS)).alias("tie"),
        size.alias("size"),
        F.xxhash64(text_or_empty() if group is None else group).alias("group"),
    ]
    points = materialize(docs.select(*point_cols), "shard-points")
    total_size, max_row_size, bins = _compute_point_stats(points, len(dimensions))
    shard_size = total_size // n_shards if n_shards else target_bytes
    groups = _find_colocated_groups(
        points,
        heavy=max(max_row_size, shard_size // 4),
        limit=max(max_row_size, shard_size),
    )

    def assign_root_node(df: DataFrame) -> DataFrame:
        bucket = F.floor(F.col("tie") / _TIES_PER_BUCKET)
        return (
            df.join(with_join_hint(groups), "group", "left")
            .withColumns(
                {name: F.coalesce(f"shared.{name}", name) for name in ("tie", "place")}
            )
            .withColumns(
                {"own_cells": bins, "node": F.lit(0).cast("long"), "lane": bucket}
            )
        )

    points = assign_root_node(points)
    rows = assign_root_node(docs.select(F.struct("*").alias("row"), *point_cols))
    for level in range(n_shards.bit_length() - 1) if n_shards else count():
        points = _distribute_heavy_groups(points, level)
        rows = _distribute_heavy_groups(rows, level)
        splits = _find_median_splits(points, target_bytes or 0)
        if not n_shards and splits.isEmpty():
            break
        points = _assign_child_nodes(points, splits)
        rows = _assign_child_nodes(rows, splits)
        if (level + 1) % _LEVELS_PER_TABLE == 0:
            points = materialize(
                points.drop("group", "place", "shared", "cells"), "shard-points"
            )

    preceding_buckets = (
        Window.partitionBy("node")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = points.groupBy("node", "lane").count()
    buckets = buckets.select(
        "node",
        "lane",
        F.zeroifnull(F.sum("count").over(preceding_buckets)).alias("offset"),
    )
    buckets = materialize(buckets, "lanes")
    shard_id = (
        F.col("node") if n_shards else F.row_number().over(Window.orderBy("node")) - 1
    )
    leaves = buckets.filter(F.col("offset") == 0).select(
        "node", shard_id.cast("int").alias("shard")
    )
    leaves = materialize(leaves, "leaves")
    bucket_window = Window.partitionBy("node", "lane").orderBy(
        "tie", "row.doc_id", "size"
    )
    slot = F.col("offset") + F.row_number().over(bucket_window) - 1
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    numbered_rows = rows.join(with_join_hint(buckets), ["node", "lane"]).withColumn(
        "slot", slot
    )
    return (
        numbered_rows.join(with_join_hint(leaves), "node")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as one Parquet file per shard, sorted by slot.

    Each file is written by a single task, so size the shards accordingly. Empty shards have no
    partition directory. Fails if ``path`` already exists.
    """
    sorted_docs = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _scale_coordinate(docs: DataFrame, col_name: str) -> Column:
    value = F.col(col_name)
    data_type = docs.select(col_name).schema[0].dataType
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        value = F.unix_seconds(value.cast("timestamp"))
    elif not isinstance(data_type, NumericType):
        return F.xxhash64(value).cast("double")
    scaled = F.asinh(value)
    clamped = F.when(
        F.abs(scaled) > _MAX_COORDINATE, F.signum(scaled) * _MAX_COORDINATE
    ).otherwise(scaled)
    return F.when(~F.isnan(scaled), clamped)


def _compute_point_stats(
    points: DataFrame, n_dimensions: int
) -> tuple[int, int, Column]:
    """Return the total size, the maximum row size and an expression that bins each dimension."""
    axes = [F.col("place")[i] for i in range(n_dimensions)]
    min_max_exprs = (F.array(F.min(axis), F.max(axis)) for axis in axes)
    total_size, max_row_size, *ranges = points.agg(
        F.sum("size"), F.max("size"), *min_max_exprs
    ).first()
    normalized = (
        F.try_divide(x - low, F.lit(high) - low) for x, (low, high) in zip(axes, ranges)
    )
    bins = (F.zeroifnull(1 + F.floor(value * (_NUM_BINS - 2))) for value in normalized)
    return total_size or 0, max_row_size or 0, F.array(*bins)


def _find_colocated_groups(points: DataFrame, heavy: int, limit: int) -> DataFrame:
    """Return multi-row groups up to ``limit`` in size, with one member's position as ``shared``.

    Groups larger than ``heavy`` (at most four per shard) also get a ``rank`` by descending size.
    """
    agg_exprs = F.sum("size").alias("size"), F.count("*").alias("count")
    groups = points.groupBy("group").agg(
        F.min(F.struct("tie", "place")).alias("shared"), *agg_exprs
    )
    is_heavy = F.col("size") > heavy
    rank_window = Window.partitionBy(F.when(~is_heavy, F.col("group"))).orderBy(
        F.desc("size"), "group"
    )
    rank = F.when(is_heavy, F.row_number().over(rank_window) - 1).alias("rank")
    colocated_groups = groups.filter((F.col("count") > 1) & (F.col("size") <= limit))
    return materialize(colocated_groups.select("group", "shared", rank), "shard-groups")


def _distribute_heavy_groups(points: DataFrame, level: int) -> DataFrame:
    """Move each heavy group to the low or high sentinel bin, based on bit ``level`` of its rank."""
    sentinel = F.when(
        F.bit_get("rank", F.lit(min(level, 31))) == 1, _NUM_BINS
    ).otherwise(-1)
    sentinel_bins = F.array_repeat(sentinel.cast("long"), F.size("own_cells"))
    return points.withColumn("cells", F.nvl2("rank", sentinel_bins, "own_cells"))


def _find_median_splits(points: DataFrame, target_bytes: int) -> DataFrame:
    """Return each node's split: the widest ``axis``, its median bin (``cell``) and ``last_tie``.

    ``last_tie`` is the largest tiebreaker in that bin assigned to the left child. Nodes that are
    within ``target_bytes`` or contain a single point are not split.
    """
    points = points.filter(F.col("size") > 0)
    in_range_bin = F.when(F.col("cell").between(0, _NUM_BINS - 1), F.col("cell"))
    axis_window = Window.partitionBy("node", "axis")
    preceding_size = F.sum("size").over(axis_window.orderBy("cell")) - F.col("size")
    medians = (
        points.select("node", "size", F.posexplode("cells").alias("axis", "cell"))
        .groupBy("node", "axis", "cell")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "width",
            F.max(in_range_bin).over(axis_window)
            - F.min(in_range_bin).over(axis_window),
        )
        .withColumn("total", F.sum("size").over(axis_window))
        .withColumn("lacking", F.col("total") / 2 - preceding_size)
        .filter(
            F.col("lacking").between(0, F.col("size")) & (F.col("total") > target_bytes)
        )
        .groupBy("node", "total")
        .agg(F.max(F.struct("width", "axis", "cell", "lacking")).alias("median"))
        .select("node", "total", "median.axis", "median.cell", "median.lacking")
    )
    tie_midpoint = (
        F.sum("size").over(Window.partitionBy("node").orderBy("tie"))
        - F.col("size") / 2
    )
    splits = (
        points.join(with_join_hint(materialize(medians, "median-cells")), "node")
        .filter(F.get("cells", "axis") == F.col("cell"))
        .groupBy("node", "total", "axis", "cell", "lacking", "tie")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") < F.col("total"))
        .withColumn(
            "last_tie",
            F.when(tie_midpoint <= F.col("lacking"), F.col("tie")).otherwise(-1),
        )
        .groupBy("node", "axis", "cell")
        .agg(F.max("last_tie").alias("last_tie"))
    )
    return materialize(splits, "cuts")


def _assign_child_nodes(points: DataFrame, splits: DataFrame) -> DataFrame:
    is_right_child = F.array(F.get("cells", "axis"), "tie") > F.array(
        "cell", "last_tie"
    )
    child_id = 2 * F.col("node") + (F.col("axis").isNotNull() & is_right_child).cast(
        "int"
    )
    assigned = points.join(with_join_hint(splits), "node", "left").withColumn(
        "node", child_id
    )
    return assigned.drop("axis", "cell", "last_tie")
