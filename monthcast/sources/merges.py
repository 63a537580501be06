"""Merge batches of changes into a partitioned Parquet table with one row per key.

Merges are idempotent, and read and write only the affected partitions, once each. A table
supports one writer at a time and is read with ``read_merged``.

A merged table cannot be recomputed from its last batch, so partitions are never overwritten in
place. Each has a folder in each of two slots. A merge reads the active slot, then writes and
commits the other. Until that commit, readers and restarted runs see the previous version.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthcast.operators.joins import join_null_safe, get_latest_per_key
from monthcast.sources.actions import cached, run_concurrently
from monthcast.sources.editions import (
    write_commit_marker,
    read_commit_metadata,
    list_committed_folders,
)
from monthcast.sources.folders import exists, write_text
from monthcast.sources.tables import empty_table, overwrite_partitions, partition_values

PARTITION_COLUMN = "part"
_VERSION_SLOTS = ("even", "odd")

ConflictResolver = Callable[[DataFrame, DataFrame], DataFrame]


class _PartitionSnapshot(NamedTuple):
    """One version of a partition."""

    partition: str
    version: int

    @property
    def side(self) -> str:
        return _VERSION_SLOTS[self.version % 2]

    def folder(self, path: str) -> str:
        return f"{path}/{self.side}/{PARTITION_COLUMN}={self.partition}"


def read_merged(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a table written by ``upsert`` or ``merge_aggregates``, or ``None`` if it has no rows."""
    folders = [
        snapshot.folder(path)
        for snapshot in _get_current_snapshots(spark, path).values()
    ]
    return spark.read.parquet(*folders) if folders else None


def upsert(
    changes_df: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_expr: Column,
    version: str | None = None,
) -> DataFrame:
    """Insert rows with new keys, replace rows with existing keys and return the updated table.

    With ``version``, a row is replaced only by one with a greater value in that column, with null
    sorting lowest. Key matching is null-safe. ``partition_expr`` must be derived from the keys and
    have low-cardinality alphanumeric values, such as a month.
    """
    precedence = [version, "is_stored"] if version else [~F.col("is_stored")]

    def keep_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        old_df = existing_df.withColumn("is_stored", F.lit(True))
        new_df = incoming_df.withColumn("is_stored", F.lit(False))
        return get_latest_per_key(old_df.unionByName(new_df), keys, *precedence).drop(
            "is_stored"
        )

    return _merge(changes_df, path, keys, partition_expr, keep_latest)


def merge_aggregates(
    changes_df: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_expr: Column,
    measures: Mapping[str, Callable[[str], Column]],
    batch_id: str,
) -> DataFrame:
    """Merge a batch's per-key aggregates into the stored ones and return the updated table.

    ``measures`` maps each column to its aggregate function, such as ``F.sum``. A partition's commit
    marker stores the ID of the batch that wrote it, so the ID and the data are committed together.
    The next merge copies that ID to a batch marker file, so its cost does not grow with history.
    Partitions with a commit marker or batch marker for ``batch_id`` are skipped, which makes it
    safe to replay a batch, even after a run that committed only some partitions.
    """

    def combine_aggregates(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        agg_exprs = (agg_func(name).alias(name) for name, agg_func in measures.items())
        return (
            existing_df.unionByName(incoming_df)
            .groupBy(*keys, PARTITION_COLUMN)
            .agg(*agg_exprs)
        )

    return _merge(
        changes_df.select(*keys, *measures),
        path,
        keys,
        partition_expr,
        combine_aggregates,
        [batch_id],
    )


def _merge(
    changes_df: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_expr: Column,
    resolve: ConflictResolver,
    batch_ids: Collection[str] = (),
) -> DataFrame:
    """Merge a batch, calling ``resolve`` with the matching existing rows and the incoming rows.

    The batch is cached so that Spark knows its size. If it is small enough to broadcast, unmatched
    existing rows are copied to the new files without a shuffle.
    """
    spark = changes_df.sparkSession
    current = _get_current_snapshots(spark, path)

    def read_last_batch_ids(partition: str) -> list[str]:
        if partition not in current:
            return []
        return json.loads(
            read_commit_metadata(
                spark, current[partition].folder(path), current[partition].version
            )
        )

    def is_batch_applied(partition: str) -> bool:
        return any(
            x in last_batch_ids[partition]
            or exists(spark, _batch_marker_path(path, partition, x))
            for x in batch_ids
        )

    def rewrite_partitions(snapshots: list[_PartitionSnapshot]) -> None:
        partitions = [snapshot.partition for snapshot in snapshots]
        for partition in partitions:
            for batch_id in last_batch_ids[partition]:
                write_text(
                    spark, _batch_marker_path(path, partition, batch_id), batch_id
                )
        existing_df = _read(
            spark, path, filter(None, map(current.get, partitions)), batch_df.schema
        )
        matched_df, unmatched_df = (
            join_null_safe(existing_df, batch_df.select(*keys), keys, how)
            for how in ("left_semi", "left_anti")
        )
        incoming_df = batch_df.filter(F.col(PARTITION_COLUMN).isin(partitions))
        # Without rebalancing, every task would write a file to every partition.
        resolved_df = resolve(matched_df, incoming_df).hint(
            "rebalance", PARTITION_COLUMN
        )
        overwrite_partitions(
            unmatched_df.unionByName(resolved_df),
            f"{path}/{snapshots[0].side}",
            PARTITION_COLUMN,
        )
        for snapshot in snapshots:
            write_commit_marker(
                spark,
                snapshot.folder(path),
                snapshot.version,
                json.dumps(list(batch_ids)),
            )

    with cached(
        changes_df.withColumn(PARTITION_COLUMN, partition_expr.cast("string"))
    ) as batch_df:
        last_batch_ids = {
            partition: read_last_batch_ids(partition)
            for partition in partition_values(batch_df, PARTITION_COLUMN)
        }
        snapshots_by_slot: dict[str, list[_PartitionSnapshot]] = {}
        for partition in last_batch_ids:
            if not is_batch_applied(partition):
                next_snapshot = _PartitionSnapshot(
                    partition,
                    current[partition].version + 1 if partition in current else 0,
                )
                snapshots_by_slot.setdefault(next_snapshot.side, []).append(
                    next_snapshot
                )
        if snapshots_by_slot:
            run_concurrently(
                spark,
                *(
                    partial(rewrite_partitions, snapshots)
                    for snapshots in snapshots_by_slot.values()
                ),
            )
    return _read(
        spark, path, _get_current_snapshots(spark, path).values(), batch_df.schema
    ).drop(PARTITION_COLUMN)


def _batch_marker_path(path: str, partition: str, batch_id: str) -> str:
    """Return a batch marker's path, nested deep enough that commit marker globs never list it."""
    return f"{path}/_receipts/batches/{partition}/{hashlib.sha256(batch_id.encode()).hexdigest()}"


def _get_current_snapshots(
    spark: SparkSession, path: str
) -> dict[str, _PartitionSnapshot]:
    committed = list_committed_folders(spark, path, depth=2)
    snapshots = (
        _PartitionSnapshot(folder.partition("=")[2], version)
        for version, folder in committed
    )
    return {snapshot.partition: snapshot for snapshot in snapshots}


def _read(
    spark: SparkSession,
    path: str,
    snapshots: Iterable[_PartitionSnapshot],
    schema: StructType,
) -> DataFrame:
    folders_by_slot: dict[str, list[str]] = {}
    for snapshot in snapshots:
        folders_by_slot.setdefault(f"{path}/{snapshot.side}", []).append(
            snapshot.folder(path)
        )
    slot_dfs = [
        spark.read.schema(schema).option("basePath", slot_path).parquet(*folders)
        for slot_path, folders in folders_by_slot.items()
    ]
    return (
        reduce(DataFrame.unionByName, slot_dfs)
        if slot_dfs
        else empty_table(spark, schema)
    )
