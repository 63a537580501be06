"""File-backed history of a stream's micro-batch output, clustered by key.

Each batch writes only its own rows. Batches are periodically compacted into a single snapshot,
after which their folders can be reused. Rows are sorted by a hash bucket of their key, so reads of
a few keys can use Parquet statistics to skip unrelated files and pages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators.joins import join_null_safe
from monthcast.sources.editions import (
    publish_snapshot,
    write_commit_marker,
    list_committed_folders,
)
from monthcast.sources.tables import partition_values, read_table, replace_table

_BUCKET_COLUMN = "bucket"
_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class BatchHistory:
    """A store for the rows of all batches. Batch IDs must be consecutive, as Spark assigns them."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    compact_every: int = 32

    def record(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        slot = str(batch_id % (2 * self.compact_every))
        folder = f"{self.path}/batches/{slot}"
        clustered_df = self._clustered(df)
        if (batch_id, slot) not in list_committed_folders(
            self.spark, f"{self.path}/batches"
        ):
            replace_table(clustered_df, folder)
            write_commit_marker(self.spark, folder, batch_id)
        return read_table(self.spark, folder, clustered_df.schema).drop(_BUCKET_COLUMN)

    def read(self, keys_of: DataFrame | None = None) -> DataFrame | None:
        """Read the history, optionally filtered to the keys present in ``keys_of``.

        Returns None before the first batch is committed.
        """
        folders = self._folders().values()
        if not folders:
            return None
        df = self.spark.read.parquet(*folders)
        if keys_of is not None:
            buckets = partition_values(
                keys_of.withColumn(_BUCKET_COLUMN, self._bucket()), _BUCKET_COLUMN
            )
            pruned_df = df.filter(
                f"{_BUCKET_COLUMN} IN ({', '.join(map(str, sorted(buckets))) or 'NULL'})"
            )
            df = join_null_safe(
                pruned_df, keys_of.select(*self.keys).distinct(), self.keys, "left_semi"
            )
        return df.drop(_BUCKET_COLUMN)

    def compact_if_due(self, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the history with ``merge_fn`` once it exceeds ``compact_every`` folders."""
        folders = self._folders()
        if len(folders) > self.compact_every:
            compacted_df = self._clustered(merge_fn(self.read()))
            publish_snapshot(
                compacted_df, f"{self.path}/compacted", version=max(folders)
            )

    def _folders(self) -> dict[int, str]:
        """Return the folders of the latest snapshot and later batches, keyed by last batch ID."""
        latest_snapshot = list_committed_folders(self.spark, f"{self.path}/compacted")[
            -1:
        ]
        folders = {
            batch_id: f"{self.path}/compacted/{name}"
            for batch_id, name in latest_snapshot
        }
        last_compacted_id = max(folders, default=-1)
        for batch_id, name in list_committed_folders(
            self.spark, f"{self.path}/batches"
        ):
            if batch_id > last_compacted_id:
                folders[batch_id] = f"{self.path}/batches/{name}"
        return folders

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(_NUM_BUCKETS)).cast("int")

    def _clustered(self, df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket()).hint(
            "rebalance", _BUCKET_COLUMN
        )
        return bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *self.keys)
