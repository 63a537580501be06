"""Partition sizing that keeps per-task memory bounded as a table grows.

Spark sizes scan tasks by compressed bytes and uses a fixed number of shuffle partitions. An 8-byte
Parquet row takes about 200 bytes in a sort or hash table, so those partitions are too large for any
step that retains most of its rows, such as a group-by on high-cardinality keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from monthcast.session import temporary_setting
from monthcast.sources.folders import new_work_folder
from monthcast.sources.tables import replace_table

TASK_ROWS = 1_000_000
SCAN_BYTES = 12 * 1024 * 1024
SHUFFLE_BYTES = 32 * 1024 * 1024

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@contextmanager
def small_tasks(source: DataFrame) -> Iterator[bool]:
    """Temporarily scale the partition count with a stored table's size to keep tasks small.

    Yields whether the table is large enough to need this. Query plans and results are unchanged.
    A scan is never split more finely than the row groups of its files.
    """
    spark = source.sparkSession
    n_tasks = math.ceil(source.count() / TASK_ROWS)
    if n_tasks <= 1:
        yield False
        return
    configured = spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS_CONF
    )
    n_partitions = max(n_tasks, int(configured))
    settings = {
        "spark.sql.files.maxPartitionBytes": SCAN_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES,
        _SHUFFLE_PARTITIONS_CONF: n_partitions,
        _INITIAL_PARTITIONS_CONF: n_partitions,
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(temporary_setting(spark, name, str(value)))
        yield True


def materialize_in_small_tasks(result_df: DataFrame, source: DataFrame) -> DataFrame:
    """Return ``result_df``, materialized under ``small_tasks`` if its ``source`` table is large."""
    with small_tasks(source) as is_large:
        if is_large:
            return replace_table(
                result_df, new_work_folder(source.sparkSession, "result")
            )
    return result_df
