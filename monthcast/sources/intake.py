"""Incremental batch ingestion from a landing folder that retains processed files.

A manifest of consumed files is committed together with the aggregates built from them. Each file
is therefore counted exactly once, even if a run fails, and regardless of its age or name.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthcast.sources.actions import cached
from monthcast.sources.declared import read_with_schema
from monthcast.sources.folders import is_folder, list_files, qualify_path, escape_glob
from monthcast.sources.releases import ReleaseTransaction

logger = logging.getLogger(__name__)

CONSUMED_FILES = "consumed_files"
# Maximum number of file names fetched to the driver at a time.
FILES_PER_SCAN = 10_000


def consume_new_files(
    transaction: ReleaseTransaction,
    landing_path: str,
    schema: StructType,
    run_id: int,
    write_batch: Callable[[DataFrame], DataFrame],
) -> DataFrame | None:
    """Pass the rows of new Parquet files to ``write_batch`` and return the union of its results.

    ``write_batch`` writes a summary of its rows to the transaction, and is called once per
    ``FILES_PER_SCAN`` files. The ``CONSUMED_FILES`` table records each file's ``name`` relative to
    ``landing_path``, ``size``, ``modified_at`` and ``run``. Returns ``None`` if no files are new.

    A new file that lacks a declared column raises an error, even if it has no rows. Names that
    start with ``_`` or ``.`` are ignored, so upload under such a name and then rename. Consumed
    files are never reprocessed or retracted. If one changes size or is deleted, a warning is logged.
    """
    spark = transaction.spark
    manifest_df = transaction.table(CONSUMED_FILES)
    if not is_folder(spark, landing_path):
        raise NotADirectoryError(
            f"{landing_path} is no folder in which files could land"
        )
    relative_path = F.substr("file", F.lit(len(qualify_path(spark, landing_path)) + 2))
    files_df = list_files(spark, landing_path).withColumn("name", relative_path)
    if manifest_df is None:
        files_df = files_df.withColumn("consumed_size", F.lit(None).cast("long"))
    else:
        consumed_sizes_df = manifest_df.select(
            "name", F.col("size").alias("consumed_size")
        )
        files_df = files_df.join(consumed_sizes_df, "name", "full")

    with cached(
        files_df.filter(~F.col("size").eqNullSafe(F.col("consumed_size")))
    ) as diff_df:
        results = [
            write_batch(read_with_schema(spark, paths, schema))
            for paths in _batch_new_files(diff_df)
        ]
        if not results:
            return None
        new_files_df = diff_df.filter(F.col("consumed_size").isNull())
        entries_df = new_files_df.select(
            "name", "size", "modified_at", F.lit(run_id).alias("run")
        )
        transaction.append(CONSUMED_FILES, entries_df)
    transaction.compact(CONSUMED_FILES)
    return reduce(DataFrame.union, results)


def _batch_new_files(diff_df: DataFrame) -> Iterator[list[str]]:
    is_new = F.col("consumed_size").isNull()
    n_changed, example = (
        diff_df.filter(~is_new).agg(F.count("*"), F.min("name")).first()
    )
    if n_changed:
        logger.warning(
            "%d consumed files have changed or gone, such as %s", n_changed, example
        )
    new_files = diff_df.filter(is_new).orderBy("name").toLocalIterator()
    while paths := [escape_glob(row.file) for row in islice(new_files, FILES_PER_SCAN)]:
        yield paths
