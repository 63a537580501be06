"""Helpers for reading and writing Parquet tables.

Each write returns the table read back from storage. This truncates the lineage, so downstream
steps never recompute upstream work, even after an executor is lost.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthcast.session import temporary_setting
from monthcast.sources.folders import check_safe_to_overwrite, list_names

logger = logging.getLogger(__name__)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table. The schema sets partition column types and allows an empty table."""
    return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).filter(F.lit(False)).select(*null_cols)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table with ``rows``."""
    check_safe_to_overwrite(rows.sparkSession, path)
    logger.info("replacing %s", path)
    rows.write.mode("overwrite").partitionBy(list(partition_by)).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def append_rows(
    rows: DataFrame, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows to a table, matching columns by name."""
    logger.info("appending to %s", path)
    writer = rows.select(*schema.names).to(schema).write.mode("append")
    writer.partitionBy(list(partition_by)).parquet(path)
    return read_table(rows.sparkSession, path, schema)


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    logger.info("replacing partitions of %s", path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def reload_partitions(
    rows: DataFrame, path: str, partition_by: str, partitions: Sequence[str | date]
) -> DataFrame:
    """Overwrite exactly the given partitions, truncating those with no data in ``rows``."""
    spark = rows.sparkSession
    folders = [f"{path}/{partition_by}={value}" for value in partitions]
    files_before = {folder: list_names(spark, folder) for folder in folders}
    reload_df = rows.filter(F.col(partition_by).isin(list(map(str, partitions))))
    overwrite_partitions(reload_df.hint("rebalance", partition_by), path, partition_by)
    # Every write generates new file names, so an unchanged listing means the partition got no rows.
    for folder, files in files_before.items():
        if files and files == list_names(spark, folder):
            replace_table(rows.drop(partition_by).limit(0), folder)
    return read_table(spark, path, rows.schema)


def unsorted_writes(
    spark: SparkSession, max_writers: int = 20
) -> AbstractContextManager[None]:
    """Temporarily let each task keep one file writer open per partition instead of sorting rows.

    This suits raw data, which arrives nearly sorted. Spark falls back to sorting beyond
    ``max_writers`` open files.
    """
    return temporary_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(max_writers)
    )


def partition_values(rows: DataFrame, partition_by: str) -> set:
    """Collect the distinct partition values: one per folder, regardless of the row count."""
    return {value for (value,) in rows.select(partition_by).distinct().collect()}
