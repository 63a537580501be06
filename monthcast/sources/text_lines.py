"""Read text files into a table of numbered lines, the archive format for statements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthcast.schemas import STATEMENT_LINES
from monthcast.sources.folders import new_work_folder
from monthcast.sources.tables import replace_table


def read_numbered_lines(spark: SparkSession, path: str, file_date: date) -> DataFrame:
    """Read one day's UTF-8 files into the ``STATEMENT_LINES`` schema.

    Large files are read in parallel blocks. IDs are consecutive within a block, so each line number
    is derived from its ID and the line counts of the preceding blocks, without forcing a file
    through a single task. The IDs are materialized first so both sides of the join see the same
    values.
    """
    block_keys = ["file_id", "block_start"]
    raw_df = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )
    lines = replace_table(raw_df, new_work_folder(spark, "lines"))
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("block_start")
    )
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("n_lines"), F.max("line_id").alias("last_id"))
        .select(*block_keys, (cumulative_lines - F.col("last_id")).alias("shift"))
    )
    return (
        lines.join(block_offsets, block_keys)
        .withColumns(
            {
                "file_date": F.lit(file_date),
                "line_no": F.col("line_id") + F.col("shift"),
            }
        )
        .select(*STATEMENT_LINES.names)
    )
