"""Streaming ingestion of statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions.dates import month_key
from monthcast.operators.statement_lines import (
    accepted_records,
    validate_lines,
    rejected_lines,
)
from monthcast.plans.statement import summarise_files
from monthcast.sources.actions import cached, run_concurrently
from monthcast.sources.merges import merge_aggregates, read_merged
from monthcast.sources.tables import overwrite_partitions
from monthcast.streaming.job import StreamJob, table_path

_FILE_KEYS = ("file_id", "file_date")


def statement_intake(lines: DataFrame, folder: str) -> StreamJob:
    """Build a job that writes each line once to ``records`` or ``rejected``.

    The job's output table is a per-file summary. Each batch writes to its own
    ``file_date=<day>/batch_id=<n>`` partitions, so a replay overwrites them. The lines of one file
    may span several batches.
    """
    validated_df = validate_lines(lines)
    summary_schema = summarise_files(validated_df).schema
    aggregations = {
        name: F.sum for name in summary_schema.names if name not in _FILE_KEYS
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_partitions(df: DataFrame, table: str) -> None:
            tagged_df = df.withColumn("batch_id", F.lit(batch_id))
            overwrite_partitions(
                tagged_df, f"{folder}/{table}", "file_date", "batch_id"
            )

        def merge_file_summary() -> None:
            month = month_key("file_date")
            merge_aggregates(
                summarise_files(batch_df),
                table_path(folder),
                _FILE_KEYS,
                month,
                aggregations,
                str(batch_id),
            )

        with cached(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                lambda: write_partitions(accepted_records(batch_df), "records"),
                lambda: write_partitions(rejected_lines(batch_df), "rejected"),
                merge_file_summary,
            )

    return StreamJob(
        validated_df, "append", write_batch, read_merged, folder, summary_schema
    )
