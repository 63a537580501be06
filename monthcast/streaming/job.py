"""Shared components for streaming jobs: a file source, checkpointing and an output table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from monthcast.session import temporary_setting
from monthcast.sources.declared import is_absent, with_sentinel_defaults
from monthcast.sources.tables import empty_table


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a folder with an explicit schema, processing each file once.

    If a file is missing a column that the job reads, the job fails before the file is marked as
    processed. By default, Spark would read the missing column as nulls.
    """
    reader = spark.readStream.schema(with_sentinel_defaults(schema))
    stream_df = reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        folder
    )
    return stream_df.select(*map(_require_column, schema))


def _require_column(field: StructField) -> Column:
    error = F.raise_error(f"a file lacks the column {field.name}")
    return (
        F.when(is_absent(field), error).otherwise(F.col(field.name)).alias(field.name)
    )


def table_path(folder: str) -> str:
    """Return the output table path for the job that writes to ``folder``."""
    return f"{folder}/table"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the sink that writes its micro-batches under ``folder``.

    On restart, Spark resumes from the checkpoint and may replay the last batch, so
    ``store_batch`` must be idempotent. No job sets a watermark, so late data is never dropped.
    Other sessions may call ``read_stored`` on ``table_path`` at any time and see only complete
    batches.

    A stream whose state is a few running totals needs far fewer shuffle partitions than a session
    tuned for batch jobs provides. ``state_partitions`` cannot be changed after the first run.
    """

    stream: DataFrame
    output_mode: str
    store_batch: Callable[[DataFrame, int], None]
    read_stored: Callable[[SparkSession, str], DataFrame | None]
    folder: str
    table_schema: StructType
    state_partitions: int | None = None

    def start(self, interval: str) -> StreamingQuery:
        """Start the query, polling for new files every ``interval``, such as ``"1 minute"``."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.table()

    def table(self) -> DataFrame:
        """Return the output table, which is empty until the first batch is written."""
        spark = self.stream.sparkSession
        stored_df = self.read_stored(spark, table_path(self.folder))
        if stored_df is None:
            return empty_table(spark, self.table_schema)
        return stored_df.select(*self.table_schema.names)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        if self.state_partitions is None:
            return writer.start()
        spark = self.stream.sparkSession
        with temporary_setting(
            spark, "spark.sql.shuffle.partitions", str(self.state_partitions)
        ):
            return writer.start()
