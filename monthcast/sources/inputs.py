"""Read the input tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast import schemas
from monthcast.operators.cleaning import mark_prepared, prepare_facts
from monthcast.sources.declared import read_with_schema
from monthcast.sources.folders import glob_paths
from monthcast.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """Input tables stored in one folder, each as a ``<name>.parquet`` file or directory.

    Tables are loaded on first access and returned without cleaning. Loading one raises
    ``MissingColumnsError`` if any of its files lacks a declared column.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def sales_fact(self) -> DataFrame:
        """Quantities by day, location, channel and offer: raw, or cleaned and dated if ingested.

        Ingested facts include quarantined rows so that totals match the raw data. Use
        ``accepted_facts`` to exclude them.
        """
        if glob_paths(self.spark, self.path("sales_fact"), "verdict=*"):
            quarantined_df = prepare_facts(self.quarantined_facts().drop("verdict"))
            return self.accepted_facts().unionByName(quarantined_df)
        return self._read("sales_fact")

    def accepted_facts(self) -> DataFrame:
        """Return the valid facts written by ``jobs.loads.ingest_facts``, cleaned and dated."""
        accepted_df = self._ingested().filter(F.col("verdict") == schemas.ACCEPTED)
        return mark_prepared(accepted_df.select(*schemas.SALES_FACT.names, "sale_date"))

    def quarantined_facts(self) -> DataFrame:
        """Return the rejected facts with their original values and their ``verdict``."""
        rejected_df = self._ingested().filter(F.col("verdict") != schemas.ACCEPTED)
        restored_df = rejected_df.withColumn("year_month", F.col("rejected_month"))
        return restored_df.select(*schemas.SALES_FACT.names, "verdict")

    @cached_property
    def channel_map(self) -> DataFrame:
        """Mapping from each sales channel to its management and final channel."""
        return self._read("channel_map")

    @cached_property
    def region_map(self) -> DataFrame:
        """Mapping from each territory to its region."""
        return self._read("region_map")

    @cached_property
    def segment_grid(self) -> DataFrame:
        """The segments to forecast."""
        return self._read("segment_grid")

    @cached_property
    def proforma_base(self) -> DataFrame:
        """Adjusted sales history, supplied for training."""
        return self._read("proforma_base")

    @cached_property
    def branch_outlook(self) -> DataFrame:
        """Revisions of each branch's month-end forecast."""
        return self._read("branch_outlook")

    @cached_property
    def daily_outlook(self) -> DataFrame:
        """A published daily forecast for the open month."""
        return self._read("daily_outlook")

    @cached_property
    def legacy_outlook(self) -> DataFrame:
        """The legacy system's month-end figures per municipality, before the daily sync."""
        return self._read("legacy_outlook")

    @cached_property
    def statement_lines(self) -> DataFrame:
        """Raw lines from the daily snapshots of the open month's statement."""
        return self._read("statement_lines")

    @cached_property
    def gross_statement(self) -> DataFrame:
        """The typed statements of closed months."""
        return self._read("gross_statement")

    @cached_property
    def load_control(self) -> DataFrame:
        """The last load timestamp of each output."""
        return self._read("load_control")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return read_with_schema(
            self.spark, [self.path(name)], schemas.INPUT_SCHEMAS[name]
        )

    def _ingested(self) -> DataFrame:
        return read_table(self.spark, self.path("sales_fact"), schemas.INGESTED_FACT)
