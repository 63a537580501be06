"""Queries that parse, archive and report on the gross statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.jobs.statement import (
    archive_daily_lines,
    run_statement_report,
    store_records,
)
from monthcast.operators.statement_lines import ACCEPTED
from monthcast.plans import statement
from monthcast.queries.settings import DEFAULTS, Settings
from monthcast.schemas import STATEMENT_RECORD
from monthcast.sources.folders import new_work_folder
from monthcast.sources.inputs import Inputs


def statement_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement line's validation status and, if accepted, its typed fields."""
    lines = Inputs(spark, data_dir).statement_lines
    records, rejected = store_records(lines, new_work_folder(spark, "statement"))
    return (
        records.withColumn("verdict", F.lit(ACCEPTED))
        .unionByName(rejected, allowMissingColumns=True)
        .select("line_id", "file_date", "verdict", *STATEMENT_RECORD.names)
    )


def statement_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return archived snapshot sizes after a backfill, the run date's load and a rerun of it."""
    lines = Inputs(spark, data_dir).statement_lines
    path = new_work_folder(spark, "statement_archive")
    is_before_run_date = F.col("file_date") < settings.run_date
    archive_daily_lines(lines.filter(is_before_run_date), path)
    archive_daily_lines(lines.filter(~is_before_run_date), path)
    return statement.snapshot_sizes(
        archive_daily_lines(lines.filter(~is_before_run_date), path)
    )


def gross_statement_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the statement job on the run date's snapshot and return the report cells."""
    lines = Inputs(spark, data_dir).statement_lines
    return run_statement_report(
        lines, new_work_folder(spark, "statement"), settings.run_date
    )


def statement_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in installations per state and market between consecutive snapshots."""
    return statement.daily_change(Inputs(spark, data_dir).statement_lines)


def installation_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot projected installations by state and market, with totals, for each closed month."""
    records = Inputs(spark, data_dir).gross_statement
    return statement.installation_pivot(
        records, ["year_month"], statement.MARKET_HEADINGS
    ).table


def migration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum produced and projected migrations per market, with a total, for each closed month."""
    return statement.migration_summary(
        Inputs(spark, data_dir).gross_statement, ["year_month"]
    )
