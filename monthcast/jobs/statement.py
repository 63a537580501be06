"""The statement job: archive the daily snapshot, parse its records and publish the report."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.operators.pivots import grand_total
from monthcast.operators.statement_lines import (
    accepted_records,
    validate_lines,
    rejected_lines,
)
from monthcast.plans.statement import (
    installation_pivot,
    migration_summary,
    report_cells,
)
from monthcast.schemas import DATED_STATEMENT, GROSS_STATEMENT
from monthcast.sources.actions import run_concurrently
from monthcast.sources.csv_dialect import Dialect
from monthcast.sources.csv_pieces import SPLIT_BYTES
from monthcast.sources.folders import build_dated_path
from monthcast.sources.localized import read_csv_with_lineage
from monthcast.sources.reports import Sheet, publish_report
from monthcast.sources.tables import (
    overwrite_partitions,
    replace_table,
    unsorted_writes,
)


def archive_daily_lines(lines: DataFrame, path: str) -> DataFrame:
    """Archive raw lines by ``file_date``, overwriting only the partitions present in ``lines``."""
    with unsorted_writes(lines.sparkSession):
        return overwrite_partitions(lines, path, "file_date")


def load_archived_statements(
    spark: SparkSession,
    deliveries: Mapping[int, str],
    path: str,
    piece_bytes: int = SPLIT_BYTES,
    dialect: Dialect = Dialect(),
    rejected_path: str | None = None,
) -> DataFrame:
    """Overwrite the typed table of closed statements with numbered deliveries of CSV files.

    File layouts may differ. All records are validated before the table is modified, and an invalid
    record fails the load unless it can be quarantined at ``rejected_path``.
    """
    folders = list(deliveries.values())
    records = read_csv_with_lineage(
        spark, folders, GROSS_STATEMENT, piece_bytes, dialect, rejected_path
    )
    delivery = F.get(F.lit(list(deliveries)), "source").alias("delivery")
    return replace_table(records.select(delivery, "record.*"), path)


def load_statement_file(
    spark: SparkSession,
    csv_path: str,
    path: str,
    piece_bytes: int = SPLIT_BYTES,
    dialect: Dialect = Dialect(),
    rejected_path: str | None = None,
) -> DataFrame:
    """Overwrite a typed table with the dated records of one CSV file, read in parallel.

    ``record_no`` and ``start_line`` trace each row to its position in the file. Any error in the
    file leaves the table unchanged, unless the record can be quarantined at ``rejected_path``.
    """
    records = read_csv_with_lineage(
        spark, [csv_path], DATED_STATEMENT, piece_bytes, dialect, rejected_path
    )
    return replace_table(records.select("record_no", "start_line", "record.*"), path)


def store_records(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the tables of typed records and rejected lines, and return both."""
    validated = validate_lines(lines)
    records, rejected = run_concurrently(
        lines.sparkSession,
        lambda: replace_table(accepted_records(validated), f"{folder}/records"),
        lambda: replace_table(rejected_lines(validated), f"{folder}/rejected"),
    )
    return records, rejected


def run_statement_report(lines: DataFrame, folder: str, run_date: date) -> DataFrame:
    """Publish the installations and migrations report for ``run_date`` and return its cells.

    The report is built from the archived snapshot, so it can be reproduced at any time.
    """
    is_run_date = F.col("file_date") == run_date
    archived = archive_daily_lines(
        lines.filter(is_run_date), f"{folder}/archive"
    ).filter(is_run_date)
    records, _ = store_records(
        archived, build_dated_path(f"{folder}/parsed/statement", run_date)
    )
    installations = installation_pivot(records)
    sheets = {
        "installations": Sheet(installations.table, grand_total()),
        "migrations": Sheet(migration_summary(records), grand_total("projected")),
    }
    read_sheet = publish_report(sheets, f"{folder}/reports/statement", run_date).table
    return report_cells(
        replace(installations, table=read_sheet("installations")),
        read_sheet("migrations"),
    )
