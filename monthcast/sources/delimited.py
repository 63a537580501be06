"""Read and write semicolon-delimited CSV exports with a header and decimal points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from monthcast.sources.folders import check_safe_to_overwrite

EXPORT_DIALECT = {
    "header": True,
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads each multiline CSV file in a single task, so keep the files small.
_RECORDS_PER_FILE = 1_000_000


def export_csv(rows: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Overwrite an export folder with CSV files that each have a header.

    With ``order_by``, rows are sorted by those columns, nulls first, across files in name order.
    """
    check_safe_to_overwrite(rows.sparkSession, path)
    _write(rows.orderBy(*order_by) if order_by else rows, path, "overwrite")


def append_csv(rows: DataFrame, path: str, schema: StructType) -> None:
    """Append rows to an export, reordering their columns to match ``schema``."""
    _write(rows.select(*schema.names), path, "append")


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export, failing on a header mismatch or malformed row. Empty strings become null."""
    reader = spark.read.schema(schema).options(**EXPORT_DIALECT)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def _write(rows: DataFrame, path: str, mode: str) -> None:
    rows.write.options(**EXPORT_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        path, mode=mode
    )
