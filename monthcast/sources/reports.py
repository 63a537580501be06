"""Dated reports: named tables published atomically with a manifest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions.measures import sum_or_zero
from monthcast.sources.actions import run_concurrently
from monthcast.sources.folders import build_dated_path, glob_paths, escape_glob
from monthcast.sources.releases import ReleaseTransaction, Release, open_release

MANIFEST = "manifest"


@dataclass(frozen=True)
class Sheet:
    """A report table and the quantity column summed for its control total."""

    rows: DataFrame
    quantity: Column


@dataclass(frozen=True)
class Export:
    """A CSV export published with a report, sorted by ``order_by``."""

    name: str
    rows: DataFrame
    order_by: Sequence[str] = ()


def control_totals(sheet: Sheet) -> tuple[Column, Column]:
    """Return the count and sum expressions used to reconcile a sheet against the manifest."""
    return F.count("*").alias("n_rows"), sum_or_zero(sheet.quantity).alias("total_qty")


def publish_report(
    sheets: Mapping[str, Sheet],
    path: str,
    run_date: date,
    exports: Sequence[Export] = (),
) -> Release:
    """Publish sheets and exports to ``<path>_<yyyyMMdd>``, replacing any report for that date.

    The ``MANIFEST`` table lists each stored sheet's row count and control total. Readers see the
    complete previous report until all writes finish, and continue to see it if any write fails.
    """
    spark = next(iter(sheets.values())).rows.sparkSession
    txn = ReleaseTransaction(spark, build_dated_path(path, run_date), afresh=True)
    sheet_writes = (
        partial(txn.replace, name, sheet.rows) for name, sheet in sheets.items()
    )
    export_writes = (partial(txn.export, x.name, x.rows, x.order_by) for x in exports)
    run_date_col = F.lit(run_date).alias("run_date")
    manifest_entries = (
        stored_df.select(
            F.lit(name).alias("table_name"), run_date_col, *control_totals(sheets[name])
        )
        for name, stored_df in zip(
            sheets, run_concurrently(spark, *sheet_writes, *export_writes)
        )
    )
    txn.replace(MANIFEST, reduce(DataFrame.unionByName, manifest_entries))
    return txn.commit()


def open_report(
    spark: SparkSession, path: str, run_date: date | None = None
) -> Release | None:
    """Return the report for ``run_date``, defaulting to the latest date with a committed report."""
    if run_date is not None:
        return open_release(spark, build_dated_path(path, run_date))
    parent, _, name = path.rpartition("/")
    folders = glob_paths(spark, parent or ".", f"{escape_glob(name)}_{'[0-9]' * 8}")
    days = sorted((folder.rpartition("_")[2] for folder in folders), reverse=True)
    return next(
        filter(None, (open_release(spark, f"{path}_{day}") for day in days)), None
    )
