"""Daily job that builds and publishes the month's sales and net sales outlook from raw facts.

Each stage overwrites its output, and forecasts are only appended to a projection that the same run
has just overwritten. A run that fails at any point can therefore be recovered by rerunning it.
Downstream consumers read the projection, the report and their CSV files from ``released_outlook``,
which never exposes partial writes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast import schemas
from monthcast.codes import NET_SALES
from monthcast.jobs.intake import SEGMENT_SALES, ingest_new_facts
from monthcast.jobs.legacy import sync_legacy_outlook
from monthcast.operators import smoothing
from monthcast.operators.pivots import grand_total
from monthcast.operators.smoothing import Search, Weights
from monthcast.periods import RunCalendar, month_of
from monthcast.plans import outlook, projection
from monthcast.plans.deflators import DEFLATOR_KEYS, weekly_deflators
from monthcast.plans.sales import (
    SEGMENT_DAY_KEYS,
    month_actuals,
    segment_sales,
    training_base,
)
from monthcast.sources.actions import run_concurrently
from monthcast.sources.delimited import append_csv, export_csv
from monthcast.sources.folders import build_dated_path, is_write_complete
from monthcast.sources.inputs import Inputs
from monthcast.sources.releases import Release
from monthcast.sources.reports import Export, Sheet, open_report, publish_report
from monthcast.sources.tables import append_rows, read_table, replace_table

logger = logging.getLogger(__name__)


class Stage(Enum):
    """The stages that follow the fact table scan, in execution order."""

    BASE_TABLES = "base_tables"
    FORECASTS = "forecasts"
    NET_OUTLOOK = "net_outlook"
    REPORT = "report"
    LEGACY_SYNC = "legacy_sync"


def report_path(folder: str) -> str:
    return f"{folder}/reports/outlook"


def released_outlook(
    spark: SparkSession, folder: str, run_date: date | None = None
) -> Release:
    """Return a completed run's projection and report, defaulting to the latest run date."""
    if (release := open_report(spark, report_path(folder), run_date)) is None:
        raise FileNotFoundError(f"no such outlook has been released under {folder}")
    return release


@dataclass(frozen=True)
class DailyRun:
    """The daily job's steps for one run date and output directory.

    Tables hold the latest run; rollups, exports and reports are retained per run date. The
    ``sales_df`` argument is the ``plans.sales.segment_sales`` rollup, materialized or lazy.
    """

    spark: SparkSession
    folder: str
    run_date: date

    def path(self, table: str) -> str:
        return f"{self.folder}/tables/{table}"

    def export_path(self, table: str) -> str:
        return build_dated_path(f"{self.folder}/exports/{table}", self.run_date)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.DAILY_JOB_TABLES[name])

    def store_rollup(self, sales_df: DataFrame, reuse: bool = False) -> DataFrame:
        """Materialize the run date's rollup so that the other steps share one fact table scan.

        With ``reuse``, return the complete rollup from an earlier attempt at this run date, if any.
        """
        path = build_dated_path(f"{self.folder}/rollups/segment_sales", self.run_date)
        if reuse and is_write_complete(self.spark, path):
            return read_table(self.spark, path, sales_df.schema)
        return replace_table(sales_df, path)

    def refresh_deflators(
        self, sales_df: DataFrame, months: Sequence[str]
    ) -> DataFrame:
        """Overwrite the deflator table and its export with the deflators for the given months."""
        stored_df = replace_table(
            weekly_deflators(sales_df, months), self.path("deflator")
        )
        export_csv(stored_df, self.export_path("deflator"), order_by=DEFLATOR_KEYS)
        return stored_df

    def reload_actuals(self, sales_df: DataFrame) -> DataFrame:
        """Overwrite the projection and its export with the month's actuals, including late data."""
        actuals_df = projection.actual_rows(
            month_actuals(sales_df, month_of(self.run_date))
        )
        stored_df = replace_table(actuals_df, self.path("projection"))
        export_csv(stored_df, self.export_path("projection"), order_by=SEGMENT_DAY_KEYS)
        return stored_df

    def rebuild_training_base(self, sales_df: DataFrame) -> DataFrame:
        """Overwrite the daily history used to train the forecast models."""
        return replace_table(training_base(sales_df), self.path("training_base"))

    def summarise_branches(self, branch_outlook_df: DataFrame) -> DataFrame:
        """Overwrite the month's branch outlook summary used in the report."""
        summary_df = outlook.branch_summary(branch_outlook_df, month_of(self.run_date))
        return replace_table(summary_df, self.path("branch_summary"))

    def fit_segments(
        self,
        history_df: DataFrame,
        grid_df: DataFrame,
        history_start: date,
        method: Weights | Search = Search.LEAST_SQUARES,
    ) -> DataFrame:
        """Fit a model per grid segment on ``history_df`` and overwrite the stored models."""
        models_df = projection.segment_models(
            history_df, grid_df, history_start, method
        )
        return replace_table(models_df, self.path("segment_models"))

    def append_forecasts(self, models_df: DataFrame, grid_df: DataFrame) -> DataFrame:
        """Generate forecasts and append them to the projection and its export.

        The horizon is the number of days remaining in the month, and each forecast starts after
        its segment's last observed day. Segments that could not be fitted are written to
        ``skipped_segments`` and do not block the others.
        """
        skipped_df = projection.skipped_segments(models_df, grid_df)
        forecasts_df = smoothing.forecast(
            models_df, RunCalendar(self.run_date).days_remaining
        )
        forecast_rows_df = projection.forecast_rows(forecasts_df)
        run_concurrently(
            self.spark,
            lambda: append_rows(
                forecast_rows_df, self.path("projection"), schemas.PROJECTION
            ),
            lambda: append_csv(
                forecast_rows_df, self.export_path("projection"), schemas.PROJECTION
            ),
            lambda: replace_table(skipped_df, self.path("skipped_segments")),
        )
        return forecasts_df

    def store_net_outlook(self, sales_df: DataFrame) -> DataFrame:
        """Rebuild the net outlook table from the stored projection and deflators."""
        net_actuals_df = month_actuals(sales_df, month_of(self.run_date), NET_SALES)
        net_outlook_df = projection.net_outlook(
            self.table("projection"), net_actuals_df, self.table("deflator")
        )
        return replace_table(net_outlook_df, self.path("net_outlook"))

    def daily_outlook(self) -> DataFrame:
        """Return the stored net outlook with one ``final_qty`` per row, as shown in the report."""
        final_qty = F.coalesce("actual_qty", "forecast_qty").alias("final_qty")
        return self.table("net_outlook").select(
            *SEGMENT_DAY_KEYS, "is_forecast", final_qty
        )

    def publish_report(
        self,
        branches_df: DataFrame,
        daily_outlook_df: DataFrame,
        projection_df: DataFrame | None = None,
    ) -> Release:
        """Publish the run date's ``outlook_sheets`` as a single release.

        If given, the projection is also exported as CSV, actuals first, with the stored deflators.
        """
        sheets = outlook_sheets(
            branches_df, daily_outlook_df, month_of(self.run_date), projection_df
        )
        exports = []
        if projection_df is not None:
            exports.append(
                Export("projection", projection_df, ["is_forecast", *SEGMENT_DAY_KEYS])
            )
            exports.append(Export("deflator", self.table("deflator"), DEFLATOR_KEYS))
        return publish_report(sheets, report_path(self.folder), self.run_date, exports)


def outlook_sheets(
    branches_df: DataFrame,
    daily_outlook_df: DataFrame,
    month: str,
    projection_df: DataFrame | None = None,
) -> dict[str, Sheet]:
    """Build sheets for the branch summary, daily outlook, their pivots and optional projection."""
    sheets = {
        "branch_data": Sheet(branches_df, F.col("qty")),
        "branch_pivot": Sheet(outlook.branch_pivot(branches_df), grand_total()),
        "daily_data": Sheet(daily_outlook_df, F.col("final_qty")),
        "daily_pivot": Sheet(
            outlook.daily_pivot(daily_outlook_df, month), grand_total()
        ),
    }
    if projection_df is not None:
        sheets["projection"] = Sheet(
            projection_df, F.coalesce("actual_qty", "forecast_qty")
        )
    return sheets


def run_daily_outlook(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_date: date,
    deflator_months: Sequence[str],
    history_start: date,
    train_on_proforma: bool = False,
    last_stage: Stage = Stage.LEGACY_SYNC,
    resume: bool = False,
    incremental: bool = False,
) -> DailyRun:
    """Run the daily job up to and including ``last_stage``. Stage errors propagate to the caller.

    Models train on the history rebuilt from the facts, or on the supplied adjusted history if
    ``train_on_proforma`` is set. All inputs are validated before anything is written. With
    ``resume``, a restart reuses the interrupted run's rollup instead of rescanning the facts.
    With ``incremental``, the facts are an append-only directory and only new files are read.
    """
    inputs = Inputs(spark, input_folder)
    grid_df = inputs.segment_grid
    branch_outlook_df = inputs.branch_outlook
    lookups = inputs.channel_map, inputs.region_map
    proforma_df = inputs.proforma_base if train_on_proforma else None
    legacy_df = inputs.legacy_outlook if last_stage is Stage.LEGACY_SYNC else None

    run = DailyRun(spark, output_folder, run_date)
    logger.info("daily outlook of %s: rollup", run_date)
    if incremental:
        totals = ingest_new_facts(
            inputs.path("sales_fact"), *lookups, f"{output_folder}/intake"
        )
        rollup_df = totals.table(SEGMENT_SALES).select(
            "year_month", *SEGMENT_DAY_KEYS, "qty"
        )
    else:
        rollup_df = segment_sales(inputs.sales_fact, *lookups)
    sales_df, branches_df = run_concurrently(
        spark,
        lambda: run.store_rollup(rollup_df, resume),
        lambda: run.summarise_branches(branch_outlook_df),
    )

    def train_models() -> None:
        training_df = run.rebuild_training_base(sales_df)
        run.fit_segments(
            training_df if proforma_df is None else proforma_df, grid_df, history_start
        )

    def build_base_tables() -> None:
        run_concurrently(
            spark,
            lambda: run.refresh_deflators(sales_df, deflator_months),
            lambda: run.reload_actuals(sales_df),
            train_models,
        )

    stages = {
        Stage.BASE_TABLES: build_base_tables,
        Stage.FORECASTS: lambda: run.append_forecasts(
            run.table("segment_models"), grid_df
        ),
        Stage.NET_OUTLOOK: lambda: run.store_net_outlook(sales_df),
        Stage.REPORT: lambda: run.publish_report(
            branches_df, run.daily_outlook(), run.table("projection")
        ),
        Stage.LEGACY_SYNC: lambda: sync_legacy_outlook(
            legacy_df,
            branch_outlook_df,
            run.daily_outlook(),
            run.path("legacy_outlook"),
            run_date,
        ),
    }
    for stage, execute in stages.items():
        logger.info("daily outlook of %s: %s", run_date, stage.value)
        execute()
        if stage is last_stage:
            break
    return run
