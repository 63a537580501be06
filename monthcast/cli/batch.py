"""Batch commands that read an input directory and write results under an output directory."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from monthcast.cli.options import CSV_FLAGS, CommandGroup, csv_options
from monthcast.jobs import loads, projections
from monthcast.jobs.daily import Stage, run_daily_outlook
from monthcast.jobs.intake import ingest_new_facts
from monthcast.jobs.model_refresh import refresh_municipal_forecasts
from monthcast.jobs.statement import (
    load_archived_statements,
    load_statement_file,
    run_statement_report,
)
from monthcast.jobs.study import run_model_study
from monthcast.operators.smoothing import Search
from monthcast.plans.dashboard import dashboard_feed
from monthcast.plans.sales import municipal_sales
from monthcast.queries.catalog import run_query
from monthcast.queries.settings import Settings
from monthcast.sources.folders import build_dated_path
from monthcast.sources.inputs import Inputs
from monthcast.sources.tables import replace_table
from monthcast.sources.text_lines import read_numbered_lines

commands = CommandGroup("--input", "--output")


@commands.add(
    "--run-date",
    "--history-start",
    "--deflator-months",
    "--train-on-proforma",
    "--last-stage",
    "--resume",
    "--incremental",
)
def daily(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job, from raw facts to the published outlook report."""
    run_daily_outlook(
        spark,
        args.input,
        args.output,
        args.run_date,
        args.deflator_months,
        args.history_start,
        train_on_proforma=args.train_on_proforma,
        last_stage=Stage(args.last_stage),
        resume=args.resume,
        incremental=args.incremental,
    )


@commands.add("--run-date", "--history-start", "--method")
def project(spark: SparkSession, args: Namespace) -> None:
    """Build the monthly projection with all segments aligned to the day before the run date."""
    inputs = Inputs(spark, args.input)
    path = f"{args.output}/projections"
    projections.project_as_of(
        inputs, path, args.run_date, args.history_start, Search(args.method)
    )


@commands.add("--run-dates", "--history-start", "--method")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill projections for past run dates, using only the facts known as of each date."""
    inputs = Inputs(spark, args.input)
    path = f"{args.output}/backfill"
    method = Search(args.method)
    projections.backfill_run_dates(
        inputs, path, *args.run_dates, args.history_start, method
    )


@commands.add("--run-dates", "--history-start", "--method")
def bridge(spark: SparkSession, args: Namespace) -> None:
    """Break down the change in each segment's outlook between two run dates in the same month."""
    inputs = Inputs(spark, args.input)
    path = f"{args.output}/bridge"
    method = Search(args.method)
    projections.bridge_run_dates(
        inputs, path, *args.run_dates, args.history_start, method
    )


@commands.add("--run-date", "--history-start", "--method", "--horizon", "--incremental")
def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a model per municipality and product, and write its forecast."""
    _run_forecast_refresh(spark, args, afresh=True)


@commands.add("--run-date", "--history-start", "--method", "--horizon", "--incremental")
def advance(spark: SparkSession, args: Namespace) -> None:
    """Update the saved models with newly closed days, refitting only where needed."""
    _run_forecast_refresh(spark, args, afresh=False)


def _run_forecast_refresh(spark: SparkSession, args: Namespace, afresh: bool) -> None:
    refresh_municipal_forecasts(
        Inputs(spark, args.input),
        args.output,
        args.history_start,
        args.run_date,
        Search(args.method),
        args.horizon,
        afresh=afresh,
        incremental=args.incremental,
    )


@commands.add("--run-date", "--history-start", "--method")
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Write hierarchically reconciled forecasts for municipalities, products and the company."""
    sales_df = municipal_sales(Inputs(spark, args.input).sales_fact, args.history_start)
    output_folder = build_dated_path(f"{args.output}/hierarchy", args.run_date)
    projections.store_coherent_forecast(
        sales_df, output_folder, args.run_date, Search(args.method)
    )


@commands.add("--deliveries", *CSV_FLAGS)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Load CSV deliveries of closed statements, with varying schemas, into one typed table."""
    delivery_paths = {
        n: f"{args.input}/{name}" for n, name in enumerate(args.deliveries, start=1)
    }
    path = Inputs(spark, args.output).path("gross_statement")
    load_archived_statements(spark, delivery_paths, path, **csv_options(args))


@commands.add(*CSV_FLAGS)
def load_statement(spark: SparkSession, args: Namespace) -> None:
    """Load a single large CSV file (--input) in parallel, preserving each record's position."""
    load_statement_file(
        spark, args.input, f"{args.output}/statement_records", **csv_options(args)
    )


@commands.add("--run-date")
def statement(spark: SparkSession, args: Namespace) -> None:
    """Archive the statement CSV files in --input and publish their report."""
    lines_df = read_numbered_lines(spark, args.input, args.run_date)
    run_statement_report(lines_df, args.output, args.run_date)


@commands.add("--months", "--cutoff", "--indicator")
def study(spark: SparkSession, args: Namespace) -> None:
    """Profile, decompose, backtest and forecast one indicator's daily total."""
    facts_df = Inputs(spark, args.input).sales_fact
    run_model_study(facts_df, args.output, *args.months, args.indicator, args.cutoff)


@commands.add("--month")
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write one month's chart-ready daily quantities."""
    feed_df = dashboard_feed(Inputs(spark, args.input).sales_fact, args.month)
    replace_table(feed_df, f"{args.output}/dashboard_feed")


@commands.add()
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load raw facts into a typed table and quarantine invalid rows."""
    loads.ingest_facts(Inputs(spark, args.input).sales_fact, f"{args.output}/ingested")


@commands.add("--landing")
def intake(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new fact files from --landing into the stored training base."""
    inputs = Inputs(spark, args.input)
    ingest_new_facts(
        args.landing, inputs.channel_map, inputs.region_map, f"{args.output}/intake"
    )


@commands.add()
def repeats(spark: SparkSession, args: Namespace) -> None:
    """Write duplicate facts and their contribution to each branch's monthly total."""
    loads.audit_repeated_facts(
        Inputs(spark, args.input).sales_fact, f"{args.output}/repeats"
    )


@commands.add("--batch-id")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of new facts into the stored daily totals per municipality."""
    changes_df = loads.municipal_days(Inputs(spark, args.input).sales_fact)
    loads.merge_municipal_days(
        changes_df, f"{args.output}/municipal_days", args.batch_id
    )


@commands.add("--open-months")
def reload(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the stored daily totals per territory for the given months."""
    facts_df = Inputs(spark, args.input).sales_fact
    loads.reload_territory_days(
        facts_df, f"{args.output}/territory_days", args.open_months
    )


@commands.add()
def revise(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of revisions into the current branch outlook table."""
    revisions_df = Inputs(spark, args.input).branch_outlook
    loads.upsert_branch_outlook(revisions_df, f"{args.output}/current_outlook")


@commands.add()
def stamp(spark: SparkSession, args: Namespace) -> None:
    """Write the load control table with the current timestamp on every row."""
    loads.write_load_timestamp(
        Inputs(spark, args.input).load_control, f"{args.output}/load_control"
    )


@commands.add("--name", "--run-date")
def query(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a predefined query, such as an audit or a backtest, for a run date."""
    result_df = run_query(args.name, spark, args.input, Settings(args.run_date))
    replace_table(
        result_df, build_dated_path(f"{args.output}/{args.name}", args.run_date)
    )
