"""File streaming commands. Without ``--every`` they process the available files and stop."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from monthcast.cli.options import CommandGroup
from monthcast.operators.smoothing import Search
from monthcast.schemas import SALES_FACT, STATEMENT_LINES
from monthcast.sources.inputs import Inputs
from monthcast.streaming import facts
from monthcast.streaming.job import StreamJob, read_parquet_stream
from monthcast.streaming.statements import statement_intake

commands = CommandGroup("--landing", "--output", "--every")


@commands.add("--input", "--month")
def follow_actuals(spark: SparkSession, args: Namespace) -> None:
    """Maintain a month's daily sales and net sales per segment, using the lookups in --input."""
    inputs = Inputs(spark, args.input)
    lookups = (inputs.channel_map, inputs.region_map)
    _run_streaming_job(
        facts.month_actuals(
            _read_sales_stream(spark, args), *lookups, args.month, args.output
        ),
        args,
    )


@commands.add()
def follow_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Maintain the dashboard's daily quantities and daily totals."""
    _run_streaming_job(
        facts.dashboard_totals(_read_sales_stream(spark, args), args.output), args
    )


@commands.add("--input", "--month")
def follow_attainment(spark: SparkSession, args: Namespace) -> None:
    """Track each branch's sales attainment against its outlook in --input."""
    outlook_df = Inputs(spark, args.input).branch_outlook
    _run_streaming_job(
        facts.branch_attainment(
            _read_sales_stream(spark, args), outlook_df, args.month, args.output
        ),
        args,
    )


@commands.add("--input")
def follow_loads(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly counts of loaded and invalid rows, using the channel lookup in --input."""
    channel_map_df = Inputs(spark, args.input).channel_map
    _run_streaming_job(
        facts.load_monitor(
            _read_sales_stream(spark, args), channel_map_df, args.output
        ),
        args,
    )


@commands.add("--history-start", "--method", "--horizon")
def follow_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Refresh the forecast for every municipality and product as new facts arrive."""
    stream_df = _read_sales_stream(spark, args)
    method = Search(args.method)
    job = facts.forecast_refresh(
        stream_df, args.output, args.history_start, method, args.horizon
    )
    _run_streaming_job(job, args)


@commands.add()
def follow_statements(spark: SparkSession, args: Namespace) -> None:
    """Ingest statement lines and maintain a per-file ingestion ledger."""
    _run_streaming_job(
        statement_intake(
            read_parquet_stream(spark, args.landing, STATEMENT_LINES), args.output
        ),
        args,
    )


def _read_sales_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet_stream(spark, args.landing, SALES_FACT)


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    if args.every is None:
        job.catch_up()
    else:
        job.start(args.every).awaitTermination()
