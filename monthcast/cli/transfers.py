"""Commands that transfer tables between a relational database and the job directories."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from monthcast.cli.options import CommandGroup
from monthcast.jobs.daily import released_outlook
from monthcast.jobs.exports import publish_deflators, publish_projection
from monthcast.jobs.loads import extract_input
from monthcast.queries.common import segment_sales
from monthcast.sources.database import Database, ReadSplit
from monthcast.sources.inputs import Inputs

commands = CommandGroup("--url", "--jdbc-options")


@commands.add("--sql", "--split", "--output", "--into")
def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract a table from the source database into an input directory."""
    database = Database(args.url, args.jdbc_options)
    split = args.split and ReadSplit(*args.split)
    extract_input(database, args.sql, Inputs(spark, args.output), args.into, split)


@commands.add("--input", "--table")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a database table with the daily job's latest released projection in --input."""
    projection_df = released_outlook(spark, args.input).table("projection")
    publish_projection(projection_df, Database(args.url, args.jdbc_options), args.table)


@commands.add("--input", "--deflator-months", "--table")
def deflators(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a database table with deflators computed from the facts for the given months."""
    sales_df = segment_sales(Inputs(spark, args.input))
    database = Database(args.url, args.jdbc_options)
    publish_deflators(sales_df, args.deflator_months, database, args.table)
