"""Report and dashboard tables, and checks on the underlying outlooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthcast.codes import SALES
from monthcast.functions.measures import sum_or_zero
from monthcast.functions.rules import booked_in, has_indicator
from monthcast.operators import pivots
from monthcast.operators.cleaning import clean_categories
from monthcast.plans import dashboard, outlook
from monthcast.queries.settings import DEFAULTS, Settings
from monthcast.sources.folders import new_work_folder
from monthcast.sources.inputs import Inputs
from monthcast.sources.tables import replace_table


def branch_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the month's outlook by branch and update time, excluding base migrations and gross."""
    return outlook.branch_summary(
        Inputs(spark, data_dir).branch_outlook, settings.open_month
    )


def branch_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the month's outlook to a row per branch and a column per indicator and product."""
    return outlook.branch_pivot(branch_summary(spark, data_dir, settings))


def daily_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the daily outlook to a row per indicator, product and group, and a column per day."""
    return outlook.daily_pivot(
        Inputs(spark, data_dir).daily_outlook, settings.open_month
    )


def pivot_with_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a municipality-by-channel pivot of the month's sales with totals; return its cells."""
    facts = clean_categories(Inputs(spark, data_dir).sales_fact)
    sales = facts.filter(booked_in(settings.open_month) & has_indicator(SALES))
    work_dir = new_work_folder(spark, "sales_by_channel")
    aggregated_sales = sales.groupBy("municipality", "channel").agg(
        sum_or_zero("qty").alias("qty")
    )
    aggregated_sales = replace_table(aggregated_sales, f"{work_dir}/sums")
    pivot_args = (["municipality"], ["channel"], "qty", outlook.TOTAL_LABEL)
    replace_table(
        pivots.pivot_with_totals(aggregated_sales, *pivot_args).table,
        f"{work_dir}/wide",
    )
    return pivots.pivot_cells(aggregated_sales, *pivot_args)


def outlook_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the month's branch outlook against the daily outlook per business line."""
    inputs = Inputs(spark, data_dir)
    return outlook.reconcile(
        inputs.branch_outlook, inputs.daily_outlook, settings.open_month
    )


def branch_outlook_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each outlook revision for closed months with the branch's actual sales."""
    inputs = Inputs(spark, data_dir)
    return outlook.branch_accuracy(
        inputs.branch_outlook, inputs.sales_fact, settings.closed_months
    )


def dashboard_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the month's facts by the ten dashboard dimensions."""
    return dashboard.dashboard_extract(
        Inputs(spark, data_dir).sales_fact, settings.open_month
    )


def dashboard_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the month's daily quantity per indicator and product, with daily totals and labels."""
    return dashboard.dashboard_feed(
        Inputs(spark, data_dir).sales_fact, settings.open_month
    )


def quantity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per municipality with full and compact number labels."""
    return dashboard.labelled_municipal_totals(Inputs(spark, data_dir).sales_fact)
