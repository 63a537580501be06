"""Extracts and profiles of the sales facts and the pro forma history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.codes import MUNICIPAL_SERIES
from monthcast.functions.rules import is_acquisition
from monthcast.jobs.loads import audit_repeated_facts
from monthcast.operators import profiling
from monthcast.operators.cleaning import clean_categories, with_sale_date
from monthcast.operators.segments import assign_management_group
from monthcast.plans import arrivals, audits, changes, sales
from monthcast.queries.common import municipal_sales, segment_sales
from monthcast.queries.settings import DEFAULTS, Settings
from monthcast.schemas import SALES_FACT
from monthcast.sources.folders import new_work_folder
from monthcast.sources.inputs import Inputs
from monthcast.sources.sizing import materialize_in_small_tasks


def fact_management_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned facts with their parsed sale date and assigned management group."""
    inputs = Inputs(spark, data_dir)
    attributed_facts = assign_management_group(
        inputs.sales_fact, inputs.channel_map, inputs.region_map
    )
    return with_sale_date(attributed_facts).select(
        "sale_date",
        "year_month",
        "indicator",
        "detail",
        "product",
        "unit",
        "territory",
        "municipality",
        "channel",
        "mgmt_group",
        "qty",
        "loaded_at",
    )


def study_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum settled months' acquisitions by day, product, location and channel for model studies."""
    facts = Inputs(spark, data_dir).sales_fact
    return materialize_in_small_tasks(
        sales.study_extract(facts, *settings.study_months), facts
    )


def extract_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the data type and null count of each column in the study extract."""
    facts = Inputs(spark, data_dir).sales_fact
    extract = sales.study_extract(facts, *settings.study_months)
    return materialize_in_small_tasks(profiling.column_profile(extract), facts)


def indicator_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales and net sales into separate columns by booking month, municipality and product."""
    acquisitions = clean_categories(Inputs(spark, data_dir).sales_fact).filter(
        is_acquisition()
    )
    return sales.indicator_sums(acquisitions, ["year_month", *MUNICIPAL_SERIES])


def training_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the pro forma history to daily totals per indicator and segment."""
    proforma = Inputs(spark, data_dir).proforma_base
    return sales.training_history(proforma, settings.segment_history_start)


def proforma_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the pro forma history with the history rebuilt from facts, by day and segment."""
    inputs = Inputs(spark, data_dir)
    start_date = settings.segment_history_start
    return audits.proforma_gap(inputs.proforma_base, segment_sales(inputs), start_date)


def lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and unused keys in the channel and territory lookup tables."""
    inputs = Inputs(spark, data_dir)
    return audits.lookup_audit(inputs.sales_fact, inputs.channel_map, inputs.region_map)


def date_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each date string is parsed and whether it matches its booking month."""
    return audits.date_text_audit(Inputs(spark, data_dir).sales_fact)


def repeated_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write out duplicate facts and report how much they inflate each branch's monthly total."""
    return audit_repeated_facts(
        Inputs(spark, data_dir).sales_fact, new_work_folder(spark, "repeats")
    )


def late_arrival_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the arrival lag of facts in days, over months old enough to be complete."""
    return arrivals.late_arrival_profile(
        Inputs(spark, data_dir).sales_fact, *settings.settled_days
    )


def late_fact_nowcast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the final total for each closed day of the month, including late-arriving facts."""
    facts = Inputs(spark, data_dir).sales_fact
    return arrivals.nowcast(facts, settings.run_date, *settings.settled_days)


def month_pace_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the change from the same days of last month by offer, class and location."""
    return changes.pace_contributions(
        Inputs(spark, data_dir).sales_fact, settings.run_date
    )


def run_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run calendar's dates and date keys for each load date."""
    return arrivals.load_calendar(Inputs(spark, data_dir).sales_fact)


def approx_fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for each raw column, per booking month."""
    facts = Inputs(spark, data_dir).sales_fact.select(*SALES_FACT.names)
    return profiling.approximate_profile(facts, ["year_month"])


def approx_selling_municipalities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct municipalities with sales per product, daily and over a rolling 28 days."""
    positive_sales = municipal_sales(spark, data_dir, settings).filter(F.col("qty") > 0)
    return profiling.rolling_approx_distinct(
        positive_sales, ["product"], "municipality", n_days=28
    )
