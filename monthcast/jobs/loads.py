"""Full and incremental table loads for facts and outlook revisions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.dates import (
    format_timestamp,
    is_month_key,
    month_key,
    month_partition,
)
from monthcast.functions.rules import booked_in, is_acquisition
from monthcast.functions.text import clean_category
from monthcast.operators.cleaning import (
    CATEGORY_COLUMNS,
    clean_categories,
    prepare_facts,
    with_sale_date,
)
from monthcast.periods import checked_month
from monthcast.plans import audits
from monthcast.plans.outlook import REVISION_KEYS, aggregate_revisions
from monthcast.schemas import ACCEPTED, INGESTED_FACT, INPUT_SCHEMAS, SALES_FACT
from monthcast.sources.actions import cached
from monthcast.sources.database import Database, ReadSplit
from monthcast.sources.declared import require_columns
from monthcast.sources.inputs import Inputs
from monthcast.sources.merges import merge_aggregates, upsert
from monthcast.sources.sizing import small_tasks
from monthcast.sources.tables import reload_partitions, replace_table, unsorted_writes

TERRITORY_DAY_KEYS = ("year_month", "sale_date", "indicator", "product", "territory")
MUNICIPAL_DAY_KEYS = ("sale_date", "indicator", "product", "municipality")


def extract_input(
    database: Database,
    query: str,
    inputs: Inputs,
    name: str,
    split: ReadSplit | None = None,
) -> DataFrame:
    """Overwrite one table in an input folder with the result of a source database query.

    The query must use the column names declared in the schema. Columns are cast here, so
    quantities may be integers, decimals or strings.
    """
    result = database.read_query(inputs.spark, query, split)
    require_columns(result, INPUT_SCHEMAS[name], f"the query for {name}")
    typed_cols = (
        F.col(field.name).cast(field.dataType).alias(field.name)
        for field in INPUT_SCHEMAS[name]
    )
    return replace_table(result.select(*typed_cols), inputs.path(name))


def ingest_facts(facts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the typed fact table and its quarantine in one pass, and return both.

    Valid facts get a parsed date, are cleaned and are partitioned by booking month, so category
    and date filters can be pushed down. Invalid facts are stored unchanged, with the first failed
    check as their ``verdict``: ``bad_date``, ``bad_month`` or ``no_qty``. ``Inputs`` reads both in
    place of raw facts. Facts arrive roughly in month order, so they are written without a shuffle
    or a sort.
    """
    validation_status = (
        F.when(F.col("sale_date").isNull(), "bad_date")
        .when(~is_month_key(F.col("year_month")), "bad_month")
        .when(F.col("qty").isNull(), "no_qty")
        .otherwise(ACCEPTED)
    )
    is_valid = F.col("verdict") == ACCEPTED
    column_updates = {
        name: F.when(is_valid, clean_category(name)).otherwise(F.col(name))
        for name in SALES_FACT.names
        if name in CATEGORY_COLUMNS
    }
    column_updates["year_month"] = F.when(is_valid, F.col("year_month"))
    column_updates["rejected_month"] = F.when(~is_valid, F.col("year_month"))
    validated = (
        with_sale_date(facts)
        .withColumn("verdict", validation_status)
        .withColumns(column_updates)
    )
    inputs = Inputs(facts.sparkSession, folder)
    with unsorted_writes(facts.sparkSession):
        rows = validated.select(*INGESTED_FACT.names)
        replace_table(
            rows, inputs.path("sales_fact"), partition_by=["verdict", "year_month"]
        )
    return inputs.accepted_facts(), inputs.quarantined_facts()


def summarize_ingestion(accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Summarize both outputs of ``ingest_facts`` by booking month and ``verdict``."""
    return (
        accepted.withColumn("verdict", F.lit(ACCEPTED))
        .unionByName(with_sale_date(quarantined))
        .groupBy("year_month", "verdict")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("qty").alias("qty"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
    )


def audit_repeated_facts(facts: DataFrame, folder: str) -> DataFrame:
    """Write duplicates to ``repeated_facts``, then write and return ``inflation`` per branch."""
    with small_tasks(facts), cached(audits.find_duplicate_hashes(facts)) as hashes:
        candidates = audits.find_duplicate_candidates(facts, hashes)
        duplicates = replace_table(
            audits.repeated_facts(candidates), f"{folder}/repeated_facts"
        )
    return replace_table(
        audits.duplicate_inflation(facts, duplicates), f"{folder}/inflation"
    )


def build_territory_days(facts: DataFrame, path: str) -> DataFrame:
    """Overwrite the full table of daily totals per territory, partitioned by booking month."""
    daily_totals = _aggregate_territory_days(facts).hint("rebalance", "month")
    return replace_table(daily_totals, path, partition_by=["month"]).drop("month")


def reload_territory_days(
    facts: DataFrame, path: str, months: Sequence[str]
) -> DataFrame:
    """Rebuild the open months to include late facts. Other months are neither read nor written."""
    daily_totals = _aggregate_territory_days(
        facts.filter(booked_in(*map(checked_month, months)))
    )
    return reload_partitions(daily_totals, path, "month", months).drop("month")


def _aggregate_territory_days(facts: DataFrame) -> DataFrame:
    """Aggregate facts into daily totals per territory.

    Raw values have low cardinality at this grain, so facts are pre-aggregated and then cleaned
    once per group.
    """
    raw_groups = facts.groupBy(
        "year_month", "date_text", "indicator", "product", "territory"
    )
    return (
        prepare_facts(
            raw_groups.agg(F.count("*").alias("n_rows"), F.sum("qty").alias("qty"))
        )
        .groupBy(*TERRITORY_DAY_KEYS)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("qty").alias("qty"))
        .withColumn("month", month_partition(F.col("year_month")))
    )


def municipal_days(facts: DataFrame, extra_keys: Sequence[Column] = ()) -> DataFrame:
    """Aggregate daily acquisitions per municipality, as input for ``merge_municipal_days``."""
    return (
        prepare_facts(facts)
        .filter(is_acquisition())
        .groupBy(*MUNICIPAL_DAY_KEYS, *extra_keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("qty").alias("qty"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def merge_municipal_days(
    batch_totals: DataFrame, path: str, batch_id: str
) -> DataFrame:
    """Merge a new batch's ``municipal_days`` output into the stored totals.

    The merge is idempotent per ``batch_id``, so a redelivered batch is counted only once.
    """
    measures = {"n_rows": F.sum, "qty": F.sum, "last_loaded_at": F.max}
    sale_month = month_partition(month_key("sale_date"))
    return merge_aggregates(
        batch_totals, path, MUNICIPAL_DAY_KEYS, sale_month, measures, batch_id
    )


def upsert_branch_outlook(revisions: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of complete revisions into the current outlook table, ignoring stale ones."""
    updates = aggregate_revisions(clean_categories(revisions), REVISION_KEYS)
    booking_month = month_partition(F.col("year_month"))
    return upsert(updates, path, REVISION_KEYS, booking_month, version="updated_at")


def write_load_timestamp(
    control: DataFrame, path: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Write the control table with the same wall-clock load time (default: now) on every row."""
    load_time = (loaded_at or datetime.now()).replace(tzinfo=None)
    timestamped = control.withColumn(
        "loaded_at", format_timestamp(F.lit(load_time.isoformat()))
    )
    return replace_table(timestamped, path)
