"""Gross statement reports: produced and projected installations and migrations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.codes import INSTALLATION, MIGRATION, STATEMENT_MARKETS
from monthcast.functions.measures import sum_or_zero
from monthcast.functions.rules import all_not_null, is_reported_movement
from monthcast.operators.pivots import (
    IS_TOTAL,
    Pivot,
    pivot_with_totals,
    with_total_row,
)
from monthcast.operators.statement_lines import (
    ACCEPTED,
    AMOUNTS,
    SKIPPED,
    accepted_records,
    is_rejected,
    validate_lines,
)

MARKET_HEADINGS = {market.lower(): (market,) for market in STATEMENT_MARKETS}


def installation_pivot(
    records: DataFrame,
    group_keys: Sequence[str] = (),
    headings: Mapping[str, Sequence[str]] | None = None,
) -> Pivot:
    """Pivot projected installations by state and market, inferring ``headings`` if omitted."""
    installations = records.filter(is_reported_movement(INSTALLATION))
    return pivot_with_totals(
        installations,
        ["state"],
        ["market"],
        "projected",
        INSTALLATION,
        headings,
        within=group_keys,
    )


def migration_summary(records: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Sum produced and projected migrations per market and add a total row."""
    migrations = records.filter(is_reported_movement(MIGRATION))
    return with_total_row(migrations, ["market"], AMOUNTS, MIGRATION, group_keys)


def report_cells(installations: Pivot, migrations: DataFrame) -> DataFrame:
    """Unpivot and union both statement report tables, giving one row per cell."""
    installation_cells = installations.cells("amount").select(
        F.lit(INSTALLATION).alias("report"),
        "is_total_row",
        F.col("state").alias("row_label"),
        F.col("market").alias("column_label"),
        "amount",
    )
    row_keys = [
        F.lit(MIGRATION).alias("report"),
        F.col(IS_TOTAL).alias("is_total_row"),
        F.col("market").alias("row_label"),
    ]
    migration_cells = migrations.unpivot(
        row_keys, list(AMOUNTS), "column_label", "amount"
    )
    return installation_cells.unionByName(migration_cells)


def daily_change(lines: DataFrame) -> DataFrame:
    """Compute the change in installations per state and market between consecutive snapshots.

    A state and market pair missing from a snapshot counts as 0. Only the list of snapshot dates,
    at most one per calendar day, is sent to every task.
    """
    keys = ["state", "market"]
    sums = [sum_or_zero(name).alias(name) for name in AMOUNTS]
    snapshot_dates = (
        lines.select("file_date").distinct().agg(F.collect_set("file_date")).scalar()
    )
    candidate_lines = lines.filter(F.col("line_text").contains(INSTALLATION))
    records = accepted_records(validate_lines(candidate_lines))
    amounts_by_date = F.map_from_entries(
        F.collect_list(F.struct("file_date", F.struct(*AMOUNTS)))
    )
    amounts = F.try_element_at("by_copy", "file_date")
    window = Window.partitionBy(*keys).orderBy("file_date")
    return (
        records.filter(is_reported_movement(INSTALLATION) & all_not_null("state"))
        .groupBy(*keys, "file_date")
        .agg(*sums)
        .groupBy(*keys)
        .agg(amounts_by_date.alias("by_copy"))
        .withColumn("copies", snapshot_dates)
        .withColumn("file_date", F.explode_outer("copies"))
        .select("file_date", *keys, *(amounts[name].alias(name) for name in AMOUNTS))
        .fillna(0.0, list(AMOUNTS))
        .withColumn("previous_date", F.lag("file_date").over(window))
        .withColumns(
            {
                f"{name}_change": F.col(name) - F.lag(name).over(window)
                for name in AMOUNTS
            }
        )
    )


def summarise_files(validated_lines: DataFrame) -> DataFrame:
    """Count each file's lines by validation result and sum the amounts of its accepted records."""
    return validated_lines.groupBy("file_id", "file_date").agg(
        F.count_if(F.col("verdict") == SKIPPED).alias("n_skipped"),
        F.count_if(F.col("verdict") == ACCEPTED).alias("n_accepted"),
        F.count_if(is_rejected()).alias("n_rejected"),
        *(sum_or_zero(name).alias(name) for name in AMOUNTS),
    )


def snapshot_sizes(lines: DataFrame) -> DataFrame:
    """Count the files, lines, distinct lines and characters in each daily snapshot."""
    return lines.groupBy("file_date").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count("*").alias("n_lines"),
        F.count_distinct("line_text").alias("n_distinct_lines"),
        F.sum(F.length("line_text")).alias("n_chars"),
    )
