"""Report tables and revision handling for the branch and daily outlooks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.codes import GROSS, NET_SALES, SALES
from monthcast.functions.dates import month_key
from monthcast.functions.measures import zero_if_null, ratio_unless_zero, sum_or_zero
from monthcast.functions.rules import (
    booked_in,
    counts_towards_outlook,
    all_not_null,
    has_indicator,
    is_not_base_migration,
)
from monthcast.operators.cleaning import clean_categories
from monthcast.operators.joins import join_null_safe, get_latest_per_key
from monthcast.operators.pivots import pivot_with_totals
from monthcast.periods import days_of_month, month_of

TOTAL_LABEL = "TOTAL"
# Products with dedicated columns in the branch report.
REPORTED_PRODUCTS = ("FIBRA", "NOVA FIBRA")

BUSINESS_LINE_KEYS = ("indicator", "product", "unit")
BRANCH_PRODUCT_KEYS = ("indicator", "product", "territory")
REVISION_KEYS = ("year_month", *BUSINESS_LINE_KEYS, "territory")


def branch_summary(branch_outlook: DataFrame, month: str) -> DataFrame:
    """Aggregate one month's outlook by branch and update time, excluding base migrations and gross."""
    return (
        clean_categories(branch_outlook)
        .filter(booked_in(month) & is_not_base_migration() & ~has_indicator(GROSS))
        .groupBy(
            "product",
            "indicator",
            "unit",
            F.col("territory").alias("branch"),
            "updated_at",
        )
        .agg(F.sum("qty").alias("qty"))
    )


def branch_pivot(
    summary: DataFrame, products: Sequence[str] = REPORTED_PRODUCTS
) -> DataFrame:
    """Pivot a ``branch_summary`` to one row per branch and one column per indicator and product."""
    headings = {
        f"{indicator} {product}".lower().replace(" ", "_"): (indicator, product)
        for indicator in (SALES, NET_SALES)
        for product in products
    }
    return pivot_with_totals(
        summary,
        ["branch"],
        ["indicator", "product"],
        "qty",
        TOTAL_LABEL,
        headings,
        "other_qty",
    ).table


def daily_pivot(daily_outlook: DataFrame, month: str) -> DataFrame:
    """Pivot a daily outlook to one row per indicator, product and group, and one column per day."""
    return pivot_with_totals(
        clean_categories(daily_outlook),
        row_keys=["indicator", "product", "mgmt_group"],
        column_keys=["sale_date"],
        measure="final_qty",
        label=TOTAL_LABEL,
        headings={f"day_{day:%d}": (day.isoformat(),) for day in days_of_month(month)},
        other="other_days",
    ).table


def branch_rows(df: DataFrame, *months: str) -> DataFrame:
    """Return the cleaned fact or outlook rows in ``months`` that count towards branch metrics."""
    filtered = df.filter(booked_in(*months) & all_not_null(*BRANCH_PRODUCT_KEYS))
    return clean_categories(filtered).filter(counts_towards_outlook())


def aggregate_revisions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate cleaned outlook rows by key and revision (``updated_at``)."""
    grouped = df.groupBy(*keys, "updated_at")
    return grouped.agg(F.count("*").alias("n_rows"), F.sum("qty").alias("qty"))


def get_latest_revisions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest revision for each key, treating a null ``updated_at`` as the oldest."""
    return get_latest_per_key(aggregate_revisions(df, keys), keys, "updated_at")


def published_outlook(branch_outlook: DataFrame, month: str) -> DataFrame:
    """Return each branch's latest published outlook for a month, per indicator and product."""
    published = branch_rows(branch_outlook, month).filter(all_not_null("updated_at"))
    latest = get_latest_revisions(published, BRANCH_PRODUCT_KEYS)
    return latest.select(*BRANCH_PRODUCT_KEYS, zero_if_null("qty").alias("outlook_qty"))


def month_totals(daily_outlook: DataFrame, month: str) -> DataFrame:
    """Sum a daily outlook's sales and net sales for one month, per business line."""
    days = days_of_month(month)
    return (
        clean_categories(daily_outlook)
        .filter(
            has_indicator(SALES, NET_SALES)
            & F.col("sale_date").between(days[0], days[-1])
        )
        .groupBy(*BUSINESS_LINE_KEYS)
        .agg(sum_or_zero("final_qty").alias("daily_qty"))
    )


def legacy_figures(legacy: DataFrame, branch_outlook: DataFrame) -> DataFrame:
    """Return ``legacy_qty`` and the current ``qty`` per month, business line and branch.

    ``qty`` comes from the branch's latest revision, falling back to the legacy system's value.
    """
    latest = get_latest_revisions(clean_categories(branch_outlook), REVISION_KEYS)
    revised_rows = latest.select(*REVISION_KEYS, zero_if_null("qty").alias("qty"))
    legacy_rows = clean_categories(legacy).select(
        *REVISION_KEYS, zero_if_null("qty").alias("legacy_qty")
    )
    return (
        legacy_rows.unionByName(revised_rows, allowMissingColumns=True)
        .groupBy(*REVISION_KEYS)
        .agg(F.sum("legacy_qty").alias("legacy_qty"), F.sum("qty").alias("qty"))
        .withColumn("qty", F.coalesce("qty", "legacy_qty"))
    )


def allocate_month_totals(
    figures: DataFrame, daily_outlook: DataFrame, month: str
) -> DataFrame:
    """Rescale ``legacy_figures`` so each business line in the daily outlook matches its total there.

    A line's monthly total is allocated to its branches in proportion to their signed quantities, or
    evenly if those sum to zero. A line with no branches gets a row with a null territory.
    """
    join_keys = ["year_month", *BUSINESS_LINE_KEYS]
    targets = month_totals(daily_outlook, month).withColumn("year_month", F.lit(month))
    branch_qty = zero_if_null("qty")
    line_window = Window.partitionBy(*join_keys)
    proportion = ratio_unless_zero(branch_qty, F.sum(branch_qty).over(line_window))
    share = F.coalesce(proportion, 1 / F.count("*").over(line_window))
    qty = F.coalesce(share * F.col("daily_qty"), branch_qty).alias("qty")
    return join_null_safe(figures, targets, join_keys, "full").select(
        *REVISION_KEYS, "legacy_qty", qty
    )


def covers_open_month(daily_outlook: DataFrame, run_date: date) -> bool:
    """Return whether a run published an outlook for the month containing ``run_date``.

    Always false on the first of a month: that run forecasts no days and has at most a few early
    actuals.
    """
    in_month = month_key("sale_date") == month_of(run_date)
    return run_date.day > 1 and not daily_outlook.filter(in_month).isEmpty()


def align_legacy_month(
    legacy: DataFrame,
    daily_outlook: DataFrame,
    month: str,
    location_keys: Sequence[str],
) -> DataFrame:
    """Restate one month of the legacy table so each business line sums to the daily outlook.

    The daily outlook lacks ``location_keys``, so a line's total is allocated in proportion to each
    location's legacy quantity, with negatives clamped to 0. Lines no longer published are set to
    0. If no location has a positive quantity, the total goes to a row with null location keys.
    """
    published = month_totals(daily_outlook, month)
    weights = (
        legacy.filter(booked_in(month))
        .select(
            *BUSINESS_LINE_KEYS,
            *location_keys,
            F.greatest("qty", F.lit(0.0)).alias("weight"),
        )
        .unionByName(published, allowMissingColumns=True)
        .groupBy(*BUSINESS_LINE_KEYS, *location_keys)
        .agg(F.sum("weight").alias("weight"), F.sum("daily_qty").alias("daily_qty"))
    )
    line_window = Window.partitionBy(*BUSINESS_LINE_KEYS)
    fallback_share = F.coalesce(*location_keys).isNull().cast("double")
    share = F.coalesce(
        F.try_divide(zero_if_null("weight"), F.sum("weight").over(line_window)),
        fallback_share,
    )
    return (
        weights.withColumns(
            {
                "share": share,
                "line_qty": zero_if_null(F.sum("daily_qty").over(line_window)),
            }
        )
        .filter(F.col("weight").isNotNull() | (F.col("share") > 0))
        .select(
            F.lit(month).alias("year_month"),
            *BUSINESS_LINE_KEYS,
            *location_keys,
            (F.col("share") * F.col("line_qty")).alias("qty"),
        )
    )


def reconcile(
    branch_outlook: DataFrame, daily_outlook: DataFrame, month: str
) -> DataFrame:
    """Compare branch and daily outlook totals per business line. A missing side is null, not 0."""
    branch_totals = (
        clean_categories(branch_outlook)
        .filter(booked_in(month) & counts_towards_outlook())
        .groupBy(*BUSINESS_LINE_KEYS)
        .agg(sum_or_zero("qty").alias("branch_qty"))
    )
    return (
        join_null_safe(
            branch_totals,
            month_totals(daily_outlook, month),
            BUSINESS_LINE_KEYS,
            "full",
        )
        .withColumn("gap", F.col("branch_qty") - F.col("daily_qty"))
        .withColumn("gap_ratio", F.try_divide("gap", "daily_qty"))
    )


def branch_accuracy(
    branch_outlook: DataFrame, facts: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Compute the error of each day's outlook revision against branch actuals for ``months``."""
    keys = ["year_month", *BRANCH_PRODUCT_KEYS]
    revisions = (
        branch_rows(branch_outlook, *months)
        .filter(all_not_null("updated_at"))
        .groupBy(*keys, F.to_date("updated_at").alias("revision_date"))
        .agg(sum_or_zero("qty").alias("outlook_qty"))
    )
    actuals = (
        branch_rows(facts, *months).groupBy(*keys).agg(F.sum("qty").alias("actual_qty"))
    )
    return (
        revisions.join(actuals, keys, "left")
        .withColumn("actual_qty", zero_if_null("actual_qty"))
        .withColumn("error", F.col("actual_qty") - F.col("outlook_qty"))
        .withColumn("error_ratio", F.try_divide("error", "actual_qty"))
    )
