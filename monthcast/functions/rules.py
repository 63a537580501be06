"""Business rules as predicates on cleaned rows. As in SQL, a null never satisfies a predicate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthcast import codes
from monthcast.functions.columns import quoted


def has_indicator(*indicators: str) -> Column:
    return F.col("indicator").isin(*indicators)


def is_acquisition() -> Column:
    """Match customer acquisitions, excluding base migrations and reactivations."""
    return F.col("detail").isin(*codes.ACQUISITION_DETAILS)


def is_not_base_migration() -> Column:
    """Match rows whose detail is non-null and is not a migration within the customer base."""
    return F.col("detail") != codes.BASE_MIGRATION


def counts_towards_outlook() -> Column:
    """Match the sales and net sales rows that count towards branch outlooks."""
    return has_indicator(codes.SALES, codes.NET_SALES) & is_not_base_migration()


def booked_in(*months: str) -> Column:
    """Match rows booked in the given ``yyyyMM`` months. The filter is pushed down to the scan."""
    return F.col("year_month").isin(list(months))


def booked_between(start_month: str, end_month: str) -> Column:
    """Match rows whose month key is in the inclusive range, using string comparison."""
    return F.col("year_month").between(start_month, end_month)


def all_not_null(*columns: str) -> Column:
    """Match rows where all the given columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def is_reported_movement(keyword: str) -> Column:
    """Match statement rows in a reported market whose type contains ``keyword`` (case-sensitive)."""
    return F.col("movement_type").contains(keyword) & F.col("market").isin(
        *codes.STATEMENT_MARKETS
    )


def management_group(
    management: Column, final_channel: Column, regional_code: Column
) -> Column:
    """Derive the management group that a sale is attributed to.

    Regionally managed sales map to their territory's region. Nationally managed telesales and web
    sales each have their own group. All other sales fall back to their ``management`` value.
    """
    national_group = (
        F.when(final_channel.isin(*codes.TELESALES_CHANNELS), codes.TELESALES_GROUP)
        .when(final_channel == codes.WEB_CHANNEL, codes.WEB_GROUP)
        .otherwise(management)
    )
    return (
        F.when(management == codes.NATIONAL_MANAGEMENT, national_group)
        .when(management == codes.REGIONAL_MANAGEMENT, regional_code)
        .otherwise(management)
    )
