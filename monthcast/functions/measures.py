"""Aggregates and ratios, with the null handling that the reports rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for floating-point error in sums that should cancel to zero.
_ZERO_TOLERANCE = 1e-6


def zero_if_null(quantity: Column | str) -> Column:
    """Replace a null quantity with 0."""
    return F.coalesce(quantity, F.lit(0.0))


def sum_or_zero(quantity: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(quantity))


def array_sum(quantities: Column | str) -> Column:
    """Sum the elements of an array, returning 0 for an empty array."""
    return F.aggregate(quantities, F.lit(0.0), lambda acc, x: acc + x)


def ratio_unless_zero(numerator: Column, denominator: Column) -> Column:
    """Divide by a sum of signed quantities, returning null if it is within tolerance of 0."""
    return F.when(F.abs(denominator) > _ZERO_TOLERANCE, numerator / denominator)


def indicator_sum(indicator: str) -> Column:
    """Sum ``qty`` for one indicator, counting all other rows as 0."""
    return F.sum(F.when(F.col("indicator") == indicator, F.col("qty")).otherwise(0.0))


def deflator(sales: Column | str, net_sales: Column | str) -> Column:
    """Return ``net_sales / sales - 1``, e.g. -0.25 for a 25% loss. Null if sales is 0 or null."""
    return F.try_divide(net_sales, sales) - 1
