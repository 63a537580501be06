"""Helpers for referencing and evaluating columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains special characters."""
    return F.col(quoted(name))


def evaluate_once(expr: Column) -> Column:
    """Prevent an expensive expression from being inlined into the filters and lambdas that use it.

    Predicate pushdown moves a filter below the projection that defines its column, so the column
    is computed in both places. Spark cannot push it below a generator. Use with ``withColumn``.
    """
    return F.explode(F.array(expr))
