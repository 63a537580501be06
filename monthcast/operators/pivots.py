"""Pivot tables with zero fill, one total row and one total column, and no subtotals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions.columns import quoted
from monthcast.functions.measures import zero_if_null, sum_or_zero
from monthcast.functions.rules import all_not_null

IS_TOTAL = "is_total"
TOTAL_COLUMN = "total"

# Delimiter for composite pivot keys. The ASCII unit separator does not occur in names.
_SEPARATOR = "\x1f"
# Number of column-key buckets used to spread zero-filling of a long table across tasks.
_NUM_BUCKETS = 64


@dataclass(frozen=True)
class Pivot:
    """A wide pivot table and the mapping from its column names to column key values."""

    table: DataFrame
    row_keys: Sequence[str]
    column_keys: Sequence[str]
    headings: Mapping[str, Sequence[str]]

    def cells(self, value_col: str) -> DataFrame:
        """Unpivot to one row per cell, with ``is_total_row`` and ``is_total_column`` flags."""
        position = F.col("position")
        exploded = F.posexplode(
            F.expr(f"array({', '.join(map(quoted, self.headings))})")
        )
        labels = zip(self.column_keys, zip(*self.headings.values()))
        return self.table.select(
            IS_TOTAL, *self.row_keys, exploded.alias("position", value_col)
        ).select(
            F.col(IS_TOTAL).alias("is_total_row"),
            *self.row_keys,
            (position == len(self.headings) - 1).alias("is_total_column"),
            *(
                F.get(F.lit(list(values)), position).alias(key)
                for key, values in labels
            ),
            value_col,
        )


def with_total_row(
    df: DataFrame,
    row_keys: Sequence[str],
    measures: Sequence[str],
    label: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Sum the measures per row key, and add a total row to each ``within`` group.

    Rows with a null key are excluded. The total row has ``label`` as its first key and empty
    strings for the others; ``is_total`` distinguishes it from a data row with the same keys.
    Empty input produces no total row.
    """
    sum_exprs = [sum_or_zero(name).alias(name) for name in measures]
    sums_df = (
        df.filter(all_not_null(*within, *row_keys))
        .groupBy(*within, *row_keys)
        .agg(*sum_exprs)
    )
    labelled_keys = (
        F.when(F.col(IS_TOTAL), total_label)
        .otherwise(F.col(key).cast("string"))
        .alias(key)
        for key, total_label in zip(row_keys, _total_heading(label, len(row_keys)))
    )
    return (
        sums_df.withColumn(IS_TOTAL, F.explode(F.lit([False, True])))
        .groupBy(*within, IS_TOTAL, *labelled_keys)
        .agg(*sum_exprs)
    )


def pivot_with_totals(
    df: DataFrame,
    row_keys: Sequence[str],
    column_keys: Sequence[str],
    measure: str,
    label: str,
    headings: Mapping[str, Sequence[str]] | None = None,
    other: str | None = None,
    within: Sequence[str] = (),
) -> Pivot:
    """Pivot a measure, adding a total row (see ``with_total_row``) and a ``total`` column.

    ``headings`` fixes the schema by mapping each output column to its ``column_keys`` values, as
    strings. If omitted, the columns are inferred from the data, which costs an extra scan.
    Combinations without a heading are included in the total, and in the ``other`` column if given.
    """
    if headings is None:
        valid_df = df.filter(all_not_null(*within, *row_keys, *column_keys))
        reserved_names = (*within, IS_TOTAL, *row_keys, TOTAL_COLUMN, other or "")
        headings = _find_headings(valid_df, column_keys, reserved_names)
    extra_headings = {other: _total_heading(other, len(column_keys))} if other else {}
    extra_headings[TOTAL_COLUMN] = _total_heading(label, len(column_keys))

    # Pivot values from the data end in the separator, so they cannot collide with extra columns.
    pivot_values = [_SEPARATOR.join((*values, "")) for values in headings.values()]
    pivot_key = F.concat_ws(
        _SEPARATOR, *(F.col(key).cast("string") for key in column_keys), F.lit("")
    )
    if other:
        pivot_key = F.when(pivot_key.isin(pivot_values), pivot_key).otherwise(other)
    group_keys = [*within, IS_TOTAL, *row_keys]
    temp_names = [
        f"column_{index}" for index in range(len(headings) + len(extra_headings))
    ]
    pivot_df = (
        with_total_row(df, row_keys, [measure], label, within=[*within, *column_keys])
        .repartition(*group_keys)
        .withColumn("slot", F.explode(F.array(pivot_key, F.lit(TOTAL_COLUMN))))
        .groupBy(*group_keys)
        .pivot("slot", [*pivot_values, *extra_headings])
        .sum(measure)
        .toDF(*group_keys, *temp_names)
        .fillna(0.0, temp_names)
        .toDF(*group_keys, *headings, *extra_headings)
    )
    return Pivot(
        pivot_df, [*within, *row_keys], column_keys, {**headings, **extra_headings}
    )


def pivot_cells(
    df: DataFrame,
    row_keys: Sequence[str],
    column_keys: Sequence[str],
    measure: str,
    label: str,
) -> DataFrame:
    """Compute ``Pivot.cells`` without building a wide table, so any number of columns works.

    ``df`` is read three times, so aggregate and persist it first.
    """
    row_axis = ["is_total_row", *row_keys]
    column_axis = ["is_total_column", *column_keys]
    by_row_df = with_total_row(df, row_keys, [measure], label, within=column_keys)
    by_row_df = by_row_df.withColumnRenamed(IS_TOTAL, row_axis[0])
    sums_df = with_total_row(by_row_df, column_keys, [measure], label, within=row_axis)
    sums_df = sums_df.withColumnRenamed(IS_TOTAL, column_axis[0])
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(_NUM_BUCKETS - 1))).alias(
        "strip"
    )
    hash_bucket = F.pmod(F.hash(*column_axis), F.lit(_NUM_BUCKETS)).alias("strip")
    return (
        sums_df.filter(column_axis[0])
        .select(*row_axis, all_buckets)
        .join(sums_df.filter(row_axis[0]).select(*column_axis, hash_bucket), "strip")
        .join(sums_df, [*row_axis, *column_axis], "left")
        .select(*row_axis, *column_axis, zero_if_null(measure).alias(measure))
    )


def grand_total(measure: str = TOTAL_COLUMN) -> Column:
    """Return the measure for total rows, and null for all other rows."""
    return F.when(F.col(IS_TOTAL), F.col(measure))


def _total_heading(label: str, n_keys: int) -> tuple[str, ...]:
    return (label, *[""] * (n_keys - 1))


def _find_headings(
    df: DataFrame, column_keys: Sequence[str], reserved_names: Sequence[str]
) -> dict[str, tuple[str, ...]]:
    """Generate a column name for each distinct key combination, in key order.

    Underscores are appended to empty or conflicting names. As in Spark, names are case-insensitive.
    """
    combinations = (
        df.select(*column_keys)
        .distinct()
        .orderBy(*column_keys)
        .select(*(F.col(key).cast("string") for key in column_keys))
        .collect()
    )
    used_names = {"", *(name.lower() for name in reserved_names)}
    headings = {}
    for values in combinations:
        name = "_".join(values)
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        headings[name] = tuple(values)
    return headings
