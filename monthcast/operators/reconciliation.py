"""Reconcile independent forecasts of a table's cells and totals so that they are coherent.

This is reconciliation by weighted least squares with structural weights (Wickramasuriya,
Athanasopoulos and Hyndman 2019). The textbook form inverts a matrix over all cells. At the optimum,
however, each cell's adjustment is a row shift plus a column shift, and a row's shift follows from
those of its columns. Only the column shifts are therefore solved for, and rows with the same set
of columns (``mix``) are aggregated in those equations. No step needs to collect all the cells.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from monthcast.operators.joins import join_null_safe
from monthcast.operators.segments import expand_cube_keys

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each iteration leaves at most a third of the error, so this many reach double precision.
_NUM_SWEEPS = 40
_COLUMN_DAY_KEYS = ("column", "sale_date")


def reconcile_forecasts(base_df: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Add ``n_cells`` and ``coherent_qty`` to forecasts with ``sale_date`` and ``base_qty``.

    Cells have both keys set; totals have one or both null. Each day needs a total for every row and
    column, plus a grand total. Per day, every coherent total equals the sum of its cells. Subject
    to that, the sum over all nodes of the squared adjustment divided by ``n_cells`` is minimized.
    Forecasts that are already coherent are unchanged, and no values are clipped.

    ``column_key`` should be the low-cardinality key, such as the product: a task holds one day's
    distinct column sets, and one value per column and day is broadcast. The cells are shuffled
    once, by row and day. ``base_df`` is read several times, so materialize or cache it.
    """
    key_aliases = {row_key: "row", column_key: "column"}
    is_cell = F.col("column").isNotNull()
    nodes_df = base_df.select(*key_aliases, "sale_date", "base_qty").withColumnsRenamed(
        key_aliases
    )

    row_nodes_df = _with_row_gaps(nodes_df.where(F.col("row").isNotNull()))
    cells_df = row_nodes_df.where(is_cell)
    column_sets_df = cells_df.groupBy("sale_date", "mix", "column").agg(
        F.count("*").alias("n_cells"),
        F.sum("base_qty").alias("base_qty"),
        F.avg("gap_per_cell").alias("gap_per_cell"),
    )
    totals_df = nodes_df.where(F.col("row").isNull()).drop("row")
    by_day = column_sets_df.unionByName(totals_df, allowMissingColumns=True).groupBy(
        "sale_date"
    )
    shift_schema = nodes_df.select(
        "column", "sale_date", F.col("base_qty").alias("shift")
    ).schema
    shifts_df = by_day.applyInPandas(_solve_column_shifts, shift_schema)

    adjusted_df = _with_adjusted_cells(row_nodes_df, shifts_df)
    column_totals_df = join_null_safe(
        totals_df, _column_sums(adjusted_df.where(is_cell)), _COLUMN_DAY_KEYS, "inner"
    )
    combined_df = _with_row_sums(adjusted_df).unionByName(
        column_totals_df, allowMissingColumns=True
    )
    coherent_df = combined_df.where(F.col("n_cells") > 0)
    output_keys = (F.col(alias).alias(name) for name, alias in key_aliases.items())
    return coherent_df.select(
        *output_keys, "sale_date", "n_cells", "base_qty", "coherent_qty"
    )


def _row_window() -> WindowSpec:
    """Return a window per row key and day, ordered by column so that all windows share a sort."""
    window = Window.partitionBy("row", "sale_date").orderBy("column")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _with_row_gaps(nodes_df: DataFrame) -> DataFrame:
    """Add each row's column-set hash (``mix``) and its total minus its cell sum, per cell."""
    is_total = F.col("column").isNull()
    qty = F.col("base_qty")
    row_total, cell_sum = (
        F.sum(F.when(cond, qty)).over(_row_window()) for cond in (is_total, ~is_total)
    )
    columns = F.sort_array(F.collect_list("column").over(_row_window()))
    gap_per_cell = F.try_divide(
        F.coalesce(row_total, F.lit(np.nan)) - cell_sum, F.size(columns)
    )
    return nodes_df.withColumns(
        {"mix": F.md5(F.to_json(columns)), "gap_per_cell": gap_per_cell}
    )


def _with_adjusted_cells(row_nodes_df: DataFrame, shifts_df: DataFrame) -> DataFrame:
    """Apply the shifts to cells, adding ``is_moved`` and ``moved_qty`` (null for row totals)."""
    lookup_df = F.broadcast(shifts_df.withColumn("is_moved", F.lit(True)))
    row_shift = (F.col("gap_per_cell") - F.avg("shift").over(_row_window())) / 2
    joined_df = row_nodes_df.join(lookup_df, list(_COLUMN_DAY_KEYS), "left")
    return joined_df.withColumn(
        "moved_qty", F.col("base_qty") + row_shift + F.col("shift")
    )


def _with_row_sums(adjusted_df: DataFrame) -> DataFrame:
    """Add ``n_cells`` and ``coherent_qty``, aggregated per row for totals, otherwise per cell."""
    cell_window = _row_window().rangeBetween(Window.currentRow, Window.currentRow)

    def aggregate_over_node(agg: Column) -> Column:
        is_total = F.col("column").isNull()
        return F.when(is_total, agg.over(_row_window())).otherwise(
            agg.over(cell_window)
        )

    return adjusted_df.withColumns(
        {
            "n_cells": aggregate_over_node(F.count("is_moved")),
            "coherent_qty": aggregate_over_node(F.sum("moved_qty")),
        }
    )


def _column_sums(cells_df: DataFrame) -> DataFrame:
    """Aggregate adjusted cells to daily ``n_cells`` and ``coherent_qty``, by column and overall."""
    column_sums_df = cells_df.groupBy(*_COLUMN_DAY_KEYS).agg(
        F.count("is_moved").alias("n_cells"), F.sum("moved_qty").alias("moved_qty")
    )
    grouped = expand_cube_keys(column_sums_df, ["column"]).groupBy(*_COLUMN_DAY_KEYS)
    n_cells = F.coalesce(F.sum("n_cells"), F.lit(0))
    return grouped.agg(
        n_cells.alias("n_cells"), F.sum("moved_qty").alias("coherent_qty")
    )


def _solve_column_shifts(day: pd.DataFrame) -> pd.DataFrame:
    """Solve for one day's column shifts by alternately optimizing the row and column shifts."""
    cells = day[day["mix"].notna()]
    totals = day[day["mix"].isna()]
    set_ids, (column_ids, names) = pd.factorize(cells["mix"])[0], pd.factorize(
        cells["column"]
    )
    n_cells = cells["n_cells"].to_numpy()
    gap_per_cell = cells["gap_per_cell"].to_numpy()
    targets = (
        totals.dropna(subset="column").set_index("column")["base_qty"].reindex(names)
    )
    grand_totals = totals.loc[totals["column"].isna(), "base_qty"]
    if targets.isna().any() or len(grand_totals) != 1 or np.isnan(gap_per_cell).any():
        raise ValueError(f"a total has no forecast for {day['sale_date'].iloc[0]}")

    counts = np.bincount(column_ids, n_cells)
    sums = np.bincount(column_ids, cells["base_qty"])
    column_gaps = targets.to_numpy() - sums
    grand_gap = grand_totals.item() - sums.sum()
    shifts = np.zeros(len(names))
    for _ in range(_NUM_SWEEPS):
        mean_shifts = np.bincount(set_ids, shifts[column_ids]) / np.bincount(set_ids)
        row_shift_sums = np.bincount(
            column_ids, n_cells * (gap_per_cell - mean_shifts[set_ids]) / 2
        )
        shared_shift = (2 * grand_gap - column_gaps.sum() - row_shift_sums.sum()) / (
            3 * counts.sum()
        )
        shifts = ((column_gaps - row_shift_sums) / counts + shared_shift) / 2
    return pd.DataFrame(
        {"column": names, "sale_date": day["sale_date"].iloc[0], "shift": shifts}
    )
