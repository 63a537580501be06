"""Test forecast reconciliation against weighted least squares on the full summing matrix."""

from datetime import date
from itertools import product
from random import Random

import numpy as np
import pytest

from monthcast.operators.reconciliation import reconcile_forecasts
from monthcast.periods import days_between
from monthcast.queries import projections, series_sql
from monthcast.queries.settings import Settings
from monthcast.sources.tables import replace_table
from tests import plain_smoothing as plain
from tests.stages import recorded_stages
from tests.support import assert_rows, make_df, run_sql

BASE_FORECAST_SCHEMA = "town string, offer string, sale_date date, base_qty double"
CLOSED = date(2023, 10, 15)
AHEAD = days_between(date(2023, 10, 16), date(2023, 10, 31))


def build_summing_matrix(cells):
    """Return the hierarchy nodes and the matrix mapping each node to its bottom-level cells."""
    nodes = sorted(
        {x for a, b in cells for x in product((a, None), (b, None))}, key=repr
    )
    membership = [
        [x in (a, None) and y in (b, None) for a, b in cells] for x, y in nodes
    ]
    return nodes, np.array(membership)


def build_reference_rows(cells, day, base_qty):
    nodes, matrix = build_summing_matrix(cells)
    scale = matrix.sum(axis=1) ** -0.5
    solution = np.linalg.lstsq(
        matrix * scale[:, None], np.array(base_qty) * scale, rcond=None
    )[0]
    columns = matrix.sum(axis=1).tolist(), base_qty, (matrix @ solution).tolist()
    return [(*node, day, *values) for node, *values in zip(nodes, *columns)]


def run_reconciliation(spark, rows):
    base_df = make_df(spark, [(*row[:3], row[4]) for row in rows], BASE_FORECAST_SCHEMA)
    return reconcile_forecasts(base_df, "town", "offer")


def test_each_day_matches_weighted_least_squares_for_any_cell_layout(spark):
    rng = Random(2)
    towns = [f"town {n}" for n in range(30)]
    offers = list("abcdefgh")
    layouts = [
        [("only", "")],
        list(product(towns, offers[:2])),
        list(zip(towns, offers)),
        [*zip(towns, offers), *zip(towns, offers[1:])],
        *(rng.sample(list(product(towns, offers)), count) for count in (12, 60, 200)),
    ]
    expected = []
    for day, cells in zip(AHEAD, layouts):
        base_qty = [
            rng.gauss(0, 10 ** rng.randint(0, 5))
            for _ in build_summing_matrix(cells)[0]
        ]
        expected += build_reference_rows(cells, day, base_qty)
    assert_rows(run_reconciliation(spark, expected), expected)


def test_coherent_forecasts_are_unchanged_and_missing_total_raises(spark):
    cells = [("x", "a"), ("x", "b"), ("y", "a")]
    base_qty = (build_summing_matrix(cells)[1] @ [1.5, -2.0, 7.0]).tolist()
    rows = build_reference_rows(cells, CLOSED, base_qty)
    assert_rows(
        run_reconciliation(spark, rows).select("base_qty", "coherent_qty"),
        zip(base_qty, base_qty),
    )
    with pytest.raises(Exception, match="a total has no forecast"):
        run_reconciliation(
            spark, [row for row in rows if row[:2] != ("y", None)]
        ).collect()


def test_sums_duplicate_cells_and_drops_nodes_without_cells_or_date(spark):
    single_cell_nodes = build_summing_matrix([("x", "a")])[0]
    valid_rows = [
        *[("x", "a", CLOSED, 2, 1.0, 2.0)] * 2,
        ("y", "a", CLOSED, 1, 4.0, 4.0),
        ("x", None, CLOSED, 2, 2.0, 2.0),
        ("y", None, CLOSED, 1, 4.0, 4.0),
        (None, "a", CLOSED, 3, 6.0, 6.0),
        (None, None, CLOSED, 3, 6.0, 6.0),
    ]
    invalid_rows = [
        ("no cells", None, CLOSED, 0, 5.0),
        (None, "no cells", CLOSED, 0, 5.0),
        *((*node, None, 1, 1.0) for node in single_cell_nodes),
    ]
    assert_rows(run_reconciliation(spark, valid_rows + invalid_rows), valid_rows)
    assert run_reconciliation(spark, []).collect() == []


def test_null_forecast_stays_null_and_all_null_row_raises(spark):
    def build_rows_with_null_cell(cells):
        base_qty = (
            build_summing_matrix(cells)[1] @ np.arange(len(cells), dtype=float)
        ).tolist()
        rows = build_reference_rows(cells, CLOSED, base_qty)
        return [(*row[:4], None, None) if row[:2] == cells[0] else row for row in rows]

    rows = build_rows_with_null_cell(list(product("xy", "ab")))
    assert_rows(run_reconciliation(spark, rows), rows)
    with pytest.raises(Exception, match="a total has no forecast"):
        run_reconciliation(spark, build_rows_with_null_cell([("x", "a")])).collect()


def test_nodes_are_shuffled_once(spark, tmp_path, session_setting):
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    towns = [None, *(f"town {n}" for n in range(500))]
    rows = list(product(towns, [None, "a", "b"], AHEAD[:2], [1.0]))
    base_df = replace_table(
        make_df(spark, rows, BASE_FORECAST_SCHEMA), str(tmp_path / "base")
    )
    with recorded_stages(spark) as stages:
        assert len(reconcile_forecasts(base_df, "town", "offer").collect()) == len(rows)
    assert sum(stage.rows_sent for stage in stages) < 1.2 * len(rows)


def test_query_reconciles_grid_search_forecasts_for_all_nodes(spark, awkward_dir):
    cells = {}
    for *cell, day, qty in run_sql(series_sql.RESAMPLE_DAILY, awkward_dir)[1]:
        if day <= CLOSED:
            cells.setdefault(tuple(cell), {})[day] = qty

    def forecast_node(membership):
        cell_series = [
            series for series, is_member in zip(cells.values(), membership) if is_member
        ]
        dates = days_between(min(map(min, cell_series)), CLOSED)
        values = [sum(series.get(day, 0.0) for series in cell_series) for day in dates]
        if len(values) < 14:
            return [0.0] * len(AHEAD)
        return list(
            map(
                plain.run(values, plain.grid_search_weights(values)).forecast,
                range(1, 17),
            )
        )

    daily_forecasts = zip(*map(forecast_node, build_summing_matrix(cells)[1]))
    expected = [
        row
        for day, base_qty in zip(AHEAD, daily_forecasts)
        for row in build_reference_rows(cells, day, base_qty)
    ]
    assert_rows(projections.coherent_forecast(spark, awkward_dir), expected)


def test_forecast_is_empty_on_first_day_of_month(spark, company_dir):
    assert projections.coherent_forecast(
        spark, company_dir, Settings(date(2023, 10, 1))
    ).isEmpty()
