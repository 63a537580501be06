"""Tests for the hierarchy's leaf and aggregate series and the shuffle volume of building them."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from monthcast.codes import MUNICIPAL_SERIES
from monthcast.operators.segments import aggregate_all_slices
from monthcast.operators.series import pack_series
from monthcast.periods import days_between
from monthcast.plans import hierarchy
from monthcast.sources.tables import replace_table
from tests.stages import recorded_stages
from tests.support import make_df

SALES_SCHEMA = "municipality string, product string, sale_date date, qty double"
CLOSED = date(2023, 10, 15)
RUN_DATE = date(2023, 10, 16)
EDGE_CASE_SALES = [
    *product(
        ["x", "", None],
        ["a", "", None],
        [CLOSED, RUN_DATE, None],
        [1.5, 1.5, -4.0, None],
    ),
    ("x", "b", date(2023, 10, 2), None),
    ("no product", None, date(2023, 10, 3), 2.0),
    (None, "no town", date(2023, 10, 1), 8.0),
    ("too late", "a", RUN_DATE, 16.0),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_SALES, []], ids=["odd", "empty"])
def test_node_series_match_slice_aggregates_with_nulls_and_duplicates(spark, rows):
    sales = make_df(spark, rows, SALES_SCHEMA)
    end_date = F.lit(CLOSED)
    expected = pack_series(
        aggregate_all_slices(sales, MUNICIPAL_SERIES), MUNICIPAL_SERIES, end_date
    )
    actual = hierarchy.node_series(sales, end_date)
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_base_forecasts_shuffle_daily_sums_only_twice_across_all_levels(
    spark, tmp_path
):
    municipalities = [f"town {n}" for n in range(200)]
    days = days_between(date(2023, 10, 1), CLOSED)
    rows = list(product(municipalities, "ab", days, [1.0]))
    sales = replace_table(make_df(spark, rows, SALES_SCHEMA), str(tmp_path / "sales"))
    with recorded_stages(spark) as stages:
        assert len(hierarchy.base_forecasts(sales, RUN_DATE).collect()) == 201 * 3 * 16
    assert sum(stage.rows_sent for stage in stages) < 2.2 * len(rows)
