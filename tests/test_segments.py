"""Test group assignment, the segment grid, slices and deflators on hand-checkable data."""

from datetime import date

import pytest

from monthcast import schemas
from monthcast.operators import segments
from monthcast.operators.joins import join_null_safe
from monthcast.plans import sales
from tests.support import assert_rows, make_fact, make_facts_df, make_df

CHANNELS = [
    ("Shop ", "gestao regional", "LOJA"),
    ("PHONE", "GESTAO NACIONAL", "TLV ATIVO"),
    ("SITE", "GESTAO NACIONAL", "WEB"),
    ("PARTNER", "GESTAO NACIONAL", "PARCEIRO"),
    (None, "GESTAO NACIONAL", "WEB"),
]


def august(day):
    return date(2023, 8, day)


FACTS = [
    make_fact(august(1), qty=10.0),
    make_fact(august(1), qty=4.0, detail="mig aquisicao ", date_text="1-8-2023"),
    make_fact(august(2), qty=99.0, detail="MIG BASE"),
    make_fact(august(2), qty=7.0, indicator="GROSS"),
    make_fact(august(4), qty=6.0),
    make_fact(august(7), qty=15.0, indicator="VLL"),
    make_fact(august(8), qty=8.0, channel="PHONE"),
    make_fact(august(15), qty=2.0, territory="UNMAPPED"),
    make_fact(august(15), qty=5.0, channel=None),
    make_fact(august(28), qty=1.0, channel="PARTNER"),
    make_fact(august(29), qty=3.0, channel="SITE", indicator="VLL"),
    make_fact(date(2023, 7, 3), qty=80.0),
]


def run_segment_sales(spark, facts, regions=(("NORTH", "RSE"),)):
    return sales.segment_sales(
        make_facts_df(spark, facts),
        make_df(spark, CHANNELS, schemas.CHANNEL_MAP),
        make_df(spark, regions, schemas.REGION_MAP),
    )


def test_actuals_keep_unmatched_sales_in_null_group(spark):
    actuals_df = sales.month_actuals(run_segment_sales(spark, FACTS), "202308")
    assert_rows(
        actuals_df.select("sale_date", "mgmt_group", "qty"),
        [
            (august(1), "RSE", 14.0),
            (august(4), "RSE", 6.0),
            (august(8), "TLV", 8.0),
            (august(15), None, 7.0),
            (august(28), "GESTAO NACIONAL", 1.0),
        ],
    )


def test_duplicate_lookup_keys_cause_join_fan_out(spark):
    regions = [("NORTH", "RSE"), ("north", "RSE"), ("NORTH", "RNN")]
    sales_df = run_segment_sales(spark, [make_fact(qty=5.0)], regions)
    assert_rows(sales_df.select("mgmt_group", "qty"), [("RSE", 10.0), ("RNN", 5.0)])


def test_complete_grid_returns_all_key_combinations(spark):
    grid_df = make_df(spark, [("a", "U", "G"), ("B", "u ", "H")], schemas.SEGMENT_GRID)
    expected = [(product, "U", group) for product in "AB" for group in "GH"]
    assert_rows(segments.complete_grid(grid_df), expected)


def test_restrict_to_grid_does_not_duplicate_rows(spark):
    grid_df = make_df(spark, [("a", "U", "G"), ("A ", "U", "G")], schemas.SEGMENT_GRID)
    df = make_df(
        spark,
        [("A", "U", "G"), ("A", "U", None), ("B", "U", "G")],
        schemas.SEGMENT_GRID,
    )
    assert_rows(segments.restrict_to_grid(df, grid_df), [("A", "U", "G")])


@pytest.fixture
def history(spark):
    rows = [
        ("A", "U", august(1), 1.0),
        ("A", None, august(1), 2.0),
        ("B", "U", august(1), 4.0),
    ]
    return make_df(
        spark, rows, "product string, unit string, sale_date date, qty double"
    )


def test_unfiltered_slice_key_includes_nulls(history):
    slice_df = segments.slice_history(history, product="a ", unit=None)
    assert_rows(slice_df.select("qty"), [(1.0,), (2.0,)])


def test_null_key_is_counted_only_when_rolled_up(history):
    assert_rows(
        segments.aggregate_all_slices(history, ["product", "unit"]).drop("sale_date"),
        [
            ("A", "U", 1.0),
            ("B", "U", 4.0),
            ("A", None, 3.0),
            ("B", None, 4.0),
            (None, "U", 5.0),
            (None, None, 7.0),
        ],
    )


def test_null_join_keys_match_nulls_but_not_empty_strings(spark):
    left_df = make_df(spark, [(None, 1), ("", 2)], "key string, left int")
    right_df = make_df(spark, [(None, 3), ("x", 4)], "key string, right int")
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert_rows(joined_df, [(None, 1, 3), ("", 2, None), ("x", None, 4)])
