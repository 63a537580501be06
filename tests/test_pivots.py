"""Tests for pivot tables and their totals."""

from monthcast.operators import pivots
from tests.support import assert_rows, make_df

SCHEMA = "branch string, indicator string, product string, qty double"
ROWS = [
    ("A", "VL", "X", 1.0),
    ("A", "VL", "X", 1.0),
    ("A", "VLL", "X", 4.0),
    ("TOTAL", "VL", "Y", 8.0),
    ("B", "VL", "X", None),
    (None, "VL", "Z", 100.0),
    ("A", "VL", None, 100.0),
]


def pivot(spark, rows, pivot_cols, **options):
    return pivots.pivot_with_totals(
        make_df(spark, rows, SCHEMA), ["branch"], pivot_cols, "qty", "TOTAL", **options
    )


def test_infers_pivot_values_and_excludes_null_keys(spark):
    pivot_df = pivot(spark, ROWS, ["indicator", "product"]).table
    assert pivot_df.columns == ["is_total", "branch", "VL_X", "VL_Y", "VLL_X", "total"]
    assert_rows(
        pivot_df,
        [
            (False, "A", 2.0, 0.0, 4.0, 6.0),
            (False, "B", 0.0, 0.0, 0.0, 0.0),
            (False, "TOTAL", 0.0, 8.0, 0.0, 8.0),
            (True, "TOTAL", 2.0, 8.0, 4.0, 14.0),
        ],
    )


def test_unlisted_pivot_values_are_summed_into_other_column(spark):
    headings = {"sales": ("VL",), "gross": ("GROSS",)}
    pivot_df = pivot(spark, ROWS, ["indicator"], headings=headings, other="rest").table
    assert pivot_df.columns[2:] == ["sales", "gross", "rest", "total"]
    assert_rows(pivot_df.filter("is_total"), [(True, "TOTAL", 110.0, 0.0, 4.0, 114.0)])


def test_pivot_values_with_colliding_column_names_stay_distinct(spark):
    products = ["total", "TOTAL", "branch", "", "a.b`c", "column_0"]
    rows = [("A", "VL", product, 2.0**power) for power, product in enumerate(products)]
    cells_df = pivot(spark, rows, ["product"]).cells("qty").filter("NOT is_total_row")
    expected = [(False, "A", False, product, qty) for _, _, product, qty in rows]
    assert_rows(cells_df, [*expected, (False, "A", True, "TOTAL", 63.0)])


def test_multiple_row_keys_produce_one_total_per_group_without_subtotals(spark):
    df = make_df(spark, ROWS[:4], SCHEMA)
    assert_rows(
        pivots.with_total_row(
            df, ["branch", "indicator"], ["qty"], "ALL", within=["product"]
        ),
        [
            ("X", False, "A", "VL", 2.0),
            ("X", False, "A", "VLL", 4.0),
            ("X", True, "ALL", "", 6.0),
            ("Y", False, "TOTAL", "VL", 8.0),
            ("Y", True, "ALL", "", 8.0),
        ],
    )


def test_empty_input_produces_no_totals(spark):
    cells_df = pivot(spark, [], ["product"]).cells("qty")
    assert dict(cells_df.dtypes)["product"] == "string"
    assert cells_df.isEmpty()


def test_long_format_matches_unpivoted_wide_table(spark):
    pivot_cols = ["indicator", "product"]
    cells_df = pivots.pivot_cells(
        make_df(spark, ROWS, SCHEMA), ["branch"], pivot_cols, "qty", "TOTAL"
    )
    assert_rows(cells_df, pivot(spark, ROWS, pivot_cols).cells("qty"))


def test_long_format_supports_high_cardinality_pivot_column(spark):
    df = spark.range(20_000).selectExpr(
        "id % 2 AS branch", "id AS product", "1D AS qty"
    )
    cells_df = pivots.pivot_cells(df, ["branch"], ["product"], "qty", "TOTAL")
    assert_rows(
        cells_df.selectExpr("count(*)", "sum(qty)"), [(3 * 20_001, 4 * 20_000.0)]
    )
