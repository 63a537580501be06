"""Tests for column profiles, and for sketches at cardinalities high enough to be approximate."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from monthcast.operators import profiling
from tests.support import assert_rows, make_df, collect_rows


def test_empty_string_is_not_counted_as_null(spark):
    df = make_df(
        spark,
        [(None, "", None), (None, " ", None)],
        "month string, name string, qty int",
    )
    assert_rows(
        profiling.column_profile(df.drop("month")),
        [("name", 1, "string", 2, 0, 2), ("qty", 2, "int", 2, 2, 0)],
    )
    assert_rows(
        profiling.approximate_profile(df, ["month"]),
        [(None, "name", 2, 0, 2), (None, "qty", 2, 2, 0)],
    )


def test_empty_table_profile_has_zero_counts(spark):
    assert_rows(
        profiling.column_profile(spark.range(0)), [("id", 1, "bigint", 0, 0, 0)]
    )


def test_approx_distinct_is_accurate_at_high_cardinality(spark):
    df = spark.range(300_000).withColumn("month", F.lit("202310"))
    estimate = profiling.approximate_profile(df, ["month"]).first().approx_distinct
    assert estimate == pytest.approx(300_000, rel=0.03)


def test_rolling_distinct_uses_calendar_days_and_ignores_duplicates_and_order(spark):
    def make_sales_df(day, first_id):
        items_df = spark.range(first_id, first_id + 50_000)
        return items_df.withColumns(
            {"key": F.lit("a"), "sale_date": F.lit(date(2023, 8, day))}
        )

    def collect_estimates(df):
        result_df = profiling.rolling_approx_distinct(
            df, ["key"], "id", n_days=28
        ).orderBy("sale_date")
        return [estimate for row in collect_rows(result_df) for estimate in row[-2:]]

    sales_df = (
        make_sales_df(1, 0)
        .union(make_sales_df(28, 40_000))
        .union(make_sales_df(29, 40_000))
    )
    estimates = collect_estimates(sales_df)
    assert estimates == pytest.approx(
        [50_000, 50_000, 50_000, 90_000, 50_000, 50_000], rel=0.03
    )
    assert collect_estimates(sales_df.union(sales_df).repartition(5)) == estimates
