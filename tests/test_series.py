"""Test time series resampling, packing, train/test splitting and decomposition."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthcast.operators import decomposition, series
from monthcast.periods import days_between
from tests.support import (
    WEEKLY_PATTERN,
    assert_rows,
    make_df,
    make_trend_seasonal_series,
    make_series_df,
)

SCHEMA = "key string, sale_date date, qty double"


def day(number):
    return date(2023, 8, 1) + timedelta(days=number - 1)


sparse_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "", None]),
        st.none() | st.integers(1, 40).map(day),
        st.none() | st.integers(-5, 50).map(float),
    ),
    min_size=12,
)


@settings(max_examples=4, deadline=None, database=None)
@given(sparse_rows)
def test_resampled_and_packed_series_contain_gap_filled_daily_totals(spark, rows):
    totals_by_key = defaultdict(lambda: defaultdict(float))
    for key, sale_date, qty in rows:
        if sale_date is not None:
            totals_by_key[key][sale_date] += qty or 0.0
    expected = [
        (key, sale_date, daily_totals.get(sale_date, 0.0))
        for key, daily_totals in totals_by_key.items()
        for sale_date in days_between(min(daily_totals), max(daily_totals))
    ]
    shuffled_df = make_df(spark, rows, SCHEMA).repartition(3)
    assert_rows(series.resample_daily(shuffled_df, ["key"]), expected)
    holdout_df = series.hold_out(series.pack_series(shuffled_df, ["key"]), day(0))
    assert_rows(series.held_out_days(holdout_df, ["key"]), expected)


def test_pack_series_truncates_and_pads_to_common_end_date(spark):
    rows = [("quiet", day(1), 3.0), ("new", day(5), 1.0)]
    rows += [("ahead", day(3), 1.0), ("ahead", day(5), 9.0)]
    assert_rows(
        series.pack_series(
            make_df(spark, rows, SCHEMA), ["key"], through=F.lit(day(4))
        ),
        [("quiet", day(1), [3.0, 0.0, 0.0, 0.0]), ("ahead", day(3), [1.0, 0.0])],
    )


def test_resample_monthly_fills_gaps_across_year_boundary(spark):
    november = date(2022, 11, 30)
    february = date(2023, 2, 1)
    rows = [("a", november, 2.0), ("a", november, 2.0), ("a", february, None)]
    assert_rows(
        series.resample_monthly(make_df(spark, rows, SCHEMA), ["key"]),
        [
            ("a", date(2022, 11, 1), 4.0, 1),
            ("a", date(2022, 12, 1), 0.0, 0),
            ("a", date(2023, 1, 1), 0.0, 0),
            ("a", february, 0.0, 1),
        ],
    )


@pytest.mark.parametrize(
    ("cutoff", "position", "n_train"),
    [(0, None, 0), (1, 0, 0), (3, 2, 2), (4, None, 3)],
)
def test_cutoff_splits_series_into_disjoint_train_and_test(
    spark, cutoff, position, n_train
):
    values = [1.0, 2.0, 4.0]
    daily_df = make_series_df(spark, day(1), a=values)
    train, test = values[:n_train], values[n_train:]
    assert_rows(
        series.describe_split(daily_df, ["key"], day(cutoff)),
        [
            (
                "a",
                day(1),
                day(3),
                position,
                len(train),
                len(test),
                sum(train, 0.0),
                sum(test, 0.0),
            )
        ],
    )
    holdout_df = series.hold_out(series.pack_series(daily_df, ["key"]), day(cutoff))
    assert_rows(holdout_df, [("a", day(1), train, test)])


def test_head_and_tail_each_include_all_days_of_short_series(spark):
    packed_df = series.pack_series(make_series_df(spark, day(1), a=[5, 6]), ["key"])
    assert_rows(
        series.head_and_tail(packed_df, ["key"]).select("side", "ordinal", "qty"),
        [("head", 1, 5.0), ("head", 2, 6.0), ("tail", 1, 6.0), ("tail", 2, 5.0)],
    )


def test_linear_trend_with_weekly_seasonality_decomposes_exactly(spark):
    values = make_trend_seasonal_series(28)
    daily_df = make_series_df(spark, day(1), a=values, short=values[:13])
    expected = [
        ("short", day(n), values[n - 1], None, None, None) for n in range(1, 14)
    ]
    for n, value in enumerate(values, start=1):
        trend, residual = (12.0 + 2 * n, 0.0) if 4 <= n <= 25 else (None, None)
        expected.append(
            ("a", day(n), value, trend, WEEKLY_PATTERN[(n - 1) % 7] - 12, residual)
        )
    assert_rows(decomposition.decompose(daily_df, ["key"], 7), expected)


@pytest.mark.parametrize("period", [2, 30])
def test_even_period_gives_window_endpoints_half_weight(spark, period):
    values = np.random.default_rng(5).poisson(30, 67).astype(float)
    pad = np.full(period // 2, np.nan)
    trend = np.r_[
        pad, np.convolve(values, np.r_[0.5, np.ones(period - 1), 0.5], "valid"), pad
    ]
    trend /= period
    means = np.array(
        [np.nanmean((values - trend)[phase::period]) for phase in range(period)]
    )
    seasonal = np.resize(means - means.mean(), len(values))

    result_df = decomposition.decompose(
        make_series_df(spark, day(1), a=values), ["key"], period
    )
    actual = np.array(
        result_df.orderBy("sale_date").select("trend", "seasonal").collect(),
        dtype=float,
    )
    np.testing.assert_allclose(actual, np.c_[trend, seasonal], atol=1e-9)


@pytest.mark.parametrize("period", [3, 4, 7, 30])
def test_decomposition_matches_moving_average_reference_across_lengths(spark, period):
    values = np.random.default_rng(9).normal(30, 9, 3 * period + 1)
    half = period // 2
    weights = np.ones(period) if period % 2 else np.r_[0.5, np.ones(period - 1), 0.5]
    prefixes = {
        str(length): values[:length] for length in range(2 * period, 3 * period + 2)
    }
    expected = []
    for key, prefix in prefixes.items():
        trend = np.pad(
            np.convolve(prefix, weights / period, "valid"), half, constant_values=np.nan
        )
        means = np.array(
            [np.nanmean((prefix - trend)[phase::period]) for phase in range(period)]
        )
        residual = prefix - trend - np.resize(means - means.mean(), len(prefix))
        expected += [
            (key, day(n + 1), float(residual[n]))
            for n in range(half, len(prefix) - half)
        ]

    result_df = decomposition.decompose(
        make_series_df(spark, day(1), **prefixes), ["key"], period
    )
    assert_rows(result_df.select("key", "sale_date", "residual").dropna(), expected)


def test_strength_is_one_for_pure_seasonality_and_null_for_linear_trend(spark):
    daily_df = make_series_df(
        spark, day(1), weekly=make_trend_seasonal_series(30), line=range(30)
    )
    strength_df = decomposition.seasonal_strength(daily_df, ["key"], [7, 30])
    assert_rows(
        strength_df.select("key", "period_days", "n_days", "strength"),
        [("weekly", 7, 24, 1.0), ("line", 7, 24, None)],
    )


def test_only_campaign_day_is_flagged_as_outlier(spark):
    regular = make_trend_seasonal_series(90, slope=0.1)
    campaign = [*regular[:40], 500.0, *regular[41:]]
    daily_df = make_series_df(spark, day(1), regular=regular, campaign=campaign)
    outliers_df = decomposition.residual_outliers(
        decomposition.decompose(daily_df, ["key"], 7), ["key"]
    )
    assert_rows(outliers_df.select("key", "sale_date"), [("campaign", day(41))])
