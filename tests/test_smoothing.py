"""Test fitting, forecasts, incremental updates and backtests on small series with known results."""

from dataclasses import astuple
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthcast.jobs.models import ModelStore
from monthcast.operators import backtests, smoothing
from monthcast.operators.series import pack_series
from monthcast.operators.smoothing import Search, Weights
from tests import plain_smoothing as plain
from tests.support import (
    assert_rows,
    get_data_file_mtimes,
    make_trend_seasonal_series,
    collect_rows,
    make_series_df,
)

FIRST_DAY = date(2023, 3, 1)
WEIGHTS = Weights(0.3, 0.05, 0.1)
NOISY_SERIES = (
    np.random.default_rng(3)
    .poisson(make_trend_seasonal_series(45, slope=0.5))
    .astype(float)
    .tolist()
)
parametrize_methods = pytest.mark.parametrize("method", [WEIGHTS, *Search], ids=str)


def day(number):
    return FIRST_DAY + timedelta(days=number - 1)


def make_packed_series(spark, **series):
    return pack_series(make_series_df(spark, FIRST_DAY, **series), ["key"])


@parametrize_methods
def test_forecast_extrapolates_trend_and_seasonality_exactly_without_clipping(
    spark, method
):
    actuals = {
        "rising": make_trend_seasonal_series(40),
        "falling": [28.0 - n for n in range(40)],
    }
    train = {key: values[:30] for key, values in actuals.items()}
    models_df = smoothing.fit_models(
        make_packed_series(spark, **train, short=NOISY_SERIES[:13]), method
    )
    assert_rows(
        smoothing.forecast(models_df, 10).select("key", "sale_date", "forecast_qty"),
        [
            (key, day(n), values[n - 1])
            for key, values in actuals.items()
            for n in range(31, 41)
        ],
    )


@parametrize_methods
def test_short_series_returns_row_with_null_model_parameters(spark, method):
    models_df = smoothing.fit_models(
        make_packed_series(spark, short=NOISY_SERIES[:13], single=[4]), method
    )
    assert_rows(
        models_df,
        [
            ("short", "too_short", 13, FIRST_DAY, day(13), *[None] * 8),
            ("single", "too_short", 1, FIRST_DAY, FIRST_DAY, *[None] * 8),
        ],
    )


@parametrize_methods
def test_supports_custom_seasonal_period(spark, method):
    values = [(0, 9, 3, 4)[n % 4] + 1.5 * n for n in range(14)]
    models_df = smoothing.fit_models(
        make_packed_series(spark, a=values[:9]), method, period=4
    )
    assert_rows(
        smoothing.forecast(models_df, 5).select("forecast_qty"), zip(values[9:])
    )


def test_final_state_matches_reference_recurrence(spark):
    models_df = smoothing.with_weekday_columns(
        smoothing.fit_models(make_packed_series(spark, a=NOISY_SERIES), WEIGHTS)
    )
    model = models_df.first()
    expected = plain.run(NOISY_SERIES, astuple(WEIGHTS))
    assert (model.level, model.trend) == pytest.approx((expected.level, expected.trend))
    assert model.sse == pytest.approx(expected.sse)
    for phase, initial_seasonal in enumerate(
        plain.estimate_initial_state(NOISY_SERIES)[2:]
    ):
        weekday = smoothing.WEEKDAYS[day(phase + 1).weekday()]
        assert model[f"season_{weekday}"] == pytest.approx(expected.season[phase])
        assert model[f"start_{weekday}"] == pytest.approx(initial_seasonal)


def test_zero_horizon_returns_empty_forecast_and_negative_horizon_raises(spark):
    models_df = smoothing.fit_models(make_packed_series(spark, a=NOISY_SERIES), WEIGHTS)
    assert smoothing.forecast(models_df, 0).isEmpty()
    assert_rows(models_df.select(smoothing.forecast_total(F.lit(0))), [(0.0,)])
    with pytest.raises(ValueError, match="negative"):
        smoothing.forecast(models_df, -1)


def test_forecast_total_deviation_accounts_for_error_propagation(spark):
    def simulate_total(shock, n_days):
        values = list(NOISY_SERIES)
        for offset in range(n_days):
            values.append(
                plain.run(values, astuple(WEIGHTS)).forecast(1) + shock * (not offset)
            )
        return sum(values)

    effects = [
        simulate_total(1, n_days) - simulate_total(0, n_days) for n_days in range(1, 17)
    ]
    daily_variance = plain.run(NOISY_SERIES, astuple(WEIGHTS)).sse / len(NOISY_SERIES)
    expected = np.sqrt(daily_variance * np.square(effects).sum())
    models_df = smoothing.fit_models(
        make_packed_series(spark, a=NOISY_SERIES, short=NOISY_SERIES[:3]), WEIGHTS
    )
    stddev_df = models_df.select("key", smoothing.forecast_total_deviation(F.lit(16)))
    assert_rows(stddev_df, [("a", float(expected)), ("short", None)])


def test_rejects_weights_outside_unit_interval():
    with pytest.raises(ValueError, match="between 0 and 1"):
        Weights(1.2, 0, 0)


def test_incremental_updates_match_single_pass_despite_gaps_and_replays(
    spark, tmp_path
):
    values = [*NOISY_SERIES[:24], 0.0, 0.0, *NOISY_SERIES[26:]]
    daily_df = make_series_df(spark, FIRST_DAY, a=values).filter("qty <> 0")

    def get_batch(start_day, end_day):
        return daily_df.filter(F.col("sale_date").between(day(start_day), day(end_day)))

    store = ModelStore(spark, str(tmp_path), ["key"])
    store.save(smoothing.fit_models(pack_series(get_batch(1, 20), ["key"]), WEIGHTS))
    store.advance(get_batch(18, 24))
    store.advance(get_batch(27, 45))
    mtimes_before = get_data_file_mtimes(tmp_path)
    errors_df = store.advance(get_batch(21, 45))

    assert get_data_file_mtimes(tmp_path) == mtimes_before
    expected = plain.run(values, astuple(WEIGHTS))
    expected_errors = [
        (day(number), expected.errors[number - 1]) for number in range(21, 46)
    ]
    assert_rows(errors_df.select("sale_date", "error"), expected_errors)
    assert_rows(store.load().select("n_obs", "sse"), [(45, expected.sse)])
    assert_rows(
        store.forecast(3),
        [("a", day(45 + h), h, expected.forecast(h)) for h in (1, 2, 3)],
    )


def test_advance_completes_partial_batch_and_save_resets_state(spark, tmp_path):
    daily_df = make_series_df(
        spark, FIRST_DAY, a=NOISY_SERIES[:23], b=NOISY_SERIES[:23]
    )
    models_df = smoothing.fit_models(
        make_packed_series(spark, a=NOISY_SERIES[:20], b=NOISY_SERIES[:20]), WEIGHTS
    )
    store = ModelStore(spark, str(tmp_path), ["key"])
    store.save(models_df)
    store.advance(daily_df.filter("key = 'a'"))

    errors = plain.run(NOISY_SERIES, astuple(WEIGHTS)).errors
    expected = [(key, day(n), errors[n - 1]) for key in "ab" for n in (21, 22, 23)]
    assert_rows(store.advance(daily_df).select("key", "sale_date", "error"), expected)
    store.save(models_df)
    assert store.daily_errors().isEmpty()
    assert_rows(store.load().select("last_date"), [(day(20),)] * 2)


def test_holdout_data_does_not_leak_into_forecasts(spark):
    packed_df = make_packed_series(
        spark,
        a=NOISY_SERIES,
        b=[*NOISY_SERIES[:30], 900.0, -900.0],
        ends_before=NOISY_SERIES[:30],
        single=[1.0],
    )
    result_df = backtests.holdout_forecasts(
        packed_df, ["key"], day(31), 4, Search.LEAST_SQUARES
    )
    rows = sorted(
        collect_rows(result_df.select("key", "horizon", "forecast_qty", "actual_qty"))
    )
    assert [row[0] for row in rows] == ["a"] * 4 + ["b"] * 4
    assert_rows((row[1:3] for row in rows[:4]), (row[1:3] for row in rows[4:]))
    assert [row[3] for row in rows] == [*NOISY_SERIES[30:34], 900.0, -900.0, None, None]


def test_all_methods_outperform_naive_baseline_on_trending_series(spark):
    methods = {"fixed": WEIGHTS, "grid": Search.GRID, "fitted": Search.LEAST_SQUARES}
    packed_df = make_packed_series(spark, a=make_trend_seasonal_series(42))
    assert_rows(
        backtests.compare_methods(packed_df, ["key"], day(29), 14, methods),
        [(name, "a", 14, 0.0, 0.0, 0.0, 21.0) for name in methods],
    )


def test_rolling_origin_backtest_has_no_lookahead(spark):
    expected = [
        ("a", day(origin), h, NOISY_SERIES[origin + h - 1] - model.forecast(h))
        for origin in range(14, len(NOISY_SERIES))
        if day(origin).weekday() == 6
        for model in [plain.run(NOISY_SERIES[:origin], astuple(WEIGHTS))]
        for h in range(1, min(10, len(NOISY_SERIES) - origin) + 1)
    ]
    packed_df = make_packed_series(
        spark, a=NOISY_SERIES, no_sunday_yet=NOISY_SERIES[:16], short=NOISY_SERIES[:3]
    )
    assert_rows(
        backtests.rolling_origin_errors(packed_df, ["key"], WEIGHTS, 10), expected
    )


@pytest.mark.parametrize("n_blocks", [0, 128, 129, 300])
def test_state_history_records_state_after_every_block(spark, n_blocks):
    new_values = [float(number % 11) for number in range(n_blocks)]
    blocks = F.transform(
        F.lit(new_values).cast("array<double>"), lambda value: F.array(value)
    )
    models_df = smoothing.fit_models(make_packed_series(spark, a=NOISY_SERIES), WEIGHTS)
    errors = plain.run(NOISY_SERIES + new_values, astuple(WEIGHTS)).errors
    expected = np.cumsum(np.square(errors))[len(NOISY_SERIES) - 1 :].tolist()
    assert_rows(
        smoothing.with_state_history(models_df, blocks).select("history.sse"),
        [(expected,)],
    )
