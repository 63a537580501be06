"""Tests for least-squares and sketch-based queries against brute-force results on the same data."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from monthcast.codes import SEGMENT
from monthcast.operators.smoothing import WEEKDAYS
from monthcast.queries import (
    daily,
    daily_sql,
    facts,
    facts_sql,
    models,
    projections,
    series,
)
from monthcast.queries.models_sql import STUDY_TRAIN_AND_TEST_LAYERS
from monthcast.queries.series_sql import RESAMPLE_DAILY
from tests import plain_smoothing as plain
from tests.awkward_tables import N_PERFECT_DAYS, PERFECT_TOWN
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_trend_seasonal_series,
    collect_rows,
    run_sql,
)

CUTOFF = date(2023, 8, 1)
LAST_CLOSED_DAY = date(2023, 10, 15)


def query_daily_series(sql, data_dir):
    """Run a query that yields ``(*key, day, qty)`` rows and return ``{key: {day: qty}}``."""
    series_by_key = defaultdict(dict)
    for *key, day, qty in sorted(run_sql(sql, data_dir)[1]):
        series_by_key[tuple(key)][day] = qty
    return series_by_key


def get_weights(row):
    return row.alpha, row.beta, row.gamma


def refit_and_assert_minimum(values, row):
    """Refit the initial state using the row's weights and assert that the SSE is at a minimum."""
    fit = plain.run(
        values, get_weights(row), plain.fit_initial_state(values, get_weights(row))
    )
    plain.assert_least_squares(values, get_weights(row), fit.sse)
    return fit


def close_to(value):
    return pytest.approx(value, rel=1e-7, abs=1e-6)


def group_rows_by_key(df, *keys):
    groups = defaultdict(list)
    for row in df.orderBy("sale_date").collect():
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@pytest.fixture(scope="module")
def municipal(awkward_dir):
    return query_daily_series(RESAMPLE_DAILY, awkward_dir)


def test_smoothing_fit_matches_reference_state_and_minimizes_sse(
    spark, awkward_dir, municipal
):
    rows = models.smoothing_fit(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(municipal)
    for row in rows:
        qty_by_day = municipal[row[:2]]
        assert (row.n_obs, row.last_date) == (len(qty_by_day), max(qty_by_day))
        assert row.status == ("ok" if len(qty_by_day) >= 14 else "too_short")
        if len(qty_by_day) < 14:
            assert set(row[5:]) == {None}
            continue
        weekdays = [WEEKDAYS[day.weekday()] for day in list(qty_by_day)[:7]]
        initial_state = [
            row.start_level,
            row.start_trend,
            *(row[f"start_{name}"] for name in weekdays),
        ]
        expected = plain.run(list(qty_by_day.values()), get_weights(row), initial_state)
        actual = [
            row.sse,
            row.level,
            row.trend,
            *(row[f"season_{name}"] for name in weekdays),
        ]
        assert actual == close_to(
            [expected.sse, expected.level, expected.trend, *expected.season]
        )
        plain.assert_least_squares(list(qty_by_day.values()), get_weights(row), row.sse)


def test_holdout_backtest_fits_on_training_data_only(spark, awkward_dir, municipal):
    groups = group_rows_by_key(
        models.holdout_backtest(spark, awkward_dir), "municipality", "product"
    )
    required_dates = {CUTOFF - timedelta(days=14), CUTOFF}
    assert set(groups) == {
        key
        for key, qty_by_day in municipal.items()
        if required_dates <= set(qty_by_day)
    }
    for key, rows in groups.items():
        training = [qty for day, qty in municipal[key].items() if day < CUTOFF]
        fit = refit_and_assert_minimum(training, rows[0])
        assert [(row.sale_date, row.horizon) for row in rows] == [
            (date(2023, 8, day), day) for day in range(1, 32)
        ]
        for row in rows:
            assert (row.n_train, row.train_sse) == (len(training), close_to(fit.sse))
            assert row.actual_qty == municipal[key].get(row.sale_date)
            assert row.forecast_qty == close_to(fit.forecast(row.horizon))


def test_month_landing_adds_forecast_to_month_to_date_actuals(
    spark, awkward_dir, municipal
):
    landing_df = projections.municipality_month_landing(spark, awkward_dir)
    rows_by_key = {row[:2]: row for row in landing_df.collect()}
    assert set(rows_by_key) == {
        key
        for key, qty_by_day in municipal.items()
        if min(qty_by_day) <= LAST_CLOSED_DAY
    }
    for key, row in rows_by_key.items():
        n_days = (LAST_CLOSED_DAY - min(municipal[key])).days + 1
        values = [*municipal[key].values(), *[0.0] * n_days][:n_days]
        assert (row.n_obs, row.actual_qty) == (n_days, sum(values[-15:]))
        if n_days < 14:
            assert (row.status, row.forecast_qty, row.sse) == ("too_short", None, None)
            assert row.landing_qty == row.actual_qty
            continue
        fit = refit_and_assert_minimum(values, row)
        forecast_total = sum(map(fit.forecast, range(1, 17)))
        expected = (forecast_total, row.actual_qty + forecast_total, fit.sse)
        assert (row.forecast_qty, row.landing_qty, row.sse) == close_to(expected)
    noiseless_month = make_trend_seasonal_series(N_PERFECT_DAYS + 16)[-31:]
    assert rows_by_key[PERFECT_TOWN, "FIBRA"].landing_qty == close_to(
        sum(noiseless_month)
    )


def test_segment_forecasts_start_after_last_observation_per_segment(spark, awkward_dir):
    history = query_daily_series(daily_sql.FITTED_SEGMENT_SERIES, awkward_dir)
    groups = group_rows_by_key(daily.segment_forecast(spark, awkward_dir), *SEGMENT)
    assert set(groups) == set(history)
    for key, rows in groups.items():
        qty_by_day = history[key]
        fit = refit_and_assert_minimum(list(qty_by_day.values()), rows[0])
        assert_rows(
            [
                (row.sale_date, row.indicator, row.n_obs, row.forecast_qty, row.sse)
                for row in rows
            ],
            [
                (
                    max(qty_by_day) + timedelta(horizon),
                    "VL",
                    len(qty_by_day),
                    fit.forecast(horizon),
                    fit.sse,
                )
                for horizon in range(1, 17)
            ],
        )


def test_net_outlook_applies_deflator_to_segment_forecasts(spark, awkward_dir):
    outlook = daily.net_outlook(spark, awkward_dir)
    reference_sql = daily_sql.NET_OUTLOOK_WITHOUT_FORECAST_QTY
    assert_matches_sql(outlook.drop("forecast_qty"), reference_sql, awkward_dir)

    key_columns = ["sale_date", *SEGMENT]
    forecasts = collect_rows(
        daily.segment_forecast(spark, awkward_dir).select(*key_columns, "forecast_qty")
    )
    forecast_by_key = {row[:-1]: row[-1] for row in forecasts}
    for *key, pct, qty in collect_rows(
        outlook.where("is_forecast").select(*key_columns, "pct", "forecast_qty")
    ):
        assert qty == close_to(forecast_by_key[tuple(key)] * (1 + (pct or 0)))


def assert_forecast_layers(layer_rows, qty_by_day):
    training = {day: qty for day, qty in qty_by_day.items() if day < CUTOFF}
    for layer, history, horizon in (
        ("predicted", training, 31),
        ("forecast", qty_by_day, 7),
    ):
        rows = [row for row in layer_rows if row.layer == layer]
        if len(history) < 14:
            assert not rows
            continue
        fit = refit_and_assert_minimum(list(history.values()), rows[0])
        assert_rows(
            [(row.sale_date, row.actual_qty, row.forecast_qty) for row in rows],
            [
                (max(history) + timedelta(h), None, fit.forecast(h))
                for h in range(1, horizon + 1)
            ],
        )


def test_model_study_layers_match_reference(spark, awkward_dir):
    _, expected = run_sql(STUDY_TRAIN_AND_TEST_LAYERS, awkward_dir)
    layer_rows = models.model_study(spark, awkward_dir).collect()
    assert_rows([row for row in layer_rows if row.layer in ("train", "test")], expected)
    assert_forecast_layers(layer_rows, {day: qty for _, day, qty, *_ in expected})


def test_forecast_overlay_returns_layers_for_every_series(
    spark, awkward_dir, municipal
):
    groups = group_rows_by_key(
        models.forecast_overlay(spark, awkward_dir), "municipality", "product"
    )
    assert set(groups) == set(municipal)
    for key, layer_rows in groups.items():
        observed = {
            row.sale_date: row.actual_qty
            for row in layer_rows
            if row.forecast_qty is None
        }
        assert observed == municipal[key]
        assert_forecast_layers(layer_rows, municipal[key])


def test_method_comparison_aggregates_per_series_backtest_errors(
    spark, awkward_dir, municipal
):
    comparison = models.smoothing_method_comparison(spark, awkward_dir).toPandas()
    assert set(comparison.method) == {"fixed", "grid", "least_squares"}
    assert (comparison.groupby("product").n_test.nunique() == 1).all()

    series_errors = models.backtest_errors(spark, awkward_dir).toPandas()
    for row in comparison[comparison.method == "grid"].itertuples():
        product_errors = series_errors[series_errors["product"] == row.product]
        assert row.mae == close_to(
            np.average(product_errors.mae, weights=product_errors.n_test)
        )

    errors = defaultdict(list)
    for row in (
        models.holdout_backtest(spark, awkward_dir)
        .dropna(subset="actual_qty")
        .collect()
    ):
        errors["least_squares", row.product].append(row.actual_qty - row.forecast_qty)
    for (_, product), qty_by_day in municipal.items():
        training = [qty for day, qty in qty_by_day.items() if day < CUTOFF]
        if len(training) >= 14:
            model = plain.run(training, (0.3, 0.05, 0.1))
            holdout = list(qty_by_day.values())[len(training) :]
            errors["fixed", product] += [
                y - model.forecast(h) for h, y in enumerate(holdout[:31], 1)
            ]
    for row in comparison[comparison.method != "grid"].itertuples():
        assert row.mae == close_to(np.abs(errors[row.method, row.product]).mean())


@pytest.mark.parametrize(
    ("query", "exact", "n_estimates"),
    [
        (facts.approx_fact_profile, facts_sql.FACT_PROFILE_EXACT, 1),
        (
            facts.approx_selling_municipalities,
            facts_sql.SELLING_MUNICIPALITIES_EXACT,
            2,
        ),
    ],
    ids=["profile", "reach"],
)
def test_approx_distinct_counts_are_within_tolerance(
    spark, awkward_dir, query, exact, n_estimates
):
    approx_counts, exact_counts = (
        {row[:-n_estimates]: row[-n_estimates:] for row in rows}
        for rows in (
            collect_rows(query(spark, awkward_dir)),
            run_sql(exact, awkward_dir)[1],
        )
    )
    assert set(approx_counts) == set(exact_counts)
    for key, counts in exact_counts.items():
        assert approx_counts[key] == pytest.approx(counts, rel=0.03, abs=0)


def test_approx_daily_quantiles_are_within_rank_tolerance(
    spark, awkward_dir, municipal
):
    values_by_key = defaultdict(list)
    for (_, product), qty_by_day in municipal.items():
        for day, qty in qty_by_day.items():
            values_by_key[product, day.isoweekday()].append(qty)
    rows = series.approx_daily_quantiles(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(values_by_key)
    for row in rows:
        values = np.array(values_by_key[row[:2]])
        assert (row.n_days, row.max_qty) == (len(values), values.max())
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.001
            assert (values <= estimate).mean() >= quantile - 0.001
