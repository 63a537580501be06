"""Tests that fast-forwarding over long zero runs (from mistyped years) matches day-by-day smoothing."""

import time
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from monthcast.operators import estimation, smoothing
from monthcast.operators.recurrence import run_chunks, state_after, split_into_chunks
from monthcast.operators.series import pack_series
from monthcast.operators.smoothing import Search, Weights, extend_models, fit_models
from tests import plain_smoothing as plain
from tests.support import WEEKLY_PATTERN, make_df

_rng = np.random.default_rng(3)
SALES = _rng.poisson(np.resize(WEEKLY_PATTERN, 290) + np.arange(290) / 20).astype(float)
SERIES_BY_SHAPE = {
    "one mistyped year": np.r_[SALES, np.zeros(3650), 4],
    "several": np.r_[
        SALES, np.zeros(130), 1, np.zeros(2500), -2, 3, np.zeros(801), 7, 0, 0
    ],
    "a first fact far back": np.r_[5, np.zeros(2999), SALES],
    "padded to the end": np.r_[SALES[:30], np.zeros(2770)],
    "long on both sides": np.r_[np.tile(SALES, 4), np.zeros(2100), SALES],
    "all zero": np.zeros(2500),
}


def fit(values, refine):
    list_type = pa.list_(pa.float64())
    initial_states = pa.array([plain.estimate_initial_state(values)], list_type)
    return estimation.estimate_batch(
        pa.array([values], list_type), initial_states, refine
    )[0].as_py()


def get_weights(model):
    return [model[name] for name in ("alpha", "beta", "gamma")]


def assert_matches_replay(model, values):
    initial_state = [
        model["start"]["level"],
        model["start"]["trend"],
        *model["start"]["season"],
    ]
    expected = plain.run(values.tolist(), get_weights(model), initial_state)
    expected_season = np.roll(expected.season, -len(values)).tolist()
    assert [
        model["sse"],
        model["level"],
        model["trend"],
        *model["season"],
    ] == pytest.approx(
        [expected.sse, expected.level, expected.trend, *expected_season],
        abs=1e-6,
        rel=0,
    )


@pytest.mark.parametrize("period", [2, 7, 30])
def test_chunks_cover_every_day_and_preserve_sse(period):
    for values in SERIES_BY_SHAPE.values():
        chunks = split_into_chunks(values, period)
        expanded_chunks = [
            np.r_[chunk.values, np.zeros(chunk.quiet_periods * period)]
            for chunk in chunks
        ]
        assert np.array_equal(np.concatenate(expanded_chunks), values)

        weights = (0.2, 0.01, 0.1)
        initial_state = plain.estimate_initial_state(values, period)
        sse, _ = run_chunks(
            chunks, np.array([weights]), np.array(initial_state)[:, None]
        )
        assert sse.item() == pytest.approx(
            plain.run(values, weights, initial_state).sse, abs=1e-6, rel=0
        )


@pytest.mark.parametrize("refine", [False, True])
@pytest.mark.parametrize("shape", SERIES_BY_SHAPE)
def test_fast_forward_fit_matches_day_by_day_fit(shape, refine, monkeypatch):
    fast_forward_fit = fit(SERIES_BY_SHAPE[shape], refine)
    monkeypatch.setattr(estimation, "WORTHWHILE_LEAP_DAYS", 10**9)
    day_by_day_fit = fit(SERIES_BY_SHAPE[shape], refine)
    assert get_weights(fast_forward_fit) == pytest.approx(
        get_weights(day_by_day_fit), abs=1e-6
    )
    assert fast_forward_fit["sse"] == pytest.approx(
        day_by_day_fit["sse"], abs=1e-6, rel=0
    )
    assert_matches_replay(fast_forward_fit, SERIES_BY_SHAPE[shape])


def test_series_extending_to_max_year_fits_in_seconds():
    values = np.r_[SALES, np.zeros(2_913_000), 4]
    start_time = time.thread_time()
    model = fit(values, refine=True)
    assert time.thread_time() - start_time < 5
    assert_matches_replay(model, values)


@pytest.mark.parametrize(
    "method", [Weights(0.3, 0.05, 0.1), Weights(0.01, 0, 0), *Search]
)
def test_fits_series_with_long_gap_alongside_normal_series(spark, method):
    first_date = date(2023, 1, 1)
    mistyped_date = date(2203, 10, 3)
    daily_sales = [
        (first_date + timedelta(days=offset), qty)
        for offset, qty in enumerate(SALES.tolist())
    ]
    rows = [
        ("typo", mistyped_date, 4.0),
        *((key, *sale) for key in ("typo", "usual") for sale in daily_sales),
    ]
    facts_df = make_df(spark, rows, "key string, sale_date date, qty double")
    gap_model, normal_model = (
        fit_models(pack_series(facts_df, ["key"]), method).orderBy("key").collect()
    )
    assert (gap_model.n_obs, gap_model.last_date) == (
        (mistyped_date - first_date).days + 1,
        mistyped_date,
    )
    assert_matches_replay(gap_model, np.r_[SALES, np.zeros(gap_model.n_obs - 291), 4])
    assert_matches_replay(normal_model, SALES)


def test_extends_models_across_any_gap_with_existing_weights(spark):
    gaps = [0, 1998, 1999, 65_003, 2_900_000]
    rows = [
        (gap, date(2023, 1, 1), SALES[40 * i :].tolist()) for i, gap in enumerate(gaps)
    ]
    series_df = make_df(spark, rows, "gap int, first_date date, values array<double>")
    new_values = F.concat(F.lit([2.0]), F.array_repeat(F.lit(0.0), "gap"), F.lit([4.0]))
    extended_models = (
        extend_models(fit_models(series_df, Search.GRID), new_values)
        .orderBy("gap")
        .collect()
    )
    for model, (gap, first_date, values) in zip(extended_models, rows, strict=True):
        assert model.last_date == first_date + timedelta(days=len(values) + gap + 1)
        assert_matches_replay(model, np.r_[values, 2, np.zeros(gap), 4])


def test_long_zero_runs_are_not_sent_to_python(spark, monkeypatch):
    def guarded_state_after(model):
        has_zero_run = F.to_json(model).contains("0.0," * 100)
        return state_after(
            F.when(has_zero_run, F.raise_error("zeros were sent")).otherwise(model)
        )

    monkeypatch.setattr(smoothing, "state_after", guarded_state_after)
    rows = [
        (name, date(2023, 1, 1), SALES.tolist(), values.tolist())
        for name, values in SERIES_BY_SHAPE.items()
    ]
    schema = "shape string, first_date date, values array<double>, later array<double>"
    models_df = fit_models(make_df(spark, rows, schema), Search.GRID)
    extended_models = extend_models(models_df, F.col("later")).drop("later").collect()
    assert sorted(model.shape for model in extended_models) == sorted(SERIES_BY_SHAPE)
    for model in extended_models:
        assert model.n_obs == len(SALES) + len(SERIES_BY_SHAPE[model.shape])
        assert_matches_replay(model, np.r_[SALES, SERIES_BY_SHAPE[model.shape]])
