"""Tests for incremental refresh of stored models with on-time and late-arriving facts."""

from datetime import date, timedelta

import pytest

from monthcast.jobs import model_refresh
from monthcast.jobs.model_refresh import MODELS, ModelRefresh, aggregate_daily_totals
from monthcast.operators.series import pack_series
from monthcast.operators.smoothing import Weights
from monthcast.sources.releases import open_release
from tests import plain_smoothing as plain
from tests.support import assert_rows, get_data_file_mtimes, make_df, collect_rows

FIRST_DAY = date(2023, 8, 1)
OLD, NEW = (0.3, 0.05, 0.1), (0.5, 0.1, 0.3)
HISTORY_VALUES = [float(day * 7 % 5) for day in range(20)]
EXISTING_ROWS = [
    *(
        (key, *day)
        for key in ("quiet", None, "late", "earlier")
        for day in enumerate(HISTORY_VALUES)
    ),
    ("short", 0, 1.0),
]
INCOMING_ROWS = [
    (None, 21, 6.0),
    ("late", 19, None),
    ("earlier", -1, 2.0),
    ("short", 13, 3.0),
    ("new", 0, 1.0),
]


def expected_fit(values, weights):
    return len(values), weights[0], plain.run(values, weights).sse


EXPECTED_MODELS = [
    ("quiet", "kept", *expected_fit(HISTORY_VALUES, OLD)),
    (None, "advanced", *expected_fit([*HISTORY_VALUES, 0.0, 6.0], OLD)),
    ("late", "refitted", *expected_fit(HISTORY_VALUES, NEW)),
    ("earlier", "refitted", *expected_fit([2.0, *HISTORY_VALUES], NEW)),
    ("short", "refitted", *expected_fit([1.0, *[0.0] * 12, 3.0], NEW)),
    ("new", "added", 1, None, None),
]


@pytest.fixture
def days(spark):
    def make_daily_totals(rows):
        dated_rows = [
            (key, FIRST_DAY + timedelta(days=offset), qty) for key, offset, qty in rows
        ]
        return aggregate_daily_totals(
            make_df(spark, dated_rows, "key string, sale_date date, qty double"),
            ["key"],
        )

    return make_daily_totals


@pytest.fixture
def store(spark, tmp_path):
    def make_refresh_job(weights, last_day=None):
        cutoff_date = None if last_day is None else FIRST_DAY + timedelta(days=last_day)
        return ModelRefresh(
            spark, str(tmp_path), ["key"], Weights(*weights), cutoff_date
        )

    return make_refresh_job


def assert_models(models_df, expected):
    assert_rows(models_df.select("key", "action", "n_obs", "alpha", "sse"), expected)


def test_refits_only_series_with_changed_history(spark, tmp_path, store, days):
    store(OLD).follow_snapshot(days(EXISTING_ROWS))
    models_df = store(NEW).follow_snapshot(days(EXISTING_ROWS + INCOMING_ROWS))
    assert_models(models_df, EXPECTED_MODELS)

    mtimes = get_data_file_mtimes(tmp_path)
    rerun_df = store(OLD).follow_snapshot(days(EXISTING_ROWS + INCOMING_ROWS))
    assert_rows(rerun_df.drop("action"), models_df.drop("action"))
    assert get_data_file_mtimes(tmp_path) == mtimes
    assert_rows(open_release(spark, str(tmp_path)).table(MODELS), models_df)


def test_add_batch_is_idempotent_and_packs_only_required_values(
    tmp_path, store, days, monkeypatch
):
    def pack_series_spy(*args):
        series_df = pack_series(*args)
        packed_lengths.update(collect_rows(series_df.selectExpr("key", "size(values)")))
        return series_df

    packed_lengths = {}
    store(OLD).add_batch(days(EXISTING_ROWS), "first")
    monkeypatch.setattr(model_refresh, "pack_series", pack_series_spy)
    assert_models(store(NEW).add_batch(days(INCOMING_ROWS), "second"), EXPECTED_MODELS)
    assert packed_lengths == {None: 2, "late": 20, "earlier": 21, "short": 14, "new": 1}

    mtimes = get_data_file_mtimes(tmp_path)
    assert_models(store(OLD).add_batch(days(EXISTING_ROWS), "first"), EXPECTED_MODELS)
    assert get_data_file_mtimes(tmp_path) == mtimes
    with pytest.raises(ValueError, match="is fed by batches"):
        store(OLD).follow_snapshot(days(EXISTING_ROWS))


def test_snapshot_applies_updates_and_deletes(store, days):
    steady_rows = [("steady", *day) for day in enumerate(HISTORY_VALUES)]
    store(OLD).follow_snapshot(
        days([*steady_rows, ("steady", 25, 1.0), ("gone", 0, 1.0)])
    )
    models_df = store(NEW).follow_snapshot(days([("steady", 0, 9.0), *steady_rows[1:]]))
    assert_models(
        models_df,
        [("steady", "refitted", *expected_fit([9.0, *HISTORY_VALUES[1:]], NEW))],
    )


def test_facts_after_cutoff_date_are_deferred(store, days):
    rows = [
        *(("old", *day) for day in enumerate(HISTORY_VALUES)),
        ("opens later", 18, 1.0),
    ]
    initial_df = store(OLD, last_day=15).add_batch(days(rows), "all")
    assert_models(
        initial_df, [("old", "added", *expected_fit(HISTORY_VALUES[:16], OLD))]
    )
    assert_models(
        store(NEW, last_day=20).add_batch(days([]), "none"),
        [
            ("old", "advanced", *expected_fit([*HISTORY_VALUES, 0.0], OLD)),
            ("opens later", "added", 3, None, None),
        ],
    )
    refitted_df = store(NEW, last_day=14).add_batch(days([]), "an earlier day")
    assert_models(
        refitted_df, [("old", "refitted", *expected_fit(HISTORY_VALUES[:15], NEW))]
    )
