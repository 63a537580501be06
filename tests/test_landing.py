"""Tests for month-end prediction intervals, branch outlook risk and nowcasts of late-arriving data."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from monthcast import schemas
from monthcast.periods import days_between
from monthcast.plans import arrivals, landing
from tests.small_company import FACTS, HISTORY_START, RUN_DATE, sum_true_sales
from tests.support import (
    WEEKLY_PATTERN,
    assert_rows,
    make_fact,
    make_facts_df,
    make_df,
    make_series_df,
)

MONTH_START = date(2023, 10, 1)
MONTH_END = date(2023, 10, 31)


def test_intervals_have_90_percent_coverage_for_random_walks(spark):
    first_day = date(2023, 3, 1)
    n_days = len(days_between(first_day, MONTH_END))
    errors = np.random.default_rng(11).normal(0, 5, (400, n_days))
    values = (
        200
        + np.resize(WEEKLY_PATTERN, n_days)
        + 0.7 * errors
        + 0.3 * errors.cumsum(axis=1)
    )
    series = {str(index): row for index, row in enumerate(values)}

    intervals_df = landing.landing_interval(
        make_series_df(spark, first_day, **series), ["key"], RUN_DATE
    )
    covered = [
        row.low_qty < series[row.key][-31:].sum() < row.high_qty
        for row in intervals_df.collect()
    ]
    assert len(covered) == len(series)
    assert np.mean(covered) == pytest.approx(0.9, abs=0.05)


def test_sparse_count_intervals_are_calibrated_and_bounded_below_by_actuals(spark):
    first_day = date(2023, 3, 1)
    rng = np.random.default_rng(12)
    rates = np.geomspace(0.05, 3, 400)[:, None]
    counts = rng.poisson(rates, (len(rates), len(days_between(first_day, MONTH_END))))
    series = {str(index): row for index, row in enumerate(counts)}

    daily_df = make_series_df(spark, first_day, **series)
    intervals = landing.landing_interval(daily_df, ["key"], RUN_DATE).collect()
    assert all(row.actual_qty <= row.low_qty <= row.high_qty for row in intervals)
    covered = [
        row.low_qty <= series[row.key][-31:].sum() <= row.high_qty for row in intervals
    ]
    assert np.mean(covered) == pytest.approx(0.9, abs=0.05)


def test_closed_month_has_zero_width_interval(spark):
    daily_df = make_series_df(spark, date(2023, 9, 1), a=[5, 0, 9] * 10)
    assert_rows(
        landing.landing_interval(daily_df, ["key"], MONTH_START),
        [("a", 140, 0, 140, 140, 140)],
    )
    with pytest.raises(ValueError, match="coverage"):
        landing.landing_interval(daily_df, ["key"], MONTH_START, coverage=1)


@pytest.mark.parametrize(
    ("excess", "verdict"), [(1.0, "too_high"), (0.0, "plausible"), (-1.0, "too_low")]
)
def test_latest_outlook_is_classified_against_branch_sales_forecast(
    spark, excess, verdict
):
    def make_revision(territory, qty, day):
        return make_fact(
            RUN_DATE, territory=territory, qty=qty, updated_at=datetime(2023, 10, day)
        )

    month_total = sum_true_sales(MONTH_START, MONTH_END)
    rows = [
        make_revision("NORTH", 9.0, 2),
        make_revision("NORTH", month_total + excess, 9),
    ]
    outlook_df = make_df(
        spark, [*rows, make_revision("NEW", 4.0, 9)], schemas.BRANCH_OUTLOOK
    )
    shop_facts_df = make_facts_df(
        spark, [row for row in FACTS if row["channel"] == "SHOP"]
    )
    risk_df = landing.branch_risk(outlook_df, shop_facts_df, RUN_DATE, HISTORY_START)
    assert_rows(
        risk_df.select("territory", "landing_qty", "verdict"),
        [("NORTH", month_total, verdict), ("NEW", None, "no_forecast")],
    )


def test_nowcast_adjusts_for_late_arriving_facts(spark):
    def generate_arrivals(day, **overrides):
        midnight = datetime(day.year, day.month, day.day)
        for lag, qty in ((1, 6.0), (3, 2.0)):
            yield make_fact(
                day, qty=qty, loaded_at=midnight + timedelta(days=lag), **overrides
            )

    august = date(2023, 8, 1)
    days = days_between(date(2023, 10, 13), RUN_DATE)
    rows = [row for day in (august, *days) for row in generate_arrivals(day)]
    facts_df = make_facts_df(spark, [*rows, *generate_arrivals(days[2], product="NEW")])
    assert_rows(
        arrivals.nowcast(facts_df, RUN_DATE, august, august).drop("indicator"),
        [
            ("FIBRA", days[0], 8.0, 1.0, 8.0),
            ("FIBRA", days[1], 6.0, 0.75, 8.0),
            ("FIBRA", days[2], 6.0, 0.75, 8.0),
            ("NEW", days[2], 6.0, None, 6.0),
            *(
                ("FIBRA", day, 0.0, 1.0, 0.0)
                for day in days_between(MONTH_START, days[0])[:-1]
            ),
            *(
                ("NEW", day, 0.0, None, 0.0)
                for day in days_between(MONTH_START, days[1])
            ),
        ],
    )
    september = days_between(date(2023, 9, 1), date(2023, 9, 30))
    month_start_df = arrivals.nowcast(facts_df, MONTH_START, august, august)
    assert_rows(month_start_df.select("sale_date"), zip(september))
    with pytest.raises(ValueError, match="must end before"):
        arrivals.nowcast(facts_df, RUN_DATE, august, MONTH_START)
