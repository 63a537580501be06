"""Tests for projections computed as of a run date and partitioned by that date."""

from datetime import date, datetime

from pyspark.sql import functions as F

from monthcast.jobs.projections import backfill_run_dates, project_as_of
from monthcast.operators.smoothing import Weights
from monthcast.periods import days_of_month
from monthcast.plans.projection import replay_run_dates
from monthcast.plans.sales import attributed_acquisitions
from monthcast.sources.inputs import Inputs
from tests.small_company import (
    FACTS,
    HISTORY_START,
    RUN_DATE,
    TRUE_SALES,
    sum_true_sales,
)
from tests.support import assert_rows, get_data_file_mtimes, make_fact, make_facts_df

WEIGHTS = Weights(0.3, 0.05, 0.1)
SEPTEMBER = sum_true_sales(date(2023, 9, 1), date(2023, 9, 30))


def test_each_day_appears_once_and_inactive_segments_are_forecast_to_month_end(
    spark, company_dir, tmp_path
):
    inputs = Inputs(spark, company_dir)
    projection_df = project_as_of(
        inputs, str(tmp_path), date(2023, 10, 14), HISTORY_START
    )
    assert_rows(
        projection_df.filter("mgmt_group = 'RSE'").select(
            "sale_date", "is_forecast", "qty"
        ),
        [(day, day.day >= 14, TRUE_SALES[day]) for day in days_of_month("202310")],
    )
    web_forecasts_df = projection_df.filter(
        "mgmt_group = 'WEB' AND is_forecast"
    ).select("sale_date")
    assert_rows(web_forecasts_df, zip(days_of_month("202310")[13:]))


def test_run_on_first_of_month_reports_previous_month(spark, company_dir, tmp_path):
    inputs = Inputs(spark, company_dir)
    project_as_of(inputs, str(tmp_path), RUN_DATE, HISTORY_START, WEIGHTS)
    mtimes = get_data_file_mtimes(tmp_path)

    projection_df = project_as_of(
        inputs, str(tmp_path), date(2023, 10, 1), HISTORY_START, WEIGHTS
    )
    assert_rows(
        projection_df.groupBy("is_forecast").sum("qty"), [(False, SEPTEMBER + 21)]
    )
    assert mtimes.items() < get_data_file_mtimes(tmp_path).items()


def test_backfill_spans_months_and_overwrites_only_requested_run_dates(
    spark, company_dir, tmp_path
):
    def backfill(start_date, end_date):
        inputs = Inputs(spark, company_dir)
        return backfill_run_dates(
            inputs, str(tmp_path), start_date, end_date, HISTORY_START, WEIGHTS
        )

    sep_30 = date(2023, 9, 30)
    oct_1 = date(2023, 10, 1)
    oct_2 = date(2023, 10, 2)
    runs_df = backfill(sep_30, oct_2).filter("mgmt_group = 'RSE'")
    assert_rows(
        runs_df.select("run_date", "known_qty", "forecast_qty"),
        [
            (sep_30, SEPTEMBER - TRUE_SALES[sep_30], TRUE_SALES[sep_30]),
            (oct_1, SEPTEMBER, 0.0),
            (oct_2, TRUE_SALES[oct_1], sum_true_sales(oct_2, date(2023, 10, 31))),
        ],
    )
    mtimes = get_data_file_mtimes(tmp_path / f"run_date={sep_30}")
    assert_rows(backfill(oct_1, oct_1).select("run_date").distinct(), [(oct_1,)])
    assert mtimes and get_data_file_mtimes(tmp_path / f"run_date={sep_30}") == mtimes


def test_late_fact_is_excluded_from_known_qty_until_load_date(spark, company_dir):
    inputs = Inputs(spark, company_dir)
    late_fact = make_fact(
        date(2023, 9, 3), qty=100.0, loaded_at=datetime(2023, 9, 21, 23)
    )
    facts_df = make_facts_df(spark, [*FACTS, late_fact])
    attributed_df = attributed_acquisitions(
        facts_df, inputs.channel_map, inputs.region_map
    )
    prior_date = date(2023, 9, 20)
    load_date = date(2023, 9, 21)
    runs_df = replay_run_dates(
        attributed_df,
        inputs.segment_grid,
        prior_date,
        load_date,
        HISTORY_START,
        WEIGHTS,
    )
    assert_rows(
        runs_df.filter(F.col("mgmt_group") == "RSE").select(
            "run_date", "known_qty", "final_qty"
        ),
        [
            (
                prior_date,
                sum_true_sales(date(2023, 9, 1), date(2023, 9, 19)),
                SEPTEMBER + 100,
            ),
            (
                load_date,
                sum_true_sales(date(2023, 9, 1), prior_date) + 100,
                SEPTEMBER + 100,
            ),
        ],
    )
