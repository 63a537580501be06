"""End-to-end tests for the daily job, using a synthetic company with known monthly totals."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from monthcast import schemas
from monthcast.jobs.daily import DailyRun, Stage, released_outlook, run_daily_outlook
from monthcast.periods import days_between
from monthcast.plans import outlook
from monthcast.plans.projection import outlook_by_segment
from monthcast.queries import daily
from monthcast.sources.declared import MissingColumnsError
from monthcast.sources.delimited import read_export
from monthcast.sources.inputs import Inputs
from tests.small_company import (
    FACTS,
    HISTORY_START,
    NET_SHARE,
    RUN_DATE,
    sum_true_sales,
)
from tests.support import (
    assert_rows,
    get_data_file_mtimes,
    make_fact,
    make_df,
    collect_rows,
    write_parquet,
)

MONTH_END = date(2023, 10, 31)
SO_FAR = sum_true_sales(date(2023, 10, 1), date(2023, 10, 15))
AHEAD = sum_true_sales(RUN_DATE, MONTH_END)
EXPECTED_OUTLOOK = [
    ("VL", "RSE", SO_FAR, 16, MONTH_END, AHEAD),
    ("VLL", "RSE", SO_FAR * NET_SHARE, 16, MONTH_END, AHEAD * NET_SHARE),
    ("VL", "WEB", 10.0, 16, date(2023, 10, 26), 16.0),
    ("VLL", "WEB", 0.0, 16, date(2023, 10, 26), 16.0),
    ("VL", "TLV", 3.0, 0, None, 0.0),
    ("VL", None, 5.0, 0, None, 0.0),
]


def run_job(spark, input_dir, output_dir, run_date=RUN_DATE, **options):
    return run_daily_outlook(
        spark,
        str(input_dir),
        str(output_dir),
        run_date,
        ["202308"],
        HISTORY_START,
        **options
    )


def assert_expected_outlook(segment_outlook):
    expected = [(*row, row[2] + row[5]) for row in EXPECTED_OUTLOOK]
    assert_rows(segment_outlook.drop("product", "unit"), expected)


@pytest.fixture(scope="module")
def finished(spark, company_dir, tmp_path_factory):
    return run_job(spark, company_dir, tmp_path_factory.mktemp("finished"))


def test_projection_matches_known_monthly_totals(finished):
    assert_expected_outlook(outlook_by_segment(finished.table("net_outlook")))


def test_daily_outlook_query_matches_expected_outlook(spark, company_dir):
    assert_expected_outlook(daily.daily_outlook_run(spark, company_dir))


def test_missing_deflator_is_flagged(finished):
    deflated_df = finished.table("net_outlook").filter("pct IS NOT NULL")
    assert_rows(
        deflated_df.groupBy(
            "indicator", "is_forecast", "mgmt_group", "pct", "pct_missing"
        ).count(),
        [("VLL", True, "RSE", -0.25, False, 16), ("VLL", True, "WEB", 0.0, True, 16)],
    )


def test_segments_with_insufficient_history_are_reported_as_skipped(finished):
    skipped_df = finished.table("skipped_segments").drop("product", "unit")
    assert_rows(skipped_df, [("TLV", "too_short", 1), ("RNN", "no_data", 0)])


@pytest.mark.parametrize("name", ["deflator", "projection"])
def test_exports_match_source_tables(spark, finished, name):
    table = finished.table(name)
    export_path = finished.export_path(name)
    assert export_path.endswith("_20231016")
    assert_rows(read_export(spark, export_path, table.schema), table)


def test_report_manifest_totals_match_outlook(spark, finished):
    manifest = released_outlook(spark, finished.folder, RUN_DATE).table("manifest")
    month_total = sum(row[2] + row[5] for row in EXPECTED_OUTLOOK)
    undated_qty = 5.0
    assert_rows(
        manifest.select("table_name", "total_qty"),
        [
            ("branch_data", 1034.0),
            ("branch_pivot", 1034.0),
            ("daily_data", month_total),
            ("daily_pivot", month_total - undated_qty),
            (
                "projection",
                sum(row[2] + row[5] for row in EXPECTED_OUTLOOK if row[0] == "VL"),
            ),
        ],
    )


def test_legacy_table_is_synced_with_published_month(spark, finished):
    legacy_df = spark.read.parquet(finished.path("legacy_outlook"))
    sales = SO_FAR + AHEAD + 29
    net_sales = (SO_FAR + AHEAD) * NET_SHARE + 16
    assert_rows(
        legacy_df.select("year_month", "indicator", "territory", "legacy_qty", "qty"),
        [
            ("202308", "VL", "NORTH", 4.0, 4.0),
            ("202309", "VL", "NORTH", None, 7.0),
            ("202310", "VL", "NORTH", 50.0, sales * 0.75),
            ("202310", "VL", "SOUTH", None, sales * 0.25),
            ("202310", "VL", "EAST", 5.0, sales * 0.125),
            ("202310", "VL", "WEST", None, sales * -0.125),
            ("202310", "VLL", None, None, net_sales),
        ],
    )


def test_restart_recovers_from_partial_failure(
    spark, company_dir, finished, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    run_job(spark, company_dir, tmp_path, run_date=date(2023, 10, 15))
    previous_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(tmp_path).items()
        if "20231015" in str(path)
    }
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(DailyRun, "store_net_outlook", fail)
        run_job(spark, company_dir, tmp_path)
    assert not (tmp_path / "reports" / "outlook_20231016").exists()

    restarted = run_job(spark, company_dir, tmp_path)
    for name in schemas.DAILY_JOB_TABLES:
        assert_rows(restarted.table(name), finished.table(name))
    exported_df = read_export(
        spark, restarted.export_path("projection"), schemas.PROJECTION
    )
    assert_rows(exported_df, finished.table("projection"))
    assert_rows(
        *(
            spark.read.parquet(run.path("legacy_outlook"))
            for run in (restarted, finished)
        )
    )
    assert (
        previous_mtimes
        and previous_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    )


def test_rerun_ingests_late_arriving_facts_unless_resuming(
    spark, company_dir, tmp_path
):
    def run_and_sum_actuals(resume):
        run = run_job(
            spark,
            input_dir,
            tmp_path / "out",
            last_stage=Stage.BASE_TABLES,
            resume=resume,
        )
        return run.table("projection").agg(F.sum("actual_qty")).first()[0]

    input_dir = Path(shutil.copytree(company_dir, tmp_path / "inputs"))
    initial_total = run_and_sum_actuals(resume=True)
    late_fact = make_fact(date(2023, 10, 2), qty=100.0)
    write_parquet(
        input_dir / "sales_fact.parquet", [*FACTS, late_fact], schemas.SALES_FACT
    )
    assert run_and_sum_actuals(resume=True) == initial_total
    assert run_and_sum_actuals(resume=False) == initial_total + 100


def test_next_run_ingests_late_arriving_facts_for_any_booking_month(
    spark, company_dir, tmp_path
):
    def run_and_sum_training_qty(run_date):
        run = run_job(
            spark, input_dir, tmp_path / "out", run_date, last_stage=Stage.BASE_TABLES
        )
        return run.table("training_base").agg(F.sum("qty")).first()[0]

    input_dir = Path(shutil.copytree(company_dir, tmp_path / "inputs"))
    initial_total = run_and_sum_training_qty(date(2023, 10, 15))
    late_facts = [
        make_fact(date(2023, 9, 2), year_month=month)
        for month in ("202309", None, "2023-10")
    ]
    write_parquet(
        input_dir / "sales_fact.parquet", [*FACTS, *late_facts], schemas.SALES_FACT
    )
    assert run_and_sum_training_qty(RUN_DATE) == initial_total + 3


def test_run_on_first_of_month_preserves_branch_quantities(
    spark, company_dir, tmp_path
):
    input_dir = Path(shutil.copytree(company_dir, tmp_path / "inputs"))
    month_start = date(2023, 10, 1)
    available_facts = [
        *(row for row in FACTS if row["year_month"] < "202310"),
        make_fact(month_start, channel="SITE"),
    ]
    write_parquet(input_dir / "sales_fact.parquet", available_facts, schemas.SALES_FACT)
    legacy_df = spark.read.parquet(
        run_job(spark, input_dir, tmp_path / "out", month_start).path("legacy_outlook")
    )
    assert_rows(
        legacy_df.filter("year_month = '202310'").select("territory", "qty"),
        [("NORTH", 30.0), ("SOUTH", 10.0), ("EAST", 5.0), ("WEST", -5.0)],
    )


def test_failed_rerun_leaves_released_outlook_intact(
    spark, company_dir, finished, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    input_dir = Path(shutil.copytree(company_dir, tmp_path / "inputs"))
    output_dir = shutil.copytree(finished.folder, tmp_path / "out")
    write_parquet(input_dir / "sales_fact.parquet", FACTS * 2, schemas.SALES_FACT)
    monkeypatch.setattr("monthcast.sources.releases.move", fail)
    with pytest.raises(OSError, match="made-up failure"):
        run_job(spark, input_dir, output_dir)
    current, original = (
        released_outlook(spark, str(folder)) for folder in (output_dir, finished.folder)
    )
    assert len(current.tables) == 6
    for name in current.tables:
        assert_rows(current.table(name), original.table(name))
    for name in ("projection", "deflator"):
        exported_df = read_export(
            spark, current.export_path(name), schemas.DAILY_JOB_TABLES[name]
        )
        assert_rows(exported_df, finished.table(name))


def test_incremental_runs_match_full_run(spark, company_dir, finished, tmp_path):
    input_dir = shutil.copytree(
        company_dir, tmp_path / "in", ignore=shutil.ignore_patterns("sales_*")
    )
    for name, facts in (("first", FACTS[::2]), ("second", FACTS[1::2])):
        write_parquet(
            input_dir / "sales_fact.parquet" / name, facts, schemas.SALES_FACT
        )
        run = run_job(
            spark, input_dir, tmp_path, incremental=True, last_stage=Stage.NET_OUTLOOK
        )
    for name in schemas.DAILY_JOB_TABLES:
        assert_rows(run.table(name), finished.table(name))


def test_missing_column_fails_job_before_writing(spark, company_dir, tmp_path):
    input_dir = Path(shutil.copytree(company_dir, tmp_path / "inputs"))
    write_parquet(input_dir / "branch_outlook.parquet", [], schemas.REGION_MAP)
    with pytest.raises(MissingColumnsError):
        run_job(spark, input_dir, tmp_path / "outputs")
    assert not (tmp_path / "outputs").exists()


def test_outlook_is_empty_on_first_of_month(spark, company_dir, tmp_path):
    run = run_job(
        spark, company_dir, tmp_path, date(2023, 11, 1), last_stage=Stage.REPORT
    )
    assert run.table("net_outlook").isEmpty()


def test_forecast_extends_into_november_when_adjusted_history_includes_run_date(
    spark, company_dir
):
    projection = daily.month_end_projection(spark, company_dir)
    days = days_between(date(2023, 10, 17), date(2023, 11, 1))
    forecasts = projection.filter("is_forecast").select(
        "sale_date", "actual_qty", "forecast_qty"
    )
    assert_rows(forecasts, [(day, None, 5.0) for day in days])
    assert_rows(projection.select(F.sum("actual_qty")), [(SO_FAR + 18,)])

    net_outlook = daily.net_outlook(spark, company_dir)
    assert_rows(
        net_outlook.filter("indicator = 'VL'").select(*projection.columns), projection
    )
    net_forecasts = net_outlook.filter("indicator = 'VLL' AND is_forecast")
    expected_net = [(day, 5.0 * NET_SHARE) for day in days]
    assert_rows(net_forecasts.select("sale_date", "forecast_qty"), expected_net)


def test_legacy_sync_matches_daily_outlook_totals_and_is_idempotent(spark, awkward_dir):
    published_df = Inputs(spark, awkward_dir).daily_outlook
    synced_df = daily.legacy_outlook_sync(spark, awkward_dir).filter(
        "year_month = '202310'"
    )
    expected = {
        row[:3]: row[3]
        for row in collect_rows(outlook.month_totals(published_df, "202310"))
    }
    line_totals = collect_rows(
        synced_df.groupBy(*outlook.BUSINESS_LINE_KEYS).sum("qty")
    )

    assert set(expected) < {row[:3] for row in line_totals}
    assert_rows(
        [row for row in line_totals if row[:3] in expected],
        [(*key, expected[key]) for key in expected],
    )
    materialized_df = make_df(spark, collect_rows(synced_df), synced_df.schema)
    assert_rows(
        outlook.allocate_month_totals(materialized_df, published_df, "202310"),
        synced_df,
    )
