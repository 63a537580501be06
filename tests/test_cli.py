"""End-to-end tests that run each job through the CLI, as a scheduler would."""

import json
from datetime import date, timedelta

import pytest

from monthcast import schemas
from monthcast.cli import main
from monthcast.sources.editions import current_edition
from monthcast.sources.inputs import Inputs
from monthcast.sources.merges import read_merged
from monthcast.sources.releases import open_release
from monthcast.sources.reports import MANIFEST, open_report, publish_report
from monthcast.streaming.facts import current_forecasts
from tests.small_company import FACTS, RUN_DATE, TRUE_SALES
from tests.support import assert_rows, make_fact, write_parquet

HISTORY_START_ARG = "--history-start 2023-08-01"
JOBS = {
    "daily": (
        f"--run-date 2023-10-16 --deflator-months 202307 202308 {HISTORY_START_ARG} "
        "--train-on-proforma --last-stage forecasts",
        "tables/skipped_segments",
        3,
    ),
    "project": (
        f"--run-date 2023-10-01 {HISTORY_START_ARG}",
        "projections/run_date=2023-10-01",
        51,
    ),
    "backfill": (
        f"--run-dates 2023-09-02 2023-09-04 {HISTORY_START_ARG} --method least_squares",
        "backfill",
        3,
    ),
    "study": ("--months 202308 202309 --cutoff 2023-09-01", "layers", 31 + 30 + 31 + 7),
    "dashboard": ("--month 202308", "dashboard_feed", 62),
    "bridge": (f"--run-dates 2023-10-09 2023-10-16 {HISTORY_START_ARG}", "bridge", 3),
    "ingest": ("", "ingested/sales_fact.parquet/verdict=bad_date", 1),
    "reconcile": (
        f"--run-date 2023-10-16 {HISTORY_START_ARG}",
        "hierarchy_20231016/coherent",
        4 * 16,
    ),
    "repeats": ("", "repeats/inflation", 2 * 3),
    "merge": ("--batch-id first", "municipal_days", 2 * 76 + 1),
    "reload": ("--open-months 202308 202311", "territory_days", 62),
    "revise": ("", "current_outlook", 4),
    "stamp": ("", "load_control", 1),
}
STREAMS = {
    "follow-actuals": ("--input {inputs} --month 202308", 2 * 31),
    "follow-dashboard": ("", 2 * 76),
    "follow-attainment": ("--input {inputs} --month 202310", 2),
    "follow-loads": ("--input {inputs}", 76),
    "follow-forecasts": (f"{HISTORY_START_ARG} --horizon 3", 3),
}


@pytest.mark.parametrize("job", JOBS)
def test_job_writes_its_output(spark, company_dir, tmp_path, job):
    options, table, n_rows = JOBS[job]
    main([job, "--input", company_dir, "--output", str(tmp_path), *options.split()])
    path = str(tmp_path / table)
    output_df = (
        read_merged(spark, path)
        if job in ("merge", "revise")
        else spark.read.parquet(path)
    )
    assert output_df.count() == n_rows


def test_archive_job_converts_csv_to_input_table(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        "projected;produced;state;market;movement_type;year_month\n2,5;1;C;B;A;M\n"
    )
    main(
        [
            "archive",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path),
            "--deliveries",
            "old.csv",
        ]
    )
    assert_rows(
        Inputs(spark, str(tmp_path)).gross_statement, [("M", "A", "B", "C", 1.0, 2.5)]
    )


def test_large_statement_is_loaded_in_chunks(spark, tmp_path):
    csv_path = tmp_path / "statement.csv"
    csv_path.write_text(";".join(schemas.DATED_STATEMENT.names) + '\n;"A\nB";;;;' * 30)
    main(
        [
            "load-statement",
            "--input",
            str(csv_path),
            "--output",
            str(tmp_path),
            "--piece-bytes",
            "99",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/statement_records").count() == 30


def test_intake_job_ingests_landing_files(spark, company_dir, tmp_path):
    write_parquet(tmp_path / "landing" / "0.parquet", FACTS[:5], schemas.SALES_FACT)
    path_args = ["--input", company_dir, "--output", str(tmp_path)]
    main(["intake", *path_args, "--landing", f"{tmp_path}/landing"])
    assert open_release(spark, f"{tmp_path}/intake").table("training_base").count() == 5


def test_statement_job_publishes_report_from_csv(spark, tmp_path):
    csv_path = tmp_path / "statement.csv"
    output_dir = tmp_path / "output"
    csv_path.write_text("header\nINSTALACAO;VAREJO;QA;1;1,5\nMIGRACAO;VAREJO;QA;2;4\n")
    main(
        [
            "statement",
            "--input",
            str(csv_path),
            "--output",
            str(output_dir),
            "--run-date",
            "2023-10-16",
        ]
    )
    manifest_df = open_report(spark, f"{output_dir}/reports/statement", RUN_DATE).table(
        MANIFEST
    )
    assert_rows(
        manifest_df.drop("run_date"),
        [("installations", 2, 1.5), ("migrations", 2, 4.0)],
    )


def test_malformed_month_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["dashboard", "--input", "in", "--output", "out", "--month", "2023-10"])
    assert "--month" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("name", "n_rows"), [("dashboard_feed", 2 * 30), ("run_calendar", 76)]
)
def test_named_query_accepts_custom_run_date(
    spark, company_dir, tmp_path, name, n_rows
):
    path_args = ["--input", company_dir, "--output", str(tmp_path)]
    main(["query", *path_args, "--name", name, "--run-date", "2023-09-20"])
    assert spark.read.parquet(f"{tmp_path}/{name}_20230920").count() == n_rows


@pytest.mark.parametrize("feed", [[], ["--incremental"]])
def test_saved_models_advance_to_previous_day_with_or_without_sales(
    spark, tmp_path, feed
):
    active_facts = [make_fact(day, qty=qty) for day, qty in TRUE_SALES.items()]
    inactive_fact = make_fact(date(2023, 8, 1), municipality="QUIET", qty=0.0)
    write_parquet(
        tmp_path / "sales_fact.parquet" / "0",
        [*active_facts, inactive_fact],
        schemas.SALES_FACT,
    )
    options = [
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path),
        "--horizon",
        "2",
        *feed,
    ]
    main(["fit", *options, "--run-date", "2023-10-01", *HISTORY_START_ARG.split()])
    main(["advance", *options, "--run-date", "2023-10-16", *HISTORY_START_ARG.split()])

    days = [RUN_DATE, RUN_DATE + timedelta(days=1)]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/forecasts").drop("product", "horizon"),
        [
            *(("ALTO", day, TRUE_SALES[day]) for day in days),
            *(("QUIET", day, 0.0) for day in days),
        ],
    )


@pytest.mark.parametrize("job", STREAMS)
def test_streaming_job_processes_available_data_and_stops(
    spark, company_dir, tmp_path, job
):
    options, n_rows = STREAMS[job]
    write_parquet(tmp_path / "landing" / "0.parquet", FACTS, schemas.SALES_FACT)
    path_args = ["--landing", f"{tmp_path}/landing", "--output", f"{tmp_path}/live"]
    main(
        [job, *path_args, *(arg.format(inputs=company_dir) for arg in options.split())]
    )
    read_output = current_forecasts if job == "follow-forecasts" else current_edition
    assert read_output(spark, f"{tmp_path}/live/table").count() == n_rows


def test_statement_stream_merges_parsed_lines(spark, tmp_path):
    lines = [(1, 7, RUN_DATE, 2, "A;B;C;1;2,5")]
    write_parquet(tmp_path / "landing" / "0.parquet", lines, schemas.STATEMENT_LINES)
    main(
        [
            "follow-statements",
            "--landing",
            f"{tmp_path}/landing",
            "--output",
            f"{tmp_path}/live",
        ]
    )
    assert_rows(
        read_merged(spark, f"{tmp_path}/live/table").select("projected"), [(2.5,)]
    )
