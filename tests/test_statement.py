"""Test statement line validation and the statement job. The malformed lines are synthetic."""

import csv
import io
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from monthcast import schemas
from monthcast.jobs.statement import run_statement_report
from monthcast.operators.statement_lines import validate_lines
from tests.support import assert_rows, make_df

DAY = date(2023, 10, 16)
HEADER = "movement_type;market;state;produced;projected"
any_name = st.text(' ;"a\nç', max_size=5)


def make_lines_df(spark, texts):
    rows = [
        (line_no, 1, DAY, line_no, text)
        for line_no, text in enumerate([HEADER, *texts], start=1)
    ]
    return make_df(spark, rows, schemas.STATEMENT_LINES)


def test_validate_lines_assigns_expected_verdicts(spark):
    lines_by_verdict = {
        "skipped": [""],
        "accepted": [";;;;", 'a;"b;c";"";"-1,5";2', '"' + 'x""' * 50_000 + '";b;c;1;2'],
        "bad_shape": [
            *(
                " ",
                "a;b;c;1",
                "a;b;c;1;2;",
                'a;b;c;1;"2',
                'a"x;b;c;1;2',
                '"a"x;b;c;1;2',
            ),
            *(' "a";b;c;1;2', '"a;b";c;1;2', 'a;b;c;1;2;"', '""";b;c;1;2', "a;b;c;x"),
        ],
        "bad_number": [
            HEADER,
            "a;b;c;2.5;1",
            "a;b;c;;1.204,5",
            "a;b;c; 1;",
            'a;b;c;"""1""";1',
        ],
    }
    expected = [
        (text, verdict) for verdict, texts in lines_by_verdict.items() for text in texts
    ]
    validated_df = validate_lines(make_lines_df(spark, [text for text, _ in expected]))
    assert_rows(
        validated_df.select("line_text", "verdict"), [(HEADER, "skipped"), *expected]
    )
    excluded_df = validated_df.filter("verdict <> 'accepted'").select(
        *schemas.STATEMENT_RECORD.names
    )
    assert_rows(excluded_df.distinct(), [(None,) * 5])


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(any_name, any_name, any_name, st.integers(-999, 999)), min_size=40
    )
)
def test_csv_writer_output_round_trips(spark, records):
    def format_csv_line(*fields):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    texts = [
        format_csv_line(*names, str(eighths / 8).replace(".", ","), "")
        for *names, eighths in records
    ]
    validated_df = validate_lines(make_lines_df(spark, texts)).filter("line_no > 1")
    assert_rows(
        validated_df.select(*schemas.STATEMENT_RECORD.names),
        [
            (*(name or None for name in names), eighths / 8, None)
            for *names, eighths in records
        ],
    )


def test_job_reports_only_markets_with_data_and_archives_all_lines(spark, tmp_path):
    lines_df = make_lines_df(
        spark,
        [
            "INSTALACAO;VAREJO;QA;1;1,5",
            "REINSTALACAO;VAREJO;QA;2;2,25",
            "INSTALACAO POR MIGRACAO;VAREJO;QB;1;",
            "INSTALACAO;ATACADO;QB;9;9",
            "instalacao;VAREJO;QB;9;9",
            "INSTALACAO;EMPRESARIAL;;9;9",
            "MIGRACAO;EMPRESARIAL;;5;6,5",
            "MIGRACAO;VAREJO;QA;9.5;9",
        ],
    )
    run_statement_report(lines_df, str(tmp_path), DAY)
    installations = [
        ("INSTALACAO", row == "INSTALACAO", row, column, amount)
        for row, amount in (("QA", 3.75), ("QB", 0.0), ("INSTALACAO", 3.75))
        for column in ("VAREJO", "INSTALACAO")
    ]
    migrations = [
        ("MIGRACAO", row == "MIGRACAO", row, column, amount)
        for row, *amounts in (
            ("EMPRESARIAL", 5, 6.5),
            ("VAREJO", 1, 0),
            ("MIGRACAO", 6, 6.5),
        )
        for column, amount in zip(("produced", "projected"), amounts)
    ]
    assert_rows(
        run_statement_report(lines_df, str(tmp_path), DAY), installations + migrations
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/archive").select(*lines_df.columns), lines_df
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/parsed/statement_20231016/rejected")
    assert_rows(rejected_df.select("line_no", "verdict"), [(9, "bad_number")])


def test_date_without_snapshot_returns_empty_report(spark, tmp_path):
    lines_df = make_lines_df(spark, ["INSTALACAO;VAREJO;QA;1;1"])
    assert run_statement_report(lines_df, str(tmp_path), date(2023, 10, 8)).isEmpty()
