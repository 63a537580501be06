"""Tests for stray quotes, encodings, line endings and rejected records, using synthetic files."""

import csv
import io
from datetime import date
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthcast.cli import main
from monthcast.sources.csv_dialect import Dialect
from monthcast.sources.csv_fields import split_fields
from monthcast.sources.localized import (
    MalformedCsvError,
    read_localized_csv,
    read_csv_with_lineage,
)
from tests.support import assert_rows, collect_rows
from tests.test_localized_csv import HEADER, PAIR_SCHEMA, parse_reference_records

LENIENT_DIALECT = Dialect(stray_quotes=True)


def ends_in_quotes(text: str) -> bool:
    *_, last_record = csv.reader(io.StringIO(f"{text}\nend"), delimiter=";")
    return last_record != ["end"]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text('";é', max_size=9), min_size=1))
def test_quote_state_and_field_splitting_match_python_csv(lines):
    resets, flips = LENIENT_DIALECT.quote_effects(pa.array(lines, pa.binary()))
    assert flips.tolist() == [ends_in_quotes(line) for line in lines]
    assert (~resets ^ flips).tolist() == [
        ends_in_quotes(f'"open\n{line}') for line in lines
    ]

    complete_lines = [line for line in lines if not ends_in_quotes(line)]
    reader = csv.reader([f"{line};" for line in complete_lines], delimiter=";")
    actual = split_fields(
        pa.array(complete_lines, pa.string()), LENIENT_DIALECT
    ).to_pylist()
    assert actual == [[field or None for field in fields[:-1]] for fields in reader]


@pytest.mark.parametrize("piece_bytes, n_parts", [(3, 150), (90, 4000)])
def test_randomly_quoted_input_matches_python_csv(
    spark, tmp_path, session_setting, piece_bytes, n_parts
):
    session_setting("spark.sql.files.maxPartitionNum", "8")
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    tokens = Random(n_parts).choices(
        ['"', '""', ";", ';"', "\n", "\n", '5" pipe', "ã"], k=n_parts
    )
    text = "left;right\n" + "".join(tokens)
    file = tmp_path / "soup.csv"
    text += '"' * ends_in_quotes(text)
    file.write_bytes(text.encode())

    valid_df = read_csv_with_lineage(
        spark,
        [str(file)],
        PAIR_SCHEMA,
        piece_bytes,
        LENIENT_DIALECT,
        f"{tmp_path}/rejected",
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    expected = parse_reference_records(text)
    assert_rows(
        valid_df.select("record_no", "start_line", "record.*"),
        [x for x in expected if len(x) == 4],
    )
    rejected_rows = collect_rows(
        rejected_df.select("record_no", "start_line", "fields")
    )
    assert_rows(
        [(*x[:2], *x[2]) for x in rejected_rows], [x for x in expected if len(x) != 4]
    )


def test_cli_loads_spreadsheet_export(spark, tmp_path):
    lines = [
        f"file_date;{HEADER}",
        '2023-10-16;"INSTALAÇÃO\r€ – nova";TUBO 5";SP;1,5;2',
        "2023-10-16;MIGRAÇÃO;VAREJO;RJ;três;4",
        '2023-10-16;"A" e B;;;;',
    ]
    file = tmp_path / "statement.csv"
    rejected_path = f"{tmp_path}/rejected"
    file.write_bytes("\r".join(lines).encode("cp1252"))
    path_args = [
        "--input",
        str(file),
        "--output",
        str(tmp_path),
        "--rejected",
        rejected_path,
    ]
    dialect_args = ["--encoding", "cp1252", "--line-end", "cr", "--stray-quotes"]
    main(["load-statement", *path_args, *dialect_args, "--piece-bytes", "20"])

    file_date = date(2023, 10, 16)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/statement_records"),
        [
            (1, 2, file_date, "INSTALAÇÃO\r€ – nova", 'TUBO 5"', "SP", 1.5, 2.0),
            (3, 5, file_date, "A e B", None, None, None, None),
        ],
    )
    assert_rows(
        spark.read.parquet(rejected_path).select(
            "record_no", "start_line", "fault", F.get("fields", 1)
        ),
        [(2, 4, "produced is not a number: três", "MIGRAÇÃO")],
    )


def test_invalid_utf8_raises(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes(
        "left;right\nplain;text\nSÃO PAULO;x\n".encode("latin-1")
    )
    with pytest.raises(MalformedCsvError, match="line 3: left is not UTF-8"):
        read_localized_csv(spark, str(tmp_path), PAIR_SCHEMA)


def test_strict_dialect_raises_on_stray_quote_even_with_rejected_path(spark, tmp_path):
    file = tmp_path / "pipes.csv"
    file.write_text('left;right\n5" pipe;a\nplain;b\n3" pipe;c\n')
    with pytest.raises(MalformedCsvError, match="line 2: a quote is out of place"):
        read_csv_with_lineage(
            spark, [str(file)], PAIR_SCHEMA, rejected_path=f"{tmp_path}/rejected"
        )
    assert not (tmp_path / "rejected").exists()


@pytest.mark.parametrize(
    "arguments", [("utf-16",), ("shift_jis",), ("cp500",), ("utf-8", ";")]
)
def test_non_splittable_dialects_are_rejected(arguments):
    with pytest.raises(ValueError):
        Dialect(*arguments)
