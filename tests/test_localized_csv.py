"""Tests for reading localized CSV in splits, against Python's csv module. Corrupt files are synthetic."""

import csv
import io
import re
from datetime import date
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthcast import schemas
from monthcast.jobs.statement import load_statement_file
from monthcast.sources import csv_pieces
from monthcast.sources.csv_fields import split_fields
from monthcast.sources.declared import MissingColumnsError
from monthcast.sources.localized import (
    MalformedCsvError,
    read_localized_csv,
    read_csv_with_lineage,
)
from monthcast.sources.tables import replace_table
from tests.support import assert_rows, collect_rows

HEADER = ";".join(schemas.STATEMENT_RECORD.names)
PAIR_SCHEMA = StructType().add("left", "string").add("right", "string")


def generate_edge_case_csv(seed: int, n_records: int, line_terminator: str) -> str:
    """Generate CSV with embedded quotes, delimiters, newlines and multibyte characters, plus blank lines."""
    rng, buffer = Random(seed), io.StringIO()
    tokens = ['"', '""', ";", "\n", "\n\n", "\r\n", "ã", "😀", " ", "left;right\n", "x"]
    writer = csv.writer(buffer, delimiter=";", lineterminator=line_terminator)
    writer.writerow(PAIR_SCHEMA.names)
    for _ in range(n_records):
        writer.writerow(
            "".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(2)
        )
        buffer.write(line_terminator * (rng.random() < 0.1))
    writer.writerow(["line\n" * n_records, "no end"])
    return buffer.getvalue().rstrip()


def parse_reference_records(text: str) -> list[tuple]:
    reader = csv.reader(io.StringIO(text, newline="\n"), delimiter=";")
    records = []
    start_line = 1
    for fields in reader:
        if fields:
            records.append(
                (len(records), start_line, *(field or None for field in fields))
            )
        start_line = reader.line_num + 1
    return records[1:]


def assert_matches_python_csv(spark, input_dir, file_contents, piece_bytes):
    for name, text in file_contents.items():
        (input_dir / name).write_bytes(text.encode())
    lineage_df = read_csv_with_lineage(
        spark, [str(input_dir)], PAIR_SCHEMA, piece_bytes
    )
    assert_rows(
        lineage_df.select(
            F.substring_index("file", "/", -1), "record_no", "start_line", "record.*"
        ),
        [
            (name, *record)
            for name, text in file_contents.items()
            for record in parse_reference_records(text)
        ],
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text('";é\n', max_size=8).filter(lambda text: text.count('"') % 2 == 0))
)
def test_split_fields_matches_python_csv_and_returns_null_for_malformed_records(
    records,
):
    def parse_reference_fields(record):
        if re.fullmatch(r'(?:(?:"(?:[^"]|"")*"|[^";]*);)*', f"{record};"):
            fields = next(csv.reader([f"{record};".replace("\n", "n")], delimiter=";"))[
                :-1
            ]
            return [field.replace("n", "\n") or None for field in fields]

    actual = split_fields(pa.array(records, pa.string()))
    assert actual.to_pylist() == list(map(parse_reference_fields, records))


@pytest.mark.parametrize("piece_bytes, n_records", [(1, 4), (37, 60), (10**6, 150)])
def test_splits_can_start_at_any_byte_offset(
    spark, tmp_path, session_setting, piece_bytes, n_records
):
    session_setting("spark.sql.files.maxPartitionNum", "8")
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    file_contents = {
        "a": generate_edge_case_csv(1, n_records, "\n"),
        "b": generate_edge_case_csv(2, n_records, "\r\n"),
    }
    assert_matches_python_csv(spark, tmp_path, file_contents, piece_bytes)


def test_parses_correctly_when_split_table_exceeds_broadcast_limit(
    spark, tmp_path, session_setting, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "PIECE_TABLE_LIMIT_BYTES", -1)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_python_csv(
        spark, tmp_path, {"a": generate_edge_case_csv(3, 300, "\n")}, piece_bytes=700
    )


def test_single_file_is_parsed_in_parallel_without_shuffle(spark, tmp_path):
    csv_path = tmp_path / "large.csv"
    file_size = csv_path.write_bytes(generate_edge_case_csv(4, 2000, "\n").encode())
    lines_df = csv_pieces.read_lines_by_split(
        spark, [str(csv_path)], file_size // 10 + 1
    )
    offsets_df = replace_table(
        csv_pieces.compute_split_offsets(lines_df), f"{tmp_path}/pieces"
    )
    records_df = csv_pieces.parse_records(lines_df, offsets_df)
    assert (
        "Exchange hashpartitioning" not in records_df._jdf.queryExecution().toString()
    )
    rows = collect_rows(records_df.select(F.spark_partition_id(), F.isnull("fragment")))
    assert len({partition_id for partition_id, _ in rows}) == 10
    assert sum(not is_complete for _, is_complete in rows) <= 2 * 10


@pytest.mark.parametrize(
    "fault, complaint",
    [
        ('2023-10-16;"A;M;S;1;2', "statement.csv has a quote that is never closed"),
        (
            ';5" PIPE;;;;' + '\n;"A;B";;;;' * 30,
            "statement.csv, line 4: a quote is out of place",
        ),
        ('2023-10-16;"A"B;M;S;1;2', "statement.csv, line 4: a quote is out of place"),
        ("2023-10-16;A;M;S;1;2;3", "line 4: fields and header differ"),
        ("16/10/2023;A;M;S;1;2", "line 4: file_date is not a date: 16/10/2023"),
    ],
)
def test_malformed_file_is_reported_and_leaves_table_unchanged(
    spark, tmp_path, fault, complaint
):
    csv_path = tmp_path / "statement.csv"
    table_path = str(tmp_path / "table")
    replace_table(spark.range(1), table_path)
    csv_path.write_text(f'file_date;{HEADER}\n2023-10-16;"A\nB";;S;-1,5;\n{fault}\n')
    with pytest.raises(MalformedCsvError, match=complaint):
        load_statement_file(spark, str(csv_path), table_path, piece_bytes=40)
    assert_rows(spark.read.parquet(table_path), [(0,)])


def test_loads_statement_file_into_typed_table(spark, tmp_path):
    csv_path = tmp_path / "statement.csv"
    record = '2023-10-16;"A\nB";;S;-1,5;\n'
    csv_path.write_text(f"file_date;{HEADER}\n{record * 2}")
    expected_values = date(2023, 10, 16), "A\nB", None, "S", -1.5, None
    statement_df = load_statement_file(
        spark, str(csv_path), f"{tmp_path}/table", piece_bytes=23
    )
    assert_rows(statement_df, [(1, 2, *expected_values), (2, 4, *expected_values)])


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    file_contents = {
        "plain.csv": f'{HEADER}\n"two\nlines";M;S;0,0000001;1,23456789E-7\n',
        "from [a] 100% sheet.csv": (
            '\ufeffProjected;"a;b";STATE;market;produced;movement_type\r\n2;"x;y";S;M;1;T\r\n'
        ),
        "header only.csv": f"{HEADER}\n",
        "empty.csv": "",
    }
    for name, content in file_contents.items():
        (tmp_path / name).write_bytes(content.encode())
    records_df = read_localized_csv(spark, str(tmp_path), schemas.STATEMENT_RECORD)
    expected = [
        ("T", "M", "S", 1.0, 2.0),
        ("two\nlines", "M", "S", 1e-7, 1.23456789e-7),
    ]
    assert sorted(collect_rows(records_df)) == expected

    (tmp_path / "short.csv").write_text(HEADER.replace("state", "market"))
    with pytest.raises(MissingColumnsError, match="short.csv .* market, state"):
        read_localized_csv(spark, str(tmp_path), schemas.STATEMENT_RECORD)


def test_localized_csv(spark, tmp_path):
    csv_path = tmp_path / "statement.csv"
    csv_path.write_text(f'{HEADER}\n"X;""Y""";VAREJO ;;-1;"2,25"\nZ;;QA;;0\n')
    assert_rows(
        read_localized_csv(spark, str(csv_path), schemas.STATEMENT_RECORD),
        [('X;"Y"', "VAREJO ", None, -1.0, 2.25), ("Z", None, "QA", None, 0.0)],
    )


def test_localized_csv_rejects_ambiguous_number(spark, tmp_path):
    csv_path = tmp_path / "statement.csv"
    csv_path.write_text(f"{HEADER}\nX;VAREJO;QA;1.204;1\n")
    with pytest.raises(Exception, match="produced is not a number: 1.204"):
        read_localized_csv(spark, str(csv_path), schemas.STATEMENT_RECORD).collect()
