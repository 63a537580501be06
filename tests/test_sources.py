"""Test input readers and round trips through Parquet tables, CSV, text files and a database."""

import csv
from datetime import date
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthcast import schemas
from monthcast.session import temporary_setting
from monthcast.sources import delimited, tables
from monthcast.sources.actions import run_concurrently
from monthcast.sources.declared import MissingColumnsError
from monthcast.sources.folders import new_work_folder
from monthcast.sources.inputs import Inputs
from monthcast.sources.text_lines import read_numbered_lines
from tests.support import (
    assert_rows,
    get_data_file_mtimes,
    make_df,
    collect_rows,
    write_parquet,
)

DAY = date(2023, 10, 16)
SCHEMA = "name string, sale_date date, qty double"
ROWS = [
    (" São; \"x\" 'y'", DAY, 0.1 + 0.2),
    ("", date(1900, 1, 1), -1e-9),
    (None, None, None),
    ("z" * 3000, DAY, 1e21),
]


def test_inputs_resolve_columns_by_name_and_ignore_extra_columns(spark, tmp_path):
    file_schema = StructType.fromDDL(
        "note string, regional_code string, territory string"
    )
    write_parquet(tmp_path / "region_map.parquet", [("-", "RSE", "NORTH")], file_schema)
    assert_rows(Inputs(spark, str(tmp_path)).region_map, [("NORTH", "RSE")])


def test_read_raises_on_missing_columns(spark, tmp_path):
    write_parquet(tmp_path / "channel_map.parquet", [], schemas.REGION_MAP)
    with pytest.raises(MissingColumnsError, match="channel, management, final_channel"):
        Inputs(spark, str(tmp_path)).channel_map.count()


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_folder(spark, "job")
    second = new_work_folder(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_work_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_temporary_setting_restores_config(spark):
    original_conf = spark.conf.getAll
    for name in ("spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"):
        with temporary_setting(spark, name, "3"):
            assert spark.conf.get(name) == "3"
    assert spark.conf.getAll == original_conf


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


@pytest.mark.parametrize("write", [tables.replace_table, delimited.export_csv])
def test_path_with_unrelated_files_is_not_overwritten(spark, tmp_path, write):
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep")
    for path in (tmp_path, notes_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write(spark.range(1), str(path))
    assert notes_file.read_text() == "keep"


def test_append_rows_resolves_columns_by_name(spark, tmp_path):
    df = make_df(spark, ROWS, SCHEMA)
    tables.replace_table(df, str(tmp_path))
    reordered_df = df.select("qty", F.lit(1).alias("extra"), "name", "sale_date")
    assert_rows(tables.append_rows(reordered_df, str(tmp_path), df.schema), ROWS * 2)


def test_reload_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    schema = "qty int, month string"
    existing_df = make_df(spark, [(1, "01"), (2, "02"), (3, "03")], schema)
    tables.replace_table(existing_df, str(tmp_path), ["month"])
    mtimes_before = get_data_file_mtimes(tmp_path / "month=01")

    updates_df = make_df(spark, [(10, "01"), (20, "02")], schema)
    result_df = tables.reload_partitions(
        updates_df, str(tmp_path), "month", ["02", "03", "04"]
    )
    assert_rows(result_df, [(1, "01"), (20, "02")])
    result_df = tables.reload_partitions(
        updates_df.limit(0), str(tmp_path), "month", ["02"]
    )
    assert_rows(result_df, [(1, "01")])
    assert get_data_file_mtimes(tmp_path / "month=01") == mtimes_before


@settings(max_examples=3, deadline=None, database=None)
@given(st.lists(st.text(' ;"\\\n\r\t#,aã😀', max_size=6), min_size=60))
@example(
    ["name", "a\r\nb", "\r", "\n", '"', '""', " ", "\\", '\\"', "#", "null", "\\N"]
)
@example(["\0", "a\0b", "\ufeffa", "\u2028", "\x85", "\x1a"])
def test_csv_export_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("export"))
    df = make_df(spark, [(text, text) for text in texts], "name string, last string")
    delimited.export_csv(df, path)
    expected = [(text or None, text or None) for text in texts]
    assert_rows(delimited.read_export(spark, path, df.schema), expected)


def test_append_csv_resolves_columns_by_name_and_preserves_precision(spark, tmp_path):
    df = make_df(spark, ROWS, SCHEMA)
    delimited.export_csv(df.limit(0), str(tmp_path))
    delimited.append_csv(
        df.select("qty", "sale_date", "name"), str(tmp_path), df.schema
    )
    actual = collect_rows(delimited.read_export(spark, str(tmp_path), df.schema))
    assert sorted(actual, key=repr) == sorted(
        ((n or None, d, q) for n, d, q in ROWS), key=repr
    )


def test_sorted_export_is_read_in_order_by_standard_csv_reader(spark, tmp_path):
    df = make_df(spark, [("b", DAY, 1.5), ("a", DAY, 2.0), (None, None, 3.0)], SCHEMA)
    delimited.export_csv(df, str(tmp_path), order_by=["name"])
    actual = []
    for file in sorted(get_data_file_mtimes(tmp_path)):
        header, *records = csv.reader(file.read_text().splitlines(), delimiter=";")
        assert header == df.columns
        actual += records
    assert actual == [
        ["", "", "3.0"],
        ["a", "2023-10-16", "2.0"],
        ["b", "2023-10-16", "1.5"],
    ]


def test_lines_are_numbered_per_file_across_input_splits(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.files.maxPartitionBytes", "256")
    files = {
        "a": [f"line {n}" * (n % 3) for n in range(200)],
        "b": ["header", "", "ação"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    lines_df = read_numbered_lines(spark, str(tmp_path), DAY)
    expected = [pair for lines in files.values() for pair in enumerate(lines, start=1)]
    assert_rows(lines_df.select("line_no", "line_text"), expected)
    assert_rows(
        lines_df.select(F.count_distinct("file_id"), F.count_distinct("line_id")),
        [(2, 203)],
    )
