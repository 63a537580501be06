"""Tests that reads fail if any file is missing a declared column, regardless of file order."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from monthcast import schemas
from monthcast.cli import main
from monthcast.sources.declared import MissingColumnsError, find_rows_missing_columns
from monthcast.sources.inputs import Inputs
from tests.support import assert_rows, make_fact, collect_rows, write_parquet


def drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


@pytest.mark.parametrize("faulty", ["a", "b", "c"])
def test_missing_column_in_any_file_fails_job_before_writing(spark, tmp_path, faulty):
    for name in "abc":
        schema = drop_fields(schemas.SALES_FACT, "qty" * (name == faulty))
        write_parquet(
            tmp_path / "sales_fact.parquet" / f"{name}.parquet", [make_fact()], schema
        )
    with pytest.raises(
        MissingColumnsError, match=f"/{faulty}.parquet lacks the columns qty$"
    ):
        main(["ingest", "--input", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("schema", [schemas.SALES_FACT, schemas.STATEMENT_LINES])
def test_detects_every_missing_column_but_allows_nulls(spark, tmp_path, schema):
    missing_column_cases = [
        (),
        *((name,) for name in schema.names),
        (schema.names[0], schema.names[-1]),
    ]
    for index, names in enumerate(missing_column_cases):
        write_parquet(tmp_path / str(index), [{}], drop_fields(schema, *names))
    invalid_files = collect_rows(
        find_rows_missing_columns(spark, [str(tmp_path)], schema, schema)
    )
    assert {int(uri.rpartition("/")[2]) for (uri,) in invalid_files} == set(
        range(1, len(missing_column_cases))
    )


@pytest.mark.parametrize("folder", ["", "year_month=202308"])
def test_schema_validation_reads_only_footers_of_valid_files(spark, tmp_path, folder):
    schema = drop_fields(schemas.SALES_FACT, folder.partition("=")[0])
    for name in "ab":
        file = tmp_path / "sales_fact.parquet" / folder / name
        write_parquet(
            file, [make_fact(), make_fact(date(2023, 9, 1), qty=None)], schema
        )
        # Corrupt the data pages so that any attempt to decode them fails.
        content = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )
    facts = Inputs(spark, str(tmp_path)).sales_fact
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        facts.collect()


def test_reads_mixed_column_layouts_with_predicate_pushdown(spark, tmp_path):
    folder = tmp_path / "sales_fact.parquet"
    write_parquet(folder / "a", [make_fact()], schemas.SALES_FACT)
    table = pq.read_table(folder / "a").select(schemas.SALES_FACT.names[::-1])
    uppercase_table = table.rename_columns(
        [name.upper() for name in table.column_names]
    )
    pq.write_table(uppercase_table.append_column("note", [["-"]]), folder / "b")
    august_df = (
        Inputs(spark, str(tmp_path))
        .sales_fact.filter("year_month = '202308'")
        .select("qty")
    )
    assert_rows(august_df, [(1.0,), (1.0,)])
    plan = august_df._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: .*EqualTo\(year_month,202308\)", plan)


@pytest.mark.parametrize("faulty", ["a", "b", "c [100%]"])
def test_empty_files_require_declared_columns(spark, tmp_path, faulty):
    folder = tmp_path / "sales_fact.parquet"
    write_parquet(folder / "b-filled", [make_fact()], schemas.SALES_FACT)
    write_parquet(folder / "b-empty", [], schemas.SALES_FACT)
    assert Inputs(spark, str(tmp_path)).sales_fact.count() == 1

    write_parquet(folder / faulty, [], drop_fields(schemas.SALES_FACT, "qty"))
    with pytest.raises(
        MissingColumnsError, match=re.escape(f"/{faulty} lacks the columns qty")
    ):
        Inputs(spark, str(tmp_path)).sales_fact.count()
