"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthcast import schemas

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

WEEKLY_PATTERN = (10.0, 12.0, 14.0, 16.0, 18.0, 8.0, 6.0)

DEFAULT_FACT = {
    "date_text": "01/08/2023",
    "year_month": "202308",
    "indicator": "VL",
    "detail": "NOVOS CLIENTES",
    "product": "FIBRA",
    "unit": "VAREJO",
    "territory": "NORTH",
    "municipality": "ALTO",
    "channel": "SHOP",
    "qty": 1.0,
    "loaded_at": datetime(2023, 8, 2, 3),
}


def make_fact(day: date | None = None, **overrides) -> dict:
    """Build a fact record from the defaults, date fields derived from ``day`` and any overrides."""
    date_fields = {}
    if day is not None:
        date_fields = {
            "date_text": f"{day:%d/%m/%Y}",
            "year_month": f"{day:%Y%m}",
            "loaded_at": datetime(day.year, day.month, day.day, 3) + timedelta(days=1),
        }
    return {**DEFAULT_FACT, **date_fields, **overrides}


def make_trend_seasonal_series(n_days: int, slope: float = 2.0) -> list[float]:
    """Build a linear trend with weekly seasonality, which smoothing must forecast exactly."""
    return [WEEKLY_PATTERN[day % 7] + slope * (day + 1) for day in range(n_days)]


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: StructType
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from tuples or dicts, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def make_facts_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, schemas.SALES_FACT)


def make_series_df(
    spark: SparkSession, start_date: date, **series: Sequence[float]
) -> DataFrame:
    """Build a long-format DataFrame of series starting on ``start_date``, with names in ``key``."""
    rows = [
        (key, start_date + timedelta(days=offset), float(value))
        for key, values in series.items()
        for offset, value in enumerate(values)
    ]
    return make_df(spark, rows, "key string, sale_date date, qty double")


def write_parquet(
    path: Path, rows: Iterable[Mapping | Sequence], schema: StructType
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def get_data_file_mtimes(data_dir: Path) -> dict[Path, int]:
    """Map each data file under ``data_dir`` to its modification time, to detect rewrites."""
    return {path: path.stat().st_mtime_ns for path in data_dir.rglob("part-*")}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over ``data_dir`` and return its Spark-style dtypes and its rows."""
    with duckdb.connect(config={"threads": 4}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def collect_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))
    return [tuple(row) for row in result]


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-6 float tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert actual_df.dtypes == expected_dtypes
    assert_rows(actual_df, expected_rows)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 4) for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return found == wanted
