"""Read Parquet with a declared schema, validating that every file has every column.

By default, Spark infers the schema from one file and reads columns missing from others as nulls.
A job would then silently publish totals that are too low.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from monthcast.sources.folders import escape_glob

# For each type, a SQL literal that never occurs in source data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff no such column in this file'",
    "double": "-1.0123456789E308D",
    "bigint": "-9223372036854775807L",
    "date": "DATE '-9876-05-04'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-05-04 03:02:01'",
}
# An empty file contains only a footer, and this size allows for thousands of columns.
_MAX_FOOTER_BYTES = 4 * 1024 * 1024


class MissingColumnsError(ValueError):
    """An input lacks columns that its declared schema requires."""


def read_with_schema(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files and folders by column name, after checking that no file is missing a column."""
    df = spark.read.parquet(*paths)
    # Keep the file listing in the JVM. Partition columns need not be present in the files.
    files = df._jdf.inputFiles()
    if len(files) > 1:
        data_schema = StructType(
            [field for field in schema if f"/{field.name}=" not in files[0]]
        )
        invalid_files = find_rows_missing_columns(
            spark, paths, data_schema, df.schema
        ).take(1)
        for (uri,) in invalid_files or find_empty_files(df, paths).toLocalIterator():
            file_path = unquote(uri)
            require_columns(
                spark.read.parquet(escape_glob(file_path)), data_schema, file_path
            )
    if df.schema == schema:
        return df
    require_columns(df, schema, unquote(files[0]) if len(files) == 1 else paths[0])
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def require_columns(df: DataFrame, schema: StructType, source: str) -> None:
    """Raise ``MissingColumnsError`` unless ``df`` has every schema column, ignoring case."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in schema.names if name.lower() not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{source} lacks the columns {', '.join(missing_columns)}"
        )


def find_rows_missing_columns(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    inferred_schema: StructType,
) -> DataFrame:
    """Return the ``file_path`` of each row that is missing a declared column.

    ``inferred_schema`` is the schema of one file. The scan filters on the sentinel values that
    replace missing columns. A complete file's footer statistics rule those out, so the executors
    read only its footer and none of its rows.
    """

    def scan_for_sentinels(fields: list[StructField], **options: str) -> DataFrame:
        reader = spark.read.schema(with_sentinel_defaults(StructType(fields))).options(
            **options
        )
        incomplete_df = reader.parquet(*paths).filter(
            reduce(or_, map(is_absent, fields))
        )
        return incomplete_df.select("_metadata.file_path")

    ntz_columns = {
        field.name for field in inferred_schema if field.dataType == TimestampNTZType()
    }
    scans = [
        scan_for_sentinels([x], **_null_pushdown_options(spark, x.name))
        for x in schema
        if x.name in ntz_columns
    ]
    if other_fields := [field for field in schema if field.name not in ntz_columns]:
        scans.append(scan_for_sentinels(other_fields))
    return reduce(DataFrame.union, scans)


def find_empty_files(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return the ``file_path`` of each file with no rows, which a row-level check would miss.

    Only small files are opened, and none of their columns is read.
    """
    is_small = F.col("_metadata.file_size") <= _MAX_FOOTER_BYTES
    small_files_df = df.sparkSession.read.load(list(paths), "binaryFile").filter(
        is_small
    )
    nonempty_df = df.filter(is_small & (F.col("_metadata.row_index") == 0))
    return small_files_df.select("_metadata.file_path").exceptAll(
        nonempty_df.select("_metadata.file_path")
    )


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Add sentinel defaults so that ``is_absent`` can distinguish a missing column from a null."""
    sentinel_schema = StructType()
    for field in schema:
        sentinel_schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _get_sentinel(field)},
        )
    return sentinel_schema


def is_absent(field: StructField) -> Column:
    return F.col(field.name) == F.expr(_get_sentinel(field))


def _get_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _null_pushdown_options(spark: SparkSession, column_name: str) -> dict[str, str]:
    """Return reader options that skip row groups where a timestamp column exists and has no nulls.

    Spark does not push down ``TIMESTAMP_NTZ`` filters, so the predicate is set on Parquet directly.
    """
    parquet = spark._jvm.org.apache.parquet
    hadoop = spark._jvm.org.apache.hadoop
    filter_api = parquet.filter2.predicate.FilterApi
    conf = hadoop.conf.Configuration(False)
    is_null = filter_api.eq(filter_api.longColumn(column_name), None)
    parquet.hadoop.ParquetInputFormat.setFilterPredicate(conf, is_null)
    return dict(conf.getPropsWithPrefix(""))
