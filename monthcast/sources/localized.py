"""Read CSV files of any size with a header, semicolons, double quotes and decimal commas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from monthcast.functions.text import parse_decimal_comma
from monthcast.operators.joins import broadcast_if_small
from monthcast.sources import csv_pieces
from monthcast.sources.csv_dialect import Dialect
from monthcast.sources.csv_pieces import SPLIT_BYTES
from monthcast.sources.declared import MissingColumnsError
from monthcast.sources.folders import list_files, new_work_folder
from monthcast.sources.tables import replace_table

_STRAY_QUOTE_ERROR = "a quote is out of place"
_LINEAGE_COLUMNS = ("source", "file", "record_no", "start_line")


class MalformedCsvError(ValueError):
    """A file has a stray quote, a record with the wrong number of fields, or an invalid value."""


def read_localized_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    split_bytes: int = SPLIT_BYTES,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read a file or folder with ``read_csv_with_lineage`` and return only the typed columns."""
    return read_csv_with_lineage(spark, [path], schema, split_bytes, dialect).select(
        "record.*"
    )


def read_csv_with_lineage(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    split_bytes: int = SPLIT_BYTES,
    dialect: Dialect = Dialect(),
    rejected_path: str | None = None,
) -> DataFrame:
    """Read CSV files into a typed ``record`` struct with lineage columns.

    The lineage columns are ``source`` (an index into ``paths``), ``file``, ``record_no`` (1-based
    within the file) and ``start_line``. Quoted fields may contain line breaks, except in the
    header. Tasks read splits of at most ``split_bytes``; the split size does not affect the result.

    Columns are matched against each file's header, ignoring case. Extra columns are ignored, empty
    lines are skipped and empty fields are null. Records are materialized under
    ``spark.checkpoint.dir`` before this returns, so errors are raised eagerly, both for missing or
    duplicate header columns and for malformed records (``MalformedCsvError``, with file and line).

    With ``rejected_path``, records with an invalid value or the wrong field count do not fail the
    read. They overwrite the table at that path, with their lineage, ``fault`` and raw ``fields``. A
    stray or unclosed quote is always an error, since it makes later record boundaries ambiguous.
    """
    work_dir = new_work_folder(spark, "csv")
    lines_df = csv_pieces.read_lines_by_split(spark, paths, split_bytes, dialect)
    offsets_df = _with_file_metadata(
        csv_pieces.compute_split_offsets(lines_df, dialect), paths
    )
    splits_df = replace_table(offsets_df, f"{work_dir}/pieces")
    files_df = splits_df.filter(F.col("piece_start") == 0)
    _check_headers(files_df, schema)
    has_error = F.col("fault").isNotNull()
    is_fatal = (
        has_error if rejected_path is None else F.col("fault") == _STRAY_QUOTE_ERROR
    )

    def parse_and_materialize(records_df: DataFrame, name: str) -> DataFrame:
        joined_df = records_df.join(
            _select_file_metadata(files_df, *_get_field_positions(schema)), "file_id"
        )
        stored_df = replace_table(_parse(joined_df, schema), f"{work_dir}/{name}")
        return _raise_on_parse_error(
            stored_df.join(
                _select_file_metadata(files_df, "source", "file"), "file_id"
            ),
            is_fatal,
        )

    is_fragment = F.col("fragment").isNotNull()
    parsed_df = parse_and_materialize(
        csv_pieces.parse_records(lines_df, splits_df, dialect).filter("record_no > 0"),
        "records",
    )
    for unclosed in files_df.filter("ends_in_quotes").take(1):
        raise MalformedCsvError(f"{unclosed.file} has a quote that is never closed")
    merged_df = parse_and_materialize(
        csv_pieces.merge_fragments(parsed_df.filter(is_fragment), dialect), "cut"
    )
    complete_df = parsed_df.filter(~is_fragment).union(merged_df)
    if rejected_path is not None:
        replace_table(
            complete_df.filter(has_error).select(*_LINEAGE_COLUMNS, "fault", "fields"),
            rejected_path,
        )
    return complete_df.filter(~has_error).select(*_LINEAGE_COLUMNS, "record")


def _select_file_metadata(files_df: DataFrame, *columns: Column | str) -> DataFrame:
    metadata_df = files_df.select("file_id", *columns)
    return broadcast_if_small(metadata_df, csv_pieces.PIECE_TABLE_LIMIT_BYTES)


def _with_file_metadata(splits_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Add ``source`` and ``file`` to each split, and header ``names`` to a file's first split."""
    listings = (
        list_files(splits_df.sparkSession, path).withColumn("source", F.lit(source))
        for source, path in enumerate(paths)
    )
    files_df = reduce(DataFrame.union, listings).select(
        csv_pieces.file_id(F.col("source"), F.col("uri")).alias("file_id"),
        "source",
        "file",
    )
    names = F.transform(
        F.coalesce("header", F.array()), lambda name: F.lower(F.trim(name))
    )
    return (
        splits_df.join(files_df, "file_id", "left")
        .withColumn("names", names)
        .drop("header")
    )


def _check_headers(files_df: DataFrame, schema: StructType) -> None:
    def is_missing_or_duplicate(name: Column) -> Column:
        return (
            F.size(F.filter("names", lambda header_name: header_name == F.lower(name)))
            != 1
        )

    invalid_columns = F.array_join(
        F.filter(F.lit(schema.names), is_missing_or_duplicate), ", "
    )
    for file, names in (
        files_df.filter(invalid_columns != "").select("file", invalid_columns).take(1)
    ):
        raise MissingColumnsError(f"{file} lacks or repeats the columns {names}")


def _get_field_positions(schema: StructType) -> tuple[Column, Column]:
    positions = (
        F.array_position("names", name.lower()).cast("int") - 1 for name in schema.names
    )
    return F.size("names").alias("n_fields"), F.array(*positions).alias("places")


def _parse(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast complete records to a typed ``record``. On error, set ``fault`` and keep ``fields``."""
    fields = F.col("fields")
    is_complete = F.col("fragment").isNull()
    raw_values = [
        F.when(is_complete, F.get(fields, F.col("places")[i]))
        for i in range(len(schema))
    ]
    error = F.coalesce(
        F.when(fields.isNull(), _STRAY_QUOTE_ERROR),
        F.when(
            is_complete & (F.size(fields) != F.col("n_fields")),
            "fields and header differ",
        ),
        *map(_cast_error_message, raw_values, schema),
    )
    typed_df = records_df.withColumn(
        "record", F.struct(*map(_cast_field, raw_values, schema))
    )
    position_columns = "file_id", "record_no", "start_line"
    raw_fields = F.when(
        F.col("fault").isNotNull(), F.transform(fields, F.make_valid_utf8)
    ).alias("fields")
    return typed_df.withColumn("fault", error).select(
        *position_columns, "fragment", "record", "fault", raw_fields
    )


def _cast_field(text: Column, field: StructField) -> Column:
    """Cast text to the field's type, returning null on failure.

    Decimal commas are parsed explicitly: with a locale, Spark would read ``1,5`` as null or 15.
    """
    if isinstance(field.dataType, NumericType):
        text = parse_decimal_comma(text, exponent=True)
    return text.try_cast(field.dataType).alias(field.name)


def _cast_error_message(text: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return F.when(~F.is_valid_utf8(text), f"{field.name} is not UTF-8")
    type_name = (
        "number"
        if isinstance(field.dataType, NumericType)
        else field.dataType.simpleString()
    )
    message = F.concat(
        F.lit(f"{field.name} is not a {type_name}: "), F.make_valid_utf8(text)
    )
    return F.when(F.col("record")[field.name].isNull(), message)


def _raise_on_parse_error(parsed_df: DataFrame, is_fatal: Column) -> DataFrame:
    """Raise a file's first fatal error, since a stray quote can cause spurious errors after it."""
    errors_df = parsed_df.filter(is_fatal).select("file", "start_line", "fault")
    for file, line, error in errors_df.orderBy("file", "start_line").take(1):
        raise MalformedCsvError(f"{file}, line {line}: {error}")
    return parsed_df
