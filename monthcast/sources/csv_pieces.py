"""Parse multiline CSV files in parallel, using input splits that start at any byte offset.

A line ends a record if an even number of quotes precedes its end, escaped quotes included.
A split cannot know that count, so Spark's CSV reader reads such a file in a single task. Instead:

1. Each split counts its quotes, lines and records for both initial states: in or out of quotes.
2. A running sum over these counts, one row per split, gives each its initial state and offsets.
3. Each split assembles its lines into numbered records. Those crossing a boundary become fragments.

In dialects that treat stray quotes as literal text, some lines end in the same state regardless of
their initial state. The running sum resets at each such line, and at each split that contains one.

A line belongs to the split in which it starts, so no boundary falls inside a line or a character.
The files are scanned twice, and only the counts and the fragments need to be shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from monthcast.operators.joins import broadcast_if_small
from monthcast.sources.csv_dialect import Dialect
from monthcast.sources.csv_fields import split_fields_expr, split_fields
from monthcast.sources.tables import empty_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 128 * 1024 * 1024
# A stored row takes up to 40 bytes, so this covers the splits for about 100 TB of input.
PIECE_TABLE_LIMIT_BYTES = 32 * 1024 * 1024

_SPLIT_KEYS = ["file_id", "piece_start"]
_SPLIT_COUNTS_SCHEMA = (
    "file_id long, piece_start long, n_lines long, resets long, flips long, ends_if_outside long, "
    "ends_if_inside long, header array<string>"
)
_RECORD_SCHEMA = "file_id long, record_no long, start_line long, fields array<string>, fragment binary"


def read_lines_by_split(
    spark: SparkSession, paths: Sequence[str], piece_bytes: int, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read each ``line`` of the files as UTF-8, with the same split boundaries on every scan."""
    if piece_bytes < 1:
        raise ValueError(f"a piece needs at least one byte, got {piece_bytes}")
    # Split boundaries depend on the reading session's config and, for small inputs, on the number
    # of cores. A dedicated session pins both and isolates these settings from other reads.
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            scan_session.conf.set(name, value)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", piece_bytes)
    scan_session.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    scans = [
        scan_session.read.text(path, lineSep=dialect.line_end, recursiveFileLookup=True).select(
            file_id(F.lit(source), F.col("_metadata.file_path")).alias("file_id"),
            F.col("_metadata.file_block_start").alias("piece_start"),
            dialect.in_utf8(F.col("value").cast("binary")).alias("line"),
        )
        for source, path in enumerate(paths)
    ]
    return reduce(DataFrame.union, scans, empty_table(spark, scans[0].schema))


def file_id(source: Column, uri: Column) -> Column:
    """Hash the input path index ``source`` and the file's URI into a file ID."""
    return F.xxhash64(source, uri)


def compute_split_offsets(lines_df: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Compute each split's initial ``in_quotes`` state, ``lines_before`` and ``records_before``.

    A file's first split also carries the file's ``header`` fields and ``ends_in_quotes`` flag.
    """
    file_window = Window.partitionBy("file_id")
    preceding_window = file_window.orderBy("piece_start").rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(count: Column | str) -> Column:
        return F.zeroifnull(F.sum(count).over(preceding_window))

    def is_in_quotes(n_flips: Column, window: WindowSpec) -> Column:
        flips_before_reset = F.max(F.col("resets") * F.col("flips_before")).over(window)
        return (n_flips - F.zeroifnull(flips_before_reset)) % 2 == 1

    n_record_ends = F.expr("if(in_quotes, ends_if_inside, ends_if_outside)")
    return (
        lines_df.mapInArrow(partial(_compute_split_counts, dialect=dialect), _SPLIT_COUNTS_SCHEMA)
        .withColumn("flips_before", sum_preceding("flips"))
        .withColumn("in_quotes", is_in_quotes(F.col("flips_before"), preceding_window))
        .select(
            *_SPLIT_KEYS,
            "in_quotes",
            sum_preceding("n_lines").alias("lines_before"),
            sum_preceding(n_record_ends).alias("records_before"),
            "header",
            is_in_quotes(F.sum("flips").over(file_window), file_window).alias("ends_in_quotes"),
        )
    )


def parse_records(lines_df: DataFrame, splits_df: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Parse lines into records with ``fields``, skipping empty lines.

    Within each ``file_id``, ``record_no`` is 0-based and ``start_line`` is 1-based. ``splits_df``
    is the materialized result of ``compute_split_offsets``. A record that crosses a split or batch
    boundary is returned as several ``fragment`` rows, to be combined by ``merge_fragments``.
    """
    offsets_df = splits_df.select(*_SPLIT_KEYS, "in_quotes", "lines_before", "records_before")
    if (broadcast_df := broadcast_if_small(offsets_df, PIECE_TABLE_LIMIT_BYTES)) is not offsets_df:
        joined_df = lines_df.join(broadcast_df, _SPLIT_KEYS, "left")
    else:
        numbered_df = lines_df.withColumn("order", F.monotonically_increasing_id())
        shuffled_df = numbered_df.join(offsets_df, _SPLIT_KEYS, "left").repartition(*_SPLIT_KEYS)
        joined_df = shuffled_df.sortWithinPartitions(*_SPLIT_KEYS, "order")
    return joined_df.mapInArrow(partial(_assemble_records, dialect=dialect), _RECORD_SCHEMA)


def merge_fragments(fragments_df: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Reassemble complete records from the fragments returned by ``parse_records``."""
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start_line", "fragment")))
    record = F.array_join(sorted_fragments["fragment"].cast("array<string>"), dialect.line_end)
    return fragments_df.groupBy("file_id", "record_no").agg(
        F.min("start_line").alias("start_line"),
        split_fields_expr(record, dialect).alias("fields"),
        F.lit(None).cast("binary").alias("fragment"),
    )


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group a task's lines by split. A split may span batches, and a batch may span small files."""

    def iter_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name] for name in _SPLIT_KEYS])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield keys[start].tolist(), batch.slice(start, stop - start)

    return (map(itemgetter(1), split) for _, split in groupby(iter_slices(), itemgetter(0)))


def _scan_quote_state(
    lines: pa.Array, in_quotes: bool | np.ndarray, dialect: Dialect
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the lines that end inside quotes and the lines that are non-empty.

    If ``in_quotes`` is a column vector of initial states, the first mask has one row per state.
    """
    resets, flips = dialect.quote_effects(lines)
    n_flips = np.cumsum(flips)
    flips_before_reset = np.maximum.accumulate(resets * (n_flips - flips))
    ends_in_quotes = ((n_flips - flips_before_reset) % 2 == 1) ^ (in_quotes & ~np.logical_or.accumulate(resets))
    return ends_in_quotes, ~np.asarray(pc.is_in(lines, pa.array([b"", b"\r"], lines.type)))


def _compute_split_counts(batches: Iterable[pa.RecordBatch], dialect: Dialect) -> Iterator[pa.RecordBatch]:
    for split in _pieces(batches):
        first_row, in_quotes, counts = None, np.array([[False], [True]]), np.zeros(3, np.int64)
        for batch in split:
            in_quotes, is_nonempty = _scan_quote_state(batch["line"], in_quotes[:, -1:], dialect)
            first_row = first_row or {**batch.slice(0, 1).to_pylist()[0], "is_open": in_quotes[0, 0]}
            counts += len(batch), *np.sum(is_nonempty & ~in_quotes, axis=1)
        state_if_outside, state_if_inside = in_quotes[:, -1]
        transition = int(state_if_outside == state_if_inside), int(state_if_outside)
        values = first_row["file_id"], first_row["piece_start"], counts[0], *transition, *counts[1:]
        is_header = first_row["piece_start"] == 0 and not first_row["is_open"]
        header = split_fields(pa.array([first_row["line"] if is_header else b""]), dialect)
        columns = [*(pa.array([value], pa.int64()) for value in values), header]
        yield pa.record_batch(columns, names=_SPLIT_COUNTS_SCHEMA.split()[::2])


def _assemble_records(batches: Iterable[pa.RecordBatch], dialect: Dialect) -> Iterator[pa.RecordBatch]:
    for split in _pieces(batches):
        state = None
        for batch in split:
            state = state or [
                batch[name][0].as_py() for name in ("in_quotes", "lines_before", "records_before")
            ]
            if None in state:
                raise RuntimeError("a file grew between its two scans")
            records, *state = _lines_to_records(batch, dialect, *state)
            yield records


def _lines_to_records(
    batch: pa.RecordBatch, dialect: Dialect, in_quotes: bool, n_lines: int, n_records: int
) -> tuple[pa.RecordBatch, bool, int, int]:
    """Return a batch's records and the updated ``in_quotes``, ``n_lines`` and ``n_records``."""
    ends_in_quotes, is_nonempty = _scan_quote_state(batch["line"], in_quotes, dialect)
    is_continuation = np.append(in_quotes, ends_in_quotes[:-1])
    offsets = np.concatenate([[0], np.flatnonzero(~is_continuation[1:]) + 1, [len(batch)]])
    start_indices, end_indices = offsets[:-1], offsets[1:] - 1
    records_before = np.cumsum(np.append(n_records, is_nonempty & ~ends_in_quotes))
    lines = pa.ListArray.from_arrays(offsets.astype(np.int32), batch["line"].cast(pa.binary()))
    raw_records = pc.binary_join(lines, dialect.line_end.encode())
    truncation_masks = is_continuation[start_indices], ends_in_quotes[end_indices]
    # Add quotes at a fragment's truncated ends so stray quotes are detected before merging.
    prefix, suffix = (pc.if_else(is_truncated, b'"', b"") for is_truncated in truncation_masks)
    records = pa.record_batch(
        {
            "file_id": batch["file_id"].take(start_indices),
            "record_no": records_before[start_indices],
            "start_line": n_lines + start_indices + 1,
            "fields": split_fields(pc.binary_join_element_wise(prefix, raw_records, suffix, b""), dialect),
            "fragment": pc.if_else(np.logical_or(*truncation_masks), raw_records, None),
        }
    )
    is_record = pa.array((is_nonempty | is_continuation)[start_indices])
    return records.filter(is_record), ends_in_quotes[-1], n_lines + len(batch), records_before[-1]
