"""Exact substring deduplication using run-length BWT indexes.

A window is a substring of ``min_length`` bytes. The corpus is too large for a single index, so
windows are first partitioned into bounded blocks that co-locate identical windows:

1. A window's anchor is its minimum-hash substring (winnowing; Schleimer, Wilkerson and Aiken 2003).
   Identical windows have identical anchors, so a window whose anchor occurs once is unique.
2. All windows sharing an anchor are assigned to the group of one passage that contains it.
   Adjacent windows usually share a group and are shuffled as a single passage.
3. Each block of groups is indexed, and its matching statistics identify the repeated windows.
4. A group larger than a block is split. Each part forwards one copy of every distinct window to
   the next pass, which uses longer anchors to subdivide the group.

Hashes are used only for partitioning. Every match comes from an exact byte comparison in an index.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.batches import (
    GOLDEN_GAMMA,
    change_mask,
    iter_chunks,
    flatten_bytes,
    to_signed,
)
from monthcast.llm.frames import (
    WORD_PATTERN,
    join_sparse,
    let,
    with_join_hint,
    materialize,
    text_key,
    text_or_empty,
    with_finding,
)
from monthcast.llm.run_index import build_index, passage_bounds

_WINDOWS_PER_CHUNK = 1 << 15
# Small groups share an index up to this size, so that its arrays still fit in the CPU cache.
_CACHED_BYTES = 60_000
_PASSAGE_SCHEMA = "source long, text_key binary, offset int, length int"
_ANCHOR_SCHEMA = f"{_PASSAGE_SCHEMA}, anchor long, first int, stop int, count int"
_SPAN_SCHEMA = "text_key binary, offset int, size int, bytes binary"


class Passage(NamedTuple):
    """Thresholds for flagging a repeated passage.

    A passage must exceed ``min_words`` words and be covered by repeats of at least ``min_bytes``.
    """

    min_words: int = 50
    min_bytes: int = 200


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    block_bytes: int = 1 << 20,
    flag: Passage | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches may overlap or occur within one document, but never
    cross document boundaries. All occurrences are removed, including the first. ``block_bytes``
    limits the index size and does not affect the result.

    Returns every row with ``removed``, the maximal removed spans as ``start`` and ``stop`` byte
    offsets, and ``kept``, the remaining bytes. ``kept`` is binary because a span may split a
    multi-byte character. Existing columns with these names are overwritten. Null text is treated
    as empty, IDs are ignored, and duplicate rows count as repeats. Long texts are processed in
    overlapping chunks, and empty input produces empty output.

    If ``flag`` is set, ``has_repeat`` is also added or overwritten. It is true for rows with
    removed bytes, and for rows with a repeat that is too short to remove but satisfies ``flag``.
    """
    spans = _find_repeated_spans(docs, min_length, block_bytes)
    result = with_finding(docs, spans, "removed")
    if flag is not None:
        short_spans = _find_repeated_spans(
            docs, flag.min_bytes, block_bytes, settled=spans
        )
        has_passage = let(
            text_or_empty().cast("binary"), partial(_contains_passage, flag=flag)
        )
        has_repeat = F.col("removed").isNotNull() | has_passage.eqNullSafe(True)
        result = with_finding(result, short_spans, "has_repeat").withColumn(
            "has_repeat", has_repeat
        )
    result = result.withColumn("removed", F.coalesce("removed", F.array()))
    return result.withColumn(
        "kept", let(text_or_empty().cast("binary"), _extract_retained_bytes)
    )


def _find_repeated_spans(
    docs: DataFrame, min_length: int, block_bytes: int, settled: DataFrame | None = None
) -> DataFrame:
    """Return a materialized table with each text's maximal repeated spans in ``finding``.

    Texts in ``settled`` are excluded from the output and indexed only where another text may match.
    """
    if not 0 < 8 * min_length <= block_bytes:
        raise ValueError(
            "min_length must be positive, and a block must hold eight such strings"
        )
    passages = _pieces(docs, min_length)
    anchor_length = -(-min_length // 4)
    span_dfs = []
    while True:
        candidates = _find_shared_passages(passages, min_length, anchor_length, settled)
        results = materialize(
            _search_blocks(candidates, min_length, block_bytes), "repeat-marks"
        )
        span_dfs.append(results.filter(F.col("bytes").isNull()))
        passages = results.filter(F.col("bytes").isNotNull()).drop("size")
        if passages.isEmpty():
            spans = _exclude_resolved_texts(reduce(DataFrame.union, span_dfs), settled)
            return materialize(_merge_spans(spans), "repeat-spans")
        anchor_length = min_length - (min_length - anchor_length) // 8


def _exclude_resolved_texts(df: DataFrame, settled: DataFrame | None) -> DataFrame:
    if settled is None:
        return df
    return df.join(with_join_hint(settled.select("text_key")), "text_key", "left_anti")


def _pieces(docs: DataFrame, min_length: int) -> DataFrame:
    """Split texts into bounded, overlapping passages so that each window is in exactly one."""
    texts = docs.filter(F.octet_length("text") >= min_length).select(
        text_key().alias("text_key"), F.col("text").cast("binary").alias("bytes")
    )
    offsets = F.sequence(
        F.lit(0), F.length("bytes") - min_length, F.lit(_WINDOWS_PER_CHUNK)
    )
    passage = F.substring(
        "bytes", F.col("offset") + 1, _WINDOWS_PER_CHUNK + min_length - 1
    )
    return texts.withColumn("offset", F.explode(offsets)).withColumn("bytes", passage)


def _find_shared_passages(
    passages: DataFrame, min_length: int, anchor_length: int, settled: DataFrame | None
) -> DataFrame:
    """Return the passage segments whose anchors occur more than once, each with its group ID."""
    # The source is only an arbitrary group label. Sequential IDs compress well in a shuffle.
    with_ids = passages.withColumn("source", F.monotonically_increasing_id())
    find_anchors = partial(
        _find_anchors, min_length=min_length, anchor_length=anchor_length
    )
    anchors = materialize(with_ids.mapInArrow(find_anchors, _ANCHOR_SCHEMA), "anchors")
    # Once anchors span whole windows, group by anchor. A pass reduces each group to a few copies.
    shared = _find_shared_anchors(
        anchors, "source" if anchor_length < min_length else "anchor", settled
    )

    passage_keys = ["text_key", "offset", "length"]
    window_spec = Window.partitionBy(*passage_keys).orderBy("first")
    continues_segment = (F.lag("group").over(window_spec) == F.col("group")) & (
        F.col("first") - F.lag("stop").over(window_spec) < min_length
    )
    segments = (
        join_sparse(anchors, shared, ["anchor"])
        .select(*passage_keys, "first", "stop", "group")
        .distinct()
        .withColumn("opens", F.when(continues_segment, 0).otherwise(1))
        .withColumn("stretch", F.sum("opens").over(window_spec))
        .groupBy(*passage_keys, "stretch", "group")
        .agg(F.min("first").alias("first"), F.max("stop").alias("stop"))
    )
    size = F.col("stop") - F.col("first") + (min_length - 1)
    with_length = passages.withColumn("length", F.length("bytes"))
    candidates = join_sparse(
        with_length, materialize(segments, "stretches"), passage_keys
    ).select(
        "group",
        "text_key",
        (F.col("offset") + F.col("first")).alias("offset"),
        size.alias("size"),
        F.substring("bytes", F.col("first") + 1, size).alias("bytes"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return materialize(candidates, "shared-passages")


def _find_shared_anchors(
    anchors: DataFrame, label_col: str, settled: DataFrame | None
) -> DataFrame:
    """Return a materialized table of repeated anchors, with the minimum ``label_col`` as group ID.

    Anchors found only in ``settled`` texts are excluded by the same aggregation that counts them.
    """
    is_candidate = F.sum("count") > 1
    if settled is not None:
        resolved_keys = settled.select("text_key", F.lit(True).alias("settled"))
        anchors = join_sparse(anchors, resolved_keys, ["text_key"], keep_unmatched=True)
        is_candidate &= F.bool_or(F.col("settled").isNull())
    grouped = anchors.groupBy("anchor").agg(
        F.min(label_col).alias("group"), is_candidate.alias("wanted")
    )
    return materialize(grouped.filter("wanted").drop("wanted"), "shared-anchors")


def _find_anchors(
    batches: Iterable[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows, ``first`` to ``stop``, with the same anchor.

    ``count`` is the number of anchor occurrences in the run. Collapsing them keeps periodic text
    from producing more rows than ordinary prose.
    """
    max_bytes = 2 * _CACHED_BYTES + _WINDOWS_PER_CHUNK + min_length
    position_mask = np.uint32((1 << max_bytes.bit_length()) - 1)
    powers, inverse_powers = (
        np.cumprod(
            np.full(max_bytes, pow(int(GOLDEN_GAMMA), exponent, 1 << 64), np.uint64)
        )
        for exponent in (1, -1)
    )
    for chunk in iter_chunks(batches, "bytes", 2 * _CACHED_BYTES):
        data, bounds = flatten_bytes(chunk["bytes"])
        prefix_sums = np.append(np.uint64(0), np.cumsum(powers[: len(data)] * data))
        hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        hashes *= inverse_powers[anchor_length : len(prefix_sums)]
        # The high hash bits suffice: ties resolve to the leftmost position in all equal windows.
        minimizers = (hashes >> np.uint64(32)).astype(np.uint32) & ~position_mask
        minimizers |= np.arange(len(minimizers), dtype=np.uint32)
        for step in _doubling_steps(min_length - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        window_stops = bounds[1:] - min_length + 1
        is_edge = np.append(change_mask(minimizers), True)
        is_edge[bounds[:-1]] = is_edge[window_stops] = True
        edges = np.flatnonzero(is_edge)
        rows = np.searchsorted(bounds, edges[:-1], "right") - 1
        in_bounds = edges[:-1] < window_stops[rows]
        starts, stops, rows = (
            edges[:-1][in_bounds],
            edges[1:][in_bounds],
            rows[in_bounds],
        )
        anchors = hashes[minimizers[starts] & position_mask]
        run_starts = np.flatnonzero(change_mask(anchors) | change_mask(rows))
        counts, rows = np.diff(run_starts, append=len(rows)), rows[run_starts]
        yield pa.record_batch(
            {
                **{
                    name: chunk[name].take(rows)
                    for name in ("source", "text_key", "offset")
                },
                "length": pa.array(np.diff(bounds)[rows], pa.int32()),
                "anchor": to_signed(anchors[run_starts]),
                "first": pa.array(starts[run_starts] - bounds[rows], pa.int32()),
                "stop": pa.array(
                    stops[run_starts + counts - 1] - bounds[rows], pa.int32()
                ),
                "count": pa.array(counts, pa.int32()),
            }
        )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts needed to reduce a sliding window of ``width`` elements by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _search_blocks(passages: DataFrame, min_length: int, block_bytes: int) -> DataFrame:
    """Return repeated spans (null ``bytes``) and passages for the next pass (``bytes`` set)."""
    part_counts = passages.groupBy("group").agg(
        F.ceil(F.sum("size") / block_bytes).alias("parts")
    )
    large_groups = materialize(part_counts.filter(F.col("parts") > 1), "large-groups")
    return (
        passages.join(with_join_hint(large_groups), "group", "left")
        .withColumn("part", F.pmod(F.xxhash64("serial"), "parts"))
        .select("group", "part", "text_key", "offset", "bytes")
        .repartition("group", "part")
        .sortWithinPartitions("group", "part")
        .mapInArrow(partial(_mark_repeats, min_length=min_length), _SPAN_SCHEMA)
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Yield blocks of whole groups or parts of split groups, packing small ones together."""
    rows = (row for chunk in iter_chunks(batches, "bytes") for row in chunk.to_pylist())
    block, block_size = [], 0
    for _, group in groupby(rows, itemgetter("group", "part")):
        group_rows = list(group)
        group_size = sum(len(row["bytes"]) for row in group_rows)
        if block and block_size + group_size > _CACHED_BYTES:
            yield block
            block, block_size = [], 0
        block += group_rows
        block_size += group_size
    if block:
        yield block


def _mark_repeats(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "text_key": pa.binary(),
            "offset": pa.int32(),
            "size": pa.int32(),
            "bytes": pa.binary(),
        }
    )
    for block in _iter_blocks(batches):
        passages = [row["bytes"] for row in block]
        bounds = passage_bounds(passages)
        is_repeated, is_representative = _find_repeated_windows(passages, min_length)
        needs_next_pass = np.zeros(len(is_repeated), bool)
        for row, start, stop in zip(block, bounds, bounds[1:] - min_length):
            if row["part"] is not None:
                needs_next_pass[start:stop] = is_representative[start:stop]

        spans = []
        for mask in (is_repeated, needs_next_pass):
            for row_index, offset, count in _runs(mask, bounds):
                row, size = block[row_index], count + min_length - 1
                content = (
                    row["bytes"][offset : offset + size]
                    if mask is needs_next_pass
                    else None
                )
                spans.append(
                    dict(row, offset=row["offset"] + offset, size=size, bytes=content)
                )
        yield pa.RecordBatch.from_pylist(spans, schema)


def _find_repeated_windows(
    passages: list[bytes], min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return position masks for repeated windows and for one representative per distinct window.

    Two copies of a passage are enough to detect repeats, so further copies reuse their flags.
    """
    counts = Counter(passages)
    to_index = [*counts, *(passage for passage in counts if counts[passage] > 1)]
    prev_lcp, next_lcp = build_index(to_index).matching_statistics()
    # Among identical windows, exactly one matches no smaller suffix. It is always in a first copy.
    is_representative = prev_lcp < min_length
    flags = np.stack([~is_representative | (next_lcp >= min_length), is_representative])
    flags_by_passage = dict(
        zip(counts, np.split(flags, passage_bounds(to_index)[1:], axis=1))
    )
    results = []
    for passage in passages:
        results.append(flags_by_passage[passage].copy())
        flags_by_passage[passage][1] = False
    return tuple(np.concatenate(results, axis=1))


def _runs(mask: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Return (passage index, offset in passage, length) for each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    rows = np.searchsorted(bounds, starts, "right") - 1
    return zip(
        rows.tolist(), (starts - bounds[rows]).tolist(), (stops - starts).tolist()
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array for each text."""
    stop = F.col("offset") + F.col("size")
    window_spec = Window.partitionBy("text_key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select("text_key", F.col("offset").alias("start"), stop.alias("stop"))
        .distinct()
        .withColumn("opens", F.when(F.col("start") <= prev_max_stop, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(window_spec))
        .groupBy("text_key", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("finding"))
    )


def _contains_passage(content: Column, flag: Passage) -> Column:
    def exceeds_min_words(span: Column) -> Column:
        text = F.substring(content, span.start + 1, span.stop - span.start).cast(
            "string"
        )
        return F.regexp_count(text, F.lit(WORD_PATTERN)) > flag.min_words

    return F.exists("has_repeat", exceeds_min_words)


def _extract_retained_bytes(content: Column) -> Column:
    starts = F.array_prepend(F.col("removed.stop"), 0)
    stops = F.array_append(F.col("removed.start"), F.length(content))
    gaps = F.zip_with(
        starts, stops, lambda a, b: F.substring(content, a + 1, b - a).cast("string")
    )
    return F.array_join(gaps, "").cast("binary")
