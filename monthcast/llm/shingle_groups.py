"""Candidate generation by prefix filtering: texts with similar shingle sets always share a group.

Under a global shingle order, two sets with Jaccard similarity of at least t share a shingle in the
first 1 - t fraction of each (Chaudhuri, Ganti and Kaushik 2006). Each entry added to both prefixes
guarantees one more match (Wang, Li and Feng 2012). Any order gives exact results. This module sorts
frequent shingles last and otherwise longer shingles first, which reduces prefix matches caused by
chance or boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    distinct,
    offsets_to_row_indices,
    hash_shingles,
    to_signed,
    split_words,
    to_unsigned,
)
from monthcast.llm.frames import (
    join_sparse,
    with_join_hint,
    filter_most_frequent,
    materialize,
    text_key,
    text_or_empty,
)

# Shingle sort key layout, high to low: 4 bits of frequency, 6 of inverted length and 54 of hash.
_COMMONNESS_SHIFT = np.uint64(60)
_SHORTNESS_SHIFT = np.uint64(54)
_HASH_SHIFT = np.uint64(10)
_FREQUENCY_BUCKETS = 1 << 23
_MAX_COMMON_SHINGLES = _FREQUENCY_BUCKETS // 16
_FREQUENCY_WINDOW_SHINGLES = 1 << 21
# Require one extra prefix match each time the minimum overlap grows by this many shingles.
_OVERLAP_PER_PREFIX_MATCH = 64


def shingle_sets(
    texts: pa.Array, width: int, frequency_table: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's distinct shingles as sort keys in ascending order."""
    words = split_words(texts)
    hashes, starts = hash_shingles(words.hashes(), words.bounds, width)
    offsets = starts.searchsorted(words.bounds)
    cumulative_lengths = lengths_to_offsets(words.lengths)
    stops = np.minimum(
        starts + width, words.bounds[1:][offsets_to_row_indices(offsets)]
    )
    inverted_lengths = (
        63 - (cumulative_lengths[stops] - cumulative_lengths[starts]).clip(max=63)
    ).view(np.uint64)
    keys = inverted_lengths << _SHORTNESS_SHIFT | hashes >> _HASH_SHIFT
    if frequency_table is not None:
        keys |= (
            frequency_table[_bucket_indices(keys)].astype(np.uint64)
            << _COMMONNESS_SHIFT
        )
    return [distinct(keys[start:stop]) for start, stop in pairwise(offsets.tolist())]


def build_prefix_table(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Materialize each row's ``doc_id``, ``text_key``, ``n_shingles`` and ``prefix``.

    ``witnesses`` is the minimum number of prefix entries a set shares with any similar set.
    """
    frequency_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_frequency_table(docs, width)
    )

    def compute_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            key_sets = shingle_sets(chunk["text"], width, frequency_broadcast.value)
            prefixes = [_build_prefix(keys, threshold) for keys in key_sets]
            prefix_array = to_list_array(
                to_signed(np.concatenate(prefixes)),
                lengths_to_offsets(list(map(len, prefixes))),
            )
            min_matches = [
                1 + ceil(threshold * len(keys)) // _OVERLAP_PER_PREFIX_MATCH
                for keys in key_sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text_key": chunk["text_key"],
                    "n_shingles": pa.array(map(len, key_sets), pa.int64()),
                    "witnesses": pa.array(min_matches, pa.int32()),
                    "prefix": prefix_array,
                }
            )

    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    passthrough_ddl = texts.drop("text").schema.toDDL()
    schema = f"{passthrough_ddl}, n_shingles long, witnesses int, prefix array<long>"
    return materialize(texts.mapInArrow(compute_prefixes, schema), "set-prefixes")


def candidate_groups(docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Materialize the distinct texts that have enough prefix matches, with their ``groups``.

    Texts sharing a prefix shingle join the group identified by their minimum ``tag`` (a hash of
    ``text_key``), so a text belongs to few groups however many shingles it shares. ``weight``
    counts the shingles that link a text to a group. A text's lowest-weight groups are pruned while
    their cumulative weight is below half of ``witnesses``, which still guarantees that any two
    similar texts share a group.
    """
    text_hash = F.xxhash64("text_key").alias("tag")
    postings = prefixes.select(text_hash, F.explode("prefix").alias("shingle"))
    matches = materialize(
        _with_group(postings).select("tag", "shingle").distinct(), "prefix-hits"
    )
    candidates = (
        matches.groupBy("tag")
        .count()
        .join(
            prefixes.groupBy(text_hash).agg(F.min("witnesses").alias("witnesses")),
            "tag",
        )
        .filter(F.col("count") >= F.col("witnesses"))
    )
    weight_window = Window.partitionBy("tag").orderBy("weight", "group")
    memberships = (
        _with_group(
            matches.join(
                with_join_hint(materialize(candidates.drop("count"), "witnessed")),
                "tag",
            )
        )
        .groupBy("tag", "witnesses", "group")
        .agg(F.count("*").alias("weight"))
        .withColumn("forgone", F.sum("weight").over(weight_window))
        .filter(2 * F.col("forgone") >= F.col("witnesses"))
        .groupBy("tag")
        .agg(F.collect_list(F.struct("group", "weight")).alias("groups"))
    )
    texts = docs.select(text_key().alias("text_key"), text_or_empty().alias("text"))
    members = (
        join_sparse(
            texts.select("*", text_hash),
            materialize(memberships, "memberships"),
            ["tag"],
        )
        .dropDuplicates(["text_key"])
        .select("text_key", "text", F.octet_length("text").alias("size"), "groups")
    )
    return materialize(members, "candidate-texts")


def _with_group(postings: DataFrame) -> DataFrame:
    """Keep postings of shingles found in multiple texts, adding their minimum tag as ``group``."""
    tag_ranges = postings.groupBy("shingle").agg(
        F.min("tag").alias("group"), F.max("tag").alias("last")
    )
    shared_shingles = materialize(
        tag_ranges.filter(F.col("group") != F.col("last")).drop("last"),
        "shared-shingles",
    )
    return postings.join(shared_shingles, "shingle")


def _build_prefix(keys: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix keys, salted with each size class of this set or a smaller similar set."""
    min_overlap = ceil(threshold * len(keys))
    size_classes = np.arange(
        min_overlap.bit_length() // 2, len(keys).bit_length() // 2 + 1, dtype=np.uint64
    )
    prefix_length = len(keys) - min_overlap + 1 + len(keys) // _OVERLAP_PER_PREFIX_MATCH
    return (keys[:prefix_length] + size_classes[:, None]).ravel()


def _bucket_indices(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.int64) & (_FREQUENCY_BUCKETS - 1)


def _build_frequency_table(docs: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size lookup table of log counts for shingles frequent among nearby texts."""
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_frequent_shingles, width=width), "key long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")),
        "common-shingles",
    )
    most_frequent = filter_most_frequent(counts, _MAX_COMMON_SHINGLES).toArrow()
    log_counts = (
        np.ceil(np.log2(np.asarray(most_frequent["count"])) / 2)
        .clip(max=15)
        .astype(np.uint8)
    )
    table = np.zeros(_FREQUENCY_BUCKETS, np.uint8)
    np.maximum.at(table, _bucket_indices(to_unsigned(most_frequent["key"])), log_counts)
    return table


def _count_frequent_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    def count_frequent_keys(key_arrays: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        return pa.record_batch(
            {"key": to_signed(keys[counts > 2]), "count": counts[counts > 2]}
        )

    buffer: list[np.ndarray] = []
    for chunk in iter_chunks(batches):
        buffer.append(np.concatenate(shingle_sets(chunk["text"], width)))
        if sum(map(len, buffer)) >= _FREQUENCY_WINDOW_SHINGLES:
            yield count_frequent_keys(buffer)
            buffer = []
    if buffer:
        yield count_frequent_keys(buffer)
