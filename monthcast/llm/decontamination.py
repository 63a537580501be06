"""Detect verbatim or edited benchmark items in training documents using seeded alignment.

The first scan counts how often each benchmark n-gram occurs in the corpus and selects the rare ones
as seeds. The second scan joins passages to items on these seeds and aligns each pair word by word.
Items are broadcast in blocks of bounded size, so the search never shuffles the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.alignment import MATCH, align
from monthcast.llm.batches import (
    GOLDEN_GAMMA,
    HashIndex,
    lengths_to_offsets,
    change_mask,
    iter_chunks,
    distinct,
    mix64,
    split_normalized_words,
    offsets_to_row_indices,
    hash_shingles,
)
from monthcast.llm.frames import unique_column_name, materialize, text_key, with_finding

# Maximum number of inserted or deleted words between two seeds in the same passage.
_MAX_DRIFT = 16
# Offsets of a skip-gram seed's second and third words. Any item shape can match any text shape,
# which tolerates one substitution, one deletion or up to two insertions.
_ITEM_SHAPES = ((1, 3), (2, 4))
_TEXT_SHAPES = (*_ITEM_SHAPES, (1, 4))
_SEED_WORDS = 3
_LEAK_SCHEMA = "score long, similarity double, start_word long, stop_word long"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds for leak detection. Word comparisons ignore case and punctuation.

    A seed is a trigram or three-word skip-gram from an item, so some seeds survive regularly spaced
    edits. An n-gram is excluded if it occurs more than ``rare_count`` times in the corpus and is
    also in the item's top frequency quartile, so an item keeps seeds however often it has leaked.
    Template text shared by more than ``rare_items`` items is also excluded, unless it makes up
    most of an item.

    A passage is aligned if it matches two seeds at least three words apart, or all the seeds of a
    shorter item. It is a leak if its score reaches ``min_similarity`` times that of an exact copy,
    or the score of ``long_match_words`` matching words.
    """

    rare_count: int = 100
    rare_items: int = 20
    min_similarity: float = 0.5
    long_match_words: int = 20
    block_bytes: int = 16 << 20


class _SeedIndex(NamedTuple):
    """The items' word hashes and an inverted index from each seed to its items and positions."""

    words: np.ndarray
    word_bounds: np.ndarray
    keys: np.ndarray
    key_bounds: np.ndarray
    items: np.ndarray
    places: np.ndarray
    needed_spread: np.ndarray


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add each row's leaks from ``benchmark`` (``item_id``, ``text``), most similar first.

    Each leak describes an item's best-matching passage with ``similarity``, ``score``, ``item_id``,
    ``start_word`` and ``stop_word``. Ties are broken by these fields, in that order, descending.

    Texts are searched in full. Null or empty texts have no leaks, and null or empty items match
    nothing. An item shorter than a seed matches only a text consisting of exactly its words. IDs may
    be null or duplicated, identical texts get identical results, and the only input column that can
    be overwritten is ``output_col``. Empty input gives empty output, and an empty benchmark gives
    no leaks.
    """
    items = benchmark.select(
        "item_id", F.make_valid_utf8("text").alias("text")
    ).distinct()
    items = materialize(items, "benchmark")
    total_bytes = items.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 8)).first()[0]
    n_blocks = (total_bytes or 0) // config.block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    block_leaks = [
        _find_block_leaks(docs, items.filter(block_id == i), config)
        for i in range(n_blocks)
    ]

    leak = F.struct("similarity", "score", "item_id", "start_word", "stop_word")
    passages = reduce(DataFrame.union, block_leaks)
    best_leaks = passages.groupBy("text_key", "item_id").agg(F.max(leak).alias("leak"))
    ranked = F.sort_array(F.collect_list("leak"), asc=False).alias("finding")
    annotated = with_finding(
        docs,
        materialize(best_leaks.groupBy("text_key").agg(ranked), "leaks"),
        output_col,
    )
    return annotated.withColumn(output_col, F.coalesce(output_col, F.array()))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows in which ``with_leaks`` finds a leak, preserving the input schema."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        with_leaks(docs, benchmark, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _find_block_leaks(
    docs: DataFrame, block: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Find and materialize the contaminated passages for one block of benchmark items."""
    items = block.toArrow().combine_chunks()
    seeds = _build_rare_seed_index(docs, items["text"].combine_chunks(), config)
    broadcast_seeds = docs.sparkSession.sparkContext.broadcast(
        (items["item_id"].combine_chunks(), *seeds)
    )

    def find_partition_leaks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        item_ids = broadcast_seeds.value[0]
        seed_index = _SeedIndex(*broadcast_seeds.value[1:])
        index = HashIndex(seed_index.keys)
        for chunk in iter_chunks(batches):
            if leaks := list(_find_leaks(chunk["text"], seed_index, index, config)):
                rows, item_indices, *metrics = map(pa.array, zip(*leaks))
                yield pa.record_batch(
                    [
                        chunk["text_key"].take(rows),
                        item_ids.take(item_indices),
                        *metrics,
                    ],
                    [
                        "text_key",
                        "item_id",
                        "score",
                        "similarity",
                        "start_word",
                        "stop_word",
                    ],
                )

    texts = docs.select(
        text_key().alias("text_key"), F.make_valid_utf8("text").alias("text")
    )
    schema = (
        f"text_key binary, {block.select('item_id').schema.toDDL()}, {_LEAK_SCHEMA}"
    )
    leaks = materialize(
        texts.mapInArrow(find_partition_leaks, schema), "leaking-passages"
    )
    broadcast_seeds.unpersist()
    return leaks


def _hash_skipgrams(
    hashes: np.ndarray, offsets: np.ndarray, shapes: Sequence[tuple[int, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and start positions for contiguous trigrams, then for each skip-gram shape."""
    yield hash_shingles(hashes, offsets, _SEED_WORDS)
    remaining_words = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    for second, third in shapes:
        combined = (
            hashes[:-third] * GOLDEN_GAMMA + hashes[second:][: second - third]
        ) * GOLDEN_GAMMA
        starts = np.flatnonzero(remaining_words > third)
        yield mix64((combined + hashes[third:])[starts]), starts


def _match_skipgrams(
    index: HashIndex, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and index slot of each n-gram found in the index."""
    positions, slots = [], []
    for ngrams, starts in _hash_skipgrams(hashes, offsets, _TEXT_SHAPES):
        matches, matched_slots = index.find(ngrams)
        positions.append(starts[matches])
        slots.append(matched_slots)
    return np.concatenate(positions), np.concatenate(slots)


def _build_rare_seed_index(
    docs: DataFrame, item_texts: pa.Array, config: LeakSearchConfig
) -> _SeedIndex:
    words = split_normalized_words(item_texts)
    hashes, n_items = words.hashes(), len(item_texts)
    ngrams, starts = map(
        np.concatenate, zip(*_hash_skipgrams(hashes, words.bounds, _ITEM_SHAPES))
    )
    order = np.argsort(starts, kind="stable")
    ngrams, starts = ngrams[order], starts[order]
    offsets = starts.searchsorted(words.bounds)
    items = offsets_to_row_indices(offsets)
    keys, slots = np.unique(ngrams, return_inverse=True)

    items_per_ngram = np.bincount(distinct(slots * n_items + items) // max(n_items, 1))
    is_distinctive = items_per_ngram[slots] <= config.rare_items
    is_mostly_template = 4 * np.bincount(items, is_distinctive, n_items) < np.diff(
        offsets
    )
    counts = _count_corpus_ngrams(docs, keys)[slots]
    sorted_counts = counts[np.lexsort((counts, items))]
    upper_quartile = sorted_counts[(offsets[:-1] + np.diff(offsets) * 3 // 4)[items]]
    is_rare = counts <= np.maximum(upper_quartile, config.rare_count)
    seed_idx = np.flatnonzero(is_rare & (is_distinctive | is_mostly_template[items]))
    seed_idx = seed_idx[np.argsort(ngrams[seed_idx], kind="stable")]
    ngrams, items, item_positions = (
        ngrams[seed_idx],
        items[seed_idx],
        (starts - words.bounds[items])[seed_idx],
    )

    first_pos = np.diff(offsets)
    last_pos = np.zeros(n_items, np.int64)
    np.minimum.at(first_pos, items, item_positions)
    np.maximum.at(last_pos, items, item_positions)
    key_starts = np.flatnonzero(change_mask(ngrams))
    min_spread = np.minimum(last_pos - first_pos, _SEED_WORDS)
    key_offsets = np.append(key_starts, len(ngrams))
    return _SeedIndex(
        hashes,
        words.bounds,
        ngrams[key_starts],
        key_offsets,
        items,
        item_positions,
        min_spread,
    )


def _count_corpus_ngrams(docs: DataFrame, keys: np.ndarray) -> np.ndarray:
    """Count the occurrences of each n-gram in ``keys`` across all documents."""
    broadcast_keys = docs.sparkSession.sparkContext.broadcast(keys)

    def count_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(broadcast_keys.value)
        for chunk in iter_chunks(batches):
            words = split_normalized_words(chunk["text"])
            _, slots = _match_skipgrams(index, words.hashes(), words.bounds)
            yield pa.record_batch(
                list(np.unique(slots, return_counts=True)), ["slot", "count"]
            )

    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    totals = (
        texts.mapInArrow(count_matches, "slot long, count long")
        .groupBy("slot")
        .sum("count")
        .toArrow()
    )
    broadcast_keys.unpersist()
    return np.bincount(np.asarray(totals[0]), np.asarray(totals[1]), len(keys))


def _find_leaks(
    texts: pa.Array, seeds: _SeedIndex, index: HashIndex, config: LeakSearchConfig
) -> Iterator[tuple]:
    """Yield the row, item, score, similarity and span of each passage meeting the score threshold."""
    words = split_normalized_words(texts)
    hashes = words.hashes()
    positions, slots = _match_skipgrams(index, hashes, words.bounds)
    for row, item, min_start, max_start in _find_candidate_passages(
        positions, slots, words.bounds, seeds
    ):
        item_words = seeds.words[seeds.word_bounds[item] : seeds.word_bounds[item + 1]]
        doc_words = hashes[words.bounds[row] : words.bounds[row + 1]]
        start = max(0, min_start - _MAX_DRIFT)
        passage = doc_words[start : max_start + len(item_words) + _MAX_DRIFT]
        min_matches = min(
            config.min_similarity * len(item_words), config.long_match_words
        )
        # Prune early: word overlap is an upper bound on the matches in any alignment.
        if (
            sum(map(set(passage.tolist()).__contains__, item_words.tolist()))
            < min_matches
        ):
            continue
        alignment = align(item_words, passage)
        if alignment.score >= MATCH * min_matches:
            similarity = alignment.score / (MATCH * len(item_words))
            yield row, item, alignment.score, similarity, start + alignment.start, start + alignment.stop


def _find_candidate_passages(
    positions: np.ndarray,
    slots: np.ndarray,
    word_offsets: np.ndarray,
    seeds: _SeedIndex,
) -> Iterator[tuple[int, int, int, int]]:
    """Cluster seed hits by implied item start into ``(row, item, min_start, max_start)`` tuples."""
    hit_offsets = lengths_to_offsets(
        seeds.key_bounds[slots + 1] - seeds.key_bounds[slots]
    )
    hit_idx = offsets_to_row_indices(hit_offsets)
    posting_idx = (
        seeds.key_bounds[slots[hit_idx]]
        + np.arange(len(hit_idx))
        - hit_offsets[hit_idx]
    )
    rows = word_offsets.searchsorted(positions[hit_idx], "right") - 1
    items = seeds.items[posting_idx]
    item_positions = seeds.places[posting_idx]
    starts = positions[hit_idx] - word_offsets[rows] - item_positions

    order = np.lexsort((starts, items, rows))
    rows = rows[order]
    items = items[order]
    item_positions = item_positions[order]
    starts = starts[order]
    exceeds_drift = np.diff(starts, prepend=0) > _MAX_DRIFT
    group_starts = np.flatnonzero(
        change_mask(rows) | change_mask(items) | exceeds_drift
    )
    spread = np.maximum.reduceat(item_positions, group_starts) - np.minimum.reduceat(
        item_positions, group_starts
    )
    is_candidate = spread >= seeds.needed_spread[items[group_starts]]
    columns = (
        rows[group_starts],
        items[group_starts],
        starts[group_starts],
        np.maximum.reduceat(starts, group_starts),
    )
    return zip(*(column[is_candidate].tolist() for column in columns))
