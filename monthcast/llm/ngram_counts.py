"""Build exact word counts and a log-frequency Bloom filter of n-gram counts for a corpus.

Texts are tokenised by splitting on ASCII whitespace, lower-casing A to Z and appending one end
token. Words and n-grams are keyed by 64-bit hashes. Rare entries are not pruned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.batches import (
    GOLDEN_GAMMA,
    to_list_array,
    iter_chunks,
    unflatten_bytes,
    mix64,
    to_signed,
    split_words,
)
from monthcast.llm.bloom import (
    BLOCK_BYTES,
    BLOCK_WORDS,
    SHARD_BLOCKS,
    key_addresses,
    required_blocks,
    split_by_shard,
    unpack_shard_addresses,
    insert,
    quantise,
)
from monthcast.llm.frames import materialize

_END_TOKEN = GOLDEN_GAMMA
_MAX_BUFFERED_KEYS = 1 << 21
# The filter size is estimated from the n-grams in one of this many slices of the hash range.
_SIZING_SLICES = 256


@dataclass(frozen=True)
class NgramModel:
    """Materialized tables of exact word counts (``key``, ``count``) and Bloom filter blocks."""

    order: int
    n_tokens: int
    n_words: int
    n_blocks: int
    words: DataFrame
    blocks: DataFrame


def ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of n-gram hash keys and each text's offsets within its rows.

    Row n - 1 holds the n-gram ending at each token. A text's first word is preceded by an end token.
    """
    words = split_words(texts)
    offsets = words.bounds + np.arange(len(words.bounds))
    keys = np.empty((order, offsets[-1]), np.uint64)
    keys[0] = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
    for row in range(1, order):
        history = np.roll(keys[row - 1], 1)
        history[offsets[:-1]] = _END_TOKEN + np.uint64(row - 1)
        keys[row] = mix64(history * GOLDEN_GAMMA + keys[0])
    return keys, offsets


def train_ngram_model(docs: DataFrame, order: int = 2) -> NgramModel:
    """Count all n-grams up to ``order`` across the corpus, sizing the Bloom filter to fit.

    A null text is treated as empty and contributes only an end token. Duplicate rows all count.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(
        partial(_count_words_and_sample_ngrams, order=order),
        "key long, count long, is_word boolean",
    )
    counts = materialize(
        partial_counts.groupBy("key", "is_word").agg(F.sum("count").alias("count")),
        "words",
    )
    sample_weight = F.when(F.col("is_word"), 1).otherwise(_SIZING_SLICES)
    n_tokens, n_words, estimated_inserts = counts.agg(
        F.sum(F.when(F.col("is_word"), F.col("count"))),
        F.count_if("is_word"),
        F.sum(F.length(F.bin("count")) * sample_weight),
    ).first()
    n_blocks = required_blocks((estimated_inserts or 0) + 16 * _SIZING_SLICES)

    count_partition = partial(_count_by_shard, order=order, n_blocks=n_blocks)
    shard_counts = texts.mapInArrow(
        count_partition, "shard long, places array<int>, counts array<int>"
    )
    blocks = materialize(
        shard_counts.groupBy("shard").applyInArrow(
            _build_shard, "block long, bits binary"
        ),
        "filter",
    )
    word_counts = counts.filter("is_word").drop("is_word")
    return NgramModel(order, n_tokens or 0, n_words, n_blocks, word_counts, blocks)


def _iter_key_batches(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[np.ndarray]:
    """Yield n-gram keys in batches sized for in-memory counting within a task."""
    buffer: list[np.ndarray] = []
    for chunk in iter_chunks(batches):
        buffer.append(ngram_keys(chunk["text"], order)[0])
        if sum(keys.shape[1] for keys in buffer) >= _MAX_BUFFERED_KEYS:
            key_batch, buffer = np.hstack(buffer), []
            yield key_batch
    if buffer:
        yield np.hstack(buffer)


def _count_words_and_sample_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of all words and of the higher-order n-grams in the sizing sample."""
    for key_batch in _iter_key_batches(batches, order):
        higher_order_keys = key_batch[1:]
        sampled_keys = higher_order_keys[
            higher_order_keys < np.uint64((1 << 64) // _SIZING_SLICES)
        ]
        for is_word, keys in ((True, key_batch[0]), (False, sampled_keys)):
            unique_keys, counts = np.unique(keys, return_counts=True)
            flags = np.full(len(unique_keys), is_word)
            yield pa.record_batch(
                {"key": to_signed(unique_keys), "count": counts, "is_word": flags}
            )


def _count_by_shard(
    batches: Iterable[pa.RecordBatch], order: int, n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts as one row per shard, which is much cheaper to shuffle than one per key."""
    for key_batch in _iter_key_batches(batches, order):
        for keys in key_batch:
            unique_addresses, counts = np.unique(
                key_addresses(keys, n_blocks), return_counts=True
            )
            shards, shard_addresses, offsets = split_by_shard(unique_addresses)
            yield pa.record_batch(
                {
                    "shard": shards,
                    "places": to_list_array(shard_addresses, offsets),
                    "counts": to_list_array(counts.astype(np.int32), offsets),
                }
            )


def _build_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a shard by summing streamed partial counts. The filter size bounds the key count."""
    addresses = np.empty(0, np.int32)
    counts = np.empty(0)
    for batch in batches:
        addresses, inverse = np.unique(
            np.append(addresses, batch["places"].flatten()), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, batch["counts"].flatten()))
    table = np.zeros((SHARD_BLOCKS, BLOCK_WORDS), np.uint64)
    insert(table, *unpack_shard_addresses(addresses), quantise(counts))
    nonempty_blocks = np.flatnonzero(table.any(axis=1))
    bits = unflatten_bytes(
        table[nonempty_blocks].reshape(-1),
        np.arange(len(nonempty_blocks) + 1) * BLOCK_BYTES,
    )
    block_ids = key[0].as_py() * SHARD_BLOCKS + nonempty_blocks
    yield pa.record_batch({"block": block_ids, "bits": bits.cast(pa.binary())})
