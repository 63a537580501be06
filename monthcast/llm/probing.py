"""Look up n-grams in a model's Bloom filter by broadcast or by shuffle; both give the same codes.

A small filter is broadcast. A large one stays sharded: texts are hash-partitioned into bundles of
bounded size, and each bundle sends every shard one request listing the distinct n-grams it needs,
receiving one byte per n-gram. Requests depend only on a bundle's texts, so positions and ids need
not be shuffled, and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.batches import (
    to_list_array,
    iter_chunks,
    unflatten_bytes,
    distinct,
    flatten_bytes,
)
from monthcast.llm.bloom import (
    BLOCK_WORDS,
    SHARD_BLOCKS,
    key_addresses,
    block_indices,
    split_by_shard,
    unpack_shard_addresses,
    probe,
)
from monthcast.llm.frames import join_sparse, materialize, text_key, text_or_empty
from monthcast.llm.ngram_counts import NgramModel, ngram_keys

# Collect the filter 16 MiB at a time to avoid holding two full copies in memory.
_BLOCKS_PER_FETCH = 1 << 15
# Per-row overhead added to the text size when sizing bundles.
_ROW_BYTES = 32


class TokenBatch(NamedTuple):
    """A batch's distinct words, per-token word indices, codes by n-gram order, and text offsets."""

    words: np.ndarray
    word_of: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


# Returns a mapping of column names to arrays with one value per text.
MeasureFn = Callable[[TokenBatch], dict]


def measure_by_broadcast(
    docs: DataFrame, model: NgramModel, measure_fn: MeasureFn, schema: str
) -> DataFrame:
    """Return each row's ``doc_id`` and metrics, broadcasting the whole filter to every executor."""
    order, n_blocks = model.order, model.n_blocks
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(_collect_filter(model))

    def measure_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            keys, offsets = ngram_keys(chunk["text"], order)
            words, word_indices = np.unique(keys[0], return_inverse=True)
            codes = [
                probe(broadcast_filter.value, block_indices(k, n_blocks), k)
                for k in (words, *keys[1:])
            ]
            codes[0] = codes[0][word_indices]
            metrics = measure_fn(
                TokenBatch(words, word_indices, np.stack(codes), offsets)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], **metrics})

    id_schema = docs.select("doc_id").schema.toDDL()
    return docs.select("doc_id", "text").mapInArrow(
        measure_partition, f"{id_schema}, {schema}"
    )


def measure_by_shuffle(
    docs: DataFrame,
    model: NgramModel,
    measure_fn: MeasureFn,
    schema: str,
    bundle_bytes: int,
) -> DataFrame:
    """Return each row's ``doc_id`` and metrics, holding at most one filter shard in any task."""
    order, n_blocks = model.order, model.n_blocks
    row_size = (F.octet_length(text_or_empty()) + _ROW_BYTES).alias("size")
    doc_sizes = materialize(
        docs.select("doc_id", text_key().alias("text_key"), row_size), "text-sizes"
    )
    n_bundles = (doc_sizes.agg(F.sum("size")).first()[0] or 0) // bundle_bytes + 1
    bundle_id = F.pmod(F.xxhash64("text_key"), F.lit(n_bundles))
    bundled_texts = _deduplicate_heavy_hitters(
        docs, doc_sizes, bundle_bytes // 8
    ).withColumn("bundle", bundle_id)

    def build_requests(texts: pa.Table) -> pa.Table:
        keys, _ = ngram_keys(texts["text"].combine_chunks(), order)
        shards, addresses, offsets = split_by_shard(
            distinct(key_addresses(keys.ravel(), n_blocks))
        )
        bundle_ids = pa.repeat(texts["bundle"][0], len(shards))
        return pa.table(
            {
                "bundle": bundle_ids,
                "shard": shards,
                "places": to_list_array(addresses, offsets),
            }
        )

    def measure_bundle(texts: pa.Table, responses: pa.Table) -> pa.Table:
        texts = texts.take(pc.index_in(texts["text_key"].unique(), texts["text_key"]))
        keys, offsets = ngram_keys(texts["text"].combine_chunks(), order)
        _, code_indices = np.unique(
            key_addresses(keys.ravel(), n_blocks), return_inverse=True
        )
        codes, _ = flatten_bytes(responses.sort_by("shard")["codes"].combine_chunks())
        words, word_indices = np.unique(keys[0], return_inverse=True)
        metrics = measure_fn(
            TokenBatch(
                words, word_indices, codes[code_indices].reshape(keys.shape), offsets
            )
        )
        return pa.table({"text_key": texts["text_key"], **metrics})

    grouped_texts = bundled_texts.groupBy("bundle")
    requests = grouped_texts.applyInArrow(
        build_requests, "bundle long, shard long, places array<int>"
    )
    responses = _probe_shards(requests, model, n_bundles).groupBy("bundle")
    text_metrics = grouped_texts.cogroup(responses).applyInArrow(
        measure_bundle, f"text_key binary, {schema}"
    )
    return doc_sizes.join(materialize(text_metrics, "text-measures"), "text_key").drop(
        "text_key", "size"
    )


def _deduplicate_heavy_hitters(
    docs: DataFrame, doc_sizes: DataFrame, max_duplicate_bytes: int
) -> DataFrame:
    """Deduplicate texts whose extra copies exceed the byte limit. Other texts are not shuffled."""
    duplicate_sizes = doc_sizes.groupBy("text_key").agg(
        (F.sum("size") - F.min("size")).alias("copied")
    )
    heavy_hitters = materialize(
        duplicate_sizes.filter(F.col("copied") > max_duplicate_bytes), "crowds"
    )
    texts = docs.select(text_key().alias("text_key"), "text")
    flagged_texts = join_sparse(texts, heavy_hitters, ["text_key"], keep_unmatched=True)
    deduplicated = flagged_texts.filter(F.col("copied").isNotNull()).distinct()
    return (
        flagged_texts.filter(F.col("copied").isNull())
        .union(deduplicated)
        .drop("copied")
    )


def _probe_shards(requests: DataFrame, model: NgramModel, n_bundles: int) -> DataFrame:
    """Look up each request's codes. Shards are salted so each replica gets about one bundle's load."""
    n_replicas = n_bundles // (model.n_blocks // SHARD_BLOCKS + 1) + 1
    blocks = model.blocks.select(
        "*",
        F.floor(F.col("block") / SHARD_BLOCKS).alias("shard"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))).alias(
            "lane"
        ),
    )
    salted_requests = requests.withColumn("lane", F.col("bundle") % n_replicas).groupBy(
        "shard", "lane"
    )
    cogrouped = salted_requests.cogroup(blocks.groupBy("shard", "lane"))
    return cogrouped.applyInArrow(_probe_shard, "bundle long, shard long, codes binary")


def _probe_shard(requests: pa.Table, blocks: pa.Table) -> pa.Table:
    table = np.zeros((SHARD_BLOCKS, BLOCK_WORDS), np.uint64)
    _load_blocks(table, blocks)
    addresses = requests["places"].combine_chunks()
    codes = probe(table, *unpack_shard_addresses(np.asarray(addresses.flatten())))
    offsets = np.asarray(addresses.offsets)
    codes_per_request = unflatten_bytes(codes, offsets - offsets[0]).cast(pa.binary())
    return requests.select(["bundle", "shard"]).append_column(
        "codes", codes_per_request
    )


def _collect_filter(model: NgramModel) -> np.ndarray:
    table = np.zeros((model.n_blocks, BLOCK_WORDS), np.uint64)
    for start in range(0, model.n_blocks, _BLOCKS_PER_FETCH):
        block_batch = model.blocks.filter(
            F.col("block").between(start, start + _BLOCKS_PER_FETCH - 1)
        )
        _load_blocks(table, block_batch.toArrow())
    return table


def _load_blocks(table: np.ndarray, blocks: pa.Table) -> None:
    """Copy stored blocks into ``table``, which holds either one shard or the whole filter."""
    for batch in blocks.to_batches():
        bits = flatten_bytes(batch["bits"])[0].view(np.uint64)
        table[np.asarray(batch["block"]) % len(table)] = bits.reshape(-1, BLOCK_WORDS)
