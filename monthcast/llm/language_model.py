"""Score documents with an n-gram model stored in a log-frequency Bloom filter.

A filter within the size limit is broadcast, so no text is shuffled. A larger one stays sharded, and
the n-grams of each batch of texts are shuffled to the shards. Both strategies give the same scores.
"""

from __future__ import annotations

from math import log10

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.batches import to_list_array, to_signed, to_unsigned
from monthcast.llm.bloom import BLOCK_BYTES, dequantise
from monthcast.llm.frames import filter_most_frequent, materialize
from monthcast.llm.ngram_counts import NgramModel
from monthcast.llm.probing import TokenBatch, measure_by_broadcast, measure_by_shuffle

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, score double, rare array<long>"
)


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    prior_weight: float = 2000.0,
    max_broadcast_bytes: int = 160 << 20,
    max_broadcast_words: int = 1 << 20,
    bundle_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``base_score`` is the text's log10 probability under exact word counts with add-one smoothing,
    and ``n_known`` counts its tokens seen in training. The most frequent words are broadcast for
    this lookup, and the rest are joined. ``score`` is the log10 probability under the filter's
    counts, with each order smoothed by ``prior_weight`` pseudo-counts from the next lower order
    (MacKay and Peto 1995). The three size limits bound memory use and do not affect results.

    Each row is scored independently and in full, regardless of its id. A null text is treated as
    empty, with one end token. Both scores are 0 if the model was trained on no text. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    smoothed_total = model.n_tokens + model.n_words + 1
    frequent_words = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(model, max_broadcast_words)
    )

    def score_batch(tokens: TokenBatch) -> dict:
        words, word_indices, codes, offsets = tokens
        counts = _lookup_word_counts(words, *frequent_words.value)[word_indices]
        token_metrics = {
            "n_known": (counts > 0).astype(np.int64),
            "log_counts": np.log10(counts + 1),
            "score": np.log10(
                _token_probabilities(codes, offsets, smoothed_total, prior_weight)
            ),
        }
        rare_indices = np.flatnonzero(counts == 0)
        return {
            "n_tokens": np.diff(offsets),
            **{
                name: np.add.reduceat(values, offsets[:-1])
                for name, values in token_metrics.items()
            },
            "rare": to_list_array(
                to_signed(words[word_indices[rare_indices]]),
                rare_indices.searchsorted(offsets),
            ),
        }

    if model.n_blocks * BLOCK_BYTES <= max_broadcast_bytes:
        scored_df = measure_by_broadcast(docs, model, score_batch, _SCORES_SCHEMA)
    else:
        scored_df = measure_by_shuffle(
            docs, model, score_batch, _SCORES_SCHEMA, bundle_bytes
        )
    scored_df = materialize(
        scored_df.withColumn("serial", F.monotonically_increasing_id()), "scores"
    )
    rare_word_stats = (
        scored_df.select("serial", F.explode("rare").alias("key"))
        .join(model.words, "key")
        .groupBy("serial")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("more_log"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("more_log")
    return scored_df.join(rare_word_stats, "serial", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log10(smoothed_total)).alias("base_score"),
        "score",
    )


def _token_probabilities(
    codes: np.ndarray, offsets: np.ndarray, smoothed_total: int, prior_weight: float
) -> np.ndarray:
    """Compute each token's probability given its context, from quantised counts of each order."""
    current_codes, *higher_orders = codes
    probabilities = np.minimum((dequantise(current_codes) + 1) / smoothed_total, 1)
    doc_count_code = current_codes[-1]
    for raw_codes in higher_orders:
        context_codes = np.roll(current_codes, 1)
        context_codes[offsets[:-1]] = doc_count_code
        # An n-gram cannot be more frequent than its parts, so capping corrects most filter errors.
        current_codes = np.minimum(raw_codes, np.minimum(context_codes, current_codes))
        smoothed_counts = dequantise(current_codes) + prior_weight * probabilities
        probabilities = smoothed_counts / (dequantise(context_codes) + prior_weight)
    return probabilities


def _collect_frequent_words(
    model: NgramModel, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    frequent_words = filter_most_frequent(model.words, limit).toArrow()
    keys = to_unsigned(frequent_words["key"])
    sort_order = np.argsort(keys)
    return keys[sort_order], np.asarray(frequent_words["count"])[sort_order]


def _lookup_word_counts(
    words: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each word's count, or 0 if it is missing. ``keys`` must be sorted ascending."""
    if not len(keys):
        return np.zeros(len(words), np.int64)
    indices = keys.searchsorted(words).clip(max=len(keys) - 1)
    return np.where(keys[indices] == words, counts[indices], 0)
