"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

Labelled data often mention some groups mainly in abusive text, so a plain classifier flags neutral
mentions too. Counterfactual logit pairing (Garg et al. 2019) swaps the identity terms of labelled
sentences, and adds the squared change in the logit to the loss.

The model is a logistic regression on the presence and density of words and word stems. Feature
selection runs in Spark over all labelled rows, and the weights are fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.batches import (
    CHUNK_BYTES,
    HashIndex,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    distinct,
    split_normalized_words,
    offsets_to_row_indices,
    to_signed,
    to_unsigned,
)
from monthcast.llm.frames import materialize, text_or_empty
from monthcast.llm.identities import (
    IDENTITY_TERMS,
    generate_counterfactual_pairs,
    term_pattern,
)

_STEM_BYTES = (4, 5, 6, 7)
# Density thresholds (occurrences / word count). Each feature has one indicator per threshold.
_DENSITIES = np.array([0, 1 / 400, 1 / 100])
# Maximum prior variance of the weight at each threshold. A highly predictive word thus counts by
# presence regardless of text length, while density separates weaker signals from noise.
_VARIANCE_LIMITS = np.array([np.inf, 4, 4])
_STEPS, _STEP_SIZE = 300, 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_fit_rows`` caps both the sampled rows and the distinct swaps.

    A feature is selected if, over all labelled rows, it is ``min_lift`` times as common in one
    class as in the other, and its likelihood-ratio statistic reaches ``min_evidence``. ``pairing``
    scales the counterfactual penalty (0 disables it), and ``shrinkage`` scales the L2 penalty.
    """

    max_fit_rows: int = 50_000
    min_lift: float = 2.0
    min_evidence: float = 15.0
    pairing: float = 1.0
    shrinkage: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


class ToxicityModel(NamedTuple):
    """Feature hashes in ascending order, with the fitted weights and intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a classifier using only the ``text`` and ``toxic`` (0 or 1) columns.

    Unlabelled rows are dropped and null texts are treated as empty. The training sample is
    deduplicated by text and label. With no training rows, every text scores below 0.5.
    """
    df = labelled_df.filter(F.col("toxic").isNotNull()).select(
        F.make_valid_utf8(text_or_empty()).alias("text"), F.col("toxic").cast("boolean")
    )
    df = materialize(df, "labelled-texts")
    sample_fraction = min(1.0, config.max_fit_rows / max(1, df.count()))
    hash_bucket = F.pmod(F.xxhash64("text"), F.lit(1 << 40)).alias("lot")
    df = df.withColumn("is_drawn", hash_bucket <= sample_fraction * (1 << 40))
    features, log_ratios = _select_features(df, config)

    @F.arrow_udf("array<int>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = HashIndex(features)
        return (_active_feature_indices(texts, index) for texts in batches)

    sampled_df = df.filter("is_drawn").select(
        hash_bucket, "toxic", featurize("text").alias("held")
    )
    deduplicated_df = materialize(sampled_df.distinct(), "fit-sample")
    examples = (
        deduplicated_df.orderBy("lot", "toxic").limit(config.max_fit_rows).toArrow()
    )
    swaps = _count_identity_swaps(df, features, config)
    return ToxicityModel(features, *_fit(examples, swaps, log_ratios, config))


def with_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``predicted``, 0 or 1.

    A score of exactly 0.5 predicts 1. Null and empty texts are scored by the intercept alone.
    Only the text is read, so identical texts get the same score. Empty input gives empty output.
    Existing ``score`` and ``predicted`` columns are overwritten.
    """

    @F.arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = HashIndex(model.features)
        for texts in batches:
            logits = (
                _SparseBinaryMatrix(_active_feature_indices(texts, index)).times(
                    model.weights
                )
                + model.intercept
            )
            yield pa.array(_sigmoid(logits))

    scored_df = docs_df.withColumn(
        "score", predict_probability(F.make_valid_utf8("text"))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word and stem hashes, and each text's offsets into it."""
    words = split_normalized_words(texts)
    hashes = [words.hashes(), *words.stem_hashes(_STEM_BYTES)]
    return np.column_stack(hashes).ravel(), len(hashes) * words.bounds


def _active_feature_indices(texts: pa.Array, index: HashIndex) -> pa.ListArray:
    """Return the indices of the active indicators for each text."""
    arrays = [pa.array([], pa.list_(pa.int32()))]
    for chunk in iter_chunks([pa.record_batch({"text": texts})]):
        hashes, offsets = _extract_features(chunk["text"])
        match_positions, feature_ids = index.find(hashes)
        rows = offsets.searchsorted(match_positions, "right") - 1
        pairs, counts = np.unique(rows << 32 | feature_ids, return_counts=True)
        rows, feature_ids = np.divmod(pairs, 1 << 32)
        n_words = np.diff(offsets) // (1 + len(_STEM_BYTES))
        pair_indices, levels = np.nonzero(
            (counts / n_words[rows])[:, None] >= _DENSITIES
        )
        indicators = (feature_ids[pair_indices] * len(_DENSITIES) + levels).astype(
            np.int32
        )
        arrays.append(
            to_list_array(
                indicators, rows[pair_indices].searchsorted(range(len(offsets)))
            )
        )
    return pa.concat_arrays(arrays)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's per-chunk document frequency over all, toxic and sampled texts."""
    for chunk in iter_chunks(batches, size=2 * CHUNK_BYTES):
        hashes, offsets = _extract_features(chunk["text"])
        doc_hashes = [
            distinct(hashes[start:stop]) for start, stop in pairwise(offsets.tolist())
        ]
        flat_hashes, sizes = np.concatenate(doc_hashes), list(map(len, doc_hashes))
        keys, doc_counts = np.unique(flat_hashes, return_counts=True)
        subsets = (
            flat_hashes[np.repeat(np.asarray(chunk[x]), sizes)]
            for x in ("toxic", "is_drawn")
        )
        counts = [
            np.bincount(keys.searchsorted(np.sort(x)), minlength=len(keys))
            for x in subsets
        ]
        yield pa.record_batch(
            [to_signed(keys), doc_counts, *counts], ["key", "texts", "toxic", "drawn"]
        )


def _select_features(
    df: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected feature hashes, sorted, and their toxic-to-clean log rate ratios.

    Features absent from the sample would get weight 0 and are dropped, which bounds the result.
    """
    n_texts, n_toxic = df.agg(F.count("*"), F.count_if("toxic")).first()

    def log_likelihood(successes: Column, trials: Column) -> Column:
        terms = (
            count * F.log(F.try_divide(count, trials))
            for count in (successes, trials - successes)
        )
        return sum(map(F.zeroifnull, terms))

    texts, toxic = F.col("texts"), F.col("toxic")
    split_loglik = log_likelihood(toxic, texts) + log_likelihood(
        n_toxic - toxic, n_texts - texts
    )
    toxic_rate = (toxic + 0.5) / (n_toxic + 1)
    clean_rate = (texts - toxic + 0.5) / (n_texts - n_toxic + 1)
    selected = (
        df.mapInArrow(
            _count_document_frequencies, "key long, texts long, toxic long, drawn long"
        )
        .groupBy("key")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "toxic", "drawn")))
        .filter(F.col("drawn") > 0)
        .withColumn(
            "evidence",
            2 * (split_loglik - log_likelihood(F.lit(n_toxic), F.lit(n_texts))),
        )
        .filter(F.col("evidence") >= config.min_evidence)
        .withColumn("log_ratio", F.log(toxic_rate / clean_rate))
        .filter(F.abs("log_ratio") >= log(config.min_lift))
        .toArrow()
    )
    keys = to_unsigned(selected["key"])
    sort_order = np.argsort(keys)
    return keys[sort_order], np.asarray(selected["log_ratio"])[sort_order]


def _count_identity_swaps(
    df: DataFrame, features: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Count identity term swaps, grouped by the indicators they remove from and add to a sentence.

    Each density level is paired separately, since the sentence may appear in a text of any length.
    """
    term_groups = config.identity_terms

    def featurize_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(features)
        for chunk in iter_chunks(batches):
            texts = chunk["text"].to_pylist()
            if pairs := [
                pair
                for text in texts
                for pair in generate_counterfactual_pairs(text, term_groups)
            ]:
                indicators = [
                    _active_feature_indices(pa.array(side), index)
                    for side in zip(*pairs)
                ]
                yield pa.record_batch(indicators, ["before", "after"])

    def diff_at_level(left_col: str, right_col: str) -> Column:
        return F.filter(
            F.array_except(left_col, right_col),
            lambda x: x % len(_DENSITIES) == F.col("level"),
        )

    return (
        df.filter(F.col("text").rlike(term_pattern(term_groups)))
        .mapInArrow(featurize_pairs, "before array<int>, after array<int>")
        .withColumn("level", F.explode(F.lit(list(range(len(_DENSITIES))))))
        .groupBy(
            diff_at_level("before", "after").alias("lost"),
            diff_at_level("after", "before").alias("gained"),
        )
        .count()
        .orderBy(F.desc("count"), "lost", "gained")
        .limit(config.max_fit_rows)
        .toArrow()
    )


class _SparseBinaryMatrix:
    """A sparse binary matrix built from each row's nonzero column indices."""

    def __init__(self, column_indices: pa.ListArray) -> None:
        self._n_rows = len(column_indices)
        self._rows = offsets_to_row_indices(
            lengths_to_offsets(np.asarray(column_indices.value_lengths()))
        )
        self._columns = np.asarray(column_indices.flatten(), np.int64)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, weights[self._columns], self._n_rows)

    def transposed_times(self, values: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self._columns, values[self._rows], n_columns)


def _fit(
    examples: pa.Table, swaps: pa.Table, log_ratios: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise the penalised log loss with Adam.

    Features whose rates differ more between classes are regularised less (Wang and Manning 2012),
    which keeps the many uninformative words of a long text from dominating its score.
    """
    design, removed, added = (
        _SparseBinaryMatrix(indices.combine_chunks())
        for indices in (examples["held"], swaps["lost"], swaps["gained"])
    )
    labels = np.asarray(examples["toxic"])
    n_features = len(log_ratios) * len(_DENSITIES)
    swap_counts = np.asarray(swaps["count"])
    swap_weights = (
        config.pairing * len(labels) * swap_counts / max(1, swap_counts.sum())
    )
    shrinkage = (
        config.shrinkage
        / np.minimum.outer(log_ratios**2 + 1e-6, _VARIANCE_LIMITS).ravel()
    )

    def compute_gradient(weights: np.ndarray, intercept: float) -> np.ndarray:
        errors = _sigmoid(design.times(weights) + intercept) - labels
        pairing_grad = (
            2 * swap_weights * (added.times(weights) - removed.times(weights))
        )
        weight_grad = (
            design.transposed_times(errors, n_features)
            + added.transposed_times(pairing_grad, n_features)
            - removed.transposed_times(pairing_grad, n_features)
            + shrinkage * weights
        )
        # An empty, non-toxic pseudo-observation keeps the intercept negative when there is no data.
        return np.append(weight_grad, errors.sum() + _sigmoid(intercept))

    params, avg_grad, avg_sq_grad = np.zeros((3, n_features + 1))
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.95 * avg_sq_grad + 0.05 * grad**2
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.95**step)) + 1e-8)
        )
        params = params - _STEP_SIZE * (1 - step / _STEPS) * direction
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
