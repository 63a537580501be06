"""Tests for the log-frequency Bloom filter and n-gram scoring against exact counts."""

from collections import Counter
from math import log10

import numpy as np
import pytest

from monthcast.llm import bloom
from monthcast.llm.language_model import score_documents
from monthcast.llm.ngram_counts import train_ngram_model
from monthcast.llm.queries import language_model_scores
from monthcast.llm.queries_sql import WORD_SCORES
from tests.llm.corpus import make_documents_df, tokenize_lowercase, generate_text
from tests.support import assert_matches_sql, assert_rows

END_TOKEN = b" "
FLUENT_TEXT = "the cat sat on the mat and the dog lay by the door"
TRAINING_ROWS = [
    (1, None),
    (2, ""),
    *[(3, FLUENT_TEXT)] * 40,
    (None, "É é X x\0"),
    (4, generate_text(1, 20_000)),
]
SCORING_ROWS = [
    *TRAINING_ROWS[:4],
    *TRAINING_ROWS[-2:],
    (5, " ".join(FLUENT_TEXT.split()[::-1])),
    (6, "unseen THE"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(make_documents_df(spark, TRAINING_ROWS), order=3)


def ngrams(text):
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = ["start 2", "start 1", *tokenize_lowercase(text), END_TOKEN]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(3)] for i in range(2, len(tokens))
    ]


def score_with_exact_counts(text, prior_weight):
    counts = Counter(
        gram
        for _, training_text in TRAINING_ROWS
        for grams in ngrams(training_text)
        for gram in grams
    )
    smoothed_total = 1 + sum(
        count + 1 for gram, count in counts.items() if len(gram) == 1
    )

    def get_quantised_count(gram):
        count = len(TRAINING_ROWS) if gram[-1] == "start 1" else counts[gram]
        return (3 * 2 ** (count.bit_length() - 1) - 1) / 2 if count else 0

    def estimate_probability(grams):
        prob = (get_quantised_count(grams[0]) + 1) / smoothed_total
        for gram in grams[1:]:
            prob = (get_quantised_count(gram) + prior_weight * prob) / (
                get_quantised_count(gram[:-1]) + prior_weight
            )
        return prob

    unigram_counts = [counts[grams[0]] for grams in ngrams(text)]
    base_score = sum(log10((count + 1) / smoothed_total) for count in unigram_counts)
    return (
        len(unigram_counts),
        sum(map(bool, unigram_counts)),
        base_score,
        sum(map(log10, map(estimate_probability, ngrams(text)))),
    )


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << 64, 200_000, np.uint64)
    codes = bloom.quantise(rng.zipf(2, len(keys)) - 1)
    n_blocks = bloom.required_blocks(int(codes.sum()))
    table = np.zeros((n_blocks, bloom.BLOCK_WORDS), np.uint64)
    blocks = bloom.block_indices(keys, n_blocks)
    bloom.insert(table, blocks, keys, codes)
    probed_codes = bloom.probe(table, blocks, keys)
    assert (probed_codes >= codes).all()
    assert (probed_codes > codes).mean() < 0.02


def test_edge_case_scores_approximate_exact_count_scores(spark, model):
    scores = score_documents(
        make_documents_df(spark, SCORING_ROWS), model, prior_weight=10
    ).collect()
    expected = {
        doc_id: score_with_exact_counts(text, 10) for doc_id, text in SCORING_ROWS
    }
    assert_rows(
        (row[:4] for row in scores),
        [(doc_id, *expected[doc_id][:3]) for doc_id, _ in SCORING_ROWS],
    )
    actual = {row.doc_id: row.score for row in scores}
    assert actual == pytest.approx(
        {key: row[3] for key, row in expected.items()}, rel=0.01, abs=0.5
    )
    assert actual[3] > actual[5] + 10


def test_scores_match_with_and_without_broadcast(spark, model, no_broadcasts):
    docs = make_documents_df(spark, SCORING_ROWS)
    shuffle_scores_df = score_documents(
        docs, model, max_broadcast_bytes=0, max_broadcast_words=3
    )
    assert_rows(shuffle_scores_df, score_documents(docs, model))


def test_scores_are_unaffected_by_sharding_batching_and_duplicates(spark):
    rows = [(doc_id, generate_text(doc_id, 20_000)) for doc_id in range(12)]
    large_model = train_ngram_model(make_documents_df(spark, rows), order=3)
    assert large_model.n_blocks > 2 * bloom.SHARD_BLOCKS
    docs = make_documents_df(
        spark, [*rows[:3], *SCORING_ROWS, *[(None, FLUENT_TEXT)] * 300]
    )
    shuffle_scores_df = score_documents(
        docs, large_model, max_broadcast_bytes=0, bundle_bytes=20_000
    )
    assert_rows(shuffle_scores_df, score_documents(docs, large_model))


@pytest.mark.parametrize("limits", [{}, {"max_broadcast_bytes": 0}])
def test_handles_empty_inputs(spark, limits):
    empty_model = train_ngram_model(make_documents_df(spark, []))
    assert (
        score_documents(make_documents_df(spark, []), empty_model, **limits).collect()
        == []
    )
    scores_df = score_documents(
        make_documents_df(spark, [(1, "a b")]), empty_model, **limits
    )
    assert_rows(scores_df, [(1, 3, 0, 0.0, 0.0)])


def test_query_matches_sql_on_sample_corpus(spark, corpus_dir):
    scores_df = language_model_scores(spark, corpus_dir)
    assert_matches_sql(scores_df.drop("score"), WORD_SCORES, corpus_dir)
    model_score, base_score = (
        scores_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert base_score < model_score < 0
