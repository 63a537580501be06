"""Tests for quality signals, the label model and document filtering."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthcast.llm.label_model import ABSTAIN, BAD, GOOD, fit_patterns
from monthcast.llm.quality import default_rules, score_quality, keep_good_documents
from monthcast.llm.queries import quality_verdicts, read_table
from monthcast.llm.queries_sql import QUALITY_COUNTS
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    uses_python_udf,
)
from tests.support import assert_matches_sql, assert_rows

EIGHT_WORDS = "a b c d e f g h"


def test_label_model_recovers_simulated_rule_accuracies():
    rng = Random(1)
    accuracies = [0.95, 0.85, 0.75, 0.6, 0.5]

    def simulate_votes():
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy else GOOD - true_label
            for accuracy in accuracies
        )
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    model = fit_patterns(
        Counter(simulate_votes() for _ in range(50_000)), len(accuracies)
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_quality_counts_for_edge_case_texts(spark):
    filler = " ".join(f"w{n:02}" for n in range(42))
    cases = [
        (None, (0, 0, 0, 0, 0, True)),
        (" \n\n\t\n\n", (0, 0, 0, 0, 0, True)),
        ("é𝄞\xa0x #|\nb\nb\nb \nb", (6, 10, 2, 2, 0, True)),
        ("x " * 8, (8, 8, 0, 0, 0, True)),
        ("x " * 9, (9, 9, 0, 0, 9, True)),
        (f"{EIGHT_WORDS} z {EIGHT_WORDS.upper()}", (17, 17, 0, 0, 0, True)),
        (f"{EIGHT_WORDS} i {filler} {EIGHT_WORDS}\ni", (60, 144, 0, 0, 18, False)),
        (f"{EIGHT_WORDS} i {filler[4:]} {EIGHT_WORDS} i", (59, 141, 0, 0, 18, True)),
        ("x " * 100_000, (100_000, 100_000, 0, 0, 100_000, True)),
    ]
    scored_df = score_quality(
        make_documents_df(spark, [(None, text) for text, _ in cases]), keep_text=False
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_rows(scored_df.select(*signal_cols), [expected for _, expected in cases])
    assert scored_df.filter("base_failed AND kept").isEmpty()
    assert not uses_python_udf(scored_df)


def test_filter_tolerates_one_failed_rule_but_drops_low_quality_documents(spark):
    good_rows = [(n, generate_text(n, 100)) for n in range(60)]
    no_stop_words = " ".join(
        word for word in generate_text(60, 150).split() if len(word) > 3
    )
    bad_rows = [
        (100 + n, generate_text(n, 100).upper().replace(" ", "!! ")) for n in range(8)
    ]
    docs_df = make_documents_df(
        spark, [*good_rows, good_rows[0], (60, no_stop_words), *bad_rows, (None, None)]
    )
    filtered_df = keep_good_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id"), zip([0, *range(61)]))
    assert_extra_columns_preserved(filtered_df)


def reference_posteriors(votes):
    """Compute posteriors by row-level expectation-maximisation with the library's pseudo-counts."""
    one_hot_votes = np.eye(3)[votes]
    priors = np.array([[8.0, 2.0, 10.0], [0.2, 2.0, 17.8]])
    posteriors = np.zeros((2, len(votes)))
    for _ in range(500):
        counts = priors[:, None] + np.einsum("cn,nrv->crv", posteriors, one_hot_votes)
        likelihoods = np.einsum(
            "crv,nrv->cnr", counts / counts.sum(axis=2, keepdims=True), one_hot_votes
        )
        joint = (posteriors.sum(axis=1, keepdims=True) + 1) * likelihoods.prod(axis=2)
        posteriors = joint / joint.sum(axis=0)
    return posteriors[1]


def test_quality_scores_match_row_level_reference(spark, sample_root):
    docs_df = read_table(spark, str(sample_root / "sf0.001"), "documents")
    rows = (
        score_quality(docs_df)
        .withColumn("votes", F.array(*default_rules().values()))
        .collect()
    )
    posteriors = reference_posteriors(np.array([row.votes for row in rows]))
    assert [row.quality_probability for row in rows] == pytest.approx(
        posteriors, abs=1e-5
    )
    assert all(
        row.kept == (p >= 0.5 and not row.base_failed)
        for row, p in zip(rows, posteriors)
    )

    threshold = min(row.quality_probability for row in rows if not row.base_failed)
    assert (
        score_quality(docs_df, min_probability=threshold)
        .filter("kept = base_failed")
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    assert score_quality(make_documents_df(spark, [])).collect() == []


def test_quality_query_matches_sql_counts_and_labels(spark, corpus_dir):
    verdicts_df = quality_verdicts(spark, corpus_dir)
    assert_matches_sql(
        verdicts_df.drop("kept", "quality_probability"), QUALITY_COUNTS, corpus_dir
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    accuracy = F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
    assert labelled_df.agg(accuracy).first()[0] > 0.98
