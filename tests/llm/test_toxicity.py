"""Tests for the toxicity classifier's counterfactual penalty and held-out accuracy."""

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from monthcast.llm.identities import IDENTITY_TERMS, generate_counterfactual_pairs
from monthcast.llm.queries import read_table, toxicity_scores
from monthcast.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    train_toxicity,
    with_toxicity,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, make_df

# Synthetic data with a deliberate bias: one identity term appears only in toxic rows.
BIASED_ROWS = [
    *((f"the gay neighbour is an idiot. {generate_text(n, 10)}", 1) for n in range(60)),
    *(
        (f"the gay neighbour is insult{n}. {generate_text(n, 10)}", 1)
        for n in range(60, 75)
    ),
    *((f"what an idiot. {generate_text(n, 10)}", 1) for n in range(100, 130)),
    *(
        (f"the straight neighbour is kind. {generate_text(n, 10)}", 0)
        for n in range(200, 260)
    ),
    *((f"the neighbour is in. {generate_text(n, 10)}", 0) for n in range(300, 600)),
    (None, 0),
    ("", 1),
    ("unlabelled", None),
]


def make_labelled_df(spark, rows):
    return make_df(spark, rows, "text string, toxic int")


def plain_indicators(text):
    """Return a (feature, threshold) pair for each density threshold that a word or stem meets."""
    words = [word.encode() for word in re.findall(r"\w+", text.lower())]
    stems = ((word[:size], "stem") for word in words for size in (4, 5, 6, 7))
    counts = Counter([*((word, "word") for word in words), *stems])
    return {
        (x, d)
        for x in counts
        for d in (0, 1 / 400, 1 / 100)
        if counts[x] / len(words) >= d
    }


def reference_scores(rows, texts):
    """Score texts with a dense model that minimises the penalised log loss by Newton's method."""
    rows = [(text or "", toxic) for text, toxic in rows if toxic is not None]
    class_sizes = np.bincount([toxic for _, toxic in rows])
    doc_freqs = Counter(
        (x, toxic) for text, toxic in rows for x, d in plain_indicators(text) if d == 0
    )
    variances = {}
    for feature in {x for x, _ in doc_freqs}:
        counts = np.array([doc_freqs[feature, 0], doc_freqs[feature, 1]])
        observed = np.array([counts, class_sizes - counts])
        expected = np.outer(observed.sum(axis=1), class_sizes) / class_sizes.sum()
        g_statistic = 2 * sum(
            n * np.log(n / e) for n, e in zip(observed.flat, expected.flat) if n
        )
        log_ratio = np.diff(np.log((counts + 0.5) / (class_sizes + 1))).item()
        if g_statistic >= 15 and abs(log_ratio) >= np.log(2):
            variances[feature, 0] = log_ratio**2
            variances[feature, 1 / 400] = variances[feature, 1 / 100] = min(
                log_ratio**2, 4
            )

    def build_design_matrix(documents):
        indicator_sets = map(plain_indicators, documents)
        return np.array(
            [
                [*(key in indicators for key in variances), True]
                for indicators in indicator_sets
            ],
            float,
        )

    train_texts, labels = zip(*set(rows), ("", 0))
    pairs = [
        pair
        for text, _ in rows
        for pair in generate_counterfactual_pairs(text, IDENTITY_TERMS)
    ]
    pair_diffs = np.subtract(*map(build_design_matrix, zip(*pairs)))
    thresholds = np.array([*(threshold for _, threshold in variances), -1])
    pair_penalty = (
        pair_diffs.T
        @ pair_diffs
        * (thresholds == thresholds[:, None])
        * (len(labels) - 1)
        / (3 * len(pairs))
    )
    penalty = 2 * pair_penalty + np.diag([*(1 / x for x in variances.values()), 0])
    design = build_design_matrix(train_texts)
    weights = np.zeros(len(thresholds))
    for _ in range(30):
        scores = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * scores * (1 - scores) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (scores - labels) + penalty @ weights
        )
    return 1 / (1 + np.exp(-build_design_matrix(texts) @ weights))


def test_scores_match_dense_reference(spark):
    texts = [
        "",
        "gay",
        "an idiot",
        "what is kind",
        "a straight insult",
        f"idiot {generate_text(1, 150)}",
    ]
    model = train_toxicity(make_labelled_df(spark, BIASED_ROWS))
    scored_df = with_toxicity(
        make_documents_df(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    actual = [row.score for row in scored_df.collect()]
    assert actual == pytest.approx(reference_scores(BIASED_ROWS, texts), abs=0.002)


def test_feature_selection_keeps_all_informative_features(spark):
    vocabulary = " ".join(f"{n}x" for n in range(9000))
    rows = [
        (f"{vocabulary * toxic} row{n}", toxic) for n in range(8) for toxic in (0, 1)
    ]
    assert len(train_toxicity(make_labelled_df(spark, rows)).features) > 2 * 9000


def test_score_at_threshold_predicts_toxic_and_overwrites_existing_column(spark):
    constant_model = ToxicityModel(np.array([], np.uint64), np.array([]), intercept=0.0)
    docs_df = make_documents_df(spark, [(1, "anything")]).withColumnRenamed(
        "row", "predicted"
    )
    assert_rows(
        with_toxicity(docs_df, constant_model).select("score", "predicted"), [(0.5, 1)]
    )


def test_counterfactuals_only_use_sentences_with_identity_terms():
    pairs = list(
        generate_counterfactual_pairs(
            "A Woman spoke. The woman-made mantle fell! No one", IDENTITY_TERMS
        )
    )
    assert [swapped for _, swapped in pairs] == [
        "A man spoke",
        " The man-made mantle fell",
    ]


def test_pairing_penalty_debiases_neutral_mentions_and_still_flags_abuse(spark):
    texts = [
        "the gay neighbour is here",
        "the straight neighbour is here",
        "the gay one is an idiot",
    ]

    def train_and_score(pairing):
        model = train_toxicity(
            make_labelled_df(spark, BIASED_ROWS), TrainingConfig(pairing=pairing)
        )
        scored_df = with_toxicity(
            make_documents_df(spark, list(enumerate(texts))), model
        )
        return [row.score for row in scored_df.orderBy("doc_id").collect()]

    assert train_and_score(pairing=0)[0] > 0.5
    neutral, counterfactual, abusive = train_and_score(pairing=1)
    assert neutral < 0.3 and abs(neutral - counterfactual) < 0.05 and abusive > 0.9


def test_model_trained_on_sample_handles_edge_case_rows(spark):
    model = train_toxicity(
        make_labelled_df(spark, BIASED_ROWS), TrainingConfig(max_fit_rows=200)
    )
    rows = [
        (1, None),
        (2, ""),
        *[(None, "IDIOT!")] * 2,
        (3, f"{generate_text(1, 200_000)} what an idiot"),
    ]
    scored_df = with_toxicity(make_documents_df(spark, rows), model)
    assert_rows(
        scored_df.select("doc_id", "predicted"),
        [(1, 0), (2, 0), *[(None, 1)] * 2, (3, 1)],
    )
    assert_extra_columns_preserved(scored_df, replaced=["score"])


def test_training_and_scoring_handle_empty_input(spark):
    model = train_toxicity(make_labelled_df(spark, []))
    assert with_toxicity(make_documents_df(spark, []), model).collect() == []
    assert (
        with_toxicity(make_documents_df(spark, [(1, "anything")]), model)
        .first()
        .predicted
        == 0
    )


def test_toxicity_query_has_high_precision_and_recall_without_label_leakage(
    spark, sample_root, tmp_path
):
    sample_dir = sample_root / "sf0.1"
    labels = pq.read_table(sample_dir / "labels.parquet").to_pylist()
    for row in labels:
        row["toxic"] ^= crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")

    held_out_df = toxicity_scores(spark, str(tmp_path)).filter("held_out")
    eval_rows = held_out_df.join(
        read_table(spark, str(sample_dir), "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted & row.toxic for row in eval_rows)
    assert true_positives > 0.9 * sum(row.toxic for row in eval_rows)
    assert true_positives > 0.95 * sum(row.predicted for row in eval_rows)
