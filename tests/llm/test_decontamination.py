"""Tests for decontamination, using a reference alignment and synthetic benchmark leaks."""

from itertools import cycle, product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthcast.llm import decontamination
from monthcast.llm.alignment import GAP, MATCH, MISMATCH, align
from monthcast.llm.batches import HashIndex, split_normalized_words
from monthcast.llm.decontamination import LeakSearchConfig, decontaminate, with_leaks
from monthcast.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_rows, make_df, collect_rows

WORDS = st.lists(st.integers(0, 3), max_size=15).map(np.array)
ITEM = generate_text(100, 40)
LONG_ITEM = generate_text(101, 200)
STOCK_PHRASE = generate_text(102, 24)
ITEMS = [
    *[(1, ITEM)] * 2,
    (2, LONG_ITEM),
    (None, f"{STOCK_PHRASE} {generate_text(103, 90)}"),
    (4, None),
    (5, "?"),
]


def make_benchmark_df(spark, rows=ITEMS):
    return make_df(spark, rows, "item_id long, text string")


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if item_word == passage_word else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@given(WORDS, WORDS)
@settings(deadline=None)
def test_align_returns_optimal_score_and_span(item, passage):
    alignment = align(item, passage)
    assert alignment.score == reference_alignment_score(item, passage)
    assert alignment.score == reference_alignment_score(
        item, passage[alignment.start : alignment.stop]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000])
def test_flags_exact_and_edited_copies_but_not_clean_texts(spark, block_bytes):
    words = ITEM.split()
    reworded = " ".join([*words[:10], "quite", "so", *words[10:25], *words[27:]])
    cases = [
        (
            f"{generate_text(1, 50_000)} {ITEM} {generate_text(2, 20)}",
            [1],
            [1.0],
            [50_000],
        ),
        (ITEM.upper().replace(" ", " —\n"), [1], [1.0], [0]),
        (replace_words(ITEM, range(3, 37, 5), "x"), [1], [(2 * 33 - 7) / 80], [0]),
        (reworded, [1], [(2 * 38 - 4) / 80], [0]),
        (
            f"{' '.join(LONG_ITEM.split()[50:70])} {ITEM} {ITEM}",
            [1, 2],
            [1.0, 0.1],
            [60, 0],
        ),
        (" ".join(words[:12]), [], [], []),
        (" ".join(reversed(words)), [], [], []),
        (None, [], [], []),
        ("", [], [], []),
    ]
    docs = make_documents_df(spark, [(None, text) for text, *_ in cases * 2])
    annotated_df = with_leaks(
        docs, make_benchmark_df(spark), LeakSearchConfig(block_bytes=block_bytes)
    )
    leaks_df = annotated_df.select(
        "leaks.item_id", "leaks.similarity", "leaks.start_word"
    )
    assert_rows(leaks_df, [expected for _, *expected in cases * 2])


def test_ignores_common_phrases_but_detects_frequently_copied_items(
    spark, no_broadcasts
):
    clean_rows = [
        (n, f"{STOCK_PHRASE} {generate_text(1000 + n, 30)}") for n in range(150)
    ]
    docs = make_documents_df(
        spark, [*clean_rows, *((n, ITEM) for n in range(200, 500))]
    )
    decontaminated_df = decontaminate(docs, make_benchmark_df(spark))
    assert decontaminated_df.columns == docs.columns
    assert_rows(decontaminated_df.select("doc_id"), zip(range(150)))
    assert_extra_columns_preserved(decontaminated_df)


def apply_word_edits(text, edits):
    """Apply one edit per word, cycling: keep (=), replace (x), delete (-) or insert after (+)."""
    templates = {"=": "{} ", "x": "other ", "-": "", "+": "{} more "}
    return "".join(
        templates[edit].format(word) for word, edit in zip(text.split(), cycle(edits))
    )


def test_leak_search_matches_brute_force_alignment(spark):
    rng = Random(4)
    items = [generate_text(200 + n, size) for n, size in enumerate((14, 29, 50, 89))]
    periodic_edits = [
        "==x",
        "x==",
        "===x",
        "==-",
        "=+",
        "+",
        "=x",
        "==x=+",
        "====xx",
        "=xx",
    ]
    random_edits = [
        rng.choices("=x-+", (keep_weight, 1, 1, 1), k=99)
        for keep_weight in (27, 12, 7, 5) * 3
    ]
    texts = [
        f"{generate_text(n, 9)} {apply_word_edits(item, edits)}"
        for n, (item, edits) in enumerate(product(items, periodic_edits + random_edits))
    ]

    def hash_words(text):
        return split_normalized_words(pa.array([text])).hashes()

    expected = [
        (n, item_id, score)
        for (n, text), (item_id, item) in product(
            enumerate(texts), enumerate(map(hash_words, items))
        )
        if (score := align(item, hash_words(text)).score) >= min(len(item), 40)
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    leaks_df = with_leaks(docs, benchmark_df).selectExpr("doc_id", "inline(leaks)")
    assert len(expected) > 60
    assert_rows(leaks_df.select("doc_id", "item_id", "score"), expected)


def test_shared_item_template_does_not_inflate_candidate_pairs(spark):
    prefix = generate_text(300, 10)
    items = pa.array([f"{prefix} {generate_text(400 + n, 25)}" for n in range(500)])
    texts = [
        *(
            f"{generate_text(n, 20)} {prefix} {generate_text(n + 9, 20)}"
            for n in range(9)
        ),
        items[7].as_py(),
    ]
    seeds = decontamination._build_rare_seed_index(
        make_documents_df(spark, enumerate(texts)), items, LeakSearchConfig()
    )
    words = split_normalized_words(pa.array(texts))
    hits = decontamination._match_skipgrams(
        HashIndex(seeds.keys), words.hashes(), words.bounds
    )
    pairs = [
        candidate[:2]
        for candidate in decontamination._find_candidate_passages(
            *hits, words.bounds, seeds
        )
    ]
    assert (9, 7) in pairs and len(pairs) < 10


def test_reports_all_duplicate_items_and_breaks_ties_by_descending_id(spark):
    benchmark_df = make_benchmark_df(spark, [(item_id, ITEM) for item_id in range(30)])
    leaks_df = with_leaks(make_documents_df(spark, [(1, ITEM)]), benchmark_df).select(
        "leaks.item_id"
    )
    assert collect_rows(leaks_df) == [(list(range(29, -1, -1)),)]


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(make_documents_df(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    assert (
        decontaminate(
            make_documents_df(spark, [(1, ITEM)]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_query_flags_leaks_in_sample_corpus(spark, corpus_dir):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    result = benchmark_leaks(spark, corpus_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert len(result) == len(docs)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(verbatim_ids)
    )
